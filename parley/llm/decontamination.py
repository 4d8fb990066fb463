"""Find texts that contain items of a benchmark, word for word or nearly so.

Every text is read as windows of the items' own sizes.  A window is fingerprinted by SimHash over
its five-word shingles and looked up among the items of that size: fingerprints are cut into eight
blocks, and two fingerprints at most 23 bits apart agree in some block up to two bits.  What is
found is compared exactly, by shared shingles weighted by how often they occur.  A window can only
pass if most of its shingles occur in the benchmark, so fingerprints are made only there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.arrays import Texts, shingles, slices

SHINGLE = 5
PERCENT = 80
RADIUS = 23
BLOCK_ITEMS = 20_000
_TABLE_BITS = 22
_BREAKS = np.ones(256, bool)
_BREAKS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
_APART = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))
SCHEMA = "key long, item_id long, similarity double, start_word long, n_words long"


def _words(column: pa.Array) -> Texts:
    """Words for comparison: lower case, cut at white space and ASCII punctuation."""
    return Texts(pc.utf8_lower(column.cast(pa.large_string()).fill_null("")), breaks=_BREAKS)


def _fingerprints(runs: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """SimHash of each range of shingle hashes: every bit by majority."""
    out = np.zeros((len(starts), 8), np.uint8)
    for k, (a, b) in enumerate(zip(starts, stops, strict=True)):
        bits = np.unpackbits(runs[a:b].view(np.uint8).reshape(-1, 8), axis=1)
        out[k] = np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > b - a)
    return out


class Items:
    """A block of benchmark items, indexed by size and fingerprint."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        words = _words(pa.array(texts, pa.large_string()))
        runs = shingles(words.words(), SHINGLE)
        use = np.flatnonzero(words.n_words >= SHINGLE)
        starts = words.word_bounds[:-1][use]
        self.sizes = words.n_words[use]
        self.ids = np.array(ids, np.int64)[use]
        self.counts = [dict(zip(*map(np.ndarray.tolist, np.unique(runs[a : a + n - SHINGLE + 1], return_counts=True)), strict=True)) for a, n in zip(starts, self.sizes, strict=True)]
        self.marks = _fingerprints(runs, starts, starts + self.sizes - SHINGLE + 1)
        self.known = np.unique(np.array([h for c in self.counts for h in c], np.uint64))
        self.table = np.zeros(1 << _TABLE_BITS, bool)
        self.table[self.known >> np.uint64(64 - _TABLE_BITS)] = True
        self.by_size = {int(n): np.flatnonzero(self.sizes == n) for n in np.unique(self.sizes)}

    def near(self, marks: np.ndarray, items: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs (window, item) within the radius, among those that some block suggests."""
        for k, mark in enumerate(marks):
            apart = _APART[mark, self.marks[items]]
            some = np.flatnonzero((apart <= RADIUS // 8).any(axis=1))
            for at in some[apart[some].sum(axis=1, dtype=np.int64) <= RADIUS]:
                yield k, int(items[at])

    def find(self, texts: Texts) -> dict[tuple[int, int], tuple[float, int, int]]:
        """Best window for each (text number, item number): similarity, first word, words."""
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        runs = shingles(texts.words(), SHINGLE)
        if not len(runs) or not len(self.known):
            return best
        hits = np.flatnonzero(self.table[runs >> np.uint64(64 - _TABLE_BITS)])
        at = np.minimum(np.searchsorted(self.known, runs[hits]), len(self.known) - 1)
        hits = hits[(self.known[at] == runs[hits]) & (texts.doc[hits] == texts.doc[hits + SHINGLE - 1])]
        for size, items in self.by_size.items():
            width = size - SHINGLE + 1
            need = -(-PERCENT * width // 100)
            if len(hits) < need:
                continue
            # Moving a window to its first known shingle loses none, so only those windows count.
            first, last = hits[: len(hits) - need + 1], hits[need - 1 :]
            starts = first[(last - first < width) & (texts.doc[first] == texts.doc[last])]
            stops = np.minimum(starts + width, texts.word_bounds[1:][texts.doc[starts]] - SHINGLE + 1)
            for k, item in self.near(_fingerprints(runs, starts, stops), items):
                a, b, counts = int(starts[k]), int(stops[k]), self.counts[item]
                found = dict(zip(*map(np.ndarray.tolist, np.unique(runs[a:b], return_counts=True)), strict=True))
                both = sum(min(n, counts.get(h, 0)) for h, n in found.items())
                either = width + (b - a) - both
                if 100 * both >= PERCENT * either:
                    doc = int(texts.doc[a])
                    new = (both / either, int(a - texts.word_bounds[doc]), int(b - a + SHINGLE - 1))
                    if new[0] > best.get((doc, item), (0.0,))[0]:
                        best[doc, item] = new
        return best


def _blocks(benchmark: DataFrame, item_key: str, text: str) -> Iterator[Items]:
    """The benchmark in blocks of bounded size; each is sent to the tasks by itself."""
    ids, texts = [], []
    for row in benchmark.select(F.col(item_key).cast("long").alias("i"), F.col(text).cast("string").alias("t")).toLocalIterator():
        ids.append(row.i if row.i is not None else -1)
        texts.append(row.t)
        if len(ids) == BLOCK_ITEMS:
            yield Items(ids, texts)
            ids, texts = [], []
    if ids:
        yield Items(ids, texts)


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id") -> DataFrame:
    """Benchmark items found in each text: one row per text and item, with the best window.

    ``similarity`` is shared over united shingles by occurrences, 0.8 at least; ``start_word`` and
    ``n_words`` give the window, counted in words cut at white space and ASCII punctuation.  Null or
    empty texts contain nothing; items of fewer than five words are too short to be told from chance
    and match nothing; repeated rows each get their own result; an empty table on either side gives
    an empty result.  The texts are read once for every 20,000 items.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    spark, out = docs.sparkSession, None
    for items in _blocks(benchmark, item_key, "text"):
        shared = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                for part in slices(batch, "text"):
                    found = items.find(_words(part.column("text")))
                    if found:
                        docs, at = map(list, zip(*found, strict=True))
                        share, start, n = map(list, zip(*found.values(), strict=True))
                        yield pa.RecordBatch.from_arrays([part.column("key").take(pa.array(docs)), pa.array(items.ids[at]), pa.array(share), pa.array(start), pa.array(n)], names=["key", "item_id", "similarity", "start_word", "n_words"])

        found = rows.mapInArrow(run, SCHEMA)
        out = found if out is None else out.union(found)
    out = spark.createDataFrame([], SCHEMA) if out is None else out
    return out.withColumnRenamed("key", key)


def remove_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id") -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all columns unchanged."""
    for items in _blocks(benchmark, item_key, "text"):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, text):
                    keep = np.ones(part.num_rows, bool)
                    keep[[doc for doc, _ in shared.value.find(_words(part.column(text)))]] = False
                    yield part.filter(pa.array(keep))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
