"""Groups of near-duplicate texts: a similarity join on sets of word shingles.

Two sets link when their Jaccard similarity reaches a threshold.  For sets of similar size that
bounds how many shingles can differ, say k.  The shingle domain is dealt into more than k parts by
hash, so at least one part is the same in both sets; the hash of a part's shingles is a signature,
and similar sets share one.  Sizes are cut into bands, each with its own k; a set signs for its own
band, and for the next if a linked set can be that large, so any two sets of linkable sizes meet.  Pairs that share a signature are then
compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.arrays import SLICE_BYTES, Texts, mix, shingles, slices
from parley.llm.groups import linked, stored

SKETCH_WORDS = 4
# Wide bands allow for more differences than small sets have; narrow ones make more sets sign twice.
BAND_PERCENT = 140


def size_bands(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """First size of each band, and how many elements two linked sets of the band can differ in."""
    low, starts, differ = 1, [], []
    while low < 1 << 40:
        high = max(low * 100 // percent, low * BAND_PERCENT // 100)
        starts.append(low)
        differ.append(int(2 * high * Fraction(100 - percent, 100 + percent)))
        low = high + 1
    return np.array(starts), np.array(differ)


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (text number, hash); a shorter text is one shingle itself."""
    words = texts.words()
    runs = shingles(words, size)
    at = np.flatnonzero(texts.doc[: len(runs)] == texts.doc[size - 1 :]) if len(runs) else np.zeros(0, np.int64)
    doc, found = [texts.doc[at]], [runs[at]]
    for n in range(1, size):
        short = np.flatnonzero(texts.n_words == n)
        if len(short):
            doc.append(short)
            found.append(mix(shingles(words, n)[texts.word_bounds[short]] + np.uint64(n)))
    doc, found = np.concatenate(doc), np.concatenate(found)
    keys = found ^ mix(doc.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    order = order[new]
    return doc[order], found[order]


def _sums(at: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sums of 64-bit values by position, from exact sums of their halves."""
    halves = [np.bincount(at, weights=h.astype(np.float64), minlength=n).astype(np.uint64) for h in (values >> np.uint64(32), values & np.uint64(0xFFFFFFFF))]
    return mix(halves[0] * np.uint64(0x9E3779B97F4A7C15) + halves[1])


def _describe(texts: Texts, size: int) -> dict[str, pa.Array]:
    doc, found = shingle_sets(texts, size)
    sizes = np.bincount(doc, minlength=texts.n)
    bits = np.bincount(doc * (64 * SKETCH_WORDS) + (found % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=texts.n * 64 * SKETCH_WORDS) & 1
    sketch = np.packbits(bits.astype(np.uint8).reshape(-1, 64), axis=1).view(np.int64).ravel()
    return {
        "n_shingles": pa.array(sizes),
        "set_key": pa.array(_sums(doc, found, texts.n).view(np.int64)),
        "sketch": pa.ListArray.from_arrays(np.arange(texts.n + 1, dtype=np.int32) * SKETCH_WORDS, pa.array(sketch)),
    }


def _sign(texts: Texts, size: int, bands: tuple[np.ndarray, np.ndarray], percent: int) -> pa.Array:
    """Signatures of each text's set, for its own size band and for the next if a linked set can be in it."""
    doc, found = shingle_sets(texts, size)
    sizes = np.bincount(doc, minlength=texts.n)
    spread = mix(found)
    own = np.searchsorted(bands[0], np.maximum(sizes, 1), "right") - 1
    reaches = sizes * 100 // percent >= bands[0][own + 1]
    owners, signs = [], []
    for band, signing in ((own, sizes > 0), (own + 1, reaches)):
        differ = bands[1][band]
        spare = np.where(differ > 0, 1 + differ // 16, 0)
        parts = differ + 1 + spare
        start = np.append(0, np.cumsum(parts))
        at = start[doc] + (spread % parts[doc].astype(np.uint64)).astype(np.int64)
        n = np.bincount(at, minlength=start[-1])
        owner = np.repeat(np.arange(texts.n), parts)
        # With at most ``spare`` empty parts, a part that is the same in both sets has elements.
        empty = np.bincount(owner[n == 0], minlength=texts.n)
        use = ((n > 0) | (empty > spare)[owner]) & signing[owner]
        place = (np.arange(start[-1]) - start[owner] + (band[owner] << 40)).astype(np.uint64)
        signs.append(mix(_sums(at, found, start[-1]) ^ mix(place + np.uint64(1)))[use])
        owners.append(owner[use])
    owner, sign = np.concatenate(owners), np.concatenate(signs)
    order = np.argsort(owner, kind="stable")
    offsets = np.searchsorted(owner[order], np.arange(texts.n + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(sign[order].view(np.int64)))


def _similar(size: int, percent: int, batch: pa.RecordBatch) -> pa.Array:
    """Which rows' two texts reach the threshold, compared exactly."""
    doc_a, a = shingle_sets(Texts(batch.column("text_a"), lower=True), size)
    doc_b, b = shingle_sets(Texts(batch.column("text_b"), lower=True), size)
    salt = mix(np.arange(1, batch.num_rows + 1, dtype=np.uint64))
    _, at, _ = np.intersect1d(a ^ salt[doc_a], b ^ salt[doc_b], assume_unique=True, return_indices=True)
    rows = batch.num_rows
    both = np.bincount(doc_a[at], minlength=rows)
    return pa.array((both > 0) & (100 * both >= percent * (np.bincount(doc_a, minlength=rows) + np.bincount(doc_b, minlength=rows) - both)))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: its key, ``n_shingles`` (distinct shingles) and ``component_id``.

    Words are runs of bytes other than ASCII white space, A-Z lower-cased; a shingle is ``size``
    words in a row.  Two texts link when 100 * common >= percent * united shingles; ``component_id``
    is the smallest key reachable by links.  A text with fewer words is one shingle of all its
    words.  A null or empty text has no shingles and links with nothing.  Keys must be unique
    integers; other columns are ignored; an empty table gives an empty result.
    """
    bands = size_bands(percent)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_pydict({"id": part.column("id"), **_describe(Texts(part.column("text"), lower=True), size)})

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_pydict({"id": part.column("id"), "signs": _sign(Texts(part.column("text"), lower=True), size, bands, percent)})

    def check(pairs: DataFrame, ids: DataFrame) -> DataFrame:
        nonlocal texts
        if texts is None:
            texts = stored(rows.join(ids, "id", "left_semi"))
        both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
        both = both.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for half in slices(batch, "text_a", SLICE_BYTES // 2):
                    for part in slices(half, "text_b", SLICE_BYTES // 2):
                        yield part.select(["a", "b"]).filter(_similar(size, percent, part))

        return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")

    def may_link(x, y):
        # Bits that differ between two sketches come from elements that only one set has.
        apart = sum((F.bit_count(x["sketch"][i].bitwiseXOR(y["sketch"][i])) for i in range(SKETCH_WORDS)), F.lit(0))
        most = (x["n"] + y["n"]) * (100 - percent)
        fits = (100 * F.least(x["n"], y["n"]) >= percent * F.greatest(x["n"], y["n"]))
        return fits & (apart * (100 + percent) <= most)

    texts = None
    sets = stored(rows.mapInArrow(describe, "id long, n_shingles long, set_key long, sketch array<long>"))
    # Equal sets are one item from here on.
    same = sets.filter("n_shingles > 0").groupBy("set_key", "n_shingles").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    # Copies are fewer than sets, so this side of the join is the small one; stored, its size is known to the planner.
    copies = stored(sets.join(same.filter("n > 1"), ["set_key", "n_shingles"]).filter("id <> first").select("id"))
    signed = rows.mapInArrow(sign, "id long, signs array<long>").join(copies, "id", "left_anti")
    traits = sets.select("id", F.struct(F.col("n_shingles").alias("n"), "sketch").alias("trait"))
    groups = linked(signed.select(F.explode("signs").alias("bucket"), "id"), traits, may_link, check)
    named = same.join(groups.withColumnRenamed("id", "first"), "first", "left").select("set_key", "n_shingles", F.coalesce("component", "first").alias("component"))
    found = sets.drop("sketch").join(named, ["set_key", "n_shingles"], "left")
    return found.select(F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def keep_one(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without later near duplicates: of each group the smallest key stays."""
    groups = near_duplicate_groups(docs, key, text, size, percent)
    later = groups.filter(F.col(key) != F.col("component_id")).select(F.col(key).alias("_later"))
    return docs.join(later, F.col(key) == F.col("_later"), "left_anti")
