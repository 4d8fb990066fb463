"""Collocations: frequent phrases whose words belong together more than chance makes them meet.

Most phrases of a corpus are rare, so counting them all by their words is not needed.  The first pass
deals hashed phrases into partitions and keeps a Misra-Gries summary of each.  A summary with more
counters than the partition's occurrences divided by the least count cannot lose a phrase that
reaches that count, however the parts were merged.  The second pass counts exactly the phrases that
survive, by their words; phrases that only shared a hash with a frequent one drop out there.

Texts are stored in blocks of bounded size.  A block reports each of its phrases once, so a phrase
that is everywhere costs one entry for each block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.llm.arrays import Texts, mix, running, shingles
from parley.llm.groups import stored

BLOCK_BYTES = 2 << 20
# Texts of so many bytes hold some four million phrases of up to five words.
PARTITION_BYTES = 5 << 20
MERGED_AT_ONCE = 1 << 20
# Phrases whose counts and words a task holds before it passes them on.
TALLIED_AT_ONCE = 1 << 19
# Ranking happens in parts first, so that no task sorts all phrases of a language.
RANK_PARTS = 64

_ENDS = np.zeros(256, bool)
_ENDS[list(b".,;:!?\n\x0b\x0c\r")] = True
_BREAKS = _ENDS.copy()
_BREAKS[list(b" \t")] = True


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather rows (lang, text) into compressed blocks of bounded size; one longer text is a block of its own.

    Spark then moves a block as some hundred KB of bytes and never unpacks its texts itself.
    """
    held, size, number = [], 0, TaskContext.get().partitionId() << 32

    def block() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            for part in held:
                out.write_batch(part)
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([size]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block", "bytes", "rows"])

    for batch in batches:
        for at in range(0, batch.num_rows, 20):
            part = batch.slice(at, 20)
            held.append(part)
            size += part.column("text").nbytes
            if size >= BLOCK_BYTES:
                yield block()
                held, size, number = [], 0, number + 1
    if held:
        yield block()


class Phrases:
    """All phrases of a block's texts that have up to ``most`` words and lie within a piece of text."""

    def __init__(self, langs: pa.Array, texts: pa.Array, most: int):
        self.texts = Texts(texts, lower=True, breaks=_BREAKS)
        codes = langs.dictionary_encode()
        self.langs = codes.dictionary.to_pylist()
        self.lang = codes.indices.to_numpy()[self.texts.doc]
        salts = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest()) for x in self.langs], np.uint64)
        piece = running(_ENDS[self.texts.data])[self.texts.starts]
        words = self.texts.words()
        starts, hashes = [], []
        for size in range(1, most + 1):
            runs = shingles(words, size)
            last = slice(size - 1, size - 1 + len(runs))
            at = np.flatnonzero((piece[: len(runs)] == piece[last]) & (self.texts.doc[: len(runs)] == self.texts.doc[last]))
            starts.append(at)
            hashes.append(mix(runs[at] + salts[self.lang[at]] + np.uint64(size)))
        self.size = np.repeat(np.arange(1, most + 1), [len(s) for s in starts])
        self.start = np.concatenate(starts)
        self.hash = np.concatenate(hashes)

    def cells(self, partitions: int) -> np.ndarray:
        """Partition of each phrase in the upper, and a hash within it in the lower 32 bits."""
        return ((self.hash >> np.uint64(32)) * np.uint64(partitions) >> np.uint64(32) << np.uint64(32)) | (self.hash & np.uint64(0xFFFFFFFF))

    def words_of(self, at: np.ndarray) -> list[bytes]:
        """The words of the given phrases, with one space between them."""
        first, last = self.start[at], self.start[at] + self.size[at] - 1
        starts, ends, data = self.texts.starts, self.texts.ends, self.texts.data.tobytes()
        out = [data[a:b] for a, b in zip(starts[first].tolist(), ends[last].tolist())]
        length = running(ends - starts)
        # Where a phrase holds tabs or several spaces in a row, its words are joined anew.
        wide = ends[last] - starts[first] > length[last + 1] - length[first] + last - first
        for k in np.flatnonzero(wide | np.array([b"\t" in x for x in out], bool)):
            out[k] = b" ".join(x for x in out[k].replace(b"\t", b" ").split(b" ") if x)
        return out


def _planes(values: np.ndarray) -> bytes:
    """32-bit numbers as four runs of bytes, which compress well if the numbers are sorted or small."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


class Summary:
    """Misra-Gries summary: counters for at most ``capacity`` keys.

    A key's counter is too low by at most ``missed``, and that is less than all occurrences divided
    by the capacity.
    """

    def __init__(self, capacity: int):
        self.capacity, self.missed = capacity, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        keys, at = np.unique(np.concatenate([self.keys, keys]), return_inverse=True)
        counts = np.bincount(at, weights=np.concatenate([self.counts, counts]), minlength=len(keys)).astype(np.int64)
        if len(keys) > self.capacity:
            cut = int(np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1])
            self.missed += cut
            keys, counts = keys[counts > cut], counts[counts > cut] - cut
        self.keys, self.counts = keys, counts

    def frequent(self, least: int) -> np.ndarray:
        """Every key that may have occurred ``least`` times."""
        return self.keys[self.counts + self.missed >= least]


class Tally:
    """Exact counts of phrases over several blocks; the words of a phrase are read once."""

    def __init__(self):
        self.place: dict[int, int] = {}
        self.names: list[tuple[str, bytes, int]] = []
        self.counts = np.zeros(0, np.int64)

    def add(self, phrases: Phrases, at: np.ndarray) -> None:
        """Count the phrases at the given places, and all words of each language."""
        hashes, first, n = np.unique(phrases.hash[at], return_index=True, return_counts=True)
        keys = [*hashes.tolist(), *phrases.langs]
        new = np.array([k for k, key in enumerate(keys) if key not in self.place], np.int64)
        self.place |= {keys[k]: i for i, k in enumerate(new.tolist(), len(self.names))}
        some = at[first[new[new < len(hashes)]]]
        langs = phrases.lang[phrases.start[some]].tolist()
        self.names += zip([phrases.langs[x] for x in langs], phrases.words_of(some), phrases.size[some].tolist())
        self.names += [(keys[k], b"", 0) for k in new.tolist() if k >= len(hashes)]
        self.counts = np.append(self.counts, np.zeros(len(new), np.int64))
        self.counts[[self.place[k] for k in keys]] += np.append(n, np.bincount(phrases.lang, minlength=len(phrases.langs)))

    def rows(self) -> pa.RecordBatch:
        langs, words, sizes = zip(*self.names) if self.names else ((), (), ())
        columns = [pa.array(langs, pa.string()), pa.array(words, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(self.counts)]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "size", "n"])


def _candidates(table: pa.Table, least: int) -> pa.Table:
    """Of one partition's phrases, those that may be frequent, for each block that has them."""
    keys, counts = table.column("keys"), table.column("counts")
    mass = sum(int(_numbers(c.as_py()).sum()) for c in counts)
    summary, held, size = Summary(mass // least + 1), [], 0
    for k in range(len(keys)):
        held.append(k)
        size += len(keys[k].as_py()) // 4
        if size >= MERGED_AT_ONCE or k == len(keys) - 1:
            summary.merge(*(np.concatenate([_numbers(column[i].as_py()) for i in held]) for column in (keys, counts)))
            held, size = [], 0
    frequent = summary.frequent(least)
    found = [np.intersect1d(_numbers(x.as_py()), frequent, assume_unique=True) for x in keys]
    some = [k for k, x in enumerate(found) if len(x)]
    return pa.table({
        "block": table.column("block").combine_chunks().take(pa.array(some, pa.int64())),
        "part": table.column("part").combine_chunks().take(pa.array(some, pa.int64())),
        "keys": pa.array([_planes(found[k]) for k in some], pa.binary()),
    })


def phrase_counts(docs: DataFrame, lang: str = "lang", text: str = "text", most: int = 5, least: int = 100) -> DataFrame:
    """Phrases of up to ``most`` words with at least ``least`` occurrences: (lang, phrase, size, n).

    Each language has one more row, with an empty phrase and size 0, for the number of all its words.
    """
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    blocks = stored(rows.mapInArrow(_pack, "block long, bytes long, rows binary"))
    partitions = int(blocks.agg(F.sum("bytes")).first()[0] or 0) // PARTITION_BYTES + 1

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Phrases, dict]]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k] for c in batch.schema.names}
                texts = pa.ipc.open_stream(row["rows"].as_buffer()).read_all().combine_chunks().to_batches()[0]
                yield row["block"].as_py(), Phrases(texts.column("lang"), texts.column("text"), most), row

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, phrases, _ in each(batches):
            cells, n = np.unique(phrases.cells(partitions), return_counts=True)
            part = cells >> np.uint64(32)
            cut = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])), len(part)) if len(part) else np.zeros(1, int)
            runs = list(zip(cut[:-1].tolist(), cut[1:].tolist()))
            low = cells.astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * len(runs), pa.int64()), pa.array(part[cut[:-1]].astype(np.int64)), pa.array([_planes(low[a:b]) for a, b in runs], pa.binary()), pa.array([_planes(n[a:b]) for a, b in runs], pa.binary())],
                names=["block", "part", "keys", "counts"],
            )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for _, phrases, row in each(batches):
            wanted = [np.uint64(x["part"].as_py() << 32) | _numbers(x["keys"].as_py()) for x in row["found"].values or []]
            tally.add(phrases, np.flatnonzero(np.isin(phrases.cells(partitions), np.concatenate(wanted))) if wanted else np.zeros(0, np.int64))
            if len(tally.names) > TALLIED_AT_ONCE:
                yield tally.rows()
                tally = Tally()
        yield tally.rows()

    reports = blocks.mapInArrow(report, "block long, part long, keys binary, counts binary")
    found = reports.groupBy("part").applyInArrow(lambda table: _candidates(table, least), "block long, part long, keys binary")
    found = stored(found).groupBy("block").agg(F.collect_list(F.struct("part", "keys")).alias("found"))
    counts = blocks.join(found, "block", "left").mapInArrow(count, "lang string, phrase string, size long, n long")
    return counts.groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).filter((F.col("size") == 0) & (F.col("n") > 0) | (F.col("n") >= least))


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", most: int = 5, least: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their parts meet than by chance.

    Texts are cut at ASCII line breaks and the signs ``.,;:!?``, then at spaces and tabs into words, A-Z lower-cased.
    Candidates have 2 to ``most`` words and ``a`` >= ``least`` occurrences.  Cut in two anywhere, with
    ``l`` and ``r`` occurrences of the parts and ``n`` words in the language, a phrase scores
    floor(1000 a n / (l r)); its weakest cut counts, the first of equal ones.  A phrase that only
    occurs inside one longer candidate is left out.  Equal scores rank by ``a``, then by the phrase.
    A null language is ``und``; null and empty texts have no words; repeated rows count again; other
    columns are ignored; an empty table gives an empty result.
    """
    counts = stored(phrase_counts(docs, lang, text, most, least))
    words = F.split("phrase", " ")
    phrases = counts.filter("size >= 2").select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"))
    ends = F.array(F.slice("words", 1, F.col("size").cast("int") - 1), F.slice("words", 2, F.col("size").cast("int") - 1))
    inner = phrases.filter("size >= 3").select("lang", F.explode(ends).alias("words"), "a").select("lang", F.array_join("words", " ").alias("phrase"), "a")
    phrases = phrases.join(inner.distinct(), ["lang", "phrase", "a"], "left_anti")
    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ")).withColumn("rest", F.expr("array_join(slice(words, k + 1, size(words)), ' ')")).drop("words")
    part = counts.filter("size >= 1")
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    cuts = cuts.join(counts.filter("size = 0").select("lang", "n"), "lang")
    # Products pass 64 bits.
    score = F.expr("(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(16, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    scored = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANK_PARTS)))
    best = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).filter(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
