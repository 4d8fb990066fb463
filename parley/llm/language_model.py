"""Score texts with a bigram language model learned from the corpus by deleted interpolation.

The probability of a token mixes three estimates: its share after the token before it, its share
of all tokens, and a uniform one.  The mixture weights depend on how often the context was seen and
are learned by expectation-maximisation on held-out counts: each training token is scored as if its
own occurrence had been deleted from the counts.

Counts cover the whole corpus and are never held in one place.  Texts are stored in blocks.  Each
block asks for the counts of its distinct words, then of its pairs, as sorted hashes dealt over many
buckets; each bucket adds up what all blocks have and answers in the order it was asked.  So a
frequent word costs one entry for each block, and the texts themselves are never shuffled.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.arrays import Texts, mix, slices
from parley.llm.groups import stored
from parley.session import work_dir

BLOCK_BYTES = 12 << 20
HASHED_AT_ONCE = 1 << 19
BUCKET_BYTES = 12 << 20
HASH_BYTES = 6
CONTEXT_BUCKETS = 24
ROUNDS = 60
_BEGIN, _END = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
_BLOCKS = "block long, size long, rows binary"


class Tokens:
    """The tokens of a block's texts: each text's words, then one end, with the token before each."""

    def __init__(self, texts: pa.Array):
        # Hashing takes many times the size of the texts, so only some are hashed at once.
        sizes, words = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for part in slices(pa.RecordBatch.from_arrays([texts], names=["text"]), "text", HASHED_AT_ONCE):
            some = Texts(part.column("text"), lower=True)
            sizes.append(some.n_words)
            words.append(some.words())
        self.n = np.concatenate(sizes) + 1
        ends = np.cumsum(self.n) - 1
        token = np.full(int(self.n.sum()), _END)
        inner = np.ones(len(token), bool)
        inner[ends] = False
        token[inner] = np.concatenate(words)
        self.first = ends - self.n + 1
        before = np.empty_like(token)
        before[1:] = token[:-1]
        before[self.first] = _BEGIN
        self.text = np.repeat(np.arange(len(self.n), dtype=np.int32), self.n)
        # The lowest bit tells words (0) from pairs (1).
        self.single = token & ~np.uint64(1)
        self.pair = mix(before * np.uint64(0x9E3779B97F4A7C15) + token) | np.uint64(1)

    def asked(self, block: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """First for words, then for pairs: number of the request, distinct hashes in order, and each one's place."""
        for kind, wanted in enumerate((self.single, self.pair)):
            yield 2 * block + kind, *np.unique(wanted, return_inverse=True)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather rows into compressed blocks of bounded size; one longer text is a block of its own.

    Spark then moves a block as a few MB of bytes and never unpacks its texts itself.
    """
    held, size, number = [], 0, TaskContext.get().partitionId() << 32

    def block() -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            for part in held:
                out.write_batch(part)
        return pa.RecordBatch.from_arrays([pa.array([number]), pa.array([size]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block", "size", "rows"])

    for batch in batches:
        for at in range(0, batch.num_rows, 100):
            part = batch.slice(at, 100)
            held.append(part)
            size += part.column("text").nbytes
            if size >= BLOCK_BYTES:
                yield block()
                held, size, number = [], 0, number + 1
    if held:
        yield block()


def _each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, np.ndarray, pa.Array]]:
    for batch in batches:
        for block, packed in zip(batch.column("block").to_pylist(), batch.column("rows"), strict=True):
            rows = pa.ipc.open_stream(packed.as_buffer()).read_all().combine_chunks().to_batches()[0]
            yield block, rows.column("key"), rows.column("held").to_numpy(zero_copy_only=False), rows.column("text")


def _bucket_of(hashes: np.ndarray, n: int) -> np.ndarray:
    """Bucket by the highest bits, so sorted hashes are sorted by bucket too."""
    return ((hashes >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)


def _answer(key: tuple, table: pa.Table) -> pa.Table:
    """Add up one bucket's counts and give each block those it asked for."""
    parts = [np.frombuffer(x.as_py(), np.uint8).reshape(-1, HASH_BYTES) for x in table.column("hashes")]
    sizes = [len(p) for p in parts]
    wide = np.zeros((sum(sizes), 8), np.uint8)
    np.concatenate(parts, out=wide[:, :HASH_BYTES])
    hashes, at = np.unique(wide.view(np.uint64).ravel(), return_inverse=True)
    own = np.concatenate([np.frombuffer(x.as_py(), "<u4") for x in table.column("counts")])
    total = np.bincount(at, weights=own).astype(np.int64)
    answers = [a.astype("<i8").tobytes() for a in np.split(total[at], np.cumsum(sizes)[:-1])]
    word = (hashes & np.uint64(1)) == 0
    blocks = [*table.column("block").to_pylist(), -1]
    summary = np.array([total[word].sum(), np.count_nonzero(total[word])], "<i8").tobytes()
    return pa.table({"block": blocks, "bucket": [key[0].as_py()] * len(blocks), "counts": pa.array([*answers, summary], pa.binary())})


def _counts(path: str, block: int, tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Training counts of each token, of the token before it, and of the two together."""
    from pyarrow import fs, parquet

    answers = []
    for request, _, at in tokens.asked(block):
        store, base = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", f"{path}/block={request}"))
        files = [f.path for f in store.get_file_info(fs.FileSelector(base)) if f.base_name.startswith("part-")]
        found = pa.concat_tables([parquet.ParquetFile(store.open_input_file(f)).read() for f in files]).sort_by("bucket")
        answers.append(np.concatenate([np.frombuffer(x.as_py(), "<i8") for x in found.column("counts")])[at])
    single, pair = answers
    before = np.empty_like(single)
    before[1:] = single[:-1]
    # A text's beginning is seen as often as its end.
    ends = tokens.first + tokens.n - 1
    before[tokens.first] = single[ends]
    return single, before, pair


def _mixture(cells: np.ndarray, uniform: float) -> np.ndarray:
    """Weights (pair, single, uniform) by context bucket that make held-out tokens most likely.

    ``cells`` has rows (bucket, log2 of the pair share in eighths, the same of the single share, tokens).
    """
    bucket = cells[:, 0].astype(int)
    parts = np.stack([np.where(cells[:, 1] > -9000, 2.0 ** (cells[:, 1] / 8), 0), np.where(cells[:, 2] > -9000, 2.0 ** (cells[:, 2] / 8), 0), np.full(len(cells), uniform)], axis=1)
    weights = np.full((CONTEXT_BUCKETS, 3), 1 / 3)
    for _ in range(ROUNDS):
        share = weights[bucket] * parts
        share *= (cells[:, 3] / share.sum(axis=1))[:, None]
        # One token for each estimate keeps every weight above 0.
        sums = 1 + np.stack([np.bincount(bucket, weights=share[:, k], minlength=CONTEXT_BUCKETS) for k in range(3)], axis=1)
        weights = sums / sums.sum(axis=1, keepdims=True)
    weights[0] = [0, *(weights[0, 1:] / weights[0, 1:].sum())]
    return weights


def _context(seen: np.ndarray) -> np.ndarray:
    """Bucket 0 for contexts never seen, then one for each doubling."""
    return np.minimum(np.ceil(np.log2(np.maximum(seen, 0) + 1)), CONTEXT_BUCKETS - 1).astype(np.int64)


def _eighths(part: np.ndarray, whole: np.ndarray | int) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where((part > 0) & (whole > 0), np.round(8 * np.log2(part / whole)), -9999).astype(np.int64)


def score_texts(docs: DataFrame, held_out, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text, under counts of the rows where ``held_out`` is false.

    ``held_out`` is a boolean column expression over ``docs``.  Tokens are runs of bytes other than
    ASCII white space, A-Z lower-cased, and one end for each text, so a null or empty text is one
    end.  Returns key, held_out, n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score (single tokens, add-one smoothing) and score (the mixture).  Repeated rows count and
    are scored each; if every row is held out, all estimates are uniform; an empty table gives an
    empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(held_out, F.lit(False)).alias("held"), F.col(text).cast("string").alias("text"))
    blocks = stored(rows.mapInArrow(_pack, _BLOCKS))
    size = blocks.agg(F.sum("size")).first()[0] or 0
    buckets = int(size) // BUCKET_BYTES + 1
    path = f"{work_dir(spark).rstrip('/')}/counts-{uuid.uuid4().hex}"

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, held, texts in _each(batches):
            tokens = Tokens(texts)
            learn = ~held[tokens.text]
            for request, hashes, at in tokens.asked(block):
                own = np.bincount(at[learn], minlength=len(hashes)).astype("<u4")
                bucket = _bucket_of(hashes, buckets)
                cut = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
                some = np.flatnonzero(np.diff(cut))
                short = np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
                data = [[short[cut[b] : cut[b + 1]].tobytes() for b in some], [own[cut[b] : cut[b + 1]].tobytes() for b in some]]
                yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([request] * len(some), pa.int64()), *(pa.array(d, pa.binary()) for d in data)], names=["bucket", "block", "hashes", "counts"])

    asked = blocks.mapInArrow(ask, "bucket long, block long, hashes binary, counts binary")
    answers = asked.groupBy("bucket").applyInArrow(_answer, "block long, bucket long, counts binary")
    answers.repartition("block").write.partitionBy("block").parquet(path)
    if not blocks.head(1):
        return spark.createDataFrame([], f"{key} long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    summary = [np.frombuffer(r.counts, "<i8") for r in spark.read.parquet(f"{path}/block=-1").select("counts").toLocalIterator()]
    total, distinct = (int(x) for x in np.sum(summary, axis=0))

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, held, texts in _each(batches):
            tokens = Tokens(texts)
            single, before, pair = (c[~held[tokens.text]] - 1 for c in _counts(path, block, tokens))
            cells = np.stack([_context(before), _eighths(pair, before), _eighths(single, total - 1)], axis=1)
            codes, n = np.unique((cells + 10000) @ np.array([1 << 40, 1 << 20, 1]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(n)], names=["cell", "n"])

    # Cells are bounded: context buckets times the eighths that a share can take.
    cells = np.array([(r.cell, r.n) for r in blocks.mapInArrow(tally, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toLocalIterator()], np.int64).reshape(-1, 2)
    parts = np.stack([(cells[:, 0] >> 40) - 10000, (cells[:, 0] >> 20 & 0xFFFFF) - 10000, (cells[:, 0] & 0xFFFFF) - 10000, cells[:, 1]], axis=1)
    weights = _mixture(parts, 1 / (distinct + 1))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, keys, held, texts in _each(batches):
            tokens = Tokens(texts)
            single, before, pair = _counts(path, block, tokens)
            w = weights[_context(before)]
            share = w[:, 0] * pair / np.maximum(before, 1) + w[:, 1] * single / max(total, 1) + w[:, 2] / (distinct + 1)
            base = np.log10((single + 1) / (total + distinct + 1))
            sums = [np.add.reduceat(x, tokens.first) for x in ((single > 0).astype(np.int64), base, np.log10(share))]
            yield pa.RecordBatch.from_arrays(
                [keys, pa.array(held), pa.array(tokens.n), pa.array(sums[0]), pa.array(np.full(len(keys), total)), pa.array(sums[1]), pa.array(sums[2])],
                names=["key", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return blocks.mapInArrow(score, "key long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double").withColumnRenamed("key", key)
