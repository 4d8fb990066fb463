"""Remove long passages that occur more than once in a corpus, byte by byte.

A suffix array of the whole corpus would sort one suffix for every byte.  Most of them need no
sorting.  Every string of the given length has an anchor: the stretch of 32 bytes in it with the
smallest hash.  Equal strings have equal anchors, so

* strings whose anchor occurs once are unique;
* neighbouring strings with the same anchor form a run, and runs with equal bytes repeat as a whole;
* only what is left goes into the suffix array: one copy of each run whose anchor other runs share.

Those runs are dealt into buckets by ranges of anchors, with splitters from a sample.  Each bucket sorts
the suffixes that start in its runs by one key after the other, each over the next bytes, and goes on only with
suffixes that are still equal to a neighbour.  Runs that share an anchor never part, so no two equal
strings lie on both sides of a boundary.  An anchor with too many different runs for one task is cut
into single strings, which are then counted like runs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.arrays import SLICE_BYTES, RangeHash, mix, slices
from parley.llm.groups import stored

ANCHOR = 32
KEY_BYTES = 50
# Runs of one anchor that a task sorts at once; a run has some 600 bytes.
CROWD = 10_000
SORTED_AT_ONCE = 2 << 20
_RUN = "doc long, mark int, start long, n long, anchor long, bytes long, again boolean"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value in each window of ``width`` neighbours."""
    padded = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same anchor: text, start, number of strings, anchor, hash of all their bytes,
    and whether the anchor's bytes occur in it again."""
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5)) + (np.zeros(0, bool),)
    hashed, width = RangeHash(data), length - ANCHOR + 1
    at = np.arange(len(data) - ANCHOR + 1)
    marks = hashed(at, at + ANCHOR) >> np.uint64(1)
    low = _smallest(marks, width)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(low)]
    last = bounds[1:][text] - length + 1
    fits = np.arange(len(low)) < last
    first = fits.copy()
    first[1:] &= (low[1:] != low[:-1]) | (text[1:] != text[:-1])
    start = np.flatnonzero(first)
    n = np.minimum(np.append(start[1:], len(low)), last[start]) - start
    anchor = low[start]
    # Places whose hash is the smallest of some string around them: the anchors themselves.
    top = np.iinfo(np.uint64).max
    edge = np.full(width - 1, top, np.uint64)
    places = np.flatnonzero(marks == top - _smallest(np.concatenate([edge, np.where(fits, top - low, top), edge]), width))
    _, code = np.unique(np.concatenate([marks[places], anchor]), return_inverse=True)
    key = np.sort(code[: len(places)] * len(data) + places)
    code = code[len(places) :] * len(data) + start
    again = np.searchsorted(key, code + n + width - 1) - np.searchsorted(key, code) > 1
    return text[start], start, n, anchor.astype(np.int64), hashed(start, start + n + length - 1).view(np.int64), again


def _parts(batch: pa.RecordBatch, length: int, most: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Bytes of some rows, their bounds, the rows and the offset in the text; long texts come in overlapping parts."""
    at = 0
    for part in slices(batch, "text", most):
        column = part.column("text").cast(pa.large_string())
        _, bounds, data = column.buffers()
        bounds = np.frombuffer(bounds, np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
        rows = np.arange(at, at + len(column))
        at += len(column)
        if len(data) <= most:
            yield data, bounds - bounds[0], rows, 0
            continue
        for k in range(0, len(data) - length + 1, most):
            piece = data[k : k + most + length - 1]
            yield piece, np.array([0, len(piece)]), rows, k


def _again(marks: np.ndarray, keys: RangeHash, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings that begin at ``starts`` equal another one with the same mark."""
    left, rank = np.arange(len(starts)), marks
    for k in range(0, length, KEY_BYTES):
        if not len(left):
            break
        begin = starts[left] + k
        key = mix(keys(begin, np.minimum(begin + KEY_BYTES, starts[left] + length)) + mix(rank))
        order = np.argsort(key)
        left, key = left[order], key[order]
        same = key[1:] == key[:-1]
        tied = np.append(same, False) | np.append(False, same)
        left, rank = left[tied], key[tied]
    found = np.zeros(len(starts), bool)
    found[left] = True
    return found


def _strings(n: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of n strings each that begin at ``first``: run and start of every string."""
    run = np.repeat(np.arange(len(n)), n)
    return run, first[run] + np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)


def repeated_runs(docs: DataFrame, length: int = 400, crowd: int = CROWD, part_bytes: int = SLICE_BYTES) -> DataFrame:
    """Strings of ``length`` bytes that start anywhere else too, as runs: (doc, mark, start, n).

    ``docs`` has the columns doc, mark and text; doc and mark together tell different texts apart.
    ``crowd`` and ``part_bytes`` bound what a task holds at once, not what is found.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, bounds, rows, offset in _parts(batch, length, part_bytes):
                text, start, n, anchor, whole, again = _runs(data, bounds, length)
                owner = pa.array(rows[text])
                columns = [batch.column("doc").take(owner), batch.column("mark").take(owner), start - bounds[text] + offset, n, anchor, whole, again]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=["doc", "mark", "start", "n", "anchor", "bytes", "again"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the runs of each anchor; runs come ordered by anchor."""
        held: list[pa.RecordBatch] = []

        def compare(table: pa.Table) -> pa.RecordBatch:
            table = table.combine_chunks()
            data = b"".join(table.column("data").to_pylist())
            n = table.column("n").to_numpy()
            run, at = _strings(n, np.cumsum(n + length - 1) - (n + length - 1))
            found = _again(table.column("anchor").to_numpy().view(np.uint64)[run], RangeHash(np.frombuffer(data, np.uint8)), at, length)
            begins = found & np.append(True, ~found[:-1] | (run[1:] != run[:-1]))
            ends = found & np.append(~found[1:] | (run[1:] != run[:-1]), True)
            a, b = np.flatnonzero(begins), np.flatnonzero(ends)
            owner = pa.array(run[a])
            first = table.column("start").to_numpy()[run[a]] + a - (np.cumsum(n) - n)[run[a]]
            return pa.RecordBatch.from_arrays([table.column(c).combine_chunks().take(owner) for c in ("doc", "mark")] + [pa.array(first), pa.array(b - a + 1)], names=["doc", "mark", "start", "n"])

        for batch in batches:
            for part in (batch.slice(k, 1000) for k in range(0, batch.num_rows, 1000)):
                held.append(part)
                if sum(x.nbytes for x in held) < SORTED_AT_ONCE:
                    continue
                table = pa.Table.from_batches(held)
                anchor = table.column("anchor").to_numpy()
                done = int(np.searchsorted(anchor, anchor[-1]))
                if done:
                    yield compare(table.slice(0, done))
                    held = table.slice(done).to_batches()
        if held:
            yield compare(pa.Table.from_batches(held))

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cut runs into single strings, named by two hashes."""
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                part = batch.slice(k, 500)
                n = part.column("n").to_numpy()
                run, at = _strings(n, np.cumsum(n + length - 1) - (n + length - 1))
                hashed = RangeHash(np.frombuffer(b"".join(part.column("data").to_pylist()), np.uint8))
                whole, half = hashed(at, at + length), hashed(at, at + length // 2)
                start = part.column("start").to_numpy()[run] + np.arange(len(run)) - (np.cumsum(n) - n)[run]
                owner = pa.array(run)
                columns = [part.column("doc").take(owner), part.column("mark").take(owner), pa.array(start), pa.array(np.ones(len(run), np.int64)), pa.array(whole.view(np.int64)), pa.array(half.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc", "mark", "start", "n", "anchor", "bytes"])

    name = ["anchor", "bytes", "n"]
    place = ["doc", "mark", "start", "n"]
    runs = stored(docs.mapInArrow(cut, _RUN))
    shared = runs.groupBy("anchor").agg(F.count("*").alias("runs"), F.max("again").alias("again")).filter("runs > 1 or again")
    runs = stored(runs.join(shared.select("anchor"), "anchor", "left_semi"))
    kinds = stored(runs.groupBy(*name).agg(F.count("*").alias("copies"), F.max("again").alias("again"), F.min(F.struct("doc", "mark", "start")).alias("first")))
    whole = runs.join(kinds.filter("copies > 1").select(*name), name, "left_semi").select(*place)
    # One copy of each kind of run is compared, where its anchor has other kinds and some of them are not settled yet.
    crowds = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest"), F.max("again").alias("again"))
    crowds = crowds.filter("fewest = 1 and (kinds > 1 or again)").select("anchor", "kinds")
    wanted = kinds.join(crowds, "anchor").select("first.*", "n", "anchor", "kinds").groupBy("doc", "mark").agg(F.collect_list(F.struct("start", "n", "anchor", "kinds")).alias("wanted"))
    pieces = docs.join(wanted, ["doc", "mark"]).select("doc", "mark", "wanted", F.encode("text", "UTF-8").alias("data"))
    cut_out = F.expr(f"transform(wanted, w -> struct(w.start as start, w.n as n, w.anchor as anchor, w.kinds as kinds, substring(data, cast(w.start + 1 as int), cast(w.n + {length - 1} as int)) as data))")
    # Repeated rows give the same pieces.
    pieces = stored(pieces.select("doc", "mark", F.explode(cut_out).alias("w")).select("doc", "mark", "w.*").dropDuplicates(["doc", "mark", "start"]))
    few = pieces.filter(F.col("kinds") <= crowd).repartitionByRange("anchor").sortWithinPartitions("anchor")
    found = whole.union(few.mapInArrow(sort, "doc long, mark int, start long, n long"))
    many = pieces.filter(F.col("kinds") > crowd)
    if many.head(1):
        strings = stored(many.mapInArrow(single, "doc long, mark int, start long, n long, anchor long, bytes long"))
        twice = strings.groupBy(*name).agg(F.count("*").alias("copies")).filter("copies > 1")
        found = found.union(strings.join(twice, name, "left_semi").select(*place))
    return found


def _cut(length: int):
    """Column function: bytes of a text that lie in none of the found runs, and the stretches removed."""

    @F.arrow_udf("struct<kept binary, spans array<struct<start long, end long>>>")
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, runs in zip(texts, found):
            data, spans = text.as_py().encode(), []
            for run in sorted(runs.as_py() or [], key=lambda r: r["start"]):
                end = run["start"] + run["n"] + length - 1
                if spans and run["start"] <= spans[-1]["end"]:
                    spans[-1]["end"] = max(end, spans[-1]["end"])
                else:
                    spans.append({"start": run["start"], "end": end})
            edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(data)]
            out.append({"kept": b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])), "spans": spans})
        return pa.array(out, pa.struct([("kept", pa.binary()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))]))

    return cut


def cut_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400, crowd: int = CROWD, part_bytes: int = SLICE_BYTES) -> DataFrame:
    """The rows of ``docs`` with two more columns: ``kept``, the bytes left of ``text``, and ``spans``.

    Every byte goes that lies in a string of ``length`` bytes (at least 32) which also starts anywhere
    else, in the same text or another; all occurrences go, and strings may overlap.  ``kept`` is binary,
    as a span can begin or end within a character; ``spans`` holds each removed stretch as (start, end)
    in bytes.  A null text counts as empty and shorter texts stay whole.  Keys may be null or repeated;
    repeated rows repeat each other.  An empty table gives an empty result, and a table that already has
    a column ``kept`` or ``spans`` an error.
    """
    taken = {"kept", "spans"} & {c.lower() for c in docs.columns}
    if taken:
        raise ValueError(f"docs already has the columns {sorted(taken)}")
    value = F.coalesce(F.col(text).cast("string"), F.lit(""))
    # Only rows with equal keys and texts share a mark, and those have the same spans.
    marked = docs.select(F.struct("*").alias("row"), value.alias("text"), F.xxhash64(key, value).alias("doc"), F.hash(value, key).alias("mark"))
    long = marked.filter(F.octet_length("text") >= length).select("doc", "mark", "text")
    found = repeated_runs(long, length, crowd, part_bytes).groupBy("doc", "mark").agg(F.collect_set(F.struct("start", "n")).alias("found"))
    left = marked.join(found, ["doc", "mark"], "left").select("row", _cut(length)("text", "found").alias("cut"))
    return left.select("row.*", "cut.kept", "cut.spans")
