"""Remove repeated and nearly repeated lines across a corpus, keeping one occurrence of each.

Lines are compared by their words in lower case, without ASCII signs.  Equal lines share a hash.  For
near copies, the domain of word hashes is dealt into parts, and the words of a line that fall into one
part sign for it.  A changed word touches two parts at most, so there is a part more than the words that
a tenth of the characters usually holds can touch; near copies share at least one.  Short lines also sign
with each word left out.  Signatures are computed for many lines at once, as arrays.
Candidates are then held against each other by edit distance, and linked lines form groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from parley.llm.arrays import RangeHash, mix, running
from parley.llm.groups import linked, stored

MIN_WORDS = 5
EDIT_PERCENT = 10
# Characters that a changed word costs: more words changed by less each are found less surely.
WORD_EDITS = 5
# Parts with fewer characters are so frequent that unrelated lines would meet.
PART_CHARS = 10
SHORT_WORDS = 12
# Differing words, in percent of the longer line's, above which no edit distance is taken.
APART_PERCENT = 80
SKETCH_WORDS = 4
ROWS_AT_ONCE = 1000
_SKETCH = StructType([*[StructField(f"s{k}", LongType()) for k in range(SKETCH_WORDS)], StructField("n", IntegerType())])


def _length_bands() -> tuple[np.ndarray, np.ndarray]:
    """First length of each band of line lengths, and the parts that lines of the band are dealt into."""
    starts = [1]
    while starts[-1] < 1 << 30:
        starts.append(max(starts[-1] * 7 // 5 + 1, 10))
    edits = [(end - 1) * EDIT_PERCENT // 100 for end in starts[1:]]
    return np.array(starts[:-1]), np.array([1 + 2 * max(1, -(-k // WORD_EDITS)) for k in edits])


def line_words(line: str | Column) -> Column:
    """Lower-case words of a line, cut at white space and ASCII signs."""
    return F.array_remove(F.split(F.lower(line), r"[\x00-/:-@\[-`{-\x7F]+"), "")


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Places where any of the columns has another value than just before."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def _signatures(marks: np.ndarray, begin: np.ndarray, chars: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of the lines chosen by ``signs``, as (line, signature); near copies share at least one.

    ``marks`` are the lines' sorted word marks, those of line k from ``begin[k]``; ``chars`` their lengths.
    """
    starts, parts = _length_bands()
    n = np.diff(begin)
    at = np.repeat(np.arange(len(n)), n)
    hashed, weight = RangeHash(marks), running(marks & np.uint64(31))
    # A line near the end of its band can have a longer near copy in the next one.
    own, longest = (parts[np.searchsorted(starts, c, "right") - 1] for c in (chars, chars * 100 // (100 - EDIT_PERCENT)))
    lines, found = [], []
    for dealt, chosen in ((own, signs), (longest, signs & (longest != own))):
        p = dealt[at].astype(np.uint64)
        part = ((marks >> np.uint64(32)) * p) >> np.uint64(31)
        # Marks are sorted, so the words of a part stand side by side.
        run = _changes(part, at)
        end = np.append(run[1:], len(marks))
        heavy = chosen[at[run]] & (weight[end] - weight[run] >= PART_CHARS)
        run, end = run[heavy], end[heavy]
        lines.append(at[run])
        found.append(mix(hashed(run, end) + mix((p[run] << np.uint64(32)) + part[run])))
    short = signs & (n <= SHORT_WORDS)
    mixed = mix(marks)
    total = np.add.reduceat(mixed, begin[:-1])
    each = np.flatnonzero(short[at])
    lines += [at[each], np.flatnonzero(short)]
    found += [mix(total[at[each]] - mixed[each]), mix(total[short])]
    return np.concatenate(lines), np.concatenate(found)


def _describe(part: pa.RecordBatch) -> pa.RecordBatch:
    """One row for each line with a word, as ``_lines`` returns them."""
    lengths = pc.fill_null(pc.list_value_length(part.column("lines")), 0).to_numpy(zero_copy_only=False)
    doc = np.repeat(np.arange(len(lengths)), lengths)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    chars, words = part.column("lines").flatten().flatten()
    size = pc.list_value_length(words).to_numpy(zero_copy_only=False)
    full = size > 0
    doc, number, size, chars = doc[full], number[full], size[full], chars.to_numpy(zero_copy_only=False)[full]
    words = words.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    last = np.cumsum(size, dtype=np.int64)
    at = np.repeat(np.arange(len(size)), size)
    order = np.lexsort((words, at))
    distinct = _changes(words[order], at)
    marks, begin = words[order][distinct], np.searchsorted(at[distinct], np.arange(len(size) + 1))
    line, sign = _signatures(marks, begin, chars, size >= MIN_WORDS) if len(size) else (at, marks)
    offsets = running(np.bincount(line, minlength=len(size))).astype(np.int32)
    signs = pa.ListArray.from_arrays(pa.array(offsets), pa.array(sign[np.argsort(line, kind="stable")].view(np.int64)))
    # Each word flips one bit, so two lines differ in at most as many bits as in words.
    bits = np.uint64(1) << ((marks >> np.uint64(7)) & np.uint64(63))
    group = (marks >> np.uint64(5)) & np.uint64(3)
    flips = [np.bitwise_xor.reduceat(np.where(group == k, bits, np.uint64(0)), begin[:-1]).view(np.int64) for k in range(SKETCH_WORDS)]
    sketch = pa.StructArray.from_arrays([*map(pa.array, flips), pa.array(np.diff(begin).astype(np.int32))], names=_SKETCH.names)
    columns = [part.column("doc").take(pa.array(doc)), number.astype(np.int32), RangeHash(words)(last - size, last).view(np.int64), chars.astype(np.int32), signs, sketch]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=["doc", "line", "id", "chars", "signs", "sketch"])


def _lines(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Each line with a word: its row key and number, a hash of its words, their length, signatures and sketch."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield _describe(batch.slice(k, ROWS_AT_ONCE))

    schema = StructType([
        StructField("doc", docs.schema[key].dataType), StructField("line", IntegerType()), StructField("id", LongType()),
        StructField("chars", IntegerType()), StructField("signs", ArrayType(LongType())), StructField("sketch", _SKETCH),
    ])
    # A mark is a word's hash, from 0 up; its lowest five bits hold the word's length.
    mark = "transform(words, w -> (shiftrightunsigned(xxhash64(w), 1) & -32L) | least(length(w), 31))"
    marked = F.expr(f"transform(lines, words -> struct(length(array_join(words, ' ')) as chars, {mark} as marks))")
    words = docs.select(F.col(key).alias("doc"), F.transform(F.split(F.col(text), "\n"), line_words).alias("lines"))
    return words.select("doc", marked.alias("lines")).mapInArrow(describe, schema)


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Lines to remove, as (doc, lines): row key and array of line numbers from 0.

    A line goes if it equals or nearly equals one that comes earlier, by row key and then by line
    number.  Two lines are near copies if their edit distance is at most a tenth of the longer one.
    Near copies are found surely while few words differ; if small edits are spread over many of a
    line's words, some are missed.  Lines under five words go only if they equal an earlier
    one; lines without a word are left alone.
    """
    lines = stored(_lines(docs, key, text))

    def may_link(x: Column, y: Column) -> Column:
        long, short = F.greatest(x["chars"], y["chars"]), F.least(x["chars"], y["chars"])
        apart = sum((F.bit_count(x["sketch"][f"s{k}"].bitwiseXOR(y["sketch"][f"s{k}"])) for k in range(SKETCH_WORDS)), F.lit(0))
        return (100 * (long - short) <= EDIT_PERCENT * long) & (100 * apart <= APART_PERCENT * F.greatest(x["sketch"]["n"], y["sketch"]["n"]))

    def check(pairs: DataFrame, ids: DataFrame) -> DataFrame:
        pairs = stored(pairs)
        # One place of each line is enough to read it; only those lines' rows are read again.
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        places = lines.select("id", "doc", "line").join(wanted, "id", "left_semi").groupBy("id").agg(F.min(F.struct("doc", "line")).alias("at"))
        places = stored(places.groupBy("at.doc").agg(F.collect_list(F.struct("id", "at.line")).alias("wanted")))
        found = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).join(places, "doc").select("wanted", F.split("text", "\n").alias("raw"))
        found = found.select(F.explode(F.transform("wanted", lambda w: F.struct(w["id"].alias("id"), F.get("raw", w["line"]).alias("raw")))).alias("w"))
        texts = stored(found.select("w.id", F.array_join(line_words("w.raw"), " ").alias("norm")))
        both = pairs.join(texts.select(F.col("id").alias("a"), F.col("norm").alias("s")), "a")
        both = both.join(texts.select(F.col("id").alias("b"), F.col("norm").alias("t")), "b")
        most = f"cast(greatest(length(s), length(t)) * {EDIT_PERCENT} / 100 as int)"
        return both.filter(F.expr(f"levenshtein(s, t, {most}) >= 0")).select("a", "b")

    # Equal lines are one item from here on.
    signed = lines.groupBy("id").agg(F.first("signs").alias("signs")).select(F.explode("signs").alias("bucket"), "id")
    traits = lines.groupBy("id").agg(F.first(F.struct("chars", "sketch")).alias("trait"))
    groups = linked(signed, traits, may_link, check)
    named = lines.select("doc", "line", "id").join(groups, "id", "left").select("doc", "line", F.coalesce("component", "id").alias("id"))
    first = named.groupBy("id").agg(F.min(F.struct("doc", "line")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = named.join(first.select("id", "first"), "id").filter(F.struct("doc", "line") != F.col("first"))
    return later.groupBy("doc").agg(F.collect_list("line").alias("lines"))


def dedup_lines(docs: DataFrame, key: str = "doc_id", text: str = "text", removed: str | None = None) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; all other columns stay as they are.

    ``removed`` names a column to add with the number of lines taken out.  Every row stays, also if
    no line is left (its text is then empty).  A null text stays null, an empty table empty.  Keys
    should be unique; rows that share a key lose the same line numbers.
    """
    gone = stored(repeated_lines(docs, key, text)).withColumnRenamed("lines", "_gone").withColumnRenamed("doc", "_doc")
    both = docs.join(gone, F.col(key).eqNullSafe(F.col("_doc")), "left")
    left = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda _, k: ~F.array_contains("_gone", k)), "\n")
    new = F.when(F.col("_gone").isNull(), F.col(text)).otherwise(left).alias(text)
    columns = [new if c == text else F.col(f"`{c}`") for c in docs.columns]
    return both.select(*columns, *([F.coalesce(F.size("_gone"), F.lit(0)).cast("long").alias(removed)] if removed else []))
