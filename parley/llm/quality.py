"""Quality rules: reject texts that are too short or repeat themselves.

Repetition is measured as the share of a text's word characters that lie inside repeated runs
of words (several lengths) and repeated lines.  Runs are compared by rolling 64-bit hashes in
numpy, whole Arrow batches at a time; there is no shuffle and every text is read in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.arrays import Texts, mix, running, shingles, slices

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BASE_RUN = 8
# Largest share of characters allowed inside later copies of runs of this many words.
RUN_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
SCHEMA = (
    "key long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "run_share double, line_share double, base_failed boolean, kept boolean"
)


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions whose key occurs more than once, and which of them are not the first."""
    ordered = np.sort(keys)
    double = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(double):
        return np.zeros(0, np.int64), np.zeros(0, bool)
    at = np.minimum(np.searchsorted(double, keys), len(double) - 1)
    found = np.flatnonzero(double[at] == keys)
    later = np.ones(len(found), bool)
    later[np.unique(keys[found], return_index=True)[1]] = False
    return found, later


def _measure(texts: Texts) -> dict[str, np.ndarray]:
    data, n = texts.data, texts.n
    chars = running(texts.solid & ((data & 0xC0) != 0x80))
    word_chars = chars[texts.bounds[1:]] - chars[texts.bounds[:-1]]
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))

    cut = np.flatnonzero(data == 10)
    starts = np.concatenate([texts.bounds[:-1], cut + 1])
    doc = np.searchsorted(texts.bounds[1:], starts, "right")
    doc[:n] = np.arange(n)
    order = np.lexsort((starts, doc))
    starts, doc = starts[order], doc[order]
    inside = starts < np.append(texts.bounds[1:], 0)[doc]
    starts, doc = starts[inside], doc[inside]
    stops = np.append(cut, len(data))
    ends = np.minimum(stops[np.searchsorted(cut, starts)], texts.bounds[doc + 1])
    size = chars[ends] - chars[starts]
    worded = size > 0
    starts, ends, doc, size = starts[worded], ends[worded], doc[worded], size[worded]
    found, later = _repeats(texts.hashes(starts, ends) ^ salt[doc])
    copies = found[later]
    dup_lines = np.bincount(doc[copies], minlength=n)
    line_chars = np.bincount(doc[copies], weights=size[copies], minlength=n)

    words, whole = texts.words(), np.maximum(word_chars, 1)
    repeat_words, worst = np.zeros(n, np.int64), np.zeros(n)
    word_sizes = chars[texts.ends] - chars[texts.starts]
    for length, limit in RUN_LIMITS.items():
        runs = shingles(words, length)
        at = np.flatnonzero(texts.doc[: len(runs)] == texts.doc[length - 1 :]) if len(runs) else np.zeros(0, np.int64)
        found, later = _repeats(runs[at] ^ salt[texts.doc[at]])
        if not len(found):
            continue
        if length == BASE_RUN:
            repeat_words = np.bincount(texts.doc[_covered(at[found], length, len(words))], minlength=n)
        inside = _covered(at[found[later]], length, len(words))
        share = np.bincount(texts.doc[inside], weights=word_sizes[inside], minlength=n) / whole
        worst = np.maximum(worst, share / limit)
    line_share = line_chars / whole
    failed = (texts.n_words < MIN_WORDS) | (100 * repeat_words > MAX_REPEAT_PERCENT * texts.n_words)
    symbols = running(_SYMBOL[data])
    return {
        "n_words": texts.n_words, "word_chars": word_chars,
        "n_symbols": symbols[texts.bounds[1:]] - symbols[texts.bounds[:-1]],
        "n_dup_lines": dup_lines, "n_repeat_words": repeat_words, "run_share": worst, "line_share": line_share,
        "base_failed": failed, "kept": ~failed & (worst <= 1) & (line_share <= LINE_LIMIT),
    }


def _covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Positions of words inside at least one run."""
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + length, minlength=n + 1)
    return np.flatnonzero(np.cumsum(edges[:n]) > 0)


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            found = _measure(Texts(part.column("text")))
            yield pa.RecordBatch.from_pydict({"key": part.column("key"), **{k: pa.array(v) for k, v in found.items()}})


def repetition_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: sizes, repetition measures and the verdict.

    Words are runs of bytes other than ASCII white space.  ``base_failed``: fewer than 20 words,
    or more than 30 % of the words inside eight-word runs that occur twice or more.  ``run_share``
    is the largest share of characters in later copies of runs of 5 to 10 words, relative to the
    limit for that length (over 1 rejects); ``line_share`` the share in later copies of lines.
    A null text counts as empty (no words, so it is rejected); repeated rows each get a row; an
    empty table gives an empty result; other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(_batches, SCHEMA).withColumnRenamed("key", key)


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes the quality rules, with all columns unchanged."""
    schema, names = docs.schema, docs.columns

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield part.filter(pa.array(_measure(Texts(part.column(text)))["kept"]))

    if names.count(text) != 1:
        raise ValueError(f"one column named {text} is needed")
    return docs.mapInArrow(passing, schema)
