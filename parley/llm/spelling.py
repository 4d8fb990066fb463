"""Group spelling variants: words that a single edit turns into a much more frequent word.

Comparing all words with each other is not needed.  Two words that differ by one letter share all
that stands before and behind it.  So each word is laid over tiles of two letters: for every tile it
joins the bucket of words with the same letters before and the same letters behind it, and of its
length or one letter more.  Whatever the corpus, a bucket holds no more words than two letters can
tell apart.

Within a bucket all pairs are compared at once as padded matrices of code points.  A pair is one edit
apart if its common prefix and common suffix together reach the longer length minus one.  The parts
that a whole bucket shares are counted, not compared again.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.arrays import RangeHash, mix
from parley.llm.groups import stored

NOT_LETTERS = "[^a-zÀ-ÿ]+"
TILE = 2
_TILES = "head long, tail long, id long, n long, whole boolean, shown array<int>"


def word_counts(docs: DataFrame, text: str = "text", min_chars: int = 6, min_count: int = 5) -> DataFrame:
    """How often each word occurs, as (word, n).  Words are runs of Latin letters, A-Z lower-cased."""
    runs = F.split(F.translate(F.col(text).cast("string"), string.ascii_uppercase, string.ascii_lowercase), NOT_LETTERS)
    words = docs.select(F.explode(runs).alias("word")).filter(F.length("word") >= min_chars)
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count)


def _lay_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each word and tile: hashes of what stands before and behind, and the letters shown.

    Shown are the letter before the tile and those in it, padded with 0.
    """
    for batch in batches:
        words = batch.column("word")
        points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
        size = pc.utf8_length(words).to_numpy().astype(np.int64)
        end = np.cumsum(size)
        ranges = RangeHash(points)
        # The longer word of a pair has this word's length or one letter more.
        longest = np.concatenate([size, size + 1])
        tiles = -(-longest // TILE)
        row = np.repeat(np.arange(len(longest)), tiles)
        before = TILE * (np.arange(len(row)) - np.repeat(np.cumsum(tiles) - tiles, tiles))
        behind = np.maximum(longest[row] - before - TILE, 0)
        word = row % len(size)
        first, last = end[word] - size[word], end[word]
        place = (longest[row] << 32 | before).astype(np.uint64)
        head = mix(ranges(first, first + before) ^ mix(place + np.uint64(1)))
        at = (first + before)[:, None] + np.arange(-1, TILE)
        shown = np.where((at >= first[:, None]) & (at < (last - behind)[:, None]), np.append(points, 0)[np.clip(at, 0, len(points))], 0)
        lists = pa.ListArray.from_arrays(np.arange(len(row) + 1, dtype=np.int32) * (TILE + 1), shown.astype(np.int32).ravel())
        columns = [head.view(np.int64), ranges(last - behind, last).view(np.int64), batch.column("id").to_numpy()[word], batch.column("n").to_numpy()[word], row < len(size)]
        for k in range(0, len(row), 1 << 16):
            yield pa.RecordBatch.from_arrays([*(pa.array(c[k : k + (1 << 16)]) for c in columns), lists[k : k + (1 << 16)]], names=["head", "tail", "id", "n", "whole", "shown"])


def _one_edit(long: np.ndarray, other: np.ndarray, same_size: np.ndarray) -> np.ndarray:
    """Which pairs are one edit apart, from the letters shown of the longer and the other word.

    A letter dropped from a run of equal ones could be any of them; only its first place counts, so
    that a pair is found in one tile.
    """
    width = (long[:, 1:] > 0).sum(axis=1)
    prefix, suffix = np.zeros(len(long), np.int64), np.zeros(len(long), np.int64)
    size = (other[:, 1:] > 0).sum(axis=1)
    rows = np.arange(len(long))
    open_prefix, open_suffix = np.ones(len(long), bool), np.ones(len(long), bool)
    for k in range(TILE):
        within = k < np.minimum(width, size)
        open_prefix &= within & (long[:, 1 + k] == other[:, 1 + k])
        open_suffix &= within & (long[rows, np.maximum(width - k, 0)] == other[rows, np.maximum(size - k, 0)])
        prefix += open_prefix
        suffix += open_suffix
    earlier = (width - 1 - suffix == 0) & (long[:, 0] == long[:, 1])
    return (prefix + suffix >= width - 1) & (same_size | ~earlier)


def _compare_buckets(head: np.ndarray, tail: np.ndarray, ids: np.ndarray, n: np.ndarray, whole: np.ndarray, shown: np.ndarray) -> pa.RecordBatch:
    """Near words of each row in its bucket: their number and the first of them, as rows are ordered."""
    size = len(ids)
    bucket = np.append(0, np.cumsum((head[1:] != head[:-1]) | (tail[1:] != tail[:-1])))
    near, best = np.zeros(size, np.int64), np.full(size, size)
    left = np.arange(size)
    for step in range(1, size):
        left = left[left + step < size]
        left = left[bucket[left] == bucket[left + step]]
        if not len(left):
            break
        a = left[whole[left] | whole[left + step]]
        b = a + step
        long, other = np.where(whole[a], a, b), np.where(whole[a], b, a)
        found = _one_edit(shown[long], shown[other], whole[a] & whole[b])
        a, b = a[found], b[found]
        for x, y in ((a, b), (b, a)):
            near[x] += 1
            best[x] = np.minimum(best[x], y)
    some = np.flatnonzero(near)
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[some], near[some], n[best[some]], ids[best[some]])], names=["id", "n_near", "best_n", "best"])


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all rows of each bucket; rows come ordered by bucket, then from frequent to rare words."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch]).combine_chunks()
        head, tail = (table.column(c).to_numpy() for c in ("head", "tail"))
        done = int(np.flatnonzero((head != head[-1]) | (tail != tail[-1]))[-1]) + 1 if (head[0], tail[0]) != (head[-1], tail[-1]) else 0
        if done:
            yield _compare_buckets(*_arrays(table.slice(0, done)))
        held = table.slice(done)
    if held is not None:
        yield _compare_buckets(*_arrays(held))


def _arrays(table: pa.Table) -> list[np.ndarray]:
    shown = table.column("shown").combine_chunks().flatten().to_numpy().reshape(-1, TILE + 1)
    return [*(table.column(c).to_numpy() for c in ("head", "tail", "id", "n", "whole")), shown]


def spelling_variants(docs: DataFrame, text: str = "text", min_chars: int = 6, min_count: int = 5, times: int = 5) -> DataFrame:
    """Every frequent enough word of ``docs`` with the word that it is a variant of.

    Words are runs of Latin letters with at least ``min_chars`` letters and ``min_count`` occurrences,
    A-Z lower-cased.  Two words are near if one inserted, deleted or replaced letter turns one into the
    other.  Returns ``word``; ``form``, its most frequent near word (ties: the first in code-point
    order) if that occurs at least ``times`` as often, else null; ``root``, the last word reached by
    following forms, or the word itself; ``n``, its occurrences; ``n_near``, its near words; and
    ``form_n``, the form's occurrences or null.  Null and empty texts have no words, repeated rows
    count again, other columns are ignored, and an empty table gives an empty result.
    """
    counts = word_counts(docs, text, min_chars, min_count)
    # Ids follow code-point order, so they settle ties.
    words = stored(counts.orderBy("word").select(F.monotonically_increasing_id().alias("id"), "word", "n"))
    tiles = words.mapInArrow(_lay_tiles, _TILES).repartition("head", "tail")
    tiles = tiles.sortWithinPartitions("head", "tail", F.desc("n"), "id")
    near = tiles.mapInArrow(_near_words, "id long, n_near long, best_n long, best long")
    near = near.groupBy("id").agg(F.sum("n_near").alias("n_near"), F.max(F.struct("best_n", (-F.col("best")).alias("best"))).alias("b"))
    near = stored(near.select("id", "n_near", F.col("b.best_n").alias("form_n"), (-F.col("b.best")).alias("form_id")))
    found = words.join(near, "id", "left").withColumn("follows", F.coalesce(F.col("form_n") >= times * F.col("n"), F.lit(False)))
    found = stored(found)
    roots = stored(found.filter("follows").select("id", F.col("form_id").alias("root_id")))
    while True:
        # Each turn doubles the steps taken; a form is more frequent than its word, so there is an end.
        further = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("next"))
        if not roots.join(further, "root_id", "left_semi").head(1):
            break
        roots = stored(roots.join(further, "root_id", "left").select("id", F.coalesce("next", "root_id").alias("root_id")))
    forms = words.select(F.col("id").alias("form_id"), F.col("word").alias("form"))
    ends = words.select(F.col("id").alias("root_id"), F.col("word").alias("root"))
    named = roots.join(found.select("id", "form_id"), "id").join(forms, "form_id").join(ends, "root_id").select("id", "form", "root")
    return found.join(named, "id", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("follows"), F.col("form_n")).alias("form_n")
    )
