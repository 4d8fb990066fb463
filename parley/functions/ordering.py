"""Numbering rows in a total order within groups that may be very large.

A window ``row_number().over(partitionBy(group).orderBy(...))`` sends each group to one
task, so a conversation holding a third of all messages becomes one straggler.  Here each
group is cut into slices by a bucket that is monotone in the order (for messages: the UTC
hour of the timestamp, null timestamps last).  Rows are numbered within (group, slice),
which spreads a hot group over many tasks; a small table of counts per (group, slice)
gives every slice its offset by a running sum over the group's slices.  Everything is a
deterministic function of the data, so a recomputed stage numbers rows the same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a numbering slice: an hour, so even a burst of a whole day in one conversation is
# numbered by many tasks, while the table of counts per (group, slice) stays far smaller
# than the rows.
SLICE_MS = 3_600_000
LAST_SLICE = 2**62


def time_slice(timestamp_ms: Column) -> Column:
    """Slice of a message for numbering in timestamp order: its UTC hour; null timestamps last."""
    return F.coalesce(F.floor(timestamp_ms / F.lit(SLICE_MS)), F.lit(LAST_SLICE)).cast("long")


def number_within_groups(
    df: DataFrame, group_cols: Sequence[str], slice_: Column, order: Sequence[Column], name: str
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each group in the given order.

    ``slice_`` must be non-decreasing along ``order`` within a group, and ``order`` must be
    total within a group (end with a unique key) for the numbering to be deterministic.
    """
    sliced = df.withColumn("_slice", slice_)
    counts = sliced.groupBy(*group_cols, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy(*group_cols, "_slice").orderBy(*order)
    return (
        sliced.join(offsets, [*group_cols, "_slice"])
        .withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("int"))
        .drop("_slice", "_offset")
    )


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null equals null (a sender may be null), keeping one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])
