"""Column functions over the nested fields of one exported message."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parley.functions.text import repair_encoding


def list_length(c: Column) -> Column:
    """Length of an attachment list; 0 when it is null or empty."""
    return F.coalesce(F.size(c), F.lit(0)).cast("int")


def missed_call(duration: Column) -> Column:
    """True exactly when the call duration is 0; false for null.  The export's own flag is unreliable."""
    return F.coalesce(duration == 0, F.lit(False))


def answered_call(duration: Column) -> Column:
    """True exactly when the call duration is positive; false for null."""
    return F.coalesce(duration > 0, F.lit(False))


def last_reaction_per_actor(reactions: Column) -> Column:
    """Repaired ``array<struct<actor, reaction>>`` with one entry per actor, ordered by actor.

    An actor that reacted twice keeps its later entry in list order; null actors are
    skipped.  Works inside the row, so no shuffle; pass the result through
    ``empty_to_null`` in a later projection to turn an empty list into null.
    """
    indexed = F.transform(
        reactions,
        lambda r, i: F.struct(
            repair_encoding(r["actor"]).alias("actor"),
            repair_encoding(r["reaction"]).alias("reaction"),
            i.alias("pos"),
        ),
    )
    named = F.filter(indexed, lambda r: r["actor"].isNotNull())
    last = F.filter(
        named,
        lambda r: ~F.exists(named, lambda o: (o["actor"] == r["actor"]) & (o["pos"] > r["pos"])),
    )
    return F.array_sort(F.transform(last, lambda r: F.struct(r["actor"].alias("actor"), r["reaction"].alias("reaction"))))


def empty_to_null(c: Column) -> Column:
    return F.when(F.size(c) > 0, c)
