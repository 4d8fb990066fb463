"""Connected groups of similar items, found from shared signatures without listing all pairs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.session import work_dir, write_parquet


HUB_TURNS = 6
# Two ids a row: a task with this many links needs some tens of MB.
LINKS_PER_TASK = 1_000_000


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder as Parquet and read it back, which cuts its lineage."""
    path = f"{work_dir(df.sparkSession).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(links: DataFrame) -> DataFrame:
    """``links`` stored, in no more partitions than their number needs; a single one needs no shuffle."""
    links = stored(links)
    return links.coalesce(1 + links.count() // LINKS_PER_TASK)


def components(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id can reach: (id, component), from links (a, b).

    Each round points every neighbour of an id at the smallest one, first for larger neighbours,
    then for smaller ones; rounds needed grow with the logarithm of the longest chain.
    """

    def edges(*ends: tuple[str, str]) -> Column:
        return F.inline(F.array(*[F.struct(F.col(u).alias("u"), F.col(v).alias("v")) for u, v in ends]))

    links = packed(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u <> v"))
    while True:
        # Done once every id has either one smaller neighbour or only larger ones.
        both = links.select(edges(("u", "v"), ("v", "u")))
        open_ids = both.groupBy("u").agg(F.min("v").alias("low"), F.max("v").alias("high")).filter("low < u and low < high")
        if not open_ids.head(1):
            return links.select(F.col("u").alias("id"), F.col("v").alias("component")).distinct()
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(low, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        links = packed(large.join(low, "u").select(edges(("u", "m"), ("v", "m"))).filter("u <> v").distinct())


def linked(members: DataFrame, traits: DataFrame, may_link: Callable[[Column, Column], Column], check: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Groups of items that are linked, directly or through others: (id, component).

    ``members`` (bucket, id): two items that can be linked share at least one bucket.  ``traits``
    (id, trait): one row per item; ``may_link(x, y)`` of two traits is false only if they cannot be
    linked.  ``check(pairs, ids)`` returns those of the pairs (a, b) that are links; ``ids`` has
    every id that any pair can contain.

    First every member is compared with its bucket's smallest id.  Pairs inside a group found that
    way need no second look.  While buckets hold many pairs across groups, all members are compared
    with another member of their bucket, which merges large sets of near copies in a few turns.
    Whatever pairs across groups are left then are all compared, so no link is lost.
    """
    w = Window.partitionBy("bucket")
    shared = members.select("bucket", "id", F.min("id").over(w).alias("first"), F.max("id").over(w).alias("last"), F.count("*").over(w).alias("n"))
    shared = stored(shared.filter("first < last").drop("last"))
    ids = stored(shared.select("id").distinct().join(traits, "id"))
    left, right = ids.select(F.col("id").alias("a"), F.col("trait").alias("x")), ids.select(F.col("id").alias("b"), F.col("trait").alias("y"))

    def compare(pairs: DataFrame) -> DataFrame:
        near = pairs.join(left, "a").join(right, "b").filter(may_link(F.col("x"), F.col("y")))
        return check(near.select("a", "b").distinct(), ids.select("id"))

    links = stored(compare(shared.filter("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b"))))
    groups = components(links)
    for turn in range(HUB_TURNS):
        rest = shared.filter("n > 2").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
        mixed = rest.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
        rest = rest.join(mixed.select("bucket"), "bucket").join(ids, "id").select("bucket", "id", "first", "component", "trait")
        rest = stored(rest)
        each = rest.groupBy("bucket", "component").agg(F.count("*").cast("double").alias("n"))
        each = each.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("within"))
        members, pairs = each.agg(F.sum("n"), F.sum((F.col("n") * F.col("n") - F.col("within")) / 2)).first()
        if not members or pairs <= 4 * members or turn == HUB_TURNS - 1:
            break
        hub = rest.groupBy("bucket").agg(F.min(F.struct(F.xxhash64("id", F.lit(turn)).alias("order"), "id", "component", "trait")).alias("hub"))
        fits = (F.col("component") != F.col("hub.component")) & may_link(F.col("trait"), F.col("hub.trait"))
        found = stored(check(rest.join(hub, "bucket").filter(fits).select(F.col("id").alias("a"), F.col("hub.id").alias("b")).distinct(), ids.select("id")))
        new = found.count()
        if new:
            groups = components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(found))
        if 100 * new < members:
            break
    rest = rest.drop("component").join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")).filter("id <> first")
    other = rest.select("bucket", F.col("id").alias("b"), F.col("component").alias("other"), F.col("trait").alias("y"))
    fits = F.expr("a < b and component <> other") & may_link(F.col("trait"), F.col("y"))
    pairs = rest.withColumnRenamed("id", "a").join(other, "bucket").filter(fits).select("a", "b").distinct()
    more = stored(check(pairs, ids.select("id")))
    grouped = groups.select(F.col("id").alias("a"), F.col("component").alias("b"))
    return components(grouped.union(more)) if more.head(1) else groups
