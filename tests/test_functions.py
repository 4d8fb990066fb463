"""Column functions and the distributed numbering, on small rows built here."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from parley.functions import time as T
from parley.functions.messages import last_reaction_per_actor
from parley.functions.ordering import time_slice, join_null_safe, number_within_groups
from parley.functions.text import clean_name, display_label, repair_encoding, text_length, thread_name_key


def test_repair_encoding(spark):
    # Made-up names: mis-encoded UTF-8, already-correct text, ASCII, null and invalid bytes.
    rows = [("ZoÃ«",), ("Zoë",), ("plain",), (None,), ("Ã",), ("ðŸ˜‚",), ("ð\u009f\u0098\u0082",)]
    df = spark.createDataFrame(rows, "s string").select(repair_encoding(F.col("s")).alias("r"))
    got = [r.r for r in df.collect()]
    assert got == ["Zoë", "Zoë", "plain", None, "Ã", "ðŸ˜‚", "😂"]
    twice = spark.createDataFrame([("Zoë",), ("abc",)], "s string").select(repair_encoding(repair_encoding(F.col("s"))).alias("r"))
    assert [r.r for r in twice.collect()] == ["Zoë", "abc"]


def test_text_length_counts_code_points(spark):
    df = spark.createDataFrame([("a b\n",), ("😂",), ("❤️",), (None,)], "s string")
    assert [r.n for r in df.select(text_length(F.col("s")).alias("n")).collect()] == [4, 1, 2, 0]


def test_thread_name_key(spark):
    df = spark.createDataFrame([("ann_2_lee_123",), ("zoelin_101",), ("_x_9",), ("_lead",)], "f string")
    assert [r.k for r in df.select(thread_name_key(F.col("f")).alias("k")).collect()] == ["ann_lee", "zoelin", "_x", "_lead"]


def test_display_label(spark):
    long = "x" * 40
    df = spark.createDataFrame([("short",), (long,), ("y" * 31,), ("y" * 32,), (None,)], "n string")
    got = [r.l for r in df.select(display_label(F.col("n")).alias("l")).collect()]
    assert got == ["short", "x" * 32 + " ...", "y" * 31, "y" * 32 + " ...", None]


def test_clean_name():
    assert clean_name("Zoë / Ann: <hi>?") == "Zoe Ann hi"
    assert clean_name("._name_.") == "name"
    assert clean_name("a   b\tc") == "a b c"
    assert clean_name("😂") == ""
    assert len(clean_name("z" * 300)) == 250


def test_local_time_follows_daylight_saving(spark):
    # 2021-07-01 12:00 UTC is 14:00 in Berlin (summer); 2021-01-01 12:00 UTC is 13:00 (winter).
    summer = int(dt.datetime(2021, 7, 1, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)
    winter = int(dt.datetime(2021, 1, 1, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)
    df = spark.createDataFrame([(summer, "Europe/Berlin"), (winter, "Europe/Berlin"), (winter, None), (None, "UTC")], "ms long, tz string")
    got = [r.h for r in df.select(T.hour_of_day(T.local_time(F.col("ms"), F.col("tz"))).alias("h")).collect()]
    assert got == [14, 13, 12, None]
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        again = [r.h for r in df.select(T.hour_of_day(T.local_time(F.col("ms"), F.col("tz"))).alias("h")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert again == got


def test_last_reaction_per_actor(spark):
    rows = [([("a", "Ann"), ("b", "Bob"), ("c", "Ann"), ("d", None)],), ([],), (None,)]
    df = spark.createDataFrame(rows, "r array<struct<reaction:string,actor:string>>")
    got = [r.x for r in df.select(last_reaction_per_actor(F.col("r")).alias("x")).collect()]
    assert [[(e.actor, e.reaction) for e in x] if x is not None else None for x in got] == [[("Ann", "c"), ("Bob", "b")], [], None]


def test_numbering_matches_row_number_with_a_hot_group(spark):
    # One group spans many days and holds most rows; ties on time are broken by seq; nulls last.
    rows = [("hot", (i % 50) * 86_400_000 + (i % 7), i) for i in range(3000)]
    rows += [("cold", 5, 1), ("cold", None, 2), ("cold", 5, 0), ("hot", None, 99999)]
    df = spark.createDataFrame(rows, "g string, ts long, seq int")
    order = [F.col("ts").asc_nulls_last(), F.col("seq").asc()]
    ours = number_within_groups(df, ["g"], time_slice(F.col("ts")), order, "k")
    ref = df.withColumn("k", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    key = lambda r: (r.g, r.seq)
    assert sorted(ours.select("g", "ts", "seq", "k").collect(), key=key) == sorted(ref.select("g", "ts", "seq", "k").collect(), key=key)


def test_join_null_safe(spark):
    left = spark.createDataFrame([("a", 1), (None, 2)], "k string, x int")
    right = spark.createDataFrame([("a", 10), (None, 20)], "k string, y int")
    assert sorted(tuple(r) for r in join_null_safe(left, right, ["k"]).select("x", "y").collect()) == [(1, 10), (2, 20)]
