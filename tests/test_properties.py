"""Laws that hold whatever the data: owners never mix, roll-ups add up, numbering has no gaps."""

from pyspark.sql import functions as F

from parley import schemas
from parley.plans import analytics, core
from parley.plans.model import ChatModel
from tests.compare import _norm
from tests.conftest import data_dir

OWNER_TABLES = ["archives", "thread_files", "export_messages", "link_overrides"]


def _one_owner_copy(spark, root, out, owner):
    for name, schema in schemas.TABLES.items():
        df = spark.read.schema(schema).parquet(f"{root}/{name}.parquet")
        if name in OWNER_TABLES:
            df = df.where(F.col("owner_id") == owner)
        df.coalesce(1).write.parquet(f"{out}/{name}.parquet")


def _rows(df, owner):
    return sorted((_norm(tuple(r)) for r in df.where(F.col("owner_id") == owner).collect()), key=repr)


def test_other_archives_change_nothing(spark, scratch):
    root = data_dir("sf0.01")
    counts = ChatModel(spark, root).conversations.groupBy("owner_id").count().orderBy(F.desc("count")).first()
    owner = counts["owner_id"]
    _one_owner_copy(spark, root, scratch, owner)
    for job in (core.conversation_table, core.fallback_title, core.label_unknown_senders, analytics.speaker_summary,
                analytics.char_ratio, analytics.period_volume, analytics.build_affect_table, analytics.compare_affect):
        assert _rows(job(spark, root), owner) == _rows(job(spark, scratch), owner), job.__name__


def test_hourly_and_weekly_add_up(spark):
    root = data_dir("sf0.01")
    m = ChatModel(spark, root)
    hourly = analytics.hourly_profile(spark, root)
    per_sender = hourly.groupBy("owner_id", "convo_id", "sender_name").agg(F.count("*").alias("h"), F.sum("msg_count").alias("hn"))
    assert per_sender.where(F.col("h") != 24).count() == 0
    timed = m.conv_messages.where(F.col("local_ts").isNotNull()).groupBy("owner_id", "convo_id", "sender_name").agg(
        F.count("*").alias("n"), F.sum("text_len").alias("chars")
    )
    joined = per_sender.join(timed, ["owner_id", "convo_id", "sender_name"], "left")
    assert joined.where(F.col("hn") != F.coalesce(F.col("n"), F.lit(0))).count() == 0
    weekly = analytics.weekly_timeline(spark, root).groupBy("owner_id", "convo_id", "sender_name").agg(F.sum("chars").alias("w"))
    check = weekly.join(timed, ["owner_id", "convo_id", "sender_name"])
    assert check.count() > 0 and check.where(F.col("w") != F.col("chars")).count() == 0


def test_message_order_has_no_gaps(spark):
    ordered = core.ordered_messages(spark, data_dir("sf0.01"))
    per = ordered.groupBy("owner_id", "convo_id").agg(
        F.count("*").alias("n"), F.min("msg_order").alias("lo"), F.max("msg_order").alias("hi"),
        F.count_distinct("msg_order").alias("d"),
    )
    assert per.where((F.col("lo") != 1) | (F.col("hi") != F.col("n")) | (F.col("d") != F.col("n"))).count() == 0


def test_results_ignore_session_time_zone(spark):
    root = data_dir("sf0.001")
    before = sorted(map(tuple, analytics.hourly_profile(spark, root).collect()), key=repr)
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        ChatModel.forget(spark, root)
        after = sorted(map(tuple, analytics.hourly_profile(spark, root).collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        ChatModel.forget(spark, root)
    assert before == after
