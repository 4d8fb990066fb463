"""Merging several downloads of one archive."""

import pytest
from pyspark.sql import functions as F

from parley.operators.downloads import SAME_MESSAGE, merge_downloads, zipped_messages
from parley.plans import jobs
from parley.plans.model import ChatModel
from tests.conftest import data_dir

SCHEMA = "owner_id long, source string, box string, folder string, timestamp_ms long, sender_name string, major_type string, text string"


def said(text, at=1, sender="A", owner=1):
    return (owner, "Facebook", "inbox", "f_1", at, sender, "Generic", text)


def test_shared_messages_count_once(spark):
    # Made up: "ok" was sent twice in one moment, "gone" was deleted before the last download.
    extracted = [said("hi"), said("ok"), said("ok"), said(None, None), said("other", owner=2)]
    first, second = [said("hi"), said("ok"), said("gone"), said(None, None)], [said("ok"), said("ok"), said("ok"), said("gone")]
    zipped = spark.createDataFrame([(*m, "z1") for m in first] + [(*m, "z2") for m in second], SCHEMA + ", download string")
    merged = merge_downloads(spark.createDataFrame(extracted, SCHEMA), zipped)
    assert {(r.text, r.owner_id): (r.copies, r.in_extracted, r.downloads) for r in merged.collect()} == {
        ("hi", 1): (1, True, 2), ("ok", 1): (3, True, 3), (None, 1): (1, True, 2), ("gone", 1): (1, False, 2), ("other", 2): (1, True, 1),
    }
    again = merge_downloads(spark.createDataFrame(extracted, SCHEMA), zipped.union(zipped.where("download = 'z1'").withColumn("download", F.lit("z3"))))
    assert sorted(map(repr, again.drop("downloads").collect())) == sorted(map(repr, merged.drop("downloads").collect()))


def test_zipped_messages_are_cleaned(spark):
    path = "s3://x/u1/facebook-1/your_{}_activity/messages/{}/bob_1/message_2.json"
    rows = [(path.format("facebook", "archived_threads"), "ZoÃ«"), (path.format("instagram", "inbox"), None), (path.format("instagram", "archived_threads"), "x"), (path.format("facebook", "inbox") + ".bak", "x")]
    raw = spark.createDataFrame([(1, "z", p, 5, t, t, "Generic") for p, t in rows], "owner_id long, zip_path string, file_path string, timestamp_ms long, sender_name string, content string, type string")
    assert {(r.source, r.box, r.folder, r.sender_name, r.text) for r in zipped_messages(raw).collect()} == {("Facebook", "archived_threads", "bob_1", "Zoë", "Zoë"), ("Instagram", "inbox", "bob_1", None, None)}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_no_extracted_message_is_lost(spark, scratch, name):
    root = data_dir(name)
    merged = jobs.merge_downloads(spark, root, out=scratch)
    extracted = ChatModel(spark, root).messages
    assert merged.groupBy(*SAME_MESSAGE).count().where("count > 1").count() == 0
    assert merged.where("in_extracted").count() == extracted.select(*SAME_MESSAGE).distinct().count()
    assert merged.where("in_extracted").agg(F.sum("copies")).first()[0] >= extracted.count()
    assert merged.where("not in_extracted").count() > 0
