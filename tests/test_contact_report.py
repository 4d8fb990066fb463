"""A report on one contact reads that conversation alone and agrees with the report on all."""

import re

import pytest
from pyspark.sql import functions as F

from parley.plans import analytics
from parley.plans.model import ChatModel
from parley.sources.exports import THREAD_KEY
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_contact_report_equals_the_summary_of_all(spark, name):
    root = data_dir(name)
    m = ChatModel(spark, root)
    # For each owner a folder's name as typed: its letters, with spaces and capitals.
    typed = m.threads.groupBy("owner_id").agg(F.upper(F.regexp_replace(F.max("folder"), r"_\d+$", " ")).alias("name"))
    found = analytics.contact_report(spark, root, typed.union(spark.createDataFrame([(-5, "Nobody")], "owner_id long, name string")))
    every = analytics.speaker_summary(spark, root).join(found.select("owner_id", "convo_id").distinct(), ["owner_id", "convo_id"], "left_semi")

    def rows(df):
        # Unknown people are numbered anew when a conversation is read alone.
        return sorted((tuple(re.sub("^Unknown Person #.*", "Unknown", x) if isinstance(x, str) else x for x in r) for r in df.collect()), key=repr)

    assert rows(found) == rows(every.select(*found.columns))
    assert found.count() > 0


def test_other_files_are_not_scanned(spark):
    m = ChatModel(spark, data_dir("sf0.001"))
    thread = m.threads.orderBy("folder").limit(1)
    one = m.only(m.thread_links.join(thread.select(*THREAD_KEY), THREAD_KEY, "left_semi"))
    plan = one.scanned._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^]]*(In|EqualTo)\(file_path", plan)
