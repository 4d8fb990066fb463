"""Totals and documents from rows made up for these tests."""

from datetime import datetime

from parley.operators import conversations as C
from parley.operators import sentiment as S
from parley.plans import analytics
from tests.conftest import data_dir

MEASURES = """owner_id long, source string, box string, folder string, sender_name string, timestamp_ms long, part int, msg_seq int,
    msg_count int, links int, stickers int, gif_msgs int, chars int, photos int, videos int, files int, audio_files int,
    calls int, missed_calls int, call_seconds int"""
MESSAGES = "owner_id long, convo_id string, sender_name string, source string, part int, msg_seq int, timestamp_ms long, local_ts timestamp_ntz, text string"


def test_first_message_is_the_least_by_time_part_and_position(spark):
    places = {
        "early": [(5, 1, 0), (-7, 2, 9), (-7, 2, 3), (None, 1, 0)],
        "same time": [(5, 2, 0), (5, 1, 2147483647)],
        "no time": [(None, 3, 1), (None, 2, 8)],
    }
    rows = [(1, "Facebook", "inbox", "a", name, *place, 1, *[0] * 11) for name, some in places.items() for place in some]
    found = C.thread_sender_stats(spark.createDataFrame(rows, MEASURES))
    first = {r.sender_name: (r.first_key.no_ts, r.first_key.timestamp_ms, r.first_key.part, r.first_key.msg_seq, r.msg_count) for r in found.collect()}
    assert first == {"early": (False, -7, 2, 3, 4), "same time": (False, 5, 1, 2147483647, 2), "no time": (True, None, 2, 8, 2)}


def test_documents_are_chosen_without_reading_texts(spark):
    chosen = analytics.sentiment_eligibility(spark, data_dir("sf0.001"))
    plan = chosen._jdf.queryExecution().toString()
    assert "content" not in plan and "text#" not in plan
    assert chosen.count() > 0


def test_repeated_messages_count_once_in_a_document(spark):
    day = datetime(2024, 1, 1, 10)
    rows = [(1, "c", None, "Facebook", 1, k, 1000 - k, day, word) for k, word in enumerate(["three", "two", "one"])]
    messages = spark.createDataFrame(rows + rows[:2], MESSAGES)
    activity = spark.createDataFrame([(1, "c", None, r[6], day.date(), len(r[8])) for r in rows], "owner_id long, convo_id string, sender_name string, timestamp_ms long, day date, chars int")
    sizes = S.document_sizes(activity, 7, 1)
    (doc,) = S.period_documents(messages, sizes, 7, 1).collect()
    assert (doc.text, doc.text_len) == ("one two three", sizes.first().text_len)
