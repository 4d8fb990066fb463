"""Export folders of JSON files, read into tables that the other jobs take."""

import json
import os

from parley import schemas
from parley.plans import analytics, jobs
from tests.conftest import data_dir


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)


def problems(caplog, kind):
    return [r for r in caplog.records if r.getMessage().startswith(kind)]


def test_broken_files_and_missing_roots_do_not_end_the_job(spark, scratch, caplog):
    # Made-up exports: names with signs that paths encode, files cut short on purpose, and one root that is not there.
    fb, ig = f"{scratch}/u1/face book+1", f"{scratch}/u1/insta%201"
    inbox = f"{fb}/your_facebook_activity/messages/inbox"

    def doc(*texts, **more):
        return json.dumps({"participants": [{"name": "A"}], "title": "T", "messages": [{"sender_name": "A", "content": t, "timestamp_ms": 5} for t in texts], "other": 1, **more})

    write(f"{inbox}/_bob+é_1/message_1.json", doc("one", "zwÃ¶lf", " three "))
    write(f"{inbox}/_bob+é_1/message_12.json", doc("twelve"))
    write(f"{inbox}/_bob+é_1/message_2.json", doc("cut")[:-9])
    write(f"{inbox}/_bob+é_1/message_3.json", "")
    write(f"{inbox}/_bob+é_1/notes.json", doc("not a thread file"))
    write(f"{inbox}/empty_2/message_1.json", json.dumps({"title": "No messages"}))
    write(f"{fb}/your_facebook_activity/messages/filtered_threads/x_1/message_1.json", doc("another box"))
    share = {"link": "http://example.com", "share_text": None}
    write(f"{ig}/your_instagram_activity/messages/inbox/ann.x_3/message_1.json", json.dumps({"messages": [{"photos": [{"uri": "a"}, {"uri": "b"}], "share": share, "call_duration": 3}]}))
    archives = spark.createDataFrame([(1, "A", fb + "/", f"file:{ig}", None), (2, "B", f"{scratch}/gone", None, None), (3, "C", None, None, None)], schemas.ARCHIVES)
    found = jobs.load_export_folders(spark, archives, out=f"{scratch}/out")
    rows = {(r.file_path, r.msg_seq): r for r in found.collect()}
    bob = f"{inbox}/_bob+é_1"
    assert {k: r.content for k, r in rows.items() if r.content} == {(f"{bob}/message_1.json", 0): "one", (f"{bob}/message_1.json", 1): "zwÃ¶lf", (f"{bob}/message_1.json", 2): " three ", (f"{bob}/message_12.json", 0): "twelve"}
    (other,) = [r for r in rows.values() if not r.content]
    assert (other.owner_id, other.photos, other.videos, other.share_link, other.share_text, other.call_duration) == (1, 2, None, "http://example.com", None, 3.0)
    assert other.file_path == f"file:{ig}/your_instagram_activity/messages/inbox/ann.x_3/message_1.json"
    files = spark.read.parquet(f"{jobs.loaded_folder(spark, f'{scratch}/out')}/thread_files.parquet")
    assert files.columns == schemas.THREAD_FILES.names
    assert {os.path.relpath(r.file_path.removeprefix("file:"), scratch).split("/")[-2:][0] for r in files.collect()} == {"_bob+é_1", "empty_2", "ann.x_3"}
    assert "1 found" in problems(caplog, "export roots that do not exist")[0].getMessage()
    assert "1 found" in problems(caplog, "thread files without valid JSON")[0].getMessage()


def test_nothing_to_read(spark, scratch):
    archives = spark.createDataFrame([(3, "C", None, None, None)], schemas.ARCHIVES)
    assert jobs.load_export_folders(spark, archives, out=scratch).count() == 0


def test_other_jobs_start_from_the_loaded_tables(spark, scratch):
    # Made up: two friends write to each other in turn.
    turns = [{"sender_name": "AB"[k % 2], "content": "hi", "timestamp_ms": 1_500_000_000_000 + k} for k in range(60)]
    write(f"{scratch}/fb/your_facebook_activity/messages/inbox/b_1/message_1.json", json.dumps({"title": "B", "messages": turns}))
    archives = spark.createDataFrame([(1, "A", f"{scratch}/fb", None, None)], schemas.ARCHIVES)
    jobs.load_export_folders(spark, archives, tables=data_dir("sf0.001"), out=f"{scratch}/out")
    (row,) = analytics.top_by_message_count(spark, jobs.loaded_folder(spark, f"{scratch}/out")).collect()
    assert (row.convo_id, row.msg_count) == ("Facebook/inbox/b_1", 60)
