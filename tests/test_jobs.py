"""Writing jobs: refresh reuse, report folders, streaming ingest round trip and the ZIP reader."""

import io
import json
import os
import shutil
import zipfile

from pyarrow import parquet
from pyspark.sql import functions as F

from parley import schemas
from parley.operators import activity
from parley.plans import core, jobs
from parley.sources.zipped import parse_zips, read_zip_exports
from parley.streaming import incremental
from tests.conftest import data_dir

MESSAGE_COLS = incremental.STREAM_COLUMNS


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_reuses_complete_tables(spark, scratch):
    root = data_dir("sf0.001")
    first = jobs.refresh_tables(spark, root, out=scratch)
    runs = lambda: spark.read.parquet(f"{scratch}/manifest").select("run").distinct().count()
    assert runs() == 1
    again = jobs.refresh_tables(spark, root, out=scratch)
    assert runs() == 1
    assert sorted(first.collect()) == sorted(again.collect())
    jobs.refresh_tables(spark, root, refresh=True, out=scratch)
    assert runs() == 2
    other = jobs.refresh_tables(spark, root, out=scratch, min_periods=3)
    assert runs() == 3 and other.count() == first.count()


def test_ingest_writes_one_reaction_row_per_raw_reaction(spark, scratch):
    root = data_dir("odd")
    msgs = jobs.ingest_exports(spark, root, out=scratch)
    got = jobs.read_latest(spark, scratch, "reactions")
    assert got.count() == msgs.select(F.explode("reactions")).count() > 0
    key = ["owner_id", "source", "box", "folder", "part", "msg_seq"]
    assert got.join(msgs, key, "left_anti").count() == 0
    assert msgs.count() == msgs.select(*key).distinct().count()


def test_reports_are_written_per_owner_and_name(spark, scratch):
    root = data_dir("sf0.001")
    n = jobs.write_conversation_reports(spark, root, out=scratch).count()
    assert n % 24 == 0 and n > 0
    first = jobs.latest_run(spark, scratch, ["hourly", "weekly", "speakers"])
    for table in ("hourly", "weekly", "speakers"):
        base = f"{scratch}/runs/{first}/{table}"
        owners = [d for d in os.listdir(base) if d.startswith("owner_id=")]
        assert owners
        assert any(d.startswith("cleaned_name=") for d in os.listdir(f"{base}/{owners[0]}"))
    again = jobs.write_conversation_reports(spark, root, out=scratch)
    assert again.count() == n
    assert jobs.latest_run(spark, scratch, ["hourly"]) != first


def test_stream_ingest_equals_batch_with_repeats_and_late_rows(spark, scratch):
    root = data_dir("sf0.001")
    raw = spark.read.schema(schemas.EXPORT_MESSAGES).parquet(f"{root}/export_messages.parquet")
    arriving = f"{scratch}/arriving"
    # Newest rows first, then old ones late, then a repeat of everything.
    cut = raw.approxQuantile("timestamp_ms", [0.5], 0.0)[0]
    raw.where(F.col("timestamp_ms") >= cut).write.parquet(f"{arriving}/a")
    raw.where((F.col("timestamp_ms") < cut) | F.col("timestamp_ms").isNull()).write.parquet(f"{arriving}/b")
    out = f"{scratch}/out"
    first = incremental.incremental_ingest(spark, root, source=f"{arriving}/a", out=out)
    assert first.count() > 0
    for part in ("b",):
        for f in os.listdir(f"{arriving}/{part}"):
            if f.endswith(".parquet"):
                os.replace(f"{arriving}/{part}/{f}", f"{arriving}/a/late-{part}-{f}")
    raw.write.parquet(f"{arriving}/c")
    for f in os.listdir(f"{arriving}/c"):
        if f.endswith(".parquet"):
            os.replace(f"{arriving}/c/{f}", f"{arriving}/a/again-{f}")
    final = incremental.incremental_ingest(spark, root, source=f"{arriving}/a", out=out)
    batch = core.message_table(spark, root).select(*MESSAGE_COLS)
    assert _rows(final) == _rows(batch)


def test_streaming_period_volume_equals_batch(spark, scratch):
    from parley.plans import analytics

    root = data_dir("sf0.001")
    got = incremental.streaming_period_volume(spark, root, out=scratch)
    want = analytics.period_volume(spark, root)
    assert _rows(got) == _rows(want)


def test_zip_reader_skips_twins_and_reports_corrupt(spark, scratch):
    # Made-up export: one thread file with two messages, a twin already extracted, and a broken ZIP.
    doc = {"participants": [{"name": "A"}, {"name": "B"}], "messages": [
        {"sender_name": "A", "timestamp_ms": 1, "content": "hi", "type": "Generic"},
        {"sender_name": "B", "timestamp_ms": 2, "content": "ZoÃ«", "type": "Generic", "call_duration": 0.0},
    ]}
    for name in ("u1-facebook", "u2-facebook"):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr("your_facebook_activity/messages/inbox/bob_1/message_1.json", json.dumps(doc))
            zf.writestr("your_facebook_activity/messages/inbox/bob_1/photo.jpg", b"x")
        with open(f"{scratch}/{name}.zip", "wb") as fh:
            fh.write(buf.getvalue())
    with open(f"{scratch}/broken.zip", "wb") as fh:
        fh.write(b"not a zip")
    twins = spark.createDataFrame([(f"file:{scratch}/u2-facebook",)], "root string")
    msgs, problems = read_zip_exports(spark, f"{scratch}/*.zip", twins)
    rows = sorted(msgs.select("file_path", "msg_seq", "sender_name", "content", "call_duration").collect())
    assert [(r.msg_seq, r.sender_name, r.content) for r in rows] == [(0, "A", "hi"), (1, "B", "ZoÃ«")]
    assert rows[0].file_path.endswith("u1-facebook/your_facebook_activity/messages/inbox/bob_1/message_1.json")
    assert [r.zip_path.endswith("broken.zip") for r in problems.collect()] == [True]


def test_stream_ignores_an_uncommitted_attempt(spark, scratch):
    root = data_dir("sf0.001")
    out = f"{scratch}/out"
    done = incremental.incremental_ingest(spark, root, out=out)
    n = done.count()
    # A batch whose output was written but whose commit never happened (a stop mid-batch).
    done.limit(5).write.parquet(f"{out}/messages/batch=999/attempt=cut-short")
    assert incremental.stored_messages(spark, out).count() == n


def test_rows_that_arrive_before_their_file_is_listed_are_kept(spark, scratch):
    root = f"{scratch}/tables"
    os.mkdir(root)
    for name in schemas.TABLES:
        shutil.copyfile(f"{data_dir('sf0.001')}/{name}.parquet", f"{root}/{name}.parquet")
    files = parquet.read_table(f"{root}/thread_files.parquet")
    parquet.write_table(files.slice(20), f"{root}/thread_files.parquet")
    early = incremental.incremental_ingest(spark, root, out=f"{scratch}/out").count()
    assert early == core.message_table(spark, root).count()
    parquet.write_table(files, f"{root}/thread_files.parquet")
    late = incremental.incremental_ingest(spark, root, out=f"{scratch}/out")
    # The model of the session notices the new list by itself.
    batch = core.message_table(spark, root).select(*MESSAGE_COLS)
    assert batch.count() > early
    assert _rows(late) == _rows(batch)


def test_folder_names_keep_their_types(spark, scratch):
    rows = spark.createDataFrame([(1, "007", 5), (2, "x", 6)], "owner_id long, cleaned_name string, n int")
    jobs._run_job(spark, scratch, {"t": lambda p: jobs._write(rows, p, "owner_id", "cleaned_name")})
    back = jobs.read_latest(spark, scratch, "t", rows.schema)
    assert dict(back.dtypes) == dict(rows.dtypes)
    assert _rows(back.select(*rows.columns)) == _rows(rows)


def test_every_problem_is_reported(spark):
    assert core.report("made up problems", spark.range(25)).count() == 25


def test_actors_with_one_column_name_share_it(spark):
    rows = [(1, "c", "Facebook", "inbox", "f", 1, 0, "S", actor, mark) for actor, mark in (("Ann Lee", "a"), ("ann lee", "b"), ("Bo", "c"))]
    reactions = spark.createDataFrame(rows, "owner_id long, convo_id string, source string, box string, folder string, part int, msg_seq int, sender_name string, actor string, reaction string")
    assert [r.reactions for r in activity.reaction_map(reactions).collect()] == [{"ann_lee_reactions": "b", "bo_reactions": "c"}]


def test_a_damaged_file_does_not_hide_the_others(spark):
    # Made-up download: the compressed bytes of the first file are overwritten on purpose.
    text = json.dumps({"messages": [{"sender_name": "A", "timestamp_ms": k, "content": "hi"} for k in range(50)]})
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for n in (1, 2):
            zf.writestr(f"your_facebook_activity/messages/inbox/bob_1/message_{n}.json", text)
        start = zf.infolist()[0].header_offset + 30 + len(zf.infolist()[0].filename)
    data = bytearray(buf.getvalue())
    data[start : start + 40] = b"\xff" * 40
    messages, problems = parse_zips(spark.createDataFrame([("/d/a.zip", bytes(data))], "path string, content binary"))
    assert {r.file_path[-14:] for r in messages.collect()} == {"message_2.json"}
    assert [r.file_path[-14:] for r in problems.collect()] == ["message_1.json"]


def test_names_too_long_for_a_folder_are_written_and_read_back(spark, scratch):
    # Made-up conversation names: 250 characters, some of which take three in a path, and two that differ at the end only.
    names = ["Ann", "x" * 249 + "a", "x" * 249 + "b", "'" * 100, "y" * 242]
    rows = spark.createDataFrame([(1, n, k) for k, n in enumerate(names)], "owner_id long, cleaned_name string, n int")
    jobs._run_job(spark, scratch, {"t": lambda p: jobs._write_by_name(rows, p)})
    assert _rows(jobs._read_by_name(spark, scratch, "t", rows)) == _rows(rows)
    folders = os.listdir(f"{scratch}/runs/{jobs.latest_run(spark, scratch, ['t'])}/t/owner_id=1")
    assert len(folders) == 5 and {"cleaned_name=Ann", "cleaned_name=" + "y" * 242} <= set(folders)
