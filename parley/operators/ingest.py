"""Cleaning of scanned export rows into the message table, and defect checks on the raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions import messages as M
from parley.functions import time as T
from parley.functions.ordering import time_slice, number_within_groups
from parley.functions.text import repair_encoding, text_length
from parley.sources.exports import THREAD_KEY, rows_of_files

MESSAGE_KEY = THREAD_KEY + ["part", "msg_seq"]
KNOWN_TYPES = ["Generic", "Share", "Call", "Unsubscribe"]


def normalise_fields(scanned: DataFrame) -> DataFrame:
    """Flatten nested fields into cleaned columns; the platform comes from the path."""
    repaired = scanned.withColumn("text", repair_encoding(F.col("content")))
    return repaired.select(
        *MESSAGE_KEY,
        "text",
        F.col("type").alias("major_type"),
        F.col("share.link").alias("share_link"),
        F.col("share.share_text").alias("share_text"),
        F.col("sticker.uri").alias("sticker_path"),
        M.list_length(F.col("photos")).alias("photos"),
        M.list_length(F.col("videos")).alias("videos"),
        M.list_length(F.col("audio_files")).alias("audio_files"),
        M.list_length(F.col("files")).alias("files"),
        "gifs",
        "call_duration",
        M.missed_call(F.col("call_duration")).alias("missed_call"),
        M.answered_call(F.col("call_duration")).alias("call"),
        text_length(F.col("text")).alias("text_len"),
    )


MESSAGE_COLUMNS = [
    "owner_id", "source", "box", "folder", "part", "msg_seq", "sender_name", "timestamp_ms", "ts",
    "local_ts", "hour_of_day", "text", "text_len", "major_type", "is_unsent", "photos", "videos",
    "audio_files", "files", "gifs", "share_link", "share_text", "sticker_path", "call_duration",
    "missed_call", "call", "reactions",
]


def message_fields(export_messages: DataFrame) -> DataFrame:
    """Cleaned fields of the raw rows that need nothing but the row, copies of rows included.

    Taken before rows are shuffled, so that a job which counts attachments or characters moves
    numbers instead of lists and texts.
    """
    first = export_messages.select(
        "file_path",
        "msg_seq",
        repair_encoding(F.col("sender_name")).alias("sender_name"),
        "timestamp_ms",
        repair_encoding(F.col("content")).alias("text"),
        F.col("type").alias("major_type"),
        "is_unsent",
        "photos",
        "videos",
        "audio_files",
        "files",
        "gifs",
        "share",
        "sticker",
        "call_duration",
        M.last_reaction_per_actor(F.col("reactions")).alias("reactions"),
    )
    return first.select(
        "file_path",
        "msg_seq",
        "sender_name",
        "timestamp_ms",
        "text",
        text_length(F.col("text")).alias("text_len"),
        "major_type",
        "is_unsent",
        M.list_length(F.col("photos")).alias("photos"),
        M.list_length(F.col("videos")).alias("videos"),
        M.list_length(F.col("audio_files")).alias("audio_files"),
        M.list_length(F.col("files")).alias("files"),
        "gifs",
        F.col("share.link").alias("share_link"),
        F.col("share.share_text").alias("share_text"),
        F.col("sticker.uri").alias("sticker_path"),
        "call_duration",
        M.missed_call(F.col("call_duration")).alias("missed_call"),
        M.answered_call(F.col("call_duration")).alias("call"),
        M.empty_to_null(F.col("reactions")).alias("reactions"),
    )


def clean_messages(export_messages: DataFrame, located: DataFrame, archives: DataFrame, more: Sequence[str] = (),
                   copies: bool = False) -> DataFrame:
    """The message table without thread sequence numbers: one cleaned row per message.

    The archive's zone is looked up by a join with the (small, one row per owner) archive
    table; Spark broadcasts it when its measured size allows.  ``more`` and ``copies`` are those of
    ``rows_of_files``.
    """
    zones = archives.select("owner_id", "tz")
    rows = rows_of_files(message_fields(export_messages), located, more, copies).join(zones, "owner_id", "left")
    timed = rows.withColumn("local_ts", T.local_time(F.col("timestamp_ms"), F.col("tz")))
    added = {"ts": T.instant(F.col("timestamp_ms")), "hour_of_day": T.hour_of_day(F.col("local_ts"))}
    return timed.select(*[added[c].alias(c) if c in added else c for c in [*MESSAGE_COLUMNS, *more]])


def thread_sequence(messages: DataFrame) -> DataFrame:
    """Add seq_in_thread: 1, 2, ... per thread by (timestamp_ms nulls last, part, msg_seq)."""
    order = [F.col("timestamp_ms").asc_nulls_last(), F.col("part").asc(), F.col("msg_seq").asc()]
    return number_within_groups(messages, THREAD_KEY, time_slice(F.col("timestamp_ms")), order, "seq_in_thread")


def validate_exports(archives: DataFrame, thread_files: DataFrame, export_messages: DataFrame) -> DataFrame:
    """One row per defect of the raw archives, files and rows; nothing is changed or dropped.

    Row checks run on one partial-then-final aggregate per (file_path, msg_seq), so a
    repeated row is counted once per check and its number of copies comes from the same
    pass.
    """
    no_root = archives.where(F.col("fb_root").isNull() & F.col("ig_root").isNull()).select(
        "owner_id",
        F.lit(None).cast("string").alias("file_path"),
        F.lit(None).cast("int").alias("msg_seq"),
        F.lit("no_root").alias("problem"),
        F.lit(1).cast("long").alias("n"),
    )
    files = thread_files.select("file_path", "owner_id", "modified_at")
    with_rows = export_messages.select("file_path").distinct()
    empty = files.join(with_rows, "file_path", "left_anti").select(
        "owner_id",
        "file_path",
        F.lit(None).cast("int").alias("msg_seq"),
        F.lit("empty_file").alias("problem"),
        F.lit(1).cast("long").alias("n"),
    )
    per_row = (
        export_messages.groupBy("file_path", "msg_seq")
        .agg(
            F.first("owner_id").alias("owner_id"),
            F.count(F.lit(1)).alias("copies"),
            F.first("timestamp_ms").alias("timestamp_ms"),
            F.first("type").alias("type"),
        )
        .join(files.select("file_path", "modified_at"), "file_path", "left")
    )
    ts_ms = F.col("timestamp_ms")
    late = F.col("modified_at").isNotNull() & (ts_ms > F.unix_millis(F.col("modified_at")))
    checks = F.array(
        F.when(F.col("copies") > 1, F.struct(F.lit("repeated_row").alias("problem"), F.col("copies").alias("n"))),
        F.when(ts_ms.isNull(), F.struct(F.lit("null_timestamp").alias("problem"), F.lit(1).cast("long").alias("n"))),
        F.when(ts_ms.isNotNull() & ((ts_ms <= 0) | late),
               F.struct(F.lit("bad_timestamp").alias("problem"), F.lit(1).cast("long").alias("n"))),
        F.when(F.col("type").isNull() | ~F.col("type").isin(*KNOWN_TYPES),
               F.struct(F.lit("unknown_type").alias("problem"), F.lit(1).cast("long").alias("n"))),
    )
    rows = (
        per_row.select("owner_id", "file_path", "msg_seq", F.explode(F.filter(checks, lambda x: x.isNotNull())).alias("d"))
        .select("owner_id", "file_path", "msg_seq", "d.problem", "d.n")
    )
    return no_root.unionByName(empty).unionByName(rows)
