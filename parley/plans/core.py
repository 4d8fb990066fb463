"""Ingest, linking and conversation jobs.  Each takes (spark, root), where ``root`` is the
folder holding the input tables, and returns a DataFrame."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions import messages as M
from parley.functions import time as T
from parley.functions.text import repair_encoding, text_length
from parley.operators import conversations as C
from parley.operators import ingest as I
from parley.operators import linking as L
from parley.plans.model import ChatModel
from parley.session import work_dir
from parley.sources import exports as X

log = logging.getLogger("parley")


def report(kind: str, problems: DataFrame) -> DataFrame:
    """Store every problem row as a table in the work folder, log where it is, and return it."""
    spark = problems.sparkSession
    path = f"{work_dir(spark).rstrip('/')}/parley-out/problems/{kind.replace(' ', '-')}-{uuid.uuid4().hex}"
    problems.write.parquet(path)
    stored = spark.read.schema(problems.schema).parquet(path)
    n = stored.count()
    if n:
        log.warning("%s: %d found, listed in %s", kind, n, path)
    return stored


def _distinct_raw(spark: SparkSession, root: str) -> DataFrame:
    return ChatModel(spark, root).t.export_messages.dropDuplicates(["file_path", "msg_seq"])


# ---- sources ---------------------------------------------------------------------------

def discover_threads(spark: SparkSession, root: str) -> DataFrame:
    m = ChatModel(spark, root)
    report("archives with no export root", X.archives_without_root(m.t.archives))
    return m.threads


def scan_messages(spark: SparkSession, root: str) -> DataFrame:
    return ChatModel(spark, root).scanned.drop("file_path")


def scan_thread_meta(spark: SparkSession, root: str) -> DataFrame:
    return ChatModel(spark, root).meta


def scan_link_overrides(spark: SparkSession, root: str) -> DataFrame:
    return ChatModel(spark, root).overrides


# ---- column functions over the raw rows --------------------------------------------------

def repair_encoding_job(spark: SparkSession, root: str) -> DataFrame:
    raw = _distinct_raw(spark, root)
    return raw.select(
        "file_path", "msg_seq",
        F.col("sender_name").alias("sender_raw"), repair_encoding(F.col("sender_name")).alias("sender_name"),
        F.col("content").alias("content_raw"), repair_encoding(F.col("content")).alias("text"),
    )


def localise_time(spark: SparkSession, root: str) -> DataFrame:
    m = ChatModel(spark, root)
    raw = m.t.export_messages.dropDuplicates(["file_path", "msg_seq"]).join(m.t.archives.select("owner_id", "tz"), "owner_id", "left")
    return raw.select(
        "file_path", "msg_seq", "owner_id",
        T.instant(F.col("timestamp_ms")).alias("ts"), T.local_time(F.col("timestamp_ms"), F.col("tz")).alias("local_ts"),
    )


def hour_of_day(spark: SparkSession, root: str) -> DataFrame:
    return localise_time(spark, root).select("file_path", "msg_seq", T.hour_of_day(F.col("local_ts")).alias("hour"))


def text_length_job(spark: SparkSession, root: str) -> DataFrame:
    raw = _distinct_raw(spark, root).withColumn("_text", repair_encoding(F.col("content")))
    return raw.select("file_path", "msg_seq", text_length(F.col("_text")).alias("text_len"))


def media_counts(spark: SparkSession, root: str) -> DataFrame:
    raw = _distinct_raw(spark, root)
    return raw.select(
        "file_path", "msg_seq",
        *[M.list_length(F.col(c)).alias(c) for c in ("photos", "videos", "audio_files", "files")],
        F.col("gifs").isNotNull().alias("gif_list"),
    )


def call_flags(spark: SparkSession, root: str) -> DataFrame:
    raw = _distinct_raw(spark, root)
    return raw.select(
        "file_path", "msg_seq", M.answered_call(F.col("call_duration")).alias("call"),
        M.missed_call(F.col("call_duration")).alias("missed_call"),
    )


def normalise_fields(spark: SparkSession, root: str) -> DataFrame:
    return I.normalise_fields(ChatModel(spark, root).scanned)


def thread_name_key_job(spark: SparkSession, root: str) -> DataFrame:
    return L.name_keys(ChatModel(spark, root).threads)


def validate_exports(spark: SparkSession, root: str) -> DataFrame:
    t = ChatModel(spark, root).t
    return I.validate_exports(t.archives, t.thread_files, t.export_messages)


# ---- ingest ------------------------------------------------------------------------------

def message_table(spark: SparkSession, root: str) -> DataFrame:
    """The clean message table with seq_in_thread, as the ingest job writes it."""
    m = ChatModel(spark, root)
    return I.thread_sequence(m.messages).select(*I.MESSAGE_COLUMNS, "seq_in_thread")


# ---- linking -----------------------------------------------------------------------------

def match_threads(spark: SparkSession, root: str) -> DataFrame:
    return ChatModel(spark, root).matches


def linked_threads(spark: SparkSession, root: str) -> DataFrame:
    return ChatModel(spark, root).links


def resolve_links(spark: SparkSession, root: str) -> DataFrame:
    m = ChatModel(spark, root)
    report("rejected or dangling links", L.link_problems(m.threads, m.links))
    return m.resolved


def unlinked_threads(spark: SparkSession, root: str) -> DataFrame:
    m = ChatModel(spark, root)
    return L.unlinked_threads(m.threads, m.resolved)


def link_threads(spark: SparkSession, root: str) -> DataFrame:
    m = ChatModel(spark, root)
    report("rejected or dangling links", L.link_problems(m.threads, m.links))
    return m.thread_links


def merge_platforms(spark: SparkSession, root: str) -> DataFrame:
    return ChatModel(spark, root).merged


def thread_members(spark: SparkSession, root: str) -> DataFrame:
    return ChatModel(spark, root).members


def reconcile_senders(spark: SparkSession, root: str) -> DataFrame:
    m = ChatModel(spark, root)
    tm = C.with_aliases(m.thread_links, m.aliases).where("linked")
    msgs = m.messages.join(tm, X.THREAD_KEY)
    return msgs.select(
        *I.MESSAGE_KEY, "convo_id", C.reconciled_name(F.col("sender_name")).alias("sender_name")
    )


def find_thread(spark: SparkSession, root: str, names: DataFrame) -> DataFrame:
    """For each owner's typed name in ``names`` (owner_id, name): the shortest matching thread folder."""
    m = ChatModel(spark, root)
    probe = names.select("owner_id", F.regexp_replace(F.lower("name"), " ", "").alias("probe"))
    cand = m.threads.join(probe, "owner_id").where(
        F.startswith(F.col("folder"), F.concat("probe", F.lit("_"))) & (F.length("folder") > F.length("probe") + 1)
    )
    best = cand.groupBy("owner_id").agg(
        F.min_by(F.struct("source", "box", "folder"), F.struct(F.length("folder"), F.col("folder"))).alias("b")
    )
    report("owners with no matching thread", probe.join(best, "owner_id", "left_anti"))
    return best.select("owner_id", "b.source", "b.box", "b.folder")


# ---- conversations -----------------------------------------------------------------------

def ordered_messages(spark: SparkSession, root: str) -> DataFrame:
    m = ChatModel(spark, root)
    return C.ordered_messages(m.all_conv_messages).select(*C.CONVO_KEY, "source", "box", "folder", "part", "msg_seq", "timestamp_ms", "msg_order")


def label_unknown_senders(spark: SparkSession, root: str) -> DataFrame:
    return ChatModel(spark, root).unknown_labels


def conversation_table(spark: SparkSession, root: str) -> DataFrame:
    return ChatModel(spark, root).convo_table


def fallback_title(spark: SparkSession, root: str) -> DataFrame:
    return ChatModel(spark, root).named


def name_gender(spark: SparkSession, root: str) -> DataFrame:
    return ChatModel(spark, root).genders


def sanitise_names(spark: SparkSession, root: str) -> DataFrame:
    return ChatModel(spark, root).cleaned


def display_label(spark: SparkSession, root: str) -> DataFrame:
    return C.display_labels(ChatModel(spark, root).named)


def conversations(spark: SparkSession, root: str) -> DataFrame:
    return ChatModel(spark, root).conversations
