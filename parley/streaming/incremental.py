"""Incremental ingest of arriving export rows.

Export rows arrive as files in any order and batching; a file may arrive twice and old
timestamps may arrive after new ones.  Rows are de-duplicated on (file_path, msg_seq) by
streaming state, so no watermark is used: a late row of any age is still accepted (at
scale, run with the RocksDB state store so the key state lives on disk).  Each micro-batch
is cleaned with the same operators as the batch ingest and written into a new folder
``batch=<id>/attempt=<uuid>``; the attempt is then appended to a commit log.  Readers keep
one committed attempt per batch, so a batch replayed after a restart (which yields the same
rows) is never counted twice and an attempt cut short is never read.  Nothing is deleted.
The checkpoint records progress and de-duplication state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from parley import schemas
from parley.functions import time as T
from parley.functions.text import repair_encoding, text_length
from parley.operators import ingest as I
from parley.operators import timeseries as TS
from parley.plans import jobs
from parley.plans.analytics import to_conversations
from parley.plans.model import ChatModel
from parley.sources import exports as X

STREAM_COLUMNS = [
    "owner_id", "source", "box", "folder", "part", "msg_seq", "sender_name", "timestamp_ms", "local_ts",
    "text", "text_len", "major_type", "call", "missed_call",
]


def arriving_rows(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream of export rows from the Parquet files matching ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(schemas.EXPORT_MESSAGES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def table_glob(root: str, name: str) -> str:
    """Glob that matches the table file ``<root>/<name>.parquet`` and files added beside it."""
    return f"{root.rstrip('/')}/{name}*.parquet"


def _commit(spark: SparkSession, out: str, batch_id: int, attempt: str) -> None:
    spark.createDataFrame([(batch_id, attempt)], "batch long, attempt string").write.mode("append").parquet(f"{out}/commits")


def _committed(spark: SparkSession, out: str, data: DataFrame) -> DataFrame:
    """Rows of one committed attempt per batch (attempts of a batch hold the same rows)."""
    try:
        commits = spark.read.schema("batch long, attempt string").parquet(f"{out}/commits")
    except AnalysisException:
        return data.limit(0)
    chosen = commits.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return data.join(chosen, ["batch", "attempt"], "left_semi")


def _clean_batch(batch: DataFrame, archives: DataFrame) -> DataFrame:
    """Clean rows of a batch; threads follow from the file paths, as rows can arrive before their file is listed."""
    located = X.locate_files(archives, batch.select("file_path", "owner_id").distinct())
    return I.clean_messages(batch, located, archives)


def incremental_ingest(
    spark: SparkSession, root: str, source: str | None = None, out: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Run the ingest stream until the input present now is consumed; return the message table.

    Restarting with the same ``out`` resumes from its checkpoint without losing or
    repeating rows.
    """
    out = out or jobs.default_out(spark, "stream-ingest", root)
    archives = ChatModel(spark, root).t.archives
    rows = arriving_rows(spark, source or table_glob(root, "export_messages"), files_per_batch)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        clean = _clean_batch(batch, archives).select(*STREAM_COLUMNS)
        clean.write.mode("errorifexists").parquet(f"{out}/messages/batch={batch_id}/attempt={attempt}")
        _commit(spark, out, batch_id, attempt)

    query = (
        rows.dropDuplicates(["file_path", "msg_seq"])
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    file = [*X.THREAD_KEY, "part"]
    return stored_messages(spark, out).join(ChatModel(spark, root).located.select(*file), file, "left_semi").select(*STREAM_COLUMNS)


def stored_messages(spark: SparkSession, out: str) -> DataFrame:
    """The message table as written by the committed micro-batches under ``out``."""
    msgs = spark.read.schema(
        "owner_id bigint, source string, box string, folder string, part int, msg_seq int, sender_name string, "
        "timestamp_ms bigint, local_ts timestamp_ntz, text string, text_len int, major_type string, call boolean, "
        "missed_call boolean, batch bigint, attempt string"
    ).parquet(f"{out}/messages")
    return _committed(spark, out, msgs).select(*STREAM_COLUMNS)


def streaming_period_volume(
    spark: SparkSession, root: str, period_days: int = 14, min_msgs: int = 100, source: str | None = None,
    out: str | None = None, files_per_batch: int | None = None,
) -> DataFrame:
    """Keep per-thread period partials current from the stream; return the period volume.

    The stream de-duplicates rows, then keeps a running (messages, characters) total per
    file and N-day period; each batch writes the groups it changed.  The volume view
    takes every group's latest total, maps files to threads and conversations and applies the
    message gate to the final totals, so the result equals the batch period volume, also for
    rows that arrived before their file was listed.
    """
    out = out or jobs.default_out(spark, "stream-volume", root, period_days=period_days)
    m = ChatModel(spark, root)
    rows = arriving_rows(spark, source or table_glob(root, "export_messages"), files_per_batch)
    zones = m.t.archives.select("owner_id", "tz")
    partial = (
        rows.dropDuplicates(["file_path", "msg_seq"])
        .join(zones, "owner_id", "left")
        .withColumn("local_ts", T.local_time(F.col("timestamp_ms"), F.col("tz")))
        .where(F.col("local_ts").isNotNull())
        .withColumn("text_len", text_length(repair_encoding(F.col("content"))))
        .groupBy("file_path", TS.period_index(F.col("local_ts"), period_days).alias("k"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("text_len").alias("chars"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        path = f"{out}/partials/batch={batch_id}/attempt={attempt}"
        batch.withColumn("version", F.lit(batch_id)).write.mode("errorifexists").parquet(path)
        _commit(spark, out, batch_id, attempt)

    query = (
        partial.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return volume_from_partials(ChatModel(spark, root), out, period_days, min_msgs)


def volume_from_partials(m: ChatModel, out: str, period_days: int = 14, min_msgs: int = 100) -> DataFrame:
    stored = m.spark.read.schema(
        "file_path string, k bigint, n bigint, chars bigint, version bigint, "
        "batch bigint, attempt string"
    ).parquet(f"{out}/partials")
    latest = _committed(m.spark, out, stored).groupBy("file_path", "k").agg(
        F.max_by(F.struct("n", "chars"), "version").alias("v")
    ).select("file_path", "k", "v.n", "v.chars")
    latest = latest.join(m.located.select("file_path", *X.THREAD_KEY), "file_path").groupBy(*X.THREAD_KEY, "k").agg(
        F.sum("n").alias("n"), F.sum("chars").alias("chars")
    )
    return TS.period_volume(to_conversations(latest, m, False), period_days, min_msgs)
