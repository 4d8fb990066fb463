"""Jobs that write tables: ingest, conversation build, the refresh entry point, audits and
per-conversation report folders.

Outputs go under an ``out`` folder; by default a folder inside the session's shared work
folder (``spark.checkpoint.dir``) keyed by the input folder and parameters.  How runs are laid out
there is described in ``parley.plans.runs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from parley import schemas
from parley.functions.text import folder_name
from parley.operators import activity as A
from parley.operators import comparison as K
from parley.operators import conversations as C
from parley.operators import downloads as D
from parley.operators import ingest as I
from parley.operators import linking as L
from parley.operators import sentiment as S
from parley.plans import analytics as AN
from parley.plans import store
from parley.plans.core import report
from parley.plans.model import ChatModel
from parley.plans.runs import default_out, latest_run, read_latest
from parley.plans.runs import run_job as _run_job
from parley.plans.runs import write as _write
from parley.sources import exports as X
from parley.sources.folders import read_folders
from parley.sources.tables import read_table
from parley.sources.zipped import parse_zips

AFFECT_DEFAULTS = {"period_days": 7, "min_period_char": 500, "min_periods": 5, "min_msgs": 100, "exclude_txt": True}


# ---- ingest -----------------------------------------------------------------------------

def _sibling(path: str, table: str) -> str:
    """The folder of ``table`` in the same run folder as ``path``."""
    return f"{path.rsplit('/', 1)[0]}/{table}"


def _ingest_writers(m: ChatModel) -> dict:
    """Writers of the ingest tables, in order.  The reactions are read back from the messages
    just written in the same run, so the raw rows are scanned, de-duplicated and numbered once."""
    msgs = I.thread_sequence(m.messages).select(*I.MESSAGE_COLUMNS, "seq_in_thread")

    def write_reactions(path: str) -> None:
        written = m.spark.read.parquet(_sibling(path, "messages"))
        _write(A.explode_reactions(C.conversation_messages(written, m.tmap)), path)

    return {
        "messages": lambda p: _write(msgs, p, sort=[*X.THREAD_KEY, "seq_in_thread"]),
        "reactions": write_reactions,
        "threads": lambda p: _write(m.meta.join(m.threads, X.THREAD_KEY), p),
    }


def ingest_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole ingest job: write the messages, reactions and threads tables; return the messages."""
    out = out or default_out(spark, "ingest", root)
    m = ChatModel(spark, root)
    report("archives with no readable export root", X.archives_without_root(m.t.archives))
    _run_job(spark, out, _ingest_writers(m))
    return read_latest(spark, out, "messages")


def load_export_folders(spark: SparkSession, archives: DataFrame, tables: str | None = None, out: str | None = None) -> DataFrame:
    """Whole loading job: read the export folders of ``archives`` and write the tables that all other jobs read.

    ``archives`` has the columns of ``schemas.ARCHIVES``.  The run folder holds ``archives.parquet``,
    ``thread_files.parquet`` and ``export_messages.parquet``; with ``tables``, a folder that has them, also
    copies of the link sheet, lexicon and name scores.  ``loaded_folder`` gives its path, which other jobs
    take as their ``root``.  Files without valid JSON and roots that do not exist are reported, and the
    job goes on.  Returns one row per message with its raw values and numbers of attachments.
    """
    out = out or default_out(spark, "folders", "")
    files, messages, broken, missing = read_folders(spark, archives)
    report("export roots that do not exist", missing)
    report("thread files without valid JSON", broken)
    kept = {"archives": archives.select(*schemas.ARCHIVES.names), "thread_files": files, "export_messages": messages}
    if tables:
        kept |= {name: read_table(spark, tables, name) for name in ("link_overrides", "lexicon", "name_scores")}
    _run_job(spark, out, {f"{name}.parquet": lambda p, df=df: _write(df, p) for name, df in kept.items()})
    written = read_latest(spark, out, "export_messages.parquet", schemas.EXPORT_MESSAGES)
    return written.select(
        "owner_id", "file_path", "msg_seq", "sender_name", "timestamp_ms", "content", "type", "is_unsent",
        *[F.array_size(c).alias(c) for c in ("photos", "videos", "audio_files", "files", "gifs")],
        F.col("share.link").alias("share_link"), "share.share_text", F.col("sticker.uri").alias("sticker_path"),
        "call_duration", "missed",
    )


def loaded_folder(spark: SparkSession, out: str) -> str:
    """The folder of the tables that ``load_export_folders`` last wrote to ``out``."""
    return f"{out}/runs/{latest_run(spark, out, ['export_messages.parquet'])}"


def ingest_zip_exports(spark: SparkSession, root: str) -> DataFrame:
    """Messages of every zipped download in the ``zip_exports`` table that was not also extracted.

    Damaged downloads, and damaged files inside good ones, are listed by ``report``.
    """
    zips = spark.read.parquet(f"{root.rstrip('/')}/zip_exports.parquet")
    archives = ChatModel(spark, root).t.archives
    roots = archives.select(F.explode(F.array("fb_root", "ig_root")).alias("root")).where("root is not null")
    messages, problems = parse_zips(zips.select(F.col("zip_path").alias("path"), "content"), roots)
    report("damaged zipped downloads", problems)
    return messages.join(zips.select("zip_path", "owner_id"), "zip_path").select("owner_id", *[c for c in messages.columns if c != "owner_id"])


def merge_downloads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole merging job: unite each archive's zipped downloads with its extracted files.

    Messages that were deleted before the latest download are kept from earlier ones; messages that
    several downloads hold count once.
    """
    out = out or default_out(spark, "merged", root)
    zipped = D.zipped_messages(ingest_zip_exports(spark, root))
    merged = D.merge_downloads(ChatModel(spark, root).messages, zipped)
    _run_job(spark, out, {"merged_messages": lambda p: _write(merged, p)})
    return read_latest(spark, out, "merged_messages")


def link_threads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole linking job; writes and returns the thread-to-conversation table."""
    out = out or default_out(spark, "links", root)
    m = ChatModel(spark, root)
    report("rejected or dangling links", L.link_problems(m.threads, m.links))
    _run_job(spark, out, {"thread_links": lambda p: _write(m.thread_links, p)})
    return read_latest(spark, out, "thread_links")


def validate_exports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Defect list of the raw exports, written as a quarantine table."""
    out = out or default_out(spark, "quarantine", root)
    t = ChatModel(spark, root).t
    defects = I.validate_exports(t.archives, t.thread_files, t.export_messages)
    _run_job(spark, out, {"defects": lambda p: _write(defects, p)})
    return read_latest(spark, out, "defects")


# ---- conversations ----------------------------------------------------------------------

def build_conversations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Link threads, then write the conversation table and the messages with convo_id and final senders."""
    out = out or default_out(spark, "conversations", root)
    m = ChatModel(spark, root)
    rewritten = m.conv_messages.select(*C.CONVO_KEY, *[c for c in I.MESSAGE_COLUMNS if c != "owner_id"])
    _run_job(spark, out, {
        "thread_links": lambda p: _write(m.thread_links, p),
        "conversations": lambda p: _write(m.conversations, p),
        "convo_messages": lambda p: _write(rewritten, p, sort=[*C.CONVO_KEY, "timestamp_ms"]),
    })
    return read_latest(spark, out, "conversations")


# ---- refresh ----------------------------------------------------------------------------

def _store_writers(sets: list[dict]):
    """Writers of the stored tables, with one affect table for each set of parameters."""

    def writers(m: ChatModel) -> dict:
        found = _ingest_writers(m)
        found["conversations"] = lambda p: _write(m.conversations, p)
        for params in sets:
            found[f"affect/{store.params_key(params)}"] = lambda p, params=params: _write(AN.affect_table(m, **params), p)
        return found

    return writers


def refresh_tables(spark: SparkSession, root: str, refresh: bool = False, out: str | None = None, **affect_params) -> DataFrame:
    """Reuse the stored message, conversation and affect tables when complete; rebuild otherwise.

    Erased archives stay out.  Returns the conversation table (owner_id, convo_id, convo_name, msg_count,
    is_group).
    """
    params = {**AFFECT_DEFAULTS, **affect_params}
    out = out or default_out(spark, "store", root)
    if refresh or not store.complete(spark, out, [*store.TABLES, f"affect/{store.params_key(params)}"]):
        ChatModel.forget(spark, root)
        sets = [*[p for p in store.affect_sets(spark, out) if p != params], params]
        store.build(spark, root, out, _store_writers(sets), {"affect": sets})
    return store.stored_table(spark, out, "conversations").select(*C.CONVO_KEY, "convo_name", "msg_count", "is_group")


def refresh_changed_archives(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Whole job after new exports: rebuild the stored tables of changed archives only.

    The files of all other archives stay untouched; archives that left the inputs leave the tables.
    Affect tables are kept for every set of parameters that is stored.  Returns for each archive with a
    thread whether it was rebuilt, and its stored threads, messages and conversations.
    """
    out = out or default_out(spark, "store", root)
    sets = store.affect_sets(spark, out) or [AFFECT_DEFAULTS]
    found = store.refresh_changed(spark, root, out, _store_writers(sets), {"affect": sets})
    found = found.join(ChatModel(spark, root).threads.select("owner_id").distinct(), "owner_id", "left_semi")
    return store.counts(spark, out, found, ["threads", "messages", "conversations"])


def erase_archive(spark: SparkSession, root: str, owner_ids: DataFrame, out: str | None = None, outputs: list[str] | None = None) -> DataFrame:
    """Whole job on an owner's request: remove their archive from the stored tables and written reports.

    ``owner_ids`` has the column owner_id; ``outputs`` lists the output folders of other jobs, by default those
    that the jobs of this module use for ``root``.  The inputs are left alone, and later refreshes skip
    the archive.  Older files are never read again, but stay until someone deletes the folders reported.
    Returns the rows that each other archive has in the stored tables.
    """
    out = out or default_out(spark, "store", root)
    if outputs is None:
        outputs = [default_out(spark, job, root) for job in ("ingest", "merged", "links", "quarantine", "conversations", "affect", "reports")]
        outputs += [default_out(spark, "distribution", root, fields=["pos", "neg", "compound"]), default_out(spark, "race", root, top_n=8, steps=10, period_days=30)]
    for folder in outputs:
        store.erase_from_outputs(spark, folder, owner_ids)
    store.erase(spark, out, owner_ids)
    owners = store.stored_table(spark, out, "threads").select("owner_id").distinct()
    return store.counts(spark, out, owners, store.THREAD_COUNTS)


def build_affect_table(spark: SparkSession, root: str, out: str | None = None, **affect_params) -> DataFrame:
    """Whole sentiment job: score every eligible document and write the affect table of these parameters."""
    params = {**AFFECT_DEFAULTS, **affect_params}
    out = out or default_out(spark, "affect", root)
    table = f"affect/{store.params_key(params)}"
    _run_job(spark, out, {table: lambda p: _write(AN.affect_table(ChatModel(spark, root), **params), p)}, params)
    return read_latest(spark, out, table)


# ---- audits and reports -----------------------------------------------------------------

def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per readable archive: dropped, unknown-labelled, untitled and unscored conversation counts."""
    m = ChatModel(spark, root)
    readable = m.t.archives.where(F.col("fb_root").isNotNull() | F.col("ig_root").isNotNull()).select("owner_id")
    counts = m.thread_links.join(m.thread_counts, X.THREAD_KEY, "left").groupBy(*C.CONVO_KEY).agg(
        F.coalesce(F.sum("n_messages"), F.lit(0)).alias("n")
    )
    empty = counts.where(F.col("n") < 2).groupBy("owner_id").agg(F.count(F.lit(1)).alias("empty_convos"))
    unknown = m.unknown_labels.where(F.col("label").isNotNull()).groupBy("owner_id").agg(F.count(F.lit(1)).alias("unknown_people"))
    untitled = m.named.where("untitled").groupBy("owner_id").agg(F.count(F.lit(1)).alias("untitled"))
    eligible = S.eligible_for_sentiment(m.convo_table, m.owners)
    scored = AN.affect_table(m).select(*C.CONVO_KEY).distinct()
    unscored = eligible.join(scored, C.CONVO_KEY, "left_anti").groupBy("owner_id").agg(F.count(F.lit(1)).alias("unscored"))
    out = readable
    for t in (empty, unknown, untitled, unscored):
        out = out.join(t, "owner_id", "left")
    return out.select("owner_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("empty_convos", "unknown_people", "untitled", "unscored")])


def _write_by_name(df: DataFrame, path: str, **how) -> None:
    """Write ``df`` to one folder per owner and cleaned name; ``full_name`` keeps names too long for a folder."""
    named = df.withColumn("full_name", F.col("cleaned_name")).withColumn("cleaned_name", folder_name(F.col("cleaned_name"), "cleaned_name"))
    _write(named, path, "owner_id", "cleaned_name", **how)


def _read_by_name(spark: SparkSession, out: str, table: str, df: DataFrame) -> DataFrame:
    """``df`` as ``_write_by_name`` last wrote it to ``table``."""
    written = read_latest(spark, out, table, StructType([*df.schema.fields, StructField("full_name", StringType())]))
    return written.withColumn("cleaned_name", F.col("full_name")).select(*df.columns)


def write_conversation_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly, weekly and speaker tables of each reportable conversation, one folder per owner and
    cleaned name; returns the hourly rows with the cleaned name."""
    out = out or default_out(spark, "reports", root)
    m = ChatModel(spark, root)
    names = m.conversations.select(*C.CONVO_KEY, "cleaned_name")
    keep = A.filter_conversations(m.conversations, m.owners).select(*C.CONVO_KEY)
    hourly = AN.hourly_profile(spark, root).join(names, C.CONVO_KEY)
    weekly = AN.weekly_timeline(spark, root).join(names, C.CONVO_KEY)
    speakers = A.speaker_summary(m.conv_stats).join(keep, C.CONVO_KEY, "left_semi").join(names, C.CONVO_KEY)
    _run_job(spark, out, {
        "hourly": lambda p: _write_by_name(hourly, p),
        "weekly": lambda p: _write_by_name(weekly, p),
        "speakers": lambda p: _write_by_name(speakers, p),
    })
    return _read_by_name(spark, out, "hourly", hourly).select(*C.CONVO_KEY, "cleaned_name", "sender_name", "hour", "msg_count")


def sentiment_distribution_report(spark: SparkSession, root: str, fields=("pos", "neg", "compound"), out: str | None = None, **settings) -> DataFrame:
    """Density curves of every comparable conversation, written under one folder per owner and cleaned name."""
    out = out or default_out(spark, "distribution", root, fields=list(fields), **settings)
    curves = AN.distribution_curves(spark, root, fields, **settings)
    # Curves are moved as arrays and become points only where they are written.
    _run_job(spark, out, {"curves": lambda p: _write_by_name(curves, p, expand=K.points)})
    return _read_by_name(spark, out, "curves", K.points(curves)).select(
        *C.CONVO_KEY, "cleaned_name", "side", "cohort", "field", "point", "x", "density"
    )


def volume_race_frames(spark: SparkSession, root: str, top_n: int = 8, steps: int = 10, period_days: int = 30,
                       out: str | None = None, start=None, end=None) -> DataFrame:
    """Racing-bar frames per owner, written partitioned by owner; ``start`` and ``end`` bound the local time."""
    bounds = {k: v for k, v in (("start", start), ("end", end)) if v is not None}
    out = out or default_out(spark, "race", root, top_n=top_n, steps=steps, period_days=period_days, **bounds)
    frames = AN.volume_race_frames(spark, root, top_n, steps, period_days, **bounds)
    _run_job(spark, out, {
        "frames": lambda p: _write(frames, p, "owner_id", sort=["owner_id", "frame_time", "rank"], spread=["convo_id"])
    })
    return read_latest(spark, out, "frames", frames.schema).select("owner_id", "frame_time", "convo_id", "label", "chars", "rank")
