"""Locate thread files under each archive's export roots and scan their messages.

An export root holds ``<root>/<platform folder>/messages/<box>/<folder>/message_<n>.json``.
A Facebook root contributes the boxes ``inbox`` and ``archived_threads`` under
``your_facebook_activity``; an Instagram root contributes ``inbox`` under
``your_instagram_activity``.  A thread is one folder; its files are numbered from 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.text import repair_encoding

FACEBOOK = "Facebook"
INSTAGRAM = "Instagram"
THREAD_KEY = ["owner_id", "source", "box", "folder"]

# Platform folder and the boxes read under it, per source.
_LAYOUT = {
    FACEBOOK: ("fb_root", "your_facebook_activity", "(inbox|archived_threads)"),
    INSTAGRAM: ("ig_root", "your_instagram_activity", "(inbox)"),
}


def locate_files(archives: DataFrame, thread_files: DataFrame) -> DataFrame:
    """Each thread file under a root of its own archive, with source, box, folder and part.

    Paths are compared literally up to the platform folder, so folder names need no
    escaping; files elsewhere are ignored.
    """
    roots = archives.select("owner_id", "fb_root", "ig_root")
    files = thread_files.join(roots, "owner_id")
    located = []
    for source, (root_col, platform, boxes) in _LAYOUT.items():
        prefix = F.concat(F.col(root_col), F.lit(f"/{platform}/messages/"))
        rest = F.substring(F.col("file_path"), F.length(prefix) + 1, 1 << 30)
        pattern = f"^{boxes}/([^/]+)/message_([1-9][0-9]*)\\.json$"
        located.append(
            files.where(F.col(root_col).isNotNull() & F.startswith(F.col("file_path"), prefix))
            .withColumn("_rest", rest)
            .where(F.col("_rest").rlike(pattern))
            .select(
                "file_path",
                "owner_id",
                F.lit(source).alias("source"),
                F.regexp_extract("_rest", pattern, 1).alias("box"),
                F.regexp_extract("_rest", pattern, 2).alias("folder"),
                F.regexp_extract("_rest", pattern, 3).cast("int").alias("part"),
                *[c for c in ("title", "is_still_participant", "participants", "modified_at") if c in files.columns],
            )
        )
    return located[0].unionByName(located[1])


def archives_without_root(archives: DataFrame) -> DataFrame:
    """Archives with neither export root; they cannot be read."""
    return archives.where(F.col("fb_root").isNull() & F.col("ig_root").isNull()).select("owner_id", "owner_name")


def discover_threads(located: DataFrame) -> DataFrame:
    """One row per readable thread folder with its number of files."""
    return located.groupBy(*THREAD_KEY).agg(F.count(F.lit(1)).cast("int").alias("n_files"))


def rows_of_files(rows: DataFrame, located: DataFrame, more: Sequence[str] = (), copies: bool = False) -> DataFrame:
    """One row per message of every readable thread file, with the file's thread and part.

    Files that were read twice repeat all their rows unchanged, so a row is identified by
    (file_path, msg_seq) and one row per key is kept.  The rows are dealt out by both columns
    first, so a file holding a large share of all rows is spread over many tasks, and rows are
    sorted in those bounded parts alone: keeping one row of texts per key needs a sort, and a
    scan task's many rows would spill in it.  Columns that a consumer does not use are pruned
    from the scan.  The join to the file list is left to adaptive
    execution: a broadcast when the list is small, else a sort-merge join whose skewed
    partitions are split.

    ``more`` names columns of ``located`` to add.  With ``copies``, repeated rows stay, for consumers
    that drop them later without another shuffle.
    """
    files = located.select("file_path", "owner_id", "source", "box", "folder", "part", *more)
    rows = rows.drop("owner_id")
    if not copies:
        rows = rows.repartition("file_path", "msg_seq").dropDuplicates(["file_path", "msg_seq"])
    return rows.join(files, "file_path")


def scan_messages(export_messages: DataFrame, located: DataFrame) -> DataFrame:
    """One row per message of every readable thread file, raw fields unchanged."""
    return (
        rows_of_files(export_messages, located)
        .select(
            "owner_id",
            "source",
            "box",
            "folder",
            "part",
            "msg_seq",
            "sender_name",
            "timestamp_ms",
            "content",
            "type",
            "is_unsent",
            "reactions",
            "photos",
            "videos",
            "audio_files",
            "files",
            "gifs",
            "share",
            "sticker",
            "call_duration",
            "missed",
            "file_path",
        )
    )


def scan_thread_meta(located: DataFrame) -> DataFrame:
    """Title, active flag and participants of each thread, from its highest-numbered file."""
    meta = F.struct(
        repair_encoding(F.col("title")).alias("title"),
        F.col("is_still_participant").alias("is_active"),
        F.filter(
            F.transform("participants", lambda p: repair_encoding(p["name"])), lambda n: n.isNotNull()
        ).alias("participants"),
    )
    return (
        located.groupBy(*THREAD_KEY)
        .agg(F.max_by(meta, F.col("part")).alias("m"))
        .select(*THREAD_KEY, "m.title", "m.is_active", "m.participants")
    )


def scan_link_overrides(link_overrides: DataFrame) -> DataFrame:
    """Distinct rows of the hand-edited link sheet, values exactly as given."""
    return link_overrides.select("owner_id", "fb_path", "fb_name", "ig_path", "ig_name").distinct()
