"""Unite several downloads of one archive into one list of messages.

Each download numbers its files and messages afresh, so a message is known by what it says, when, by
whom and in which thread.  Two equal messages within one download are two messages; the same
message in two downloads is one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.text import repair_encoding
from parley.sources.exports import FACEBOOK, INSTAGRAM, THREAD_KEY

SAME_MESSAGE = [*THREAD_KEY, "timestamp_ms", "sender_name", "major_type", "text"]
_ZIPPED_FILE = r"/your_(?:facebook_activity/messages/(inbox|archived_threads)|instagram_activity/messages/(inbox))/([^/]+)/message_[1-9][0-9]*\.json$"


def zipped_messages(messages: DataFrame) -> DataFrame:
    """Messages read from zipped downloads (owner_id, zip_path, file_path and raw fields), cleaned for merging."""
    facebook, instagram = (F.regexp_extract("file_path", _ZIPPED_FILE, k) for k in (1, 2))
    return messages.where(F.col("file_path").rlike(_ZIPPED_FILE)).select(
        "owner_id",
        F.when(facebook != "", FACEBOOK).otherwise(INSTAGRAM).alias("source"),
        F.concat(facebook, instagram).alias("box"),
        F.regexp_extract("file_path", _ZIPPED_FILE, 3).alias("folder"),
        "timestamp_ms",
        repair_encoding(F.col("sender_name")).alias("sender_name"),
        F.col("type").alias("major_type"),
        repair_encoding(F.col("content")).alias("text"),
        F.col("zip_path").alias("download"),
    )


def merge_downloads(extracted: DataFrame, zipped: DataFrame) -> DataFrame:
    """Every distinct message of any download, with the largest number of times that one download holds it.

    ``extracted`` has the columns ``SAME_MESSAGE``, ``zipped`` also ``download``; null equals null.
    ``in_extracted`` says whether the extracted files hold the message, ``downloads`` how many downloads do.
    """
    both = extracted.select(*SAME_MESSAGE, F.lit(None).cast("string").alias("download")).unionByName(zipped.select(*SAME_MESSAGE, "download"))
    # Both counts need equal messages together, so the rows move once.
    each = both.repartition(*SAME_MESSAGE).groupBy(*SAME_MESSAGE, "download").agg(F.count(F.lit(1)).alias("n"))
    return each.groupBy(*SAME_MESSAGE).agg(
        F.max("n").alias("copies"), F.bool_or(F.col("download").isNull()).alias("in_extracted"), F.count(F.lit(1)).alias("downloads")
    )
