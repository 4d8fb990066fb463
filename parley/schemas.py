"""Declared schemas of the input tables.  Inputs are always read with these, never inferred."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ARCHIVES = StructType(
    [
        StructField("owner_id", LongType()),
        StructField("owner_name", StringType()),
        StructField("fb_root", StringType()),
        StructField("ig_root", StringType()),
        StructField("tz", StringType()),
    ]
)

THREAD_FILES = StructType(
    [
        StructField("file_path", StringType()),
        StructField("owner_id", LongType()),
        StructField("title", StringType()),
        StructField("is_still_participant", BooleanType()),
        StructField("thread_type", StringType()),
        StructField("thread_path", StringType()),
        StructField("participants", ArrayType(StructType([StructField("name", StringType())]))),
        StructField("modified_at", TimestampType()),
    ]
)

_MEDIA = ArrayType(
    StructType([StructField("uri", StringType()), StructField("creation_timestamp", LongType())])
)
_URIS = ArrayType(StructType([StructField("uri", StringType())]))

# Fields of one element of a thread file's ``messages`` list.
MESSAGE_FIELDS = StructType(
    [
        StructField("sender_name", StringType()),
        StructField("timestamp_ms", LongType()),
        StructField("content", StringType()),
        StructField("type", StringType()),
        StructField("is_unsent", BooleanType()),
        StructField(
            "reactions",
            ArrayType(StructType([StructField("reaction", StringType()), StructField("actor", StringType())])),
        ),
        StructField("photos", _MEDIA),
        StructField("videos", _MEDIA),
        StructField("audio_files", _MEDIA),
        StructField("files", _URIS),
        StructField("gifs", _URIS),
        StructField("share", StructType([StructField("link", StringType()), StructField("share_text", StringType())])),
        StructField("sticker", StructType([StructField("uri", StringType())])),
        StructField("call_duration", DoubleType()),
        StructField("missed", BooleanType()),
    ]
)

EXPORT_MESSAGES = StructType(
    [
        StructField("owner_id", LongType()),
        StructField("file_path", StringType()),
        StructField("msg_seq", IntegerType()),
    ]
    + list(MESSAGE_FIELDS.fields)
)

LINK_OVERRIDES = StructType(
    [
        StructField("owner_id", LongType()),
        StructField("fb_path", StringType()),
        StructField("fb_name", StringType()),
        StructField("ig_path", StringType()),
        StructField("ig_name", StringType()),
    ]
)

LEXICON = StructType([StructField("token", StringType()), StructField("valence", DoubleType())])

NAME_SCORES = StructType([StructField("name", StringType()), StructField("pgf", DoubleType())])

# Phrases beside the lexicon; only jobs that name them read this table.
SENTIMENT_RULES = StructType([StructField("phrase", StringType()), StructField("rule", StringType()), StructField("weight", DoubleType())])

TABLES = {
    "archives": ARCHIVES,
    "thread_files": THREAD_FILES,
    "export_messages": EXPORT_MESSAGES,
    "link_overrides": LINK_OVERRIDES,
    "lexicon": LEXICON,
    "name_scores": NAME_SCORES,
}
