"""Conversations: thread-to-conversation mapping, sender names, and the conversation table.

The message table is aggregated once per (thread, sender); conversation-level results
are then built from those small partial results.  Because a sender's final name depends
only on its thread (platform aliasing) and its conversation (unknown-person label),
grouping by raw thread sender first and renaming afterwards gives the same totals as
renaming every message, without joining the large table to conversation metadata.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions import time as T
from parley.functions.ordering import time_slice, number_within_groups
from parley.functions.text import display_label, sanitise_name
from parley.sources.exports import FACEBOOK, INSTAGRAM, THREAD_KEY

CONVO_KEY = ["owner_id", "convo_id"]
UNKNOWN_PERSON = "Unknown Person #"
# Name-probability cut-offs: below MALE_BELOW is 'Male', above FEMALE_ABOVE is 'Female'.
MALE_BELOW = 0.15
FEMALE_ABOVE = 0.85


def message_order_key() -> Column:
    """Sort key of message order within a conversation: timestamp (nulls last), source, part, position."""
    return F.struct(
        F.col("timestamp_ms").isNull().alias("no_ts"),
        F.col("timestamp_ms").alias("timestamp_ms"),
        F.col("source").alias("source"),
        F.col("part").alias("part"),
        F.col("msg_seq").alias("msg_seq"),
    )


_SUMMED = (
    "msg_count", "links", "stickers", "gif_msgs", "chars", "photos", "videos", "files", "audio_files",
    "calls", "missed_calls", "call_seconds",
)


def message_measures(messages: DataFrame) -> DataFrame:
    """What each message adds to every total, with its thread, raw sender, local day and hour.

    Per-sender totals, hourly, weekly and period volumes all add these rows up.  Few messages of a
    sender share an hour, so sums by hour would hardly be fewer rows, but need a shuffle of them all.
    """
    return messages.select(
        *THREAD_KEY, "sender_name", F.to_date("local_ts").alias("day"), "hour_of_day", "timestamp_ms", "part", "msg_seq",
        F.lit(1).alias("msg_count"),
        F.col("share_link").isNotNull().cast("int").alias("links"),
        F.col("sticker_path").isNotNull().cast("int").alias("stickers"),
        F.col("gifs").isNotNull().cast("int").alias("gif_msgs"),
        F.col("text_len").alias("chars"),
        "photos", "videos", "files", "audio_files",
        F.coalesce("call", F.lit(False)).cast("int").alias("calls"),
        F.coalesce("missed_call", F.lit(False)).cast("int").alias("missed_calls"),
        F.col("call_duration").alias("call_seconds"),
    )


def thread_sender_stats(measures: DataFrame) -> DataFrame:
    """Per (thread, raw sender) totals, with the order key and time of the first message.

    Within a thread the order key is one number: 64 bits of time, 31 of the part and 32 of the position.
    Spark keeps the least number in a hash table, while the least struct would need all rows sorted.
    """
    last = F.lit(2**63 - 1)
    shift = F.lit(Decimal(2**63)).cast("decimal(19,0)")
    place = F.shiftleft(F.coalesce(F.col("part"), F.lit(0)).cast("long"), 32) + F.coalesce(F.col("msg_seq"), F.lit(-(2**31))) + F.lit(2**31)
    number = F.coalesce(F.col("timestamp_ms"), last).cast("decimal(19,0)") * shift + place.cast("decimal(19,0)")
    sums = measures.groupBy(*THREAD_KEY, "sender_name").agg(
        *[F.sum(c).alias(c) for c in _SUMMED],
        F.min("timestamp_ms").alias("timestamp_ms"),
        F.min(number).alias("_first"),
    )
    rest = (F.col("_first") - F.coalesce(F.col("timestamp_ms"), last).cast("decimal(19,0)") * shift).cast("long")
    first = sums.withColumn("part", F.shiftright(rest, 32).cast("int")).withColumn(
        "msg_seq", (rest.bitwiseAND(F.lit(2**32 - 1)) - F.lit(2**31)).cast("int")
    )
    return first.select(
        *THREAD_KEY, "sender_name", *_SUMMED, message_order_key().alias("first_key"), T.instant(F.col("timestamp_ms")).alias("first_ts")
    )


def reconciled_name(name: Column) -> Column:
    """Instagram alias replaced by the Facebook name, where the conversation has one."""
    return F.when(F.col("alias_from").isNotNull() & (name == F.col("alias_from")), F.col("alias_to")).otherwise(name)


def final_sender(name: Column) -> Column:
    """Reconciled name, with an empty name replaced by the conversation's unknown-person label."""
    r = reconciled_name(name)
    return F.when((r == "") & F.col("unknown_label").isNotNull(), F.col("unknown_label")).otherwise(r)


def with_aliases(thread_links: DataFrame, aliases: DataFrame) -> DataFrame:
    return thread_links.join(aliases, CONVO_KEY, "left").select(
        *THREAD_KEY,
        "convo_id",
        "linked",
        F.when(F.col("source") == INSTAGRAM, F.col("alias_from")).alias("alias_from"),
        F.when(F.col("source") == INSTAGRAM, F.col("alias_to")).alias("alias_to"),
    )


def label_unknown_senders(stats: DataFrame, thread_links: DataFrame, aliases: DataFrame) -> DataFrame:
    """Conversations with an empty sender after reconciliation, numbered per owner by convo_id.

    Those with more than two messages get 'Unknown Person #k'; the others keep the empty
    name and get a null label.  The numbering window runs over conversations, not messages.
    """
    mapped = stats.join(with_aliases(thread_links, aliases), THREAD_KEY)
    per_convo = mapped.groupBy(*CONVO_KEY).agg(
        F.sum("msg_count").alias("msg_count"),
        F.bool_or(reconciled_name(F.col("sender_name")) == "").alias("has_empty"),
    )
    flagged = per_convo.where("has_empty").drop("has_empty")
    big = flagged.where(F.col("msg_count") > 2).withColumn(
        "k", F.row_number().over(Window.partitionBy("owner_id").orderBy("convo_id"))
    )
    return flagged.join(big.select(*CONVO_KEY, "k"), CONVO_KEY, "left").select(
        *CONVO_KEY,
        "msg_count",
        F.when(F.col("k").isNotNull(), F.concat(F.lit(UNKNOWN_PERSON), F.col("k").cast("string"))).alias("label"),
    )


def thread_map(thread_links: DataFrame, aliases: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per thread: its conversation, sender alias and unknown-person label."""
    return with_aliases(thread_links, aliases).join(
        labels.select(*CONVO_KEY, F.col("label").alias("unknown_label")), CONVO_KEY, "left"
    )


def conversation_table(stats: DataFrame, tmap: DataFrame) -> DataFrame:
    """Message count, start time, speakers in order of first message, and group flag.

    Conversations with fewer than two messages are dropped.
    """
    per_sender = (
        stats.join(tmap, THREAD_KEY)
        .withColumn("speaker", final_sender(F.col("sender_name")))
        .groupBy(*CONVO_KEY, "speaker")
        .agg(F.sum("msg_count").alias("n"), F.min("first_key").alias("first_key"), F.min("first_ts").alias("first_ts"))
    )
    named = F.col("speaker").isNotNull() & (F.col("speaker") != "")
    return (
        per_sender.groupBy(*CONVO_KEY)
        .agg(
            F.sum("n").alias("msg_count"),
            F.min("first_ts").alias("start_time"),
            F.array_sort(F.collect_list(F.when(named, F.struct("first_key", "speaker")))).alias("_ordered"),
            F.count("speaker").alias("_senders"),
        )
        .where(F.col("msg_count") >= 2)
        .select(
            *CONVO_KEY,
            "msg_count",
            "start_time",
            F.transform("_ordered", lambda s: s["speaker"]).alias("speakers"),
            (F.col("_senders") > 2).alias("is_group"),
        )
    )


def with_final_senders(messages: DataFrame) -> DataFrame:
    """Messages that carry their row of the thread map, with final sender names (aliases applied to actors too)."""
    actors = F.transform(
        F.col("reactions"),
        lambda r: F.struct(reconciled_name(r["actor"]).alias("actor"), r["reaction"].alias("reaction")),
    )
    return messages.withColumn("reactions", actors).withColumn("sender_name", final_sender(F.col("sender_name"))).drop(
        "alias_from", "alias_to", "unknown_label"
    )


def conversation_messages(messages: DataFrame, tmap: DataFrame) -> DataFrame:
    """Messages with their convo_id and final sender names."""
    return with_final_senders(messages.join(tmap.drop("linked"), THREAD_KEY))


def ordered_messages(conv_messages: DataFrame) -> DataFrame:
    """msg_order = 1..n per conversation in message order; hot conversations are split across tasks."""
    order = [
        F.col("timestamp_ms").asc_nulls_last(),
        F.col("source").asc(),
        F.col("part").asc(),
        F.col("msg_seq").asc(),
    ]
    return number_within_groups(conv_messages, CONVO_KEY, time_slice(F.col("timestamp_ms")), order, "msg_order")


def merge_platforms(thread_links: DataFrame, thread_counts: DataFrame, meta: DataFrame) -> DataFrame:
    """One row per conversation: threads, messages, active if any thread is, Facebook title first."""
    t = thread_links.join(thread_counts, THREAD_KEY, "left").join(meta, THREAD_KEY, "left")
    fb_title = F.max(F.when(F.col("source") == FACEBOOK, F.col("title")))
    ig_title = F.max(F.when(F.col("source") == INSTAGRAM, F.col("title")))
    merged = t.groupBy(*CONVO_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("n_threads"),
        F.coalesce(F.sum("n_messages"), F.lit(0)).cast("long").alias("n_messages"),
        F.bool_or("is_active").alias("is_active"),
        fb_title.alias("fb_title"),
        ig_title.alias("ig_title"),
    )
    title = (
        F.when(F.length("fb_title") > 0, F.col("fb_title"))
        .when(F.col("ig_title").isNotNull(), F.col("ig_title"))
        .otherwise(F.col("fb_title"))
    )
    return merged.select(*CONVO_KEY, "n_threads", "n_messages", "is_active", title.alias("title"))


def fallback_title(convos: DataFrame, merged: DataFrame, archives: DataFrame) -> DataFrame:
    """convo_name: the merged title, or the non-owner speakers joined by ', ' when it is empty."""
    owners = archives.select("owner_id", "owner_name")
    t = convos.join(merged.select(*CONVO_KEY, "title"), CONVO_KEY, "left").join(owners, "owner_id", "left")
    untitled = F.col("title").isNull() | (F.col("title") == "")
    others = F.array_join(F.filter("speakers", lambda s: ~s.eqNullSafe(F.col("owner_name"))), ", ")
    return t.select(
        *CONVO_KEY, F.when(untitled, others).otherwise(F.col("title")).alias("convo_name"), untitled.alias("untitled")
    )


def name_gender(named: DataFrame, name_scores: DataFrame) -> DataFrame:
    """pgf of the lower-cased name, else of its first word; and a three-way label.

    Both lookups are equi-joins; Spark broadcasts the score table when its measured size
    is under the broadcast threshold and shuffles otherwise.
    """
    scores = name_scores.select(F.col("name").alias("_n"), F.col("pgf").alias("_pgf"))
    low = F.lower(F.col("convo_name"))
    t = named.select(*CONVO_KEY, low.alias("_full"), F.split(low, " ", 2)[0].alias("_first"))
    full = t.join(scores, t["_full"] == scores["_n"], "left").select(*CONVO_KEY, "_first", F.col("_pgf").alias("_p1"))
    scores2 = name_scores.select(F.col("name").alias("_n"), F.col("pgf").alias("_pgf"))
    both = full.join(scores2, full["_first"] == scores2["_n"], "left")
    pgf = F.coalesce(F.col("_p1"), F.col("_pgf"))
    label = F.when(pgf < MALE_BELOW, "Male").when(pgf > FEMALE_ABOVE, "Female").otherwise("Uncertain")
    return both.select(*CONVO_KEY, pgf.alias("pgf"), label.alias("name_gender"))


def sanitise_names(named: DataFrame, convos: DataFrame) -> DataFrame:
    """Path-safe ASCII folder name per conversation, for per-conversation report folders."""
    t = named.join(convos.select(*CONVO_KEY, "speakers"), CONVO_KEY)
    fallback = F.array_join(F.filter("speakers", lambda s: ~s.eqNullSafe(F.col("convo_name"))), ", ")
    return t.select(*CONVO_KEY, sanitise_name(F.col("convo_name"), fallback, F.col("convo_id")).alias("cleaned_name"))


def display_labels(named: DataFrame) -> DataFrame:
    return named.select(*CONVO_KEY, display_label(F.col("convo_name")).alias("label"))


def build_conversations(
    convos: DataFrame, named: DataFrame, merged: DataFrame, genders: DataFrame, cleaned: DataFrame
) -> DataFrame:
    """The conversation table every analytic starts from; keyed by convo_id, never by title."""
    return (
        convos.join(named.select(*CONVO_KEY, "convo_name"), CONVO_KEY)
        .join(cleaned, CONVO_KEY)
        .join(merged.select(*CONVO_KEY, "is_active"), CONVO_KEY, "left")
        .join(genders, CONVO_KEY, "left")
        .select(
            *CONVO_KEY, "convo_name", "cleaned_name", "speakers", "start_time", "is_active", "is_group",
            "msg_count", "pgf", "name_gender",
        )
    )
