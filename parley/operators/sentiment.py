"""Sentiment per sender and period: documents, eligibility, scoring and the affect table,
plus the read-outs over it (weighted means, owner/others split, cohorts, quadrant)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.operators import vader
from parley.functions.ordering import join_null_safe
from parley.operators.conversations import CONVO_KEY, message_order_key

DOC_KEY = [*CONVO_KEY, "sender_name", "period_start"]
SCORES = ["pos", "neg", "neu", "compound"]


def eligible_for_sentiment(convos: DataFrame, owners: DataFrame, min_msgs: int = 100) -> DataFrame:
    """Conversations where the owner speaks and that have at least ``min_msgs`` messages."""
    return (
        convos.join(owners, "owner_id")
        .where(F.array_contains("speakers", F.col("owner_name")) & (F.col("msg_count") >= min_msgs))
        .select(*CONVO_KEY)
    )


def document_sizes(activity: DataFrame, period_days: int = 7, min_period_char: int = 500) -> DataFrame:
    """Length of each sender's text per N-day period (DOC_KEY, anchor, text_len), where it is long enough.

    ``activity`` has CONVO_KEY, sender_name, timestamp_ms, day and chars of every message with a text and a
    local time.  Periods are anchored at the local day of the sender's first such message in the
    conversation.  The texts of a period are joined by one space, so their lengths are enough to tell
    which documents exist, before any text is moved.
    """
    keys = [*CONVO_KEY, "sender_name"]
    days = activity.groupBy(*keys, "day").agg(F.min("timestamp_ms").alias("first"), F.sum(F.col("chars") + 1).alias("chars"))
    # One row for each day, so a sender's rows are bounded by the time span.
    days = days.withColumn("anchor", F.min_by("day", "first").over(Window.partitionBy(*keys)))
    sizes = days.groupBy(*keys, _period_start(F.col("day"), period_days).alias("period_start"), "anchor").agg(
        (F.sum("chars") - 1).cast("int").alias("text_len")
    )
    return sizes.where(F.col("text_len") >= min_period_char)


def _period_start(day: Column, period_days: int) -> Column:
    days = F.floor(F.datediff(day, F.col("anchor")) / F.lit(period_days)) * period_days
    return F.to_timestamp_ntz(F.date_add(F.col("anchor"), days.cast("int")))


def period_documents(conv_messages: DataFrame, sizes: DataFrame, period_days: int = 7, min_period_char: int = 500) -> DataFrame:
    """Each sender's non-empty texts per N-day period, joined by one space in message order.

    ``sizes`` are rows of ``document_sizes``; senders without a row are left out, and is_owner and
    exclude_convo are passed on if present.  Repeated messages count once.  A document is
    bounded by one sender's period.
    """
    keys = [*CONVO_KEY, "sender_name"]
    passed = [c for c in ("is_owner", "exclude_convo") if c in sizes.columns]
    texts = conv_messages.where(
        F.col("text").isNotNull() & (F.col("text") != "") & F.col("local_ts").isNotNull()
    ).select(*keys, "local_ts", "text", message_order_key().alias("order_key"))
    senders = sizes.select(*keys, "anchor", *passed).distinct()
    parts = F.sort_array(F.collect_list(F.struct("order_key", "text")))
    once = F.filter("_parts", lambda p, k: (k == 0) | (p["order_key"] != F.get("_parts", k - 1)["order_key"]))
    docs = (
        join_null_safe(texts, senders, keys)
        .groupBy(*keys, _period_start(F.to_date("local_ts"), period_days).alias("period_start"), *passed)
        .agg(parts.alias("_parts"))
        .select(*DOC_KEY, F.array_join(F.transform(once, lambda p: p["text"]), " ").alias("text"), *passed)
        .withColumn("text_len", F.length("text").cast("int"))
    )
    return docs.where(F.col("text_len") >= min_period_char)


def sentiment_eligibility(docs: DataFrame, owners: DataFrame, min_periods: int = 5) -> DataFrame:
    """Drop conversations without owner documents; with fewer than ``min_periods`` owner documents
    keep only the owner's rows, flagged ``exclude_convo``."""
    t = docs.join(owners, "owner_id").withColumn("is_owner", F.coalesce(F.col("sender_name") == F.col("owner_name"), F.lit(False)))
    per = t.groupBy(*CONVO_KEY).agg(F.count_if("is_owner").alias("_owner_docs"))
    return (
        t.join(per, CONVO_KEY)
        .where(F.col("_owner_docs") > 0)
        .withColumn("exclude_convo", F.col("_owner_docs") < min_periods)
        .where(F.col("is_owner") | ~F.col("exclude_convo"))
        .drop("_owner_docs", "owner_name")
    )


def score_sentiment(docs: DataFrame, lexicon: DataFrame, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """Add neg, neu, pos and compound to each sender-period document (one row per DOC_KEY).

    Scoring is Spark column work over exploded tokens and a lexicon join; see
    ``parley.operators.vader``.  The text is dropped unless ``keep_text``.
    """
    return vader.score_documents(docs, lexicon, DOC_KEY, text_col, keep_text)


def attach_conversation(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add convo_name, is_group and name_gender of each row's conversation."""
    return rows.join(conversations.select(*CONVO_KEY, "convo_name", "is_group", "name_gender"), CONVO_KEY)


def build_affect_table(docs: DataFrame, conversations: DataFrame, lexicon: DataFrame, exclude_txt: bool = True) -> DataFrame:
    """Scored sender-period rows with conversation attributes.

    ``docs`` are the documents that passed ``sentiment_eligibility``, so dropped ones are never tokenised.
    """
    scored = score_sentiment(docs, lexicon, keep_text=not exclude_txt)
    out = attach_conversation(scored, conversations)
    return out.select(
        *DOC_KEY, "neg", "neu", "pos", "compound", "text_len", "exclude_convo", "convo_name", "is_group",
        "name_gender", (F.lit(None).cast("string") if exclude_txt else F.col("text")).alias("text"),
    )


def with_side(affect: DataFrame, owners: DataFrame) -> DataFrame:
    return affect.join(owners, "owner_id").withColumn(
        "side", F.when(F.col("sender_name") == F.col("owner_name"), "owner").otherwise("others")
    ).drop("owner_name")


def split_owner_others(affect: DataFrame, owners: DataFrame, no_groupchats: bool = True, drop_excluded: bool = True) -> DataFrame:
    """Label rows 'owner' or 'others' after optional group and exclusion filters."""
    t = affect
    if no_groupchats:
        t = t.where(~F.col("is_group"))
    if drop_excluded:
        t = t.where(~F.col("exclude_convo"))
    return with_side(t, owners)


def owner_filtered(affect: DataFrame, owners: DataFrame, filter_user: bool = True, no_groupchats: bool = True) -> DataFrame:
    """Rows of one side (the owner's when ``filter_user``, else everyone else's); exclude_convo rows stay."""
    t = affect.where(~F.col("is_group")) if no_groupchats else affect
    t = t.join(owners, "owner_id")
    is_owner = F.coalesce(F.col("sender_name") == F.col("owner_name"), F.lit(False))
    return t.where(is_owner if filter_user else ~is_owner).drop("owner_name")


def weighted_sentiment(rows: DataFrame) -> DataFrame:
    """Per conversation, each score's mean weighted by document length."""
    return rows.groupBy(*CONVO_KEY).agg(
        *[(F.sum(F.col(s) * F.col("text_len")) / F.sum("text_len")).alias(f"{s}_weighted_avg") for s in SCORES]
    )


def label_cohort(affect: DataFrame, owners: DataFrame, chosen: DataFrame) -> DataFrame:
    """For each owner's chosen conversation: every non-excluded affect row of the owner as 'convo' or
    'Population', per side.  Owners whose others side lacks either cohort give no rows."""
    t = with_side(affect.where(~F.col("exclude_convo")), owners).join(
        chosen.select("owner_id", F.col("convo_id").alias("_chosen")), "owner_id"
    )
    t = t.withColumn("cohort", F.when(F.col("convo_id") == F.col("_chosen"), "convo").otherwise("Population"))
    ok = (
        t.where(F.col("side") == "others")
        .groupBy("owner_id")
        .agg(F.count_distinct("cohort").alias("_k"))
        .where(F.col("_k") == 2)
        .select("owner_id")
    )
    return t.join(ok, "owner_id", "left_semi").drop("_chosen")


def sentiment_quadrant(affect: DataFrame, owners: DataFrame) -> DataFrame:
    """Mean pos and neg per conversation for the owner, and per person across conversations for others."""
    t = split_owner_others(affect, owners, True, True)
    mine = t.where(F.col("side") == "owner").groupBy("owner_id", F.col("convo_id").alias("group_key")).agg(
        F.first("convo_name").alias("name"), F.avg("pos").alias("pos"), F.avg("neg").alias("neg"),
        F.min("name_gender").alias("name_gender"),
    )
    theirs = t.where(F.col("side") == "others").groupBy("owner_id", F.col("sender_name").alias("group_key")).agg(
        F.first("sender_name").alias("name"), F.avg("pos").alias("pos"), F.avg("neg").alias("neg"),
        F.min("name_gender").alias("name_gender"),
    )
    return mine.select("owner_id", F.lit("owner").alias("side"), "group_key", "name", "pos", "neg", "name_gender").unionByName(
        theirs.select("owner_id", F.lit("others").alias("side"), "group_key", "name", "pos", "neg", "name_gender")
    )
