"""Activity analytics: eligibility gates, speaker and reaction summaries, hourly profiles,
character ratios and rankings.

Per-conversation measures are built from the (conversation, sender) totals, which come
from the one partial aggregate of the message table; rankings are windows per owner over
conversation rows, never over messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.ordering import join_null_safe
from parley.operators.conversations import CONVO_KEY

HOURS = 24


def filter_conversations(
    convos: DataFrame,
    owners: DataFrame,
    min_msgs: int = 50,
    min_speakers: int = 2,
    no_groupchats: bool = False,
    require_owner: bool = False,
) -> DataFrame:
    """Conversations with at least ``min_msgs`` messages and ``min_speakers`` speakers."""
    cond = (F.col("msg_count") >= min_msgs) & (F.size("speakers") >= min_speakers)
    if no_groupchats:
        cond = cond & ~F.col("is_group")
    out = convos.where(cond)
    if require_owner:
        out = out.join(owners, "owner_id").where(F.array_contains("speakers", F.col("owner_name"))).drop("owner_name")
    return out


def filter_date_range(messages: DataFrame, start=None, end=None) -> DataFrame:
    """Messages with start <= local_ts <= end; a missing bound does not limit.

    Bounds are local wall-clock values; a date as ``end`` means its midnight.  With any
    bound set, rows without a local time are dropped.
    """
    out = messages
    if start is not None:
        out = out.where(F.col("local_ts") >= F.lit(start).cast("timestamp_ntz"))
    if end is not None:
        out = out.where(F.col("local_ts") <= F.lit(end).cast("timestamp_ntz"))
    return out


def lookup_conversation(convos: DataFrame, names: DataFrame) -> DataFrame:
    """Conversations whose convo_name equals the owner's wanted name exactly (case, spaces, accents)."""
    wanted = names.select("owner_id", F.col("name").alias("convo_name"))
    return convos.join(wanted, ["owner_id", "convo_name"], "left_semi").select(*CONVO_KEY, "convo_name", "speakers")


def speaker_summary(conv_stats: DataFrame) -> DataFrame:
    """Twelve activity measures per conversation and sender; call minutes rounded half to even."""
    return conv_stats.select(
        *CONVO_KEY,
        "sender_name",
        *[F.col(c).cast("long").alias(c) for c in (
            "msg_count", "links", "stickers", "gif_msgs", "chars", "photos", "videos", "files",
            "audio_files", "calls", "missed_calls",
        )],
        F.coalesce(F.bround(F.col("call_seconds") / 60.0, 1), F.lit(0.0)).alias("call_minutes"),
    )


def explode_reactions(conv_messages: DataFrame) -> DataFrame:
    """Long reaction table: one row per message and actor, the actor's last entry winning."""
    return conv_messages.where(F.col("reactions").isNotNull()).select(
        "owner_id", "source", "box", "folder", "part", "msg_seq", "convo_id", "sender_name",
        F.explode("reactions").alias("r"),
    ).select(
        "owner_id", "source", "box", "folder", "part", "msg_seq", "convo_id", "sender_name",
        F.col("r.actor").alias("actor"), F.col("r.reaction").alias("reaction"),
    )


def reaction_summary(reactions: DataFrame) -> DataFrame:
    """Per conversation, sender and actor: number of the sender's messages that actor reacted to."""
    return reactions.groupBy(*CONVO_KEY, "sender_name", "actor").agg(F.count(F.lit(1)).alias("n_reacted"))


def actor_column(actor: Column) -> Column:
    """Column name of an actor in the wide reaction table: lower case, spaces as '_', plus '_reactions'."""
    return F.concat(F.regexp_replace(F.lower(actor), " ", "_"), F.lit("_reactions"))


def reaction_pivot(reactions: DataFrame, actors: list[str]) -> DataFrame:
    """Wide table: one row per message, one emoji column per listed actor column name.

    The caller chooses the actors (typically one conversation's); a pivot over every actor
    of every archive would have an unbounded number of columns.
    """
    return (
        reactions.withColumn("_actor_col", actor_column(F.col("actor")))
        .groupBy(*CONVO_KEY, "source", "box", "folder", "part", "msg_seq", "sender_name")
        .pivot("_actor_col", actors)
        .agg(F.max("reaction"))
    )


def reaction_map(reactions: DataFrame) -> DataFrame:
    """Per message: map from actor column name to emoji.

    Actors whose names give the same column name share an entry; the largest emoji stays, as
    in ``reaction_pivot``.
    """
    message = [*CONVO_KEY, "source", "box", "folder", "part", "msg_seq", "sender_name"]
    cells = reactions.groupBy(*message, actor_column(F.col("actor")).alias("column")).agg(F.max("reaction").alias("reaction"))
    return cells.groupBy(*message).agg(F.map_from_entries(F.collect_list(F.struct("column", "reaction"))).alias("reactions"))


def hourly_profile(senders: DataFrame, counts: DataFrame) -> DataFrame:
    """Exactly 24 rows per (conversation, sender): messages per local hour, zeros included.

    ``senders`` lists every (conversation, sender) with at least one message; ``counts``
    holds (conversation, sender, hour, n) for the hours that have messages.
    """
    hours = F.sequence(F.lit(0), F.lit(HOURS - 1))
    grid = senders.select(*CONVO_KEY, "sender_name", F.explode(hours).alias("hour"))
    return join_null_safe(grid, counts, [*CONVO_KEY, "sender_name", "hour"], "left").select(
        *CONVO_KEY,
        "sender_name",
        "hour",
        F.concat(F.col("hour").cast("string"), F.lit(":00")).alias("hour_label"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("msg_count"),
    )


def char_ratio(conv_stats: DataFrame, convos: DataFrame, owners: DataFrame, no_groupchats: bool = True, min_msgs: int = 200) -> DataFrame:
    """others_chars / (owner_chars * (speakers - 1)) for eligible conversations; null when the divisor is 0."""
    eligible = convos.join(owners, "owner_id").where(
        F.array_contains("speakers", F.col("owner_name")) & (F.col("msg_count") > F.lit(min_msgs) * F.size("speakers"))
    )
    if no_groupchats:
        eligible = eligible.where(~F.col("is_group"))
    per = conv_stats.join(owners, "owner_id").groupBy(*CONVO_KEY).agg(
        F.sum(F.when(F.col("sender_name") == F.col("owner_name"), F.col("chars")).otherwise(0)).alias("owner_chars"),
        F.sum(F.when(F.col("sender_name").eqNullSafe(F.col("owner_name")), 0).otherwise(F.col("chars"))).alias("others_chars"),
    )
    t = eligible.join(per, CONVO_KEY, "left").select(
        *CONVO_KEY,
        "convo_name",
        F.coalesce("owner_chars", F.lit(0)).cast("long").alias("owner_chars"),
        F.coalesce("others_chars", F.lit(0)).cast("long").alias("others_chars"),
        F.size("speakers").alias("speakers"),
    )
    divisor = F.col("owner_chars") * (F.col("speakers") - 1)
    return t.withColumn("ratio", F.when(divisor != 0, F.col("others_chars") / divisor))


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    w = Window.partitionBy("owner_id").orderBy(*order, F.col("convo_id").asc())
    out = df.withColumn("rank", F.row_number().over(w))
    return out.where(F.col("rank") <= n) if n >= 1 else out


def top_by_message_count(convos: DataFrame, n: int = 100, no_groupchats: bool = False) -> DataFrame:
    """Each owner's conversations by message count, largest first; n < 1 keeps all."""
    src = convos.where(~F.col("is_group")) if no_groupchats else convos
    return _ranked(src, [F.col("msg_count").desc()], n).select("owner_id", "rank", "convo_id", "convo_name", "msg_count")


def rank_by_char_ratio(ratios: DataFrame, desc: bool = True, n: int = 100) -> DataFrame:
    """Eligible conversations ranked by ratio in either direction; null ratios left out."""
    order = F.col("ratio").desc() if desc else F.col("ratio").asc()
    return _ranked(ratios.where(F.col("ratio").isNotNull()), [order], n).select(
        "owner_id", "rank", "convo_id", "convo_name", "ratio"
    )


def char_ratio_extremes(ratios: DataFrame, k: int = 20) -> DataFrame:
    """The k lowest and k highest ratios per owner, with their true ascending rank."""
    ranked = _ranked(ratios.where(F.col("ratio").isNotNull()), [F.col("ratio").asc()], 0)
    total = F.count(F.lit(1)).over(Window.partitionBy("owner_id"))
    return (
        ranked.withColumn("_total", total)
        .where((F.col("rank") <= k) | (F.col("rank") > F.col("_total") - k))
        .select("owner_id", "rank", "convo_id", "convo_name", "ratio")
    )


def busiest_conversations_report(top: DataFrame, ratios: DataFrame) -> DataFrame:
    """Top conversations by message count with their character ratio (null where not eligible)."""
    return top.join(ratios.select(*CONVO_KEY, "ratio"), CONVO_KEY, "left").select(
        "owner_id", "rank", "convo_id", "convo_name", "msg_count", "ratio"
    )


def reply_behaviour(ordered: DataFrame, gap_hours: float = 12) -> DataFrame:
    """Per conversation and sender: messages, sessions started, replies and the median reply delay.

    A session starts at a conversation's first message and after every silence longer than
    ``gap_hours``; a reply is any other message that follows another sender's.  Each message
    meets the one before it by a join on their numbers, so a hot conversation is spread over tasks.
    """
    rows = ordered.where(F.col("timestamp_ms").isNotNull()).select(*CONVO_KEY, "msg_order", "sender_name", "timestamp_ms")
    before = rows.select(
        *CONVO_KEY, (F.col("msg_order") + 1).alias("msg_order"), F.col("sender_name").alias("_from"), F.col("timestamp_ms").alias("_at")
    )
    wait = F.col("timestamp_ms") - F.col("_at")
    starts = wait.isNull() | (wait > gap_hours * 3_600_000)
    reply = ~starts & ~F.col("sender_name").eqNullSafe(F.col("_from"))
    return rows.join(before, [*CONVO_KEY, "msg_order"], "left").groupBy(*CONVO_KEY, "sender_name").agg(
        F.count(F.lit(1)).alias("msg_count"),
        F.count_if(starts).alias("sessions_started"),
        F.count_if(reply).alias("replies"),
        (F.median(F.when(reply, wait)) / 1000).alias("median_reply_s"),
    )


def characteristic_words(messages: DataFrame, convos: DataFrame, top_n: int = 20) -> DataFrame:
    """The words that set each of ``convos`` apart from its owner's others: uses * ln(all / containing).

    A word is a run of letters in lower case.  Words that all of an owner's conversations
    contain score 0 and are left out.
    """
    word = F.explode(F.split("text", r"\P{L}+")).alias("word")
    words = messages.join(convos, CONVO_KEY, "left_semi").select(*CONVO_KEY, word).where("word <> ''")
    uses = words.groupBy(*CONVO_KEY, F.lower("word").alias("word")).agg(F.count(F.lit(1)).alias("uses"))
    found = uses.groupBy("owner_id", "word").agg(F.count(F.lit(1)).alias("_found"))
    total = convos.groupBy("owner_id").agg(F.count(F.lit(1)).alias("_total"))
    score = F.round(F.col("uses") * F.log(F.col("_total") / F.col("_found")), 6)
    scored = uses.join(found, ["owner_id", "word"]).join(total, "owner_id").withColumn("score", score).where("score > 0")
    order = Window.partitionBy(*CONVO_KEY).orderBy(F.desc("score"), F.desc("uses"), "word")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n).select(
        *CONVO_KEY, "rank", "word", "uses", "score"
    )
