"""Activity, volume-over-time, sentiment and comparison jobs over one input folder.

Comparisons take the ``settings`` of ``affect_table``: length of the periods, least characters, periods
and messages.

Each public function takes (spark, root) plus optional parameters with the defaults of
the analysis and returns a DataFrame.  Per-thread partial aggregates of the message table
are mapped to conversations through the small thread map, so the large table is scanned
and aggregated once per job and never joined to conversation metadata.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley import schemas
from parley.operators import activity as A
from parley.operators import comparison as K
from parley.operators import conversations as C
from parley.operators import sentiment as S
from parley.operators import timeseries as TS
from parley.operators import valence as V
from parley.plans import core
from parley.plans.model import ChatModel
from parley.sources.exports import THREAD_KEY


def to_conversations(partials: DataFrame, m: ChatModel, sender: bool) -> DataFrame:
    """Attach convo_id (and the final sender name) to per-thread partials of kept conversations."""
    t = partials.join(m.tmap, THREAD_KEY)
    if sender:
        t = t.withColumn("sender_name", C.final_sender(F.col("sender_name")))
    t = t.drop("alias_from", "alias_to", "unknown_label", "linked", "source", "box", "folder")
    return t.join(m.convo_table.select(*C.CONVO_KEY), C.CONVO_KEY, "left_semi")


def _reportable(m: ChatModel) -> DataFrame:
    return A.filter_conversations(m.conversations, m.owners).select(*C.CONVO_KEY)


# ---- activity ---------------------------------------------------------------------------

def filter_conversations(spark: SparkSession, root: str, min_msgs: int = 50, min_speakers: int = 2,
                         no_groupchats: bool = False, require_owner: bool = False) -> DataFrame:
    m = ChatModel(spark, root)
    return A.filter_conversations(m.conversations, m.owners, min_msgs, min_speakers, no_groupchats, require_owner).select(
        *C.CONVO_KEY, "convo_name", "msg_count", "speakers", "is_group"
    )


def filter_date_range(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    m = ChatModel(spark, root)
    return A.filter_date_range(m.conv_messages, start, end).select(
        *C.CONVO_KEY, "source", "box", "folder", "part", "msg_seq", "local_ts"
    )


def lookup_conversation(spark: SparkSession, root: str, names: DataFrame) -> DataFrame:
    return A.lookup_conversation(ChatModel(spark, root).conversations, names)


def speaker_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.speaker_summary(ChatModel(spark, root).conv_stats)


def contact_report(spark: SparkSession, root: str, names: DataFrame) -> DataFrame:
    """Speaker summary of one contact's conversation for each owner's typed name in ``names`` (owner_id, name).

    The name picks a thread as ``find_thread`` does; a thread linked to it on the other platform counts
    too.  Only the messages of those threads' files are read, so an unknown sender is always the first.
    Owners whose name is null or matches no folder are reported.
    """
    m = ChatModel(spark, root)
    chosen = core.find_thread(spark, root, names).join(m.thread_links, THREAD_KEY).select(*C.CONVO_KEY)
    return A.speaker_summary(m.only(m.thread_links.join(chosen, C.CONVO_KEY, "left_semi")).conv_stats)


def explode_reactions(spark: SparkSession, root: str) -> DataFrame:
    return A.explode_reactions(ChatModel(spark, root).all_conv_messages)


def reaction_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.reaction_summary(A.explode_reactions(ChatModel(spark, root).conv_messages))


def reaction_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per reacted message with every reacting actor's emoji keyed by the actor's column
    name (lower case, spaces as '_', plus '_reactions').

    A single table cannot carry one physical column per actor of every archive, so the
    actor columns travel as map entries; ``activity.reaction_pivot`` turns a chosen set of
    actors (say, one conversation's) into real columns.
    """
    r = explode_reactions(spark, root)
    return A.reaction_map(r)


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    m = ChatModel(spark, root)
    keep = _reportable(m)
    hours = m.activity.groupBy(*THREAD_KEY, "sender_name", "hour_of_day").agg(F.sum("n").alias("n"))
    counts = to_conversations(hours, m, True).join(keep, C.CONVO_KEY, "left_semi")
    counts = counts.groupBy(*C.CONVO_KEY, "sender_name", F.col("hour_of_day").alias("hour")).agg(F.sum("n").alias("n"))
    senders = m.conv_stats.join(keep, C.CONVO_KEY, "left_semi").select(*C.CONVO_KEY, "sender_name")
    return A.hourly_profile(senders, counts)


def _char_ratio(m: ChatModel, no_groupchats: bool = True, min_msgs: int = 200) -> DataFrame:
    return A.char_ratio(m.conv_stats, m.conversations, m.owners, no_groupchats, min_msgs)


def char_ratio(spark: SparkSession, root: str, no_groupchats: bool = True, min_msgs: int = 200) -> DataFrame:
    return _char_ratio(ChatModel(spark, root), no_groupchats, min_msgs)


def top_by_message_count(spark: SparkSession, root: str, n: int = 100, no_groupchats: bool = False) -> DataFrame:
    return A.top_by_message_count(ChatModel(spark, root).conversations, n, no_groupchats)


def rank_by_char_ratio(spark: SparkSession, root: str, desc: bool = True, n: int = 100, no_groupchats: bool = True, min_msgs: int = 200) -> DataFrame:
    return A.rank_by_char_ratio(char_ratio(spark, root, no_groupchats, min_msgs), desc, n)


def char_ratio_extremes(spark: SparkSession, root: str, k: int = 20, no_groupchats: bool = True, min_msgs: int = 200) -> DataFrame:
    return A.char_ratio_extremes(char_ratio(spark, root, no_groupchats, min_msgs), k)


def busiest_conversations_report(spark: SparkSession, root: str) -> DataFrame:
    """Which conversations are busiest, and who does the talking (character ratio)."""
    m = ChatModel(spark, root)
    return A.busiest_conversations_report(A.top_by_message_count(m.conversations), _char_ratio(m))


def reply_behaviour(spark: SparkSession, root: str, gap_hours: float = 12) -> DataFrame:
    """Who starts talking after a silence, how often each sender replies, and how fast."""
    return A.reply_behaviour(C.ordered_messages(ChatModel(spark, root).conv_messages), gap_hours)


def characteristic_words(spark: SparkSession, root: str, top_n: int = 20) -> DataFrame:
    """What each reportable conversation is about, against the owner's other conversations."""
    m = ChatModel(spark, root)
    return A.characteristic_words(m.conv_messages, _reportable(m), top_n)


# ---- volume over time -------------------------------------------------------------------

def weekly_timeline(spark: SparkSession, root: str) -> DataFrame:
    m = ChatModel(spark, root)
    weekly = to_conversations(TS.weekly_from_cube(m.activity), m, True).join(_reportable(m), C.CONVO_KEY, "left_semi")
    return TS.weekly_timeline(weekly)


def _period_volume(m: ChatModel, period_days: int = 14, start=None, end=None, min_msgs: int = 100) -> DataFrame:
    if start is None and end is None:
        partials = TS.periods_from_cube(m.activity, period_days)
    else:
        partials = TS.period_partials(A.filter_date_range(m.messages, start, end), period_days)
    partials = to_conversations(partials, m, False)
    return TS.period_volume(partials, period_days, min_msgs)


def period_volume(spark: SparkSession, root: str, period_days: int = 14, start=None, end=None, min_msgs: int = 100) -> DataFrame:
    return _period_volume(ChatModel(spark, root), period_days, start, end, min_msgs)


def _matrix(m: ChatModel, period_days: int, start=None, end=None) -> DataFrame:
    return TS.period_matrix(_period_volume(m, period_days, start, end), C.display_labels(m.named))


def period_matrix(spark: SparkSession, root: str, period_days: int = 14, start=None, end=None) -> DataFrame:
    return _matrix(ChatModel(spark, root), period_days, start, end)


def period_leaderboard(spark: SparkSession, root: str, top_n: int = 8, period_days: int = 30, start=None, end=None) -> DataFrame:
    return TS.period_leaderboard(_matrix(ChatModel(spark, root), period_days, start, end), top_n)


def period_concentration(spark: SparkSession, root: str, top_n: int = 8, period_days: int = 30, start=None, end=None) -> DataFrame:
    matrix = _matrix(ChatModel(spark, root), period_days, start, end)
    return TS.period_concentration(matrix, TS.period_leaderboard(matrix, top_n))


def interpolate_periods(spark: SparkSession, root: str, steps: int = 10, period_days: int = 30, start=None, end=None) -> DataFrame:
    return TS.interpolate_periods(_matrix(ChatModel(spark, root), period_days, start, end), steps)


def volume_race_frames(spark: SparkSession, root: str, top_n: int = 8, steps: int = 10, period_days: int = 30, start=None, end=None) -> DataFrame:
    m = ChatModel(spark, root)
    frames = TS.interpolate_periods(_matrix(m, period_days, start, end), steps)
    return TS.volume_race_frames(frames, C.display_labels(m.named), top_n)


# ---- sentiment --------------------------------------------------------------------------

def _document_sizes(m: ChatModel, period_days: int, min_period_char: int, min_msgs: int) -> DataFrame:
    eligible = S.eligible_for_sentiment(m.convo_table, m.owners, min_msgs)
    threads = m.tmap.join(eligible, C.CONVO_KEY, "left_semi")
    written = m.measures.where(F.col("day").isNotNull() & (F.col("chars") > 0)).select(*THREAD_KEY, "sender_name", "timestamp_ms", "day", "chars")
    named = written.join(threads, THREAD_KEY).withColumn("sender_name", C.final_sender(F.col("sender_name")))
    return S.document_sizes(named, period_days, min_period_char)


def document_sizes(m: ChatModel, period_days: int = 7, min_period_char: int = 500, min_msgs: int = 100) -> DataFrame:
    """Which sentiment documents there are and how long they are, without their texts (built once per model)."""
    return m.affect(_document_sizes, period_days=period_days, min_period_char=min_period_char, min_msgs=min_msgs)


def _with_texts(m: ChatModel, sizes: DataFrame, period_days: int, min_period_char: int) -> DataFrame:
    threads = m.tmap.join(sizes.select(*C.CONVO_KEY).distinct(), C.CONVO_KEY, "left_semi")
    return S.period_documents(m.messages_of(threads, copies=True), sizes, period_days, min_period_char)


def _documents(m: ChatModel, period_days: int = 7, min_period_char: int = 500, min_msgs: int = 100) -> DataFrame:
    return _with_texts(m, document_sizes(m, period_days, min_period_char, min_msgs), period_days, min_period_char)


def period_documents(spark: SparkSession, root: str, period_days: int = 7, min_period_char: int = 500, min_msgs: int = 100) -> DataFrame:
    return _documents(ChatModel(spark, root), period_days, min_period_char, min_msgs)


def sentiment_eligibility(spark: SparkSession, root: str, min_periods: int = 5) -> DataFrame:
    m = ChatModel(spark, root)
    return S.sentiment_eligibility(document_sizes(m), m.owners, min_periods).select(
        *S.DOC_KEY, "text_len", "is_owner", "exclude_convo"
    )


def score_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every sentiment document (defaults), whether or not its conversation is compared."""
    m = ChatModel(spark, root)
    return S.score_sentiment(_documents(m), m.t.lexicon).select(*S.DOC_KEY, "text_len", "neg", "neu", "pos", "compound")


def sentiment_words(spark: SparkSession, root: str) -> DataFrame:
    """The valued words and phrases of every sentiment document, with the value that they add to it."""
    m = ChatModel(spark, root)
    rules = spark.read.schema(schemas.SENTIMENT_RULES).parquet(f"{root.rstrip('/')}/sentiment_rules.parquet")
    return V.valued_phrases(_documents(m), S.DOC_KEY, m.t.lexicon, rules)


def attach_conversation(spark: SparkSession, root: str) -> DataFrame:
    m = ChatModel(spark, root)
    kept = S.sentiment_eligibility(document_sizes(m), m.owners)
    return S.attach_conversation(kept, m.conversations).select(*S.DOC_KEY, "convo_name", "is_group", "name_gender")


def _build_affect(m: ChatModel, period_days: int, min_period_char: int, min_periods: int, min_msgs: int,
                  exclude_txt: bool) -> DataFrame:
    kept = S.sentiment_eligibility(document_sizes(m, period_days, min_period_char, min_msgs), m.owners, min_periods)
    docs = _with_texts(m, kept, period_days, min_period_char)
    return S.build_affect_table(docs, m.conversations, m.t.lexicon, exclude_txt)


def affect_table(m: ChatModel, period_days: int = 7, min_period_char: int = 500, min_periods: int = 5,
                 min_msgs: int = 100, exclude_txt: bool = True) -> DataFrame:
    """The scored affect table of the model for these parameters (built once per model)."""
    return m.affect(_build_affect, period_days=period_days, min_period_char=min_period_char,
                    min_periods=min_periods, min_msgs=min_msgs, exclude_txt=exclude_txt)


def build_affect_table(spark: SparkSession, root: str, period_days: int = 7, min_period_char: int = 500,
                       min_periods: int = 5, min_msgs: int = 100, exclude_txt: bool = True) -> DataFrame:
    return affect_table(ChatModel(spark, root), period_days, min_period_char, min_periods, min_msgs, exclude_txt)


def split_owner_others(spark: SparkSession, root: str, no_groupchats: bool = True, drop_excluded: bool = True) -> DataFrame:
    m = ChatModel(spark, root)
    kept = S.attach_conversation(S.sentiment_eligibility(document_sizes(m), m.owners), m.conversations)
    return S.split_owner_others(kept, m.owners, no_groupchats, drop_excluded).select(*S.DOC_KEY, "side")


def weighted_sentiment(spark: SparkSession, root: str, filter_user: bool = True, no_groupchats: bool = True, **settings) -> DataFrame:
    m = ChatModel(spark, root)
    return S.weighted_sentiment(S.owner_filtered(affect_table(m, **settings), m.owners, filter_user, no_groupchats))


def ks_statistic(spark: SparkSession, root: str, filter_user: bool = True, no_groupchats: bool = True, **settings) -> DataFrame:
    m = ChatModel(spark, root)
    return K.ks_statistic(S.owner_filtered(affect_table(m, **settings), m.owners, filter_user, no_groupchats))


def ks_p_value(spark: SparkSession, root: str, **settings) -> DataFrame:
    return K.ks_p_value(ks_statistic(spark, root, **settings))


def compare_affect(spark: SparkSession, root: str, filter_user: bool = True, no_groupchats: bool = True, **settings) -> DataFrame:
    m = ChatModel(spark, root)
    rows = S.owner_filtered(affect_table(m, **settings), m.owners, filter_user, no_groupchats)
    stats = K.ks_statistic(rows)
    return K.compare_affect(S.weighted_sentiment(rows), stats, K.ks_p_value(stats), m.named)


def sentiment_quadrant(spark: SparkSession, root: str, **settings) -> DataFrame:
    m = ChatModel(spark, root)
    return S.sentiment_quadrant(affect_table(m, **settings), m.owners)


def label_cohort(spark: SparkSession, root: str, chosen: DataFrame) -> DataFrame:
    """``chosen`` holds one (owner_id, convo_id) per owner to compare against the rest."""
    m = ChatModel(spark, root)
    return S.label_cohort(affect_table(m), m.owners, chosen).select(*S.DOC_KEY, "side", "cohort")


def sentiment_density(spark: SparkSession, root: str, chosen: DataFrame, fields=K.DENSITY_FIELDS) -> DataFrame:
    m = ChatModel(spark, root)
    return K.sentiment_density(S.label_cohort(affect_table(m), m.owners, chosen), fields)


def distribution_curves(spark: SparkSession, root: str, fields=K.DENSITY_FIELDS, **settings) -> DataFrame:
    """Density curves of every comparable conversation against the rest, one row each, with its cleaned name."""
    m = ChatModel(spark, root)
    sided = S.with_side(affect_table(m, **settings).where(~F.col("exclude_convo")), m.owners)
    curves = K.distribution_curves(sided, fields)
    return curves.join(m.conversations.select(*C.CONVO_KEY, "cleaned_name"), C.CONVO_KEY).select(
        *C.CONVO_KEY, "cleaned_name", "side", "cohort", "field", "first", "last", "density"
    )


def sentiment_distribution(spark: SparkSession, root: str, fields=K.DENSITY_FIELDS, **settings) -> DataFrame:
    """The points of all ``distribution_curves``."""
    return K.points(distribution_curves(spark, root, fields, **settings))


def most_affect_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per owner, the conversation with the most affect rows (ties: smallest convo_id)."""
    m = ChatModel(spark, root)
    counts = affect_table(m).groupBy(*C.CONVO_KEY).count()
    return counts.groupBy("owner_id").agg(
        F.min_by("convo_id", F.struct((-F.col("count")).alias("c"), F.col("convo_id").alias("id"))).alias("convo_id")
    )


