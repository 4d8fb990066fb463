"""Linking one contact's Facebook and Instagram threads into one conversation.

Threads are matched per owner on their folder name key (folder without its '_<digits>'
runs).  An owner's hand-edited override sheet, when it has one, replaces the automatic
match.  Only unambiguous links are accepted: a Facebook or Instagram folder that occurs in
two different candidate links takes part in none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.text import thread_name_key
from parley.sources.exports import FACEBOOK, INSTAGRAM, THREAD_KEY

LINK_COLUMNS = ["owner_id", "fb_path", "fb_name", "ig_path", "ig_name"]


def name_keys(threads: DataFrame) -> DataFrame:
    return threads.select(*THREAD_KEY, thread_name_key(F.col("folder")).alias("name_key"))


def match_threads(threads: DataFrame, archives: DataFrame) -> DataFrame:
    """Full outer equi-join of each owner's Facebook inbox and Instagram inbox threads on name key.

    Only owners with both roots take part; archived Facebook threads do not.
    """
    both = archives.where(F.col("fb_root").isNotNull() & F.col("ig_root").isNotNull()).select("owner_id")
    keyed = name_keys(threads).join(both, "owner_id", "left_semi")
    fb = keyed.where((F.col("source") == FACEBOOK) & (F.col("box") == "inbox")).select(
        F.col("owner_id").alias("fb_owner"), F.col("folder").alias("fb_path"), F.col("name_key").alias("fb_name")
    )
    ig = keyed.where(F.col("source") == INSTAGRAM).select(
        F.col("owner_id").alias("ig_owner"), F.col("folder").alias("ig_path"), F.col("name_key").alias("ig_name")
    )
    cond = (F.col("fb_owner") == F.col("ig_owner")) & (F.col("fb_name") == F.col("ig_name"))
    return fb.join(ig, cond, "full_outer").select(
        F.coalesce("fb_owner", "ig_owner").alias("owner_id"), "fb_path", "fb_name", "ig_path", "ig_name"
    )


def linked_threads(matches: DataFrame, overrides: DataFrame) -> DataFrame:
    """Candidate links: the override sheet for owners that have one, else the automatic match.

    Keeps rows with both folders present; values as given; distinct.
    """
    with_sheet = overrides.select("owner_id").distinct()
    automatic = matches.join(with_sheet, "owner_id", "left_anti").select(*LINK_COLUMNS)
    return (
        overrides.select(*LINK_COLUMNS)
        .unionByName(automatic)
        .where(F.col("fb_path").isNotNull() & F.col("ig_path").isNotNull())
        .distinct()
    )


def _candidates(threads: DataFrame, links: DataFrame) -> DataFrame:
    fb_folders = threads.where(F.col("source") == FACEBOOK).select("owner_id", F.col("folder").alias("fb_path")).distinct()
    ig_folders = threads.where(F.col("source") == INSTAGRAM).select("owner_id", F.col("folder").alias("ig_path")).distinct()
    return (
        links.select("owner_id", "fb_path", "ig_path")
        .distinct()
        .join(fb_folders, ["owner_id", "fb_path"], "left_semi")
        .join(ig_folders, ["owner_id", "ig_path"], "left_semi")
    )


def _with_uses(threads: DataFrame, links: DataFrame) -> DataFrame:
    """Each candidate (owner, fb_path, ig_path) with how many candidates share each folder."""
    cands = _candidates(threads, links)
    per_fb = cands.groupBy("owner_id", "fb_path").agg(F.count(F.lit(1)).alias("fb_uses"))
    per_ig = cands.groupBy("owner_id", "ig_path").agg(F.count(F.lit(1)).alias("ig_uses"))
    return cands.join(per_fb, ["owner_id", "fb_path"]).join(per_ig, ["owner_id", "ig_path"])


def accepted_links(threads: DataFrame, links: DataFrame) -> DataFrame:
    uses = _with_uses(threads, links)
    return uses.where((F.col("fb_uses") == 1) & (F.col("ig_uses") == 1)).select("owner_id", "fb_path", "ig_path")


def link_problems(threads: DataFrame, links: DataFrame) -> DataFrame:
    """Rejected ambiguous links and candidates that name no existing folder, one row each."""
    uses = _with_uses(threads, links)
    rejected = uses.where((F.col("fb_uses") > 1) | (F.col("ig_uses") > 1)).select(
        "owner_id", "fb_path", "ig_path", F.lit("ambiguous").alias("problem")
    )
    cands = _candidates(threads, links)
    dangling = (
        links.select("owner_id", "fb_path", "ig_path")
        .distinct()
        .join(cands, ["owner_id", "fb_path", "ig_path"], "left_anti")
        .select("owner_id", "fb_path", "ig_path", F.lit("no_such_folder").alias("problem"))
    )
    return rejected.unionByName(dangling)


def resolve_links(threads: DataFrame, links: DataFrame, archives: DataFrame) -> DataFrame:
    """Every Facebook thread of owners with a Facebook root, with its accepted Instagram partner or null."""
    with_fb = archives.where(F.col("fb_root").isNotNull()).select("owner_id")
    fb = threads.where(F.col("source") == FACEBOOK).join(with_fb, "owner_id", "left_semi")
    acc = accepted_links(threads, links).select("owner_id", F.col("fb_path").alias("folder"), F.col("ig_path").alias("ig_folder"))
    return fb.join(acc, ["owner_id", "folder"], "left").select(
        "owner_id",
        "box",
        "folder",
        "ig_folder",
        F.concat_ws("/", F.lit(FACEBOOK), F.col("box"), F.col("folder")).alias("convo_id"),
    )


def unlinked_threads(threads: DataFrame, resolved: DataFrame) -> DataFrame:
    """Instagram threads with no accepted link; each becomes a conversation of its own."""
    taken = resolved.where(F.col("ig_folder").isNotNull()).select("owner_id", F.col("ig_folder").alias("folder"))
    return (
        threads.where(F.col("source") == INSTAGRAM)
        .join(taken, ["owner_id", "folder"], "left_anti")
        .select("owner_id", "folder", F.concat_ws("/", F.lit(INSTAGRAM), F.lit("inbox"), F.col("folder")).alias("convo_id"))
    )


def link_threads(threads: DataFrame, resolved: DataFrame) -> DataFrame:
    """Thread-to-conversation table: one row per thread with its convo_id and a linked flag."""
    ig_owner = resolved.where(F.col("ig_folder").isNotNull()).groupBy("owner_id", F.col("ig_folder").alias("folder")).agg(
        F.min("convo_id").alias("linked_convo")
    )
    fb_linked = resolved.select("owner_id", "box", "folder", (F.col("ig_folder").isNotNull()).alias("fb_linked"))
    fb_side = threads.where(F.col("source") == FACEBOOK).join(fb_linked, ["owner_id", "box", "folder"], "left").select(
        *THREAD_KEY,
        F.concat_ws("/", F.lit(FACEBOOK), F.col("box"), F.col("folder")).alias("convo_id"),
        F.coalesce(F.col("fb_linked"), F.lit(False)).alias("linked"),
    )
    ig_side = threads.where(F.col("source") == INSTAGRAM).join(ig_owner, ["owner_id", "folder"], "left").select(
        *THREAD_KEY,
        F.coalesce(F.col("linked_convo"), F.concat_ws("/", F.lit(INSTAGRAM), F.col("box"), F.col("folder"))).alias("convo_id"),
        F.col("linked_convo").isNotNull().alias("linked"),
    )
    return fb_side.unionByName(ig_side)


def thread_members(messages: DataFrame, meta: DataFrame) -> DataFrame:
    """Distinct union of each thread's actual senders and listed participants (nulls dropped)."""
    senders = (
        messages.where(F.col("sender_name").isNotNull())
        .groupBy(*THREAD_KEY, F.col("sender_name").alias("member"))
        .agg(F.lit(True).alias("is_sender"), F.lit(False).alias("is_listed"))
    )
    listed = meta.select(*THREAD_KEY, F.explode("participants").alias("member")).select(
        *THREAD_KEY, "member", F.lit(False).alias("is_sender"), F.lit(True).alias("is_listed")
    )
    return (
        senders.unionByName(listed)
        .groupBy(*THREAD_KEY, "member")
        .agg(F.bool_or("is_sender").alias("is_sender"), F.bool_or("is_listed").alias("is_listed"))
    )


def sender_aliases(members: DataFrame, thread_links: DataFrame) -> DataFrame:
    """Per linked conversation whose two threads each have exactly two members differing by one
    name each way: the Instagram-only name ``alias_from`` and the Facebook-only ``alias_to``."""
    pairs = (
        members.groupBy(*THREAD_KEY)
        .agg(F.count(F.lit(1)).alias("n"), F.collect_list("member").alias("names"))
        .where(F.col("n") == 2)
        .join(thread_links.where("linked"), THREAD_KEY)
    )
    fb = pairs.where(F.col("source") == FACEBOOK).select("owner_id", "convo_id", F.col("names").alias("fb_names"))
    ig = pairs.where(F.col("source") == INSTAGRAM).select("owner_id", "convo_id", F.col("names").alias("ig_names"))
    return (
        fb.join(ig, ["owner_id", "convo_id"])
        .select(
            "owner_id",
            "convo_id",
            F.array_except("fb_names", "ig_names").alias("fb_only"),
            F.array_except("ig_names", "fb_names").alias("ig_only"),
        )
        .where((F.size("fb_only") == 1) & (F.size("ig_only") == 1))
        .select("owner_id", "convo_id", F.col("ig_only")[0].alias("alias_from"), F.col("fb_only")[0].alias("alias_to"))
    )
