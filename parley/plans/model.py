"""Lazy wiring of the operators over one folder of input tables.

``ChatModel`` builds each derived DataFrame once per instance, so a job that needs, say,
both the conversation table and the message view shares one logical plan for both and
Spark can reuse the common exchanges.  Small tables that many jobs read are written to the
checkpoint folder on first use.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators import conversations as C
from parley.operators import ingest as I
from parley.operators import linking as L
from parley.sources import exports as X
from parley.session import cut, store
from parley.sources.tables import ExportTables, input_state

# Files that a filter on the scan of the messages names at most.
NAMED_FILES = 1000


class ChatModel:
    """The cleaned tables of one input folder, built lazily from the six input tables.

    ``ChatModel(spark, root)`` returns the session's existing model of ``root`` when there
    is one, so several jobs in one session share the per-thread and per-conversation
    tables (cut to the checkpoint folder) instead of rebuilding them.  When any input file
    was added, removed or rewritten since, a new model is built.
    """

    _models: dict[tuple[str, str], "ChatModel"] = {}

    def __new__(cls, spark: SparkSession, root: str):
        key = (spark.sparkContext.applicationId, root)
        state = input_state(spark, root)
        model = cls._models.get(key)
        if model is None or model.state != state:
            model = super().__new__(cls)
            model.state = state
            model._init(spark, root)
            cls._models[key] = model
        return model

    def __init__(self, spark: SparkSession, root: str):
        pass

    def _init(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self.t = ExportTables.load(spark, root)
        self._affect: dict[tuple, DataFrame] = {}

    @classmethod
    def forget(cls, spark: SparkSession, root: str) -> None:
        cls._models.pop((spark.sparkContext.applicationId, root), None)

    def of_owners(self, owners: DataFrame) -> "ChatModel":
        """A model of the archives in ``owners`` (owner_id) alone."""
        some = object.__new__(ChatModel)
        some._init(self.spark, self.root)
        some.t = replace(some.t, archives=cut(some.t.archives.join(owners, "owner_id", "left_semi")))
        return some

    def only(self, thread_links: DataFrame) -> "ChatModel":
        """A model of the given conversations alone: it reads no messages but those of their files.

        ``thread_links`` are rows of this model's table.  A few files are named in the scan's filter, so
        that row groups of other files are skipped; a longer list works as a join.
        """
        one = object.__new__(ChatModel)
        one._init(self.spark, self.root)
        one.thread_links = cut(thread_links)
        one.located = cut(self.located.join(one.thread_links.select(*X.THREAD_KEY), X.THREAD_KEY, "left_semi"))
        one.meta = self.meta.join(one.thread_links.select(*X.THREAD_KEY), X.THREAD_KEY, "left_semi")
        files = [r.file_path for r in one.located.select("file_path").limit(NAMED_FILES + 1).collect()]
        if len(files) <= NAMED_FILES:
            one.t = replace(one.t, export_messages=one.t.export_messages.where(F.col("file_path").isin(files)))
        return one

    # ---- sources -------------------------------------------------------------------
    @cached_property
    def located(self) -> DataFrame:
        return cut(X.locate_files(self.t.archives, self.t.thread_files))

    @cached_property
    def threads(self) -> DataFrame:
        return cut(X.discover_threads(self.located))

    @cached_property
    def meta(self) -> DataFrame:
        return cut(X.scan_thread_meta(self.located))

    @cached_property
    def scanned(self) -> DataFrame:
        return X.scan_messages(self.t.export_messages, self.located)

    @cached_property
    def overrides(self) -> DataFrame:
        return X.scan_link_overrides(self.t.link_overrides)

    # ---- ingest --------------------------------------------------------------------
    @cached_property
    def messages(self) -> DataFrame:
        """The clean message table (without thread sequence numbers)."""
        return I.clean_messages(self.t.export_messages, self.located, self.t.archives)

    # ---- linking -------------------------------------------------------------------
    @cached_property
    def matches(self) -> DataFrame:
        return L.match_threads(self.threads, self.t.archives)

    @cached_property
    def links(self) -> DataFrame:
        return cut(L.linked_threads(self.matches, self.overrides))

    @cached_property
    def resolved(self) -> DataFrame:
        return cut(L.resolve_links(self.threads, self.links, self.t.archives))

    @cached_property
    def thread_links(self) -> DataFrame:
        return cut(L.link_threads(self.threads, self.resolved))

    @cached_property
    def measures(self) -> DataFrame:
        """What each message adds to every total, without texts: the one pass over messages."""
        return store(C.message_measures(self.messages))

    @cached_property
    def stats(self) -> DataFrame:
        return cut(C.thread_sender_stats(self.measures))

    @cached_property
    def members(self) -> DataFrame:
        senders = self.stats.select(*X.THREAD_KEY, "sender_name")
        return L.thread_members(senders, self.meta)

    @cached_property
    def aliases(self) -> DataFrame:
        return cut(L.sender_aliases(self.members, self.thread_links))

    # ---- conversations -------------------------------------------------------------
    @cached_property
    def unknown_labels(self) -> DataFrame:
        return cut(C.label_unknown_senders(self.stats, self.thread_links, self.aliases))

    @cached_property
    def tmap(self) -> DataFrame:
        return cut(C.thread_map(self.thread_links, self.aliases, self.unknown_labels))

    @cached_property
    def convo_table(self) -> DataFrame:
        return cut(C.conversation_table(self.stats, self.tmap))

    @cached_property
    def thread_counts(self) -> DataFrame:
        return self.stats.groupBy(*X.THREAD_KEY).agg(F.sum("msg_count").alias("n_messages"))

    @cached_property
    def merged(self) -> DataFrame:
        return cut(C.merge_platforms(self.thread_links, self.thread_counts, self.meta))

    @cached_property
    def named(self) -> DataFrame:
        return cut(C.fallback_title(self.convo_table, self.merged, self.t.archives))

    @cached_property
    def genders(self) -> DataFrame:
        return C.name_gender(self.named, self.t.name_scores)

    @cached_property
    def cleaned(self) -> DataFrame:
        return C.sanitise_names(self.named, self.convo_table)

    @cached_property
    def conversations(self) -> DataFrame:
        return cut(C.build_conversations(self.convo_table, self.named, self.merged, self.genders, self.cleaned))

    def messages_of(self, threads: DataFrame, copies: bool = False) -> DataFrame:
        """Messages of the given rows of the thread map, with convo_id and final sender names.

        The map is joined to the files, which are far fewer than the messages.  With ``copies``, rows
        of files that were read twice stay repeated.
        """
        files = self.located.join(threads.drop("linked"), X.THREAD_KEY)
        more = ["convo_id", "alias_from", "alias_to", "unknown_label"]
        return C.with_final_senders(I.clean_messages(self.t.export_messages, files, self.t.archives, more, copies))

    @cached_property
    def all_conv_messages(self) -> DataFrame:
        """Every message with its convo_id and final sender name, single-message conversations included."""
        return self.messages_of(self.tmap)

    @cached_property
    def conv_messages(self) -> DataFrame:
        """Messages of kept conversations, with convo_id and final sender names."""
        return self.messages_of(self.tmap.join(self.convo_table.select(*C.CONVO_KEY), C.CONVO_KEY, "left_semi"))

    @cached_property
    def conv_stats(self) -> DataFrame:
        """Per (conversation, final sender) totals of kept conversations, from the thread partials."""
        kept = self.convo_table.select(*C.CONVO_KEY)
        s = self.stats.join(self.tmap, X.THREAD_KEY).withColumn("sender_name", C.final_sender(F.col("sender_name")))
        return (
            s.join(kept, C.CONVO_KEY, "left_semi")
            .groupBy(*C.CONVO_KEY, "sender_name")
            .agg(
                *[F.sum(c).alias(c) for c in (
                    "msg_count", "links", "stickers", "gif_msgs", "chars", "photos", "videos", "files",
                    "audio_files", "calls", "missed_calls", "call_seconds",
                )]
            )
        )

    @cached_property
    def activity(self) -> DataFrame:
        """Messages (``n``) and characters by thread, raw sender, local day and hour, of rows with a local time."""
        return self.measures.where(F.col("day").isNotNull()).select(
            *X.THREAD_KEY, "sender_name", "day", "hour_of_day", F.col("msg_count").alias("n"), "chars"
        )

    @cached_property
    def owners(self) -> DataFrame:
        return self.t.archives.select("owner_id", "owner_name")

    def affect(self, build, **params) -> DataFrame:
        """A sentiment table for these parameters, built once with ``build(self, **params)`` and cut."""
        key = (build.__name__, *sorted(params.items()))
        if key not in self._affect:
            self._affect[key] = cut(build(self, **params))
        return self._affect[key]
