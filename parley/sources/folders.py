"""Read export folders of numbered JSON files into the file and message tables.

An archive's roots are folders in any store that Spark reads.  Only the boxes that
``parley.sources.exports`` knows are listed.  A JSON file cannot be split, so each is parsed once, by
one task, with a declared schema; both tables come from that one pass.  A file that holds no valid
JSON is listed as a problem and does not end the job.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from parley import schemas
from parley.session import store

_CORRUPT = "_corrupt"
_ABOUT = ["title", "is_still_participant", "thread_type", "thread_path", "participants"]
THREAD_DOCUMENT = StructType(
    [f for f in schemas.THREAD_FILES.fields if f.name in _ABOUT]
    + [StructField("messages", ArrayType(schemas.MESSAGE_FIELDS)), StructField(_CORRUPT, StringType())]
)
# Root column, platform folder and boxes below it.
_BOXES = {
    "fb_root": ("your_facebook_activity", ("inbox", "archived_threads")),
    "ig_root": ("your_instagram_activity", ("inbox",)),
}
_FILE = r"^(.*)/(your_facebook_activity/messages/(?:inbox|archived_threads)|your_instagram_activity/messages/inbox)/[^/]+/message_[1-9][0-9]*\.json$"


def _bare(path: Column) -> Column:
    """A path without its scheme and the slashes around it, to compare spellings of one folder."""
    return F.regexp_replace(path, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?/*|/+$", "")


def _listed(spark: SparkSession, archives: DataFrame) -> tuple[list[str], DataFrame]:
    """Patterns for the thread folders of all archives, and the roots that do not exist."""
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()

    def look(root: tuple) -> tuple[tuple, bool, list[str]]:
        owner, column, folder = root
        path = hadoop.Path(folder)
        store = path.getFileSystem(conf)
        if not store.exists(path):
            return root, False, []
        platform, boxes = _BOXES[column]
        found = [f"{folder.rstrip('/')}/{platform}/messages/{box}" for box in boxes]
        return root, True, [f"{box}/*" for box in found if store.exists(hadoop.Path(box)) and len(store.listStatus(hadoop.Path(box)))]

    roots = [(r.owner_id, c, r[c]) for r in archives.select("owner_id", *_BOXES).toLocalIterator() for c in _BOXES if r[c]]
    with ThreadPoolExecutor(16) as pool:
        looked = list(pool.map(look, roots))
    missing = [(owner, folder) for (owner, _, folder), there, _ in looked if not there]
    return sorted({p for _, _, paths in looked for p in paths}), spark.createDataFrame(missing, "owner_id long, root string")


def read_folders(spark: SparkSession, archives: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(thread files, messages, broken files, missing roots) of the archives' export folders.

    The first two have the columns of ``schemas.THREAD_FILES`` and ``schemas.EXPORT_MESSAGES``, with
    paths that begin with the root as the archive gives it; values are those of the files, unrepaired.
    Broken files (owner_id, file_path) hold no valid JSON.  Null roots are skipped, and so are files
    of 0 bytes, which Spark does not list.
    """
    paths, missing = _listed(spark, archives)
    roots = archives.select("owner_id", F.explode(F.array("fb_root", "ig_root")).alias("root")).where("root is not null").distinct()
    # Names in this column are URL-encoded, but for the plus sign.
    name = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))

    def owned(files: DataFrame) -> DataFrame:
        place = files.withColumn("_root", _bare(F.regexp_extract("path", _FILE, 1))).where(F.col("path").rlike(_FILE))
        both = place.join(roots.withColumn("_root", _bare(F.col("root"))), "_root")
        rest = F.substring(F.col("path"), F.length(F.regexp_extract("path", _FILE, 1)) + 1, F.length("path"))
        return both.withColumn("file_path", F.concat(F.regexp_replace("root", "/+$", ""), rest)).drop("_root", "root", "path")

    if paths:
        reader = spark.read.options(pathGlobFilter="message_*.json", multiLine=True, columnNameOfCorruptRecord=_CORRUPT)
        parsed = reader.schema(THREAD_DOCUMENT).json(paths)
        parsed = parsed.select(name.alias("path"), F.col("_metadata.file_modification_time").alias("modified_at"), *THREAD_DOCUMENT.names)
    else:
        parsed = spark.createDataFrame([], StructType([StructField("path", StringType()), schemas.THREAD_FILES["modified_at"], *THREAD_DOCUMENT.fields]))
    # What could be read of a file with single bad values is kept.
    readable = F.col(_CORRUPT).isNull() | F.col("messages").isNotNull() | F.col("participants").isNotNull() | F.col("title").isNotNull()
    documents = store(owned(parsed.withColumn("readable", readable).drop(_CORRUPT)))
    broken = documents.where("not readable").select("owner_id", "file_path")
    documents = documents.where("readable")
    messages = documents.select("owner_id", "file_path", F.posexplode("messages").alias("msg_seq", "m")).select("owner_id", "file_path", "msg_seq", "m.*")
    return documents.select(*schemas.THREAD_FILES.names), messages, broken, missing
