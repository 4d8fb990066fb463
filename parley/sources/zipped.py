"""Read zipped export downloads directly, without extracting them to local disk.

Each ZIP is one row of a ``binaryFile`` scan, so ZIPs are spread over executors and each
is opened in memory by one task (the format caps a file at 2 GiB; larger downloads must be
extracted first).  Inside, every ``.../messages/<box>/<folder>/message_<n>.json`` entry is
parsed and its ``messages`` list flattened to one row per message, with the same columns as
the export message table.  A ZIP whose extracted folder is already an export root is
skipped; a ZIP or entry that cannot be read yields one problem row instead of failing the job.
"""

from __future__ import annotations

import io
import json
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley import schemas
from parley.session import cut

_ENTRY = re.compile(r"(^|/)(your_facebook_activity|your_instagram_activity)/messages/[^/]+/[^/]+/message_[1-9][0-9]*\.json$")

ZIP_ROW_SCHEMA = (
    "zip_path string, file_path string, msg_seq int, message string, problem string"
)


# What a cut, damaged, encrypted or oddly compressed archive or entry can raise.
_DAMAGE = (zipfile.BadZipFile, zlib.error, struct.error, ValueError, RuntimeError, OSError, EOFError)
_COLUMNS = ["zip_path", "file_path", "msg_seq", "message", "problem"]


def _entries(path: str, content: bytes) -> Iterator[list[tuple]]:
    """Rows of each thread file in a ZIP; one problem row for whatever cannot be read."""
    base = path.removesuffix(".zip")
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except _DAMAGE as e:
        yield [(path, None, None, None, f"{type(e).__name__}: {e}")]
        return
    for name in filter(_ENTRY.search, archive.namelist()):
        file = f"{base}/{name}"
        try:
            doc = json.loads(archive.read(name).decode("utf-8"))
            if not isinstance(doc, dict) or not isinstance(doc.get("messages") or [], list):
                raise ValueError("no JSON object with a list of messages")
            yield [(path, file, seq, json.dumps(msg), None) for seq, msg in enumerate(doc.get("messages") or [])]
        except _DAMAGE as e:
            yield [(path, file, None, None, f"{type(e).__name__}: {e}")]


def _zip_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for rows in _entries(path, content):
                yield pd.DataFrame(rows, columns=_COLUMNS)


def parse_zips(zips: DataFrame, extracted_roots: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(messages, problems) of the ZIPs in ``zips`` (path, content).

    ``extracted_roots`` (column ``root``) lists export roots already available extracted;
    a ZIP named ``<root>.zip`` is then skipped.  ``messages`` has the columns of the export
    message table except owner_id; ``problems`` (zip_path, file_path, problem) lists unreadable
    ZIPs, with a null file_path, and unreadable files inside readable ones.
    """
    if extracted_roots is not None:
        twins = extracted_roots.select(F.concat(F.col("root"), F.lit(".zip")).alias("path"))
        zips = zips.join(twins, "path", "left_anti")
    rows = cut(zips.select("path", "content").mapInPandas(_zip_rows, ZIP_ROW_SCHEMA))
    messages = rows.where(F.col("problem").isNull()).select(
        "zip_path", "file_path", "msg_seq", F.from_json("message", schemas.MESSAGE_FIELDS).alias("m")
    ).select("zip_path", "file_path", "msg_seq", "m.*")
    return messages, rows.where(F.col("problem").isNotNull()).select("zip_path", "file_path", "problem")


def read_zip_exports(spark: SparkSession, zip_glob: str, extracted_roots: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``parse_zips`` of the ZIP files matching ``zip_glob`` (at most 2 GiB each)."""
    return parse_zips(spark.read.format("binaryFile").load(zip_glob).select("path", "content"), extracted_roots)
