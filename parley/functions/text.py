"""String column functions: encoding repair, lengths, name keys and display names."""

from __future__ import annotations

import hashlib
import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def repair_encoding(c: Column) -> Column:
    """Undo the exports' mis-encoding of text.

    The exports store the UTF-8 bytes of every non-ASCII string as Latin-1 code points
    ('Zoë' arrives as 'ZoÃ«').  A string holding any code point above U+00FF is already
    correct and kept.  Otherwise its code points are taken as bytes; if they form valid
    UTF-8 the decoded string replaces it, else it is kept.  Null stays null.  Repairing
    twice equals repairing once for ASCII and already-correct text.
    """
    as_bytes = F.encode(c, "ISO-8859-1").cast("string")
    return F.when(c.rlike("[^\\x00-\\xFF]"), c).otherwise(F.coalesce(F.try_validate_utf8(as_bytes), c))


def text_length(c: Column) -> Column:
    """Length in Unicode code points; 0 for null."""
    return F.coalesce(F.length(c), F.lit(0)).cast("int")


def thread_name_key(folder: Column) -> Column:
    """Name key of a thread folder: every '_' followed by ASCII digits is removed, wherever it occurs."""
    return F.regexp_replace(folder, "_[0-9]+", "")


# Labels on charts are cut at this many code points.
DISPLAY_LABEL_LIMIT = 32


def display_label(name: Column) -> Column:
    """A name shorter than 32 code points as it is; otherwise its first 32 followed by ' ...'."""
    return F.when(F.length(name) < DISPLAY_LABEL_LIMIT, name).otherwise(
        F.concat(F.substring(name, 1, DISPLAY_LABEL_LIMIT), F.lit(" ..."))
    )


# Characters that cannot appear in a folder name on common file systems.
_FORBIDDEN = re.compile(r'[\\<>:"|?*]')
_SPACES = re.compile(r"\s+")
# Longest cleaned name kept.
CLEANED_NAME_LIMIT = 250


def clean_name(text: str | None) -> str:
    """Path-safe ASCII form of a display name (plain Python, applied per value)."""
    if text is None:
        return ""
    s = unicodedata.normalize("NFKD", text).encode("ascii", "ignore").decode("ascii")
    s = s.replace("/", " ")
    s = _FORBIDDEN.sub("", s)
    s = s.strip("._")
    s = _SPACES.sub(" ", s).strip()
    return s[:CLEANED_NAME_LIMIT]


@pandas_udf(StringType())
def _clean_name_udf(names: pd.Series, fallbacks: pd.Series, keys: pd.Series) -> pd.Series:
    out = []
    for name, fallback, key in zip(names, fallbacks, keys):
        cleaned = clean_name(name)
        if not cleaned:
            cleaned = clean_name(fallback)
        if not cleaned:
            cleaned = "conversation-" + hashlib.sha256(str(key).encode("utf-8")).hexdigest()[:16]
        out.append(cleaned)
    return pd.Series(out, dtype=object)


def sanitise_name(name: Column, fallback: Column, key: Column) -> Column:
    """Cleaned folder name for ``name``; ``fallback`` when that cleans to nothing, then a hash of ``key``.

    Unicode NFKD decomposition has no built-in Spark function, so this one step runs in an
    Arrow-batched pandas UDF over the (small) conversation table.
    """
    return _clean_name_udf(name, fallback, key)


# Longest part of a path that common file systems take, in bytes.
PATH_PART_LIMIT = 255
# Characters that Spark writes as three in the folder names of partitions.
_ESCAPED = r"[\x00-\x1F\x22#%'*/:=?\\\x7F{\[\]^]"


def folder_name(name: Column, column: str) -> Column:
    """The value by which a table is laid out in folders ``column=value``: the ASCII ``name`` itself where it fits.

    A longer one is cut and ends in a hash of the whole name, so different names keep different folders.
    """
    size = F.length(F.regexp_replace(name, _ESCAPED, "%00"))
    digest = F.substring(F.sha2(name, 256), 1, 16)
    start = F.substring(name, 1, (PATH_PART_LIMIT - len(column) - 18) // 3)
    return F.when(size + len(column) + 1 <= PATH_PART_LIMIT, name).otherwise(F.concat(start, F.lit("-"), digest))
