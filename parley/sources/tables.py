"""Read the input tables of one data folder with their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with the declared schema of ``name``.

    A declared schema keeps the read independent of what a file happens to hold and lets
    Catalyst prune columns and push filters into the Parquet scan.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class ExportTables:
    """The six input tables of a chat-archive folder."""

    archives: DataFrame
    thread_files: DataFrame
    export_messages: DataFrame
    link_overrides: DataFrame
    lexicon: DataFrame
    name_scores: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "ExportTables":
        return cls(**{name: read_table(spark, root, name) for name in schemas.TABLES})


def input_state(spark: SparkSession, root: str) -> tuple:
    """Number and fingerprint of the Parquet files under ``root``; it changes whenever one of them does."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(root)
    mark = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
    return tuple(files.agg(F.count(F.lit(1)), F.sum(mark)).first())
