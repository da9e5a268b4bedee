"""Readers for the lake's input tables, stored as Parquet in one folder.

Each table is ``<folder>/<name>.parquet``.  Readers return the full table;
Catalyst prunes columns (nested ones included) and pushes filters into the
Parquet scan, so callers just select what they need.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_FILES = "snapshot_files"
STREAM_MESSAGES = "stream_messages"
VIDEO_CATALOG = "video_catalog"
SEARCH_HITS = "search_hits"
SEARCH_TERMS = "search_terms"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def exact_glob(path: str) -> str:
    """A glob that matches exactly one file.

    File stream sources take a folder or a glob, not a single file, and a
    glob whose last character is a one-letter class matches only the file.
    """
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a scan over the cluster when it comes in too few pieces.

    A table stored as one file with one row group is read by one task, and
    the per-row JSON parsing that follows would run on one core.  Below
    ``min_partitions`` (the cluster's default parallelism) the rows are
    dealt round-robin; a scan that is already split - any table of real
    size - is returned as it is, with no shuffle.
    """
    target = missing_parallelism(df, min_partitions)
    return df.repartition(target) if target else df


def missing_parallelism(df: DataFrame, min_partitions: int | None = None) -> int | None:
    """Tasks to deal a scan's rows over, or None if it has enough pieces."""
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        pieces = df.rdd.getNumPartitions()
    except PySparkException:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return None
    return None if pieces >= target else target


def snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landed snapshot files: ``file_name, landed_at, size_bytes, content``,
    spread over the cluster for parsing."""
    return spread(read_table(spark, folder, SNAPSHOT_FILES))


def stream_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Broker records: ``key, value, topic, partition, offset, timestamp``,
    spread over the cluster for parsing."""
    return spread(read_table(spark, folder, STREAM_MESSAGES))


def video_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, VIDEO_CATALOG)


def search_hits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SEARCH_HITS)


def search_terms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SEARCH_TERMS)
