"""The history of the gold table, which every daily run replaces.

A version is what dashboards showed of a video from one run until another.  The
stored table has two parts, so that a run never rewrites the past:

* ``open``: the versions in force after a run, in a folder of that run;
* ``closed``: the versions that a run ended, in a folder of that run.

A run starts from the newest earlier one.  Repeating it writes the same again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlake.operators.bronze import bronze_records
from viewlake.operators.silver import observations, pick_best, rank_key
from viewlake.session import exists
from viewlake.sources import sinks

SHOWN = ("title", "channel_title", "category", "total_views", "total_likes", "total_comments")
VERSION = """video_id string, valid_from timestamp, valid_to timestamp, title string, channel_title string,
    category string, total_views bigint, total_likes bigint, total_comments bigint, run bigint"""
COLUMNS = ("video_id", "valid_from", "valid_to", *SHOWN)
DAY, NOON = 86_400_000_000, 43_200_000_000


def run_after(landed_at: Column) -> Column:
    """The first daily run, at 12:00 UTC, that finds a file landed then."""
    return F.timestamp_micros(F.ceil((F.unix_micros(landed_at) - NOON) / F.lit(DAY)) * F.lit(DAY) + F.lit(NOON))


def _shown() -> Column:
    return F.struct(*SHOWN)


def past_versions(files: DataFrame) -> DataFrame:
    """All versions that daily runs over these files would have published.

    The best reading of each video and run is found first.  Gold at a run is
    then the best of all runs up to it, so no run is built on its own.
    """
    seen = observations(bronze_records(files)).withColumn("run", run_after(F.col("landed_at")))
    payload = ("title", "channel_title", "category", "view_count", "like_count", "comment_count", "published_at", "snapshot_ts", "imputed")
    best = pick_best(seen, ["video_id", "run"], payload)
    in_time = Window.partitionBy("video_id").orderBy("run")
    current = best.select("video_id", "run", F.max(rank_key()).over(in_time).alias("c")).select("video_id", "run", "c.*")
    renamed = {"view_count": "total_views", "like_count": "total_likes", "comment_count": "total_comments"}
    rows = current.withColumnsRenamed(renamed).select("video_id", "run", *SHOWN)
    changed = rows.withColumn("before", F.lag(_shown()).over(in_time)).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(_shown()))
    return changed.select("video_id", F.col("run").alias("valid_from"), F.lead("run").over(in_time).alias("valid_to"), *SHOWN)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(VERSION).parquet(path) if exists(spark, path) else spark.createDataFrame([], VERSION)


def _open_before(spark: SparkSession, path: str, run: int | None) -> DataFrame:
    """Versions in force after the newest run, or after the newest before ``run``."""
    rows = _stored(spark, f"{path}/open")
    rows = rows if run is None else rows.where(F.col("run") < run)
    last = rows.agg(F.max("run")).first()[0]
    return rows.where(F.col("run") == (-1 if last is None else last))


def _store(versions: DataFrame, path: str, run: int) -> None:
    """Add versions to the table; ``run`` is the newest run they know of."""
    ended = versions.where("valid_to is not null").withColumn("run", F.unix_seconds("valid_to"))
    sinks.append_partitioned(ended, f"{path}/closed", "run")
    sinks.append_partitioned(versions.where("valid_to is null").withColumn("run", F.lit(run).cast("long")), f"{path}/open", "run")


def store_history(files: DataFrame, path: str) -> None:
    """Start the table with the versions of all past runs over ``files``."""
    last = files.agg(F.unix_seconds(F.max(run_after(F.col("landed_at"))))).first()[0]
    if last is not None:
        _store(past_versions(files), path, last)


def add_run(gold: DataFrame, path: str, at: dt.datetime) -> None:
    """Add the gold table that the run at this time published."""
    run = int(at.timestamp())
    old = _open_before(gold.sparkSession, path, run).select("video_id", "valid_from", _shown().alias("old"))
    both = old.join(gold.select("video_id", _shown().alias("new")), "video_id", "full_outer")
    same = F.col("old").isNotNull() & F.col("old").eqNullSafe(F.col("new"))
    now = F.lit(at)
    kept = both.where(F.col("old").isNotNull()).select("video_id", "valid_from", F.when(~same, now).alias("valid_to"), "old.*")
    new = both.where(~same & F.col("new").isNotNull()).select("video_id", now.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"), "new.*")
    _store(kept.unionByName(new), path, run)


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """Every version, those in force without an end."""
    return _stored(spark, f"{path}/closed").unionByName(_open_before(spark, path, None)).select(*COLUMNS)
