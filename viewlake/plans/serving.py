"""The two tables that dashboards read: current totals and totals per minute.

Their columns are declared, with limits on the length of ids and channel names.
Rows beyond a limit are set aside in a table of their own, never shortened, and
all others are stored.  The tables are Parquet folders under one root:

* ``gold``: replaced as a whole;
* ``speed``: one folder of revisions per micro-batch, so that a replayed one
  replaces its own.  ``updated_at`` tells which revision is the newest;
* ``rejected``: rows that don't fit, by table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewlake.operators.silver import current_readings, gold_from_current
from viewlake.session import exists
from viewlake.sources import sinks
from viewlake.streaming import runner, speed

#: Most characters that the declared columns hold.
LIMITS = {"video_id": 50, "channel_title": 255}

GOLD = """video_id string, title string, channel_title string,
    total_views bigint, total_likes bigint, total_comments bigint, updated_at timestamp"""
SPEED = "window_start timestamp, window_end timestamp, " + GOLD


def _columns(schema: str) -> list[str]:
    return [part.split()[0] for part in schema.split(",")]


def split_fitting(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows within the declared lengths, and the others."""
    fits = F.lit(True)
    for name, most in LIMITS.items():
        fits = fits & F.coalesce(F.char_length(name) <= most, F.lit(True))
    return rows.where(fits), rows.where(~fits)


def refresh_gold(spark: SparkSession, silver_path: str, root: str) -> None:
    """Replace the table of current totals; it stays as it is when silver is empty."""
    silver = sinks.read_silver(spark, silver_path)
    if silver.isEmpty():
        return
    good, bad = split_fitting(gold_from_current(current_readings(silver)).select(*_columns(GOLD)))
    good.write.mode("overwrite").parquet(f"{root}/gold")
    bad.write.mode("overwrite").parquet(f"{root}/rejected/gold")


def speed_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores revisions of per-minute totals."""

    def write(batch: DataFrame, batch_id: int) -> None:
        revisions = batch.withColumn("updated_at", F.current_timestamp()).select(*_columns(SPEED)).persist()
        try:
            good, bad = split_fitting(revisions)
            good.write.mode("overwrite").parquet(f"{root}/speed/{batch_id}")
            bad.write.mode("overwrite").parquet(f"{root}/rejected/speed/{batch_id}")
        finally:
            revisions.unpersist()

    return write


def start_speed_table(messages: DataFrame, root: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep the table of per-minute totals current with a stream of messages."""
    return runner.start(speed.speed_totals(messages), speed_writer(root), checkpoint, **kw)


def read_serving_layer(spark: SparkSession, root: str) -> DataFrame:
    """What dashboards find: gold rows, and the newest revision of each minute's group."""

    def stored(path: str, schema: str) -> DataFrame:
        found = exists(spark, path.removesuffix("/*"))
        return spark.read.schema(schema).parquet(path) if found else spark.createDataFrame([], schema)

    gold = stored(f"{root}/gold", GOLD)
    newest = runner.newest_revisions(stored(f"{root}/speed/*", SPEED), speed.GROUP_KEYS, "updated_at")
    both = newest.withColumn("layer", F.lit("speed")).unionByName(gold.withColumn("layer", F.lit("gold")), allowMissingColumns=True)
    return both.select("layer", *_columns(SPEED))
