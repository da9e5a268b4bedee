"""Take bad snapshot files back out of silver and gold.

Both tables hold maxima, from which a reading can't be subtracted.  So the
silver dates that the files touched are built again from the other files, and
gold only for the videos of those dates.  The names of bad files are kept in a
table of their own, which later runs leave out; the landed files stay as they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake import schemas
from viewlake.functions import epoch_from_name, utc_date
from viewlake.operators.bronze import bronze_records
from viewlake.operators.silver import current_readings, daily_silver, gold_from_current, on_dates
from viewlake.session import exists, run_folder
from viewlake.sources import sinks

#: What a reader of gold sees, apart from the time it was written.
SHOWN = ("title", "channel_title", "category", "total_views", "total_likes", "total_comments")


def read_retracted(spark: SparkSession, path: str) -> DataFrame:
    """``file_name`` of every file taken back so far."""
    if not exists(spark, path):
        return spark.createDataFrame([], "file_name string")
    return spark.read.schema("file_name string").parquet(path)


def usable_files(files: DataFrame, retracted_path: str) -> DataFrame:
    """Landed files without those taken back."""
    return files.join(read_retracted(files.sparkSession, retracted_path), "file_name", "left_anti")


def retract_snapshots(
    files: DataFrame, silver_path: str, gold_path: str, retracted_path: str, since: dt.datetime, until: dt.datetime
) -> DataFrame:
    """Take back the files landed from ``since`` up to but not including ``until``.

    Returns a row for each video whose gold row is ``removed`` or ``changed``,
    with its views before and after.  A run that stopped half-way can be
    repeated; repeating a finished one changes nothing.
    """
    spark = files.sparkSession
    dated = files.withColumn("snapshot_date", utc_date(epoch_from_name("file_name")))
    bad = dated.where((F.col("landed_at") >= F.lit(since)) & (F.col("landed_at") < F.lit(until)))
    # Days, not files: their number is bounded by the range and its late files.
    touched = [r[0] for r in bad.select("snapshot_date").distinct().collect()]
    new = bad.join(read_retracted(spark, retracted_path), "file_name", "left_anti")
    new.select("file_name").write.mode("append").parquet(retracted_path)
    return rebuild_dates(usable_files(files, retracted_path), silver_path, gold_path, touched)


def rebuild_dates(files: DataFrame, silver_path: str, gold_path: str, dates: list) -> DataFrame:
    """Build silver anew for a few snapshot dates, and gold for their videos.

    ``files`` are all files that count.  Gold is written first, while silver
    still tells which videos it had on these dates, so that a run that stopped
    half-way can be repeated.  Returns the rows of ``retract_snapshots``.
    """
    spark = files.sparkSession
    left = files.withColumn("snapshot_date", utc_date(epoch_from_name("file_name"))).where(on_dates(dates))
    silver = sinks.write_table(daily_silver(bronze_records(left)), run_folder(spark, "rebuilt_silver"))
    stored = sinks.read_silver(spark, silver_path)
    before = stored.where(on_dates(dates)).select("video_id")
    videos = sinks.write_table(before.unionByName(silver.select("video_id")).distinct(), run_folder(spark, "rebuilt_videos"))

    others = stored.where(~F.coalesce(on_dates(dates), F.lit(False)))
    current = current_readings(others.unionByName(silver).join(videos, "video_id", "left_semi"))
    now = gold_from_current(current).join(current.select("video_id", "snapshot_ts"), "video_id")
    gold = sinks.read_serving(spark, gold_path) if exists(spark, gold_path) else spark.createDataFrame([], schemas.GOLD)
    old, new_row = F.struct(*schemas.GOLD_COLUMNS).alias("old"), F.struct(*schemas.GOLD_COLUMNS, "snapshot_ts").alias("new")
    affected = gold.join(videos, "video_id", "left_semi").select("video_id", old).join(now.select("video_id", new_row), "video_id", "full_outer")
    same = F.lit(True)
    for name in SHOWN:
        same = same & F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}"))
    change = F.when(F.col("new").isNull(), "removed").when(~same | F.col("old").isNull(), "changed")
    affected = sinks.write_table(affected.withColumn("change", change), run_folder(spark, "rebuilt_gold"))
    changed = affected.where("change is not null")
    if not changed.isEmpty():
        kept = gold.join(changed.select("video_id"), "video_id", "left_anti").select(*schemas.GOLD_COLUMNS)
        rows = kept.unionByName(changed.where("new is not null").select(*[f"new.{c}" for c in schemas.GOLD_COLUMNS]))
        sinks.write_gold(sinks.write_table(rows, run_folder(spark, "gold_after_rebuild")), gold_path)
    sinks.write_silver(silver, silver_path)
    filled = {r[0] for r in silver.select("snapshot_date").distinct().collect()}
    sinks.clear_dates(spark, silver_path, [d for d in dates if d not in filled])
    return changed.select(
        "video_id",
        "change",
        F.col("old.total_views").alias("old_views"),
        F.col("new.total_views").alias("new_views"),
        F.col("new.snapshot_ts").alias("new_snapshot_ts"),
    )
