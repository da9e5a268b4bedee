"""Erase a channel from archived snapshot files, silver and gold.

The archive is a Parquet table of whole files, partitioned by snapshot date.
Only dates with a file that holds the channel are written again, and silver and
gold follow from what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake import schemas
from viewlake.functions import epoch_from_name, utc_date
from viewlake.operators.bronze import array_elements, raw_elements
from viewlake.operators.silver import on_dates
from viewlake.plans.retraction import rebuild_dates
from viewlake.session import run_folder
from viewlake.sources import sinks

FILE_COLUMNS = tuple(f.name for f in schemas.SNAPSHOT_FILE.fields)


def write_archive(files: DataFrame, path: str) -> None:
    """Write files into the archive, replacing the snapshot dates they have."""
    dated = files.select(*FILE_COLUMNS, utc_date(epoch_from_name("file_name")).alias("snapshot_date"))
    sinks.append_partitioned(dated.hint("rebalance", "snapshot_date"), path, "snapshot_date")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    schema = schemas.SNAPSHOT_FILE.simpleString().removeprefix("struct<").removesuffix(">").replace(":", " ")
    return spark.read.schema(f"{schema}, snapshot_date date").parquet(path)


def largest_channel(catalog: DataFrame) -> str | None:
    """The channel with the most catalogue videos; of equal ones the smallest id."""
    counted = catalog.where("snippet.channelId != ''").groupBy("snippet.channelId").count()
    first = counted.orderBy(F.desc("count"), "channelId").first()
    return first and first["channelId"]


def _mentions(texts: DataFrame, names: DataFrame) -> DataFrame:
    """``file_name`` of texts that contain a name.

    For each length that names have, a text's stretches of that length are
    joined with the names, so no text is compared with every name.
    """
    lengths = [r[0] for r in names.select(F.char_length("name").alias("n")).distinct().collect()]
    found = texts.select("file_name").limit(0)
    for n in lengths:
        stretches = F.regexp_extract_all("content", F.lit(rf"(?s)(?=(.{{{n}}}))"), F.lit(1))
        each = texts.select("file_name", F.explode(F.array_distinct(stretches)).alias("name"))
        found = found.unionByName(each.join(names, "name", "left_semi").select("file_name"))
    return found.distinct()


def erase_channel(archive: str, silver_path: str, gold_path: str, catalog: DataFrame, channel_id: str) -> DataFrame:
    """Take all records of a channel and of its videos out of the lake.

    A video is the channel's if the catalogue or any archived record says so.
    Other records of a file keep their order and content.  A file that can't be
    read is deleted if its text names the channel or one of its videos.  Returns
    ``file_name, action, removed, kept`` for each file changed; a second run
    finds none.
    """
    spark = catalog.sparkSession
    files = read_archive(spark, archive)
    record = F.from_json("element", schemas.RECORD)
    elements = raw_elements(files).select("file_name", "position", "element", F.explode(F.array(record)).alias("r"))
    elements = elements.select("file_name", "position", "element", F.col("r.id").alias("name"), F.col("r.snippet.channelId").alias("channel"))
    mine = F.coalesce(F.col("channel") == channel_id, F.lit(False))
    listed = catalog.where(F.col("snippet.channelId") == channel_id).select(F.col("id").alias("name"))
    videos = sinks.write_table(
        elements.where(mine).select("name").unionByName(listed).where("name != ''").distinct(), run_folder(spark, "erased_videos")
    )

    judged = elements.join(videos.withColumn("known", F.lit(True)), "name", "left").withColumn("gone", mine | F.col("known").isNotNull())
    kept = F.array_sort(F.collect_list(F.when(~F.col("gone"), F.struct("position", "element"))))
    # One file's records: no more than its text held before.
    cut = judged.groupBy("file_name").agg(F.count_if("gone").alias("removed"), kept.alias("left")).where("removed > 0")
    text = F.concat(F.lit("["), F.array_join(F.transform("left", lambda e: e["element"]), ","), F.lit("]"))
    rewritten = cut.select("file_name", F.lit("rewritten").alias("action"), "removed", F.size("left").cast("long").alias("kept"), text.alias("new"))
    unreadable = files.where(array_elements("content").isNull())
    names = videos.unionByName(spark.createDataFrame([(channel_id,)], "name string"))
    none = F.lit(None)
    deleted = _mentions(unreadable, names).select(
        "file_name", F.lit("deleted").alias("action"), none.cast("long").alias("removed"), none.cast("long").alias("kept"), none.cast("string").alias("new")
    )
    changed = sinks.write_table(rewritten.unionByName(deleted), run_folder(spark, "erased_files"))

    dates = [r[0] for r in changed.select(utc_date(epoch_from_name("file_name"))).distinct().collect()]
    if dates:
        left = files.where(on_dates(dates)).join(changed, "file_name", "left").where("action is null or action = 'rewritten'")
        content = F.coalesce("new", "content")
        left = left.select("file_name", "landed_at", F.octet_length(content).cast("long").alias("size_bytes"), content.alias("content"))
        left = sinks.write_table(left, run_folder(spark, "files_after_erasure"))
        write_archive(left, archive)
        filled = {r[0] for r in left.select(utc_date(epoch_from_name("file_name"))).distinct().collect()}
        sinks.clear_dates(spark, archive, [d for d in dates if d not in filled], schemas.SNAPSHOT_FILE)
        rebuild_dates(read_archive(spark, archive).drop("snapshot_date"), silver_path, gold_path, dates)
    return changed.drop("new")
