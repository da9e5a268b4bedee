"""Jobs driven by files as they land.

Both jobs take landed files from a checkpointed stream, so each one is taken
exactly once across any number of runs, stops and restarts; every write a
micro-batch makes is keyed by its batch id, so a micro-batch replayed after a
failure replaces its own output.  ``landing`` is a folder to watch, or a stream
of rows with file name, landing time and text (``sources.landing``), which also
brings files without content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewlake.functions import epoch_from_name, utc_date
from viewlake.operators.bronze import bronze_records, raw_elements
from viewlake import schemas
from viewlake.operators.silver import observations, on_dates, pick_best
from viewlake.session import exists
from viewlake.sources import sinks
from viewlake.sources.landing import watch_landing
from viewlake.streaming import runner


def _with_date(files: DataFrame) -> DataFrame:
    return files.withColumn("snapshot_date", utc_date(epoch_from_name("file_name")))


def _landed(spark: SparkSession, landing: str | DataFrame, max_files_per_trigger: int | None) -> DataFrame:
    return landing if isinstance(landing, DataFrame) else watch_landing(spark, landing, max_files_per_trigger)


def start_incremental_silver(
    spark: SparkSession,
    landing: str | DataFrame,
    silver_path: str,
    archive_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    trigger: str | None = runner.DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Keep silver current as snapshot files land.

    Each micro-batch archives its files (partitioned by snapshot date and
    batch id, for reprocessing), merges their readings into the silver rows
    of the snapshot dates they touch, and overwrites just those date
    partitions.  A file that lands late thus corrects its day.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds two writes and a date list: read its files once.
        files = _with_date(batch.select("file_name", "landed_at", "content")).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        ).persist()
        try:
            _incremental_batch(spark, files, silver_path, archive_path, runner.batch_label(spark, checkpoint, batch_id))
        finally:
            files.unpersist()

    stream = _landed(spark, landing, max_files_per_trigger)
    return runner.start(stream, process, checkpoint, output_mode="append", trigger=trigger, available_now=available_now)


def _incremental_batch(spark: SparkSession, files: DataFrame, silver_path: str, archive_path: str, label: str) -> None:
    """Archive one micro-batch's files, then merge their readings into the
    silver rows of the dates they touch.

    A silver row is the best reading of its video and day under one total
    order, and the best of a union is the best of the parts' bests, so
    merging the stored rows of a date with the new readings gives what
    rebuilding the date from all its files would.  The work per
    micro-batch is its own files plus one stored row per video and touched
    date, however many files those dates already hold.
    """
    (
        files.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date", "batch_id")
        .parquet(archive_path)
    )
    # Dates of one micro-batch: at most its files' count.
    touched = [r[0] for r in files.select("snapshot_date").distinct().collect()]
    if not touched:
        return
    keep = [c for c in schemas.SILVER_COLUMNS if c != "ingestion_timestamp"]
    incoming = observations(bronze_records(files.select("file_name", "landed_at", "content"))).select(*keep)

    def merged() -> DataFrame:
        stored = sinks.read_silver(spark, silver_path).where(on_dates(touched)).select(*keep)
        payload = tuple(c for c in keep if c not in ("video_id", "snapshot_date"))
        best = pick_best(stored.unionByName(incoming), ["video_id", "snapshot_date"], payload)
        return best.withColumn("ingestion_timestamp", F.current_timestamp()).select(*schemas.SILVER_COLUMNS)

    runner.merge_once(spark, label, f"{silver_path}__staging", merged, lambda df: sinks.write_silver(df, silver_path))


def start_routing(
    spark: SparkSession,
    landing: str | DataFrame,
    archive_path: str,
    messages_path: str,
    checkpoint: str,
    publish: Callable[[DataFrame], None] | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = False,
    trigger: str | None = runner.DEFAULT_TRIGGER,
) -> StreamingQuery:
    """Fan each landed file out to both layers.

    The archive keeps every file's name and text unchanged for the batch
    layer; each element of a file holding a JSON array becomes one message
    ``(file_name, position, record)`` for the stream, written to
    ``messages_path`` and, when given, handed to ``publish`` (for example
    :func:`publish_records` to a Kafka topic).
    """

    def route(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds two or three sinks: read its files once.
        files = batch.select("file_name", "landed_at", "content").withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        ).persist()
        try:
            sinks.append_partitioned(files, archive_path, "batch_id")
            records = raw_elements(files).select(
                "file_name", "position", F.col("element").alias("record"), F.lit(batch_id).cast("long").alias("batch_id")
            )
            sinks.append_partitioned(records, messages_path, "batch_id")
            if publish is not None:
                publish(records.drop("batch_id"))
        finally:
            files.unpersist()

    stream = _landed(spark, landing, max_files_per_trigger)
    return runner.start(stream, route, checkpoint, output_mode="append", trigger=trigger, available_now=available_now)


def publish_records(records: DataFrame, servers: str, topic: str) -> None:
    """Send one Kafka message per record, keyed by the video id
    (needs the spark-sql-kafka connector)."""
    key = F.get_json_object("record", "$.id")
    (
        records.select(key.alias("key"), F.col("record").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Archived files, each once (a replayed batch overwrote itself)."""
    if not exists(spark, archive_path):
        raise FileNotFoundError(archive_path)
    return spark.read.parquet(archive_path).select("file_name", "landed_at", "content")


def read_routed_messages(spark: SparkSession, messages_path: str) -> DataFrame:
    return spark.read.parquet(messages_path).select("file_name", "position", "record")
