"""Table writers: silver, gold serving table, quarantine and append logs."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from viewlake import schemas


def write_silver(df: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> None:
    """Write silver partitioned by ``snapshot_date``, replacing only the
    dates present in ``df``.

    The rebalance hint lets adaptive execution split a large day over
    several tasks and merge small ones, so every task writes few folders.
    """
    (
        df.hint("rebalance", "snapshot_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("snapshot_date")
        .parquet(path)
    )


def clear_dates(spark: SparkSession, path: str, dates: list, schema=schemas.SILVER) -> None:
    """Replace the given date partitions with empty ones.

    Used when a rebuild finds no records for a date: the date must end up
    empty, and a dynamic overwrite only touches dates it writes.
    """
    empty = spark.createDataFrame([], schema).drop("snapshot_date")
    for d in dates:
        name = "__HIVE_DEFAULT_PARTITION__" if d is None else d.isoformat()
        empty.write.mode("overwrite").parquet(f"{path}/snapshot_date={name}")


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Silver with its declared schema; empty if the folder is missing."""
    from viewlake.session import exists

    if not exists(spark, path):
        return spark.createDataFrame([], schemas.SILVER).select(*schemas.SILVER_COLUMNS)
    return spark.read.schema(schemas.SILVER).parquet(path).select(*schemas.SILVER_COLUMNS)


@dataclass
class JdbcTarget:
    """A serving table in a relational database.

    ``columns`` are those that the table declares; others aren't sent.  When
    empty, all are.
    """

    url: str
    table: str
    properties: dict = field(default_factory=dict)
    batch_size: int = 10_000
    num_partitions: int = 8
    columns: tuple[str, ...] = ()


def jdbc_write_options(target: JdbcTarget, truncate: bool) -> dict[str, str]:
    """Options for a JDBC write.

    ``truncate`` keeps the table's declared columns, defaults and primary
    key on overwrite (a plain overwrite drops and recreates the table).
    """
    opts = {
        "url": target.url,
        "dbtable": target.table,
        "batchsize": str(target.batch_size),
        "numPartitions": str(target.num_partitions),
        "truncate": str(truncate).lower(),
        "createTableColumnTypes": "video_id VARCHAR(50), channel_title VARCHAR(255)",
    }
    opts.update({k: str(v) for k, v in target.properties.items()})
    return opts


def fitting_columns(df: DataFrame, target: JdbcTarget) -> DataFrame:
    """The columns of ``df`` that the table has."""
    return df.select(*[c for c in df.columns if not target.columns or c in target.columns])


def append_rows(df: DataFrame, target: JdbcTarget) -> None:
    """Add rows to a database table."""
    fitting_columns(df, target).write.format("jdbc").options(**jdbc_write_options(target, False)).mode("append").save()


def write_gold(df: DataFrame, target: str | JdbcTarget) -> None:
    """Replace the gold serving table with ``df``.

    ``target`` is either a folder (Parquet) or a :class:`JdbcTarget`.
    """
    out = df.select(*schemas.GOLD_COLUMNS)
    if isinstance(target, JdbcTarget):
        fitting_columns(out, target).write.format("jdbc").options(**jdbc_write_options(target, True)).mode("overwrite").save()
    else:
        out.write.mode("overwrite").parquet(target)


def read_serving(spark: SparkSession, target: str | JdbcTarget) -> DataFrame:
    """Read back a serving table (Parquet folder or JDBC table)."""
    if isinstance(target, JdbcTarget):
        return (
            spark.read.format("jdbc")
            .option("url", target.url)
            .option("dbtable", target.table)
            .options(**{k: str(v) for k, v in target.properties.items()})
            .load()
        )
    return spark.read.parquet(target)


def append_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Append with dynamic overwrite of the partitions present.

    Partitioning a log by micro-batch id and overwriting that partition
    makes a replayed micro-batch replace its own earlier output instead of
    adding to it.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a result table and return it read back from storage.

    Reading back cuts the lineage: later steps and callers start from
    stored files, not from a re-run of the whole plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def snapshot_file_name(epoch_seconds: int) -> str:
    return f"videos_{epoch_seconds}.json"

