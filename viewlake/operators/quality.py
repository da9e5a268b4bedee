"""Data quality over landed snapshot files: per file, per field, per record.

All checks run per row or as one aggregation; nothing gathers a file set
on the driver.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlake.functions import (
    epoch_from_name,
    parse_count,
    parse_iso_timestamp,
    utc_date,
    whole_seconds_between,
)
from viewlake.operators.bronze import array_elements, parsed_records, raw_elements
from viewlake import schemas


def snapshot_file_quality(files: DataFrame) -> DataFrame:
    """One row per landed file: poll time, landing delay, readability,
    record count, missing ids and repeated videos within the file."""
    elements = array_elements("content")
    ids = F.transform(parsed_records("content"), lambda r: r["id"])
    present = F.filter(ids, lambda x: x.isNotNull())
    snap = epoch_from_name("file_name")
    readable = elements.isNotNull()
    return files.select(
        "file_name",
        snap.alias("snapshot_ts"),
        "landed_at",
        whole_seconds_between(snap, F.col("landed_at")).alias("delay_seconds"),
        readable.alias("readable"),
        F.coalesce(F.size(elements), F.lit(0)).cast("long").alias("records"),
        F.coalesce(F.size(F.filter(ids, lambda x: x.isNull())), F.lit(0)).cast("long").alias("missing_ids"),
        F.coalesce(F.size(present) - F.size(F.array_distinct(present)), F.lit(0))
        .cast("long")
        .alias("duplicates"),
    )


# (field name in reports, path in the record, parser or None)
FIELDS = (
    ("id", ("id",), None),
    ("title", ("snippet", "title"), None),
    ("channelTitle", ("snippet", "channelTitle"), None),
    ("categoryId", ("snippet", "categoryId"), None),
    ("publishedAt", ("snippet", "publishedAt"), parse_iso_timestamp),
    ("viewCount", ("statistics", "viewCount"), parse_count),
    ("likeCount", ("statistics", "likeCount"), parse_count),
    ("commentCount", ("statistics", "commentCount"), parse_count),
)


def _field(r, path):
    c = r
    for p in path:
        c = c[p]
    return c


def field_checks(files: DataFrame) -> DataFrame:
    """Per element and field: ``missing`` and ``invalid`` flags."""
    exploded = files.select(
        epoch_from_name("file_name").alias("snapshot_ts"),
        F.explode(parsed_records("content")).alias("r"),
    )
    checks = []
    for name, path, parser in FIELDS:
        v = _field(F.col("r"), path)
        if parser is not None:
            invalid = v.isNotNull() & parser(v).isNull()
        elif name == "id":
            invalid = v.isNotNull() & (v == "")
        else:
            invalid = F.lit(False)
        checks.append(
            F.struct(F.lit(name).alias("field"), v.isNull().alias("missing"), invalid.alias("invalid"))
        )
    return exploded.select(
        utc_date("snapshot_ts").alias("snapshot_date"), F.explode(F.array(*checks)).alias("c")
    ).select("snapshot_date", "c.*")


def field_quality_daily(files: DataFrame) -> DataFrame:
    """Per snapshot day and field: records, missing and invalid counts."""
    return field_checks(files).groupBy("snapshot_date", "field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("missing"), 1)).alias("missing"),
        F.count(F.when(F.col("invalid"), 1)).alias("invalid"),
    )


UNREADABLE = "unreadable_file"
MISSING_ID = "missing_id"
BAD_COUNTER = "bad_counter"
BAD_PUBLISHED_AT = "bad_published_at"


def bad_records(files: DataFrame) -> DataFrame:
    """One row per problem: ``file_name, position, reason``.

    Unreadable files (content not one JSON array) give one row with a null
    position; elements give a row per problem: missing id, a present but
    unparseable counter, a present but unparseable publish time.
    """
    unreadable = files.where(array_elements("content").isNull()).select(
        "file_name", F.lit(None).cast("int").alias("position"), F.lit(UNREADABLE).alias("reason")
    )
    el = files.select("file_name", F.posexplode(parsed_records("content")).alias("position", "r"))
    r = F.col("r")
    stats = [r["statistics"][c] for c in ("viewCount", "likeCount", "commentCount")]
    bad_counter = F.lit(False)
    for v in stats:
        bad_counter = bad_counter | (v.isNotNull() & parse_count(v).isNull())
    pub = r["snippet"]["publishedAt"]
    reasons = F.array(
        F.when(r["id"].isNull(), F.lit(MISSING_ID)),
        F.when(bad_counter, F.lit(BAD_COUNTER)),
        F.when(pub.isNotNull() & parse_iso_timestamp(pub).isNull(), F.lit(BAD_PUBLISHED_AT)),
    )
    per_element = el.select(
        "file_name",
        F.col("position").cast("int").alias("position"),
        F.explode(F.filter(reasons, lambda x: x.isNotNull())).alias("reason"),
    )
    return unreadable.unionByName(per_element)


# -- schema drift ----------------------------------------------------------


def leaf_paths_udf():
    """A pandas UDF listing the leaf paths of JSON records.

    Spark has no recursive JSON walk, so this small helper runs in Python,
    batched through Arrow.  It is built inside a function so that it is
    shipped to the workers by value.
    """

    def paths(text):
        if text is None:
            return []
        try:
            value = json.loads(text)
        except ValueError:
            return []
        out = set()
        stack = [("", value)]
        while stack:
            prefix, v = stack.pop()
            if isinstance(v, dict):
                for k, child in v.items():
                    stack.append((f"{prefix}.{k}" if prefix else k, child))
            elif prefix:
                out.add(prefix)
        return sorted(out)

    @F.pandas_udf(T.ArrayType(T.StringType()))
    def leaf_paths(texts: pd.Series) -> pd.Series:
        return texts.map(paths)

    return leaf_paths


def schema_drift_report(files: DataFrame) -> DataFrame:
    """Every field path in landed records: how many records hold it,
    whether the jobs declare it, and when it was first seen."""
    el = raw_elements(files)
    paths = el.select("snapshot_ts", F.explode(leaf_paths_udf()("element")).alias("path"))
    declared = F.col("path").isin(*schemas.DECLARED_PATHS)
    return paths.groupBy("path").agg(
        F.count(F.lit(1)).alias("records"), F.min("snapshot_ts").alias("first_seen")
    ).select("path", "records", declared.alias("declared"), "first_seen")


# -- missed polls ------------------------------------------------------------

#: Hours put in order together, about six weeks.
BLOCK_HOURS = 1024


def missed_polls(files: DataFrame) -> DataFrame:
    """Runs of hours without a usable snapshot, between the first and last
    hour with one: ``gap_start, gap_end, hours, unusable_files``.

    A file is usable when it holds a JSON array with elements; only the poll
    time in its name counts.  Hours are ordered in blocks, and only the last
    covered hour of each block is passed on to later blocks.
    """
    usable = F.coalesce(F.size(array_elements("content")) > 0, F.lit(False))
    polled = files.select(F.floor(F.unix_seconds(epoch_from_name("file_name")) / F.lit(3600)).alias("hour"), usable.alias("usable"))
    hours = polled.where("hour is not null").groupBy("hour").agg(
        F.max("usable").alias("covered"), F.count_if(~F.col("usable")).alias("unusable"), F.floor(F.col("hour") / BLOCK_HOURS).alias("block")
    )
    covered = F.when(F.col("covered"), F.col("hour"))
    blocks = hours.groupBy("block").agg(F.max(covered).alias("last"))
    # One row per block: a few hundred for decades of polls.
    before = F.max("last").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    carried = blocks.select("block", before.alias("carried"))
    inside = F.max(covered).over(Window.partitionBy("block").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    placed = hours.withColumn("inside", inside).join(carried, "block").withColumn("previous", F.coalesce("inside", "carried"))
    # Every gap ends at one covered hour, and its files share that hour's predecessor.
    ends = F.min(covered)
    gaps = placed.where("previous is not null").groupBy("previous").agg(
        ends.alias("next"), F.coalesce(F.sum(F.when(~F.col("covered"), F.col("unusable"))), F.lit(0)).cast("long").alias("unusable_files")
    )
    start = F.col("previous") + 1
    return gaps.where(F.col("next") > start).select(
        F.timestamp_seconds(start * 3600).alias("gap_start"),
        F.timestamp_seconds(F.col("next") * 3600).alias("gap_end"),
        (F.col("next") - start).alias("hours"),
        "unusable_files",
    )
