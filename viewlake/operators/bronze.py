"""Bronze: snapshot files to one typed row per JSON array element.

Input is any frame of ``(file_name, landed_at, content)`` rows - the
``snapshot_files`` table or ``sources.landing.read_landing``.  A file whose
content is not one JSON array (empty, cut off) yields no records; ``[]``
yields none.  Parsing is permissive: a wrongly typed sub-object keeps the
rest of its record, unknown fields are ignored and JSON numbers are read as
their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewlake import schemas
from viewlake.functions import epoch_from_name, is_json_array, parse_count, parse_iso_timestamp

ELEMENTS = T.ArrayType(T.StringType())
RECORDS = T.ArrayType(schemas.RECORD)


def array_elements(content: Column | str = "content") -> Column:
    """The elements of a JSON array as JSON texts; null if not an array."""
    c = F.col(content) if isinstance(content, str) else content
    return F.when(is_json_array(c), F.from_json(c, ELEMENTS))


def parsed_records(content: Column | str = "content") -> Column:
    """The elements of a JSON array as typed records; null if not an array.

    The typed parse runs first; only a file whose array holds something
    other than objects falls back to parsing element by element.
    """
    c = F.col(content) if isinstance(content, str) else content
    typed = F.from_json(c, RECORDS)
    one_by_one = F.transform(F.from_json(c, ELEMENTS), lambda e: F.from_json(e, schemas.RECORD))
    return F.when(is_json_array(c), F.coalesce(typed, one_by_one))


def typed_fields(r: Column) -> list[Column]:
    """Bronze columns from a parsed record struct."""
    return [
        r["id"].alias("video_id"),
        r["snippet"]["title"].alias("title"),
        r["snippet"]["channelTitle"].alias("channel_title"),
        r["snippet"]["categoryId"].alias("category"),
        parse_count(r["statistics"]["viewCount"]).alias("view_count"),
        parse_count(r["statistics"]["likeCount"]).alias("like_count"),
        parse_count(r["statistics"]["commentCount"]).alias("comment_count"),
        parse_iso_timestamp(r["snippet"]["publishedAt"]).alias("published_at"),
    ]


def bronze_records(files: DataFrame) -> DataFrame:
    """One typed row per array element of every readable snapshot file.

    Columns: file_name, position, snapshot_ts, landed_at, video_id, title,
    channel_title, category, view_count, like_count, comment_count,
    published_at.
    """
    exploded = files.select(
        "file_name",
        "landed_at",
        F.posexplode(parsed_records("content")).alias("position", "r"),
    )
    return exploded.select(
        "file_name",
        F.col("position").cast("int").alias("position"),
        epoch_from_name("file_name").alias("snapshot_ts"),
        "landed_at",
        *typed_fields(F.col("r")),
    )


def raw_elements(files: DataFrame) -> DataFrame:
    """``file_name, landed_at, snapshot_ts, position, element`` per element.

    ``element`` is the array element as compact JSON text, unknown fields
    included.  Used where the raw record matters (routing, field audits).
    """
    return files.select(
        "file_name",
        "landed_at",
        epoch_from_name("file_name").alias("snapshot_ts"),
        F.posexplode(array_elements("content")).alias("position", "element"),
    ).withColumn("position", F.col("position").cast("int"))
