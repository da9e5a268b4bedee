"""One poll of the video service, answered from its catalogue.

For each search term, find the catalogue videos whose title contains it,
keep the five most viewed per term, look up their full records and write
them as one snapshot file - one JSON array named by the poll time.  A poll
with no hits writes no file.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.operators.search import term_matches, top_videos_per_term
from viewlake.session import write_text
from viewlake.sources.sinks import snapshot_file_name

PER_TERM = 5


def poll_results(terms: DataFrame, catalog: DataFrame, k: int = PER_TERM) -> DataFrame:
    """``term_id, term, rank, video_id, title, channel_title, view_count``."""
    return top_videos_per_term(term_matches(terms, catalog), catalog, k)


def snapshot_text(results: DataFrame, catalog: DataFrame) -> DataFrame:
    """The snapshot file's text: the full catalogue records of the results,
    in term and rank order, as one JSON array (one row, or none).

    The poll is at most ``k`` rows per term and the term list is small and
    fixed, so gathering it into one row is bounded.
    """
    records = catalog.select(
        F.col("id").alias("video_id"),
        F.to_json(
            F.struct(*catalog.columns), {"ignoreNullFields": "false"}
        ).alias("record"),
    )
    rows = results.join(records, "video_id").select(F.struct("term_id", "rank", "record").alias("r"))
    gathered = rows.agg(F.array_sort(F.collect_list("r")).alias("rs"), F.count(F.lit(1)).alias("n"))
    text = F.concat(F.lit("["), F.array_join(F.transform("rs", lambda r: r["record"]), ","), F.lit("]"))
    return gathered.where(F.col("n") > 0).select(text.alias("content"))


def write_snapshot(spark: SparkSession, content: str, folder: str, poll_epoch: int) -> str:
    """Write one snapshot file, named by its poll time."""
    path = f"{folder.rstrip('/')}/{snapshot_file_name(poll_epoch)}"
    write_text(spark, path, content)
    return path


def harvest(
    spark: SparkSession,
    terms: DataFrame,
    catalog: DataFrame,
    landing: str,
    results_path: str,
    poll_epoch: int | None = None,
    k: int = PER_TERM,
) -> tuple[DataFrame, str | None]:
    """Run one poll: stores the poll's rows at ``results_path`` and returns
    them with the snapshot file written (or ``None`` for an empty poll)."""
    from viewlake.sources.sinks import write_table

    epoch = int(time.time()) if poll_epoch is None else int(poll_epoch)
    results = write_table(poll_results(terms, catalog, k), results_path)
    text = snapshot_text(results, catalog).first()
    if text is None:
        return results, None
    return results, write_snapshot(spark, text["content"], landing, epoch)
