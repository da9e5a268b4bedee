"""Progress of streaming queries, stored as it happens.

Every finished micro-batch adds one small JSON file to a folder, by query and
day, so nothing piles up in the driver and old days can be removed.  A
micro-batch that is repeated after a failure replaces its own file.
"""

from __future__ import annotations

import threading
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from viewlake.session import exists, write_text

REPORT = """batchId bigint, timestamp string, numInputRows bigint, processedRowsPerSecond double,
    durationMs struct<triggerExecution: bigint, addBatch: bigint>, eventTime struct<watermark: string>,
    stateOperators array<struct<numRowsTotal: bigint, numRowsDroppedByWatermark: bigint>>"""


class ProgressLog(StreamingQueryListener):
    """Stores the progress of all queries of a session from now on."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.ended: dict[str, threading.Event] = defaultdict(threading.Event)
        spark.streams.addListener(self)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        report = event.progress
        day = report.timestamp[:10]
        write_text(self.spark, f"{self.folder}/query={report.id}/day={day}/{report.batchId}.json", report.json.replace("\n", " "))

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()

    def close(self, query: StreamingQuery, seconds: float = 60) -> None:
        """Wait until an ended query's last report is stored, then stop listening."""
        stored = self.ended[str(query.runId)].wait(seconds)
        self.spark.streams.removeListener(self)
        if not stored:
            raise TimeoutError(f"no end of query {query.id} within {seconds} seconds")


def batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One row per micro-batch: rows read and dropped as late, rows kept in
    state, and how long it took."""
    if not exists(spark, folder):
        reports = spark.createDataFrame([], f"{REPORT}, query string, day date")
    else:
        reports = spark.read.schema(REPORT).json(folder)
    total = lambda field: F.aggregate(
        F.coalesce("stateOperators", F.array()), F.lit(0).cast("long"), lambda n, o: n + F.coalesce(o[field], F.lit(0).cast("long"))
    )
    return reports.select(
        F.col("batchId").alias("batch_id"),
        F.col("numInputRows").alias("num_input_rows"),
        total("numRowsDroppedByWatermark").alias("rows_dropped_late"),
        total("numRowsTotal").alias("state_rows"),
        F.col("durationMs.triggerExecution").alias("trigger_ms"),
        F.col("durationMs.addBatch").alias("add_batch_ms"),
        F.col("processedRowsPerSecond").alias("input_rows_per_second"),
        F.to_timestamp("eventTime.watermark").alias("watermark"),
        F.to_timestamp("timestamp").alias("timestamp"),
        "query",
    )
