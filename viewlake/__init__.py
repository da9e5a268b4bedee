"""viewlake: a Spark-native lake for video engagement statistics.

Landed JSON snapshots become a typed bronze layer, a deduplicated silver
history (one row per video and day) and a gold table of current totals.
A Structured Streaming speed layer turns broker messages into per-minute
totals.  Reports, quality checks and search analytics are plain
``DataFrame -> DataFrame`` functions over those layers.

Layout:

* ``viewlake.functions`` - column expressions (parsing, time helpers).
* ``viewlake.sources`` - table, file, stream and JDBC readers and writers.
* ``viewlake.operators`` - batch transformations and reports.
* ``viewlake.streaming`` - streaming jobs and their sinks.
* ``viewlake.plans`` - whole jobs that read inputs, write tables and
  return what they wrote.
"""

__version__ = "0.1.0"
