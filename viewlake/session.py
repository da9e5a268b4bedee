"""Session settings and the shared work folder.

Jobs that write tables (silver, gold, quarantine, stream logs and
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``, which must be on shared storage so that a lost
executor or a restarted driver finds them again.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Shuffle partitions are set high and
# adaptive execution merges small ones (advisory size) and splits skewed
# ones, so the same jobs fit a laptop and a 1000-executor cluster.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "viewlake", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def object_store_options(endpoint: str, path_style: bool = True) -> dict[str, str]:
    """Settings that point ``s3a://`` paths at an S3-compatible store.

    Credentials are not part of the result: the S3A connector takes them
    from its default provider chain (environment, instance profile).
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": str(path_style).lower(),
        "spark.hadoop.fs.s3a.impl": "org.apache.hadoop.fs.s3a.S3AFileSystem",
    }


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local-mode session without one gets a fresh folder on
    the local disk, which is then registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3A, ...) that every executor and the driver can reach"
        )
    root = tempfile.mkdtemp(prefix="viewlake-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/viewlake/{job}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    # An instance of its own: no checksum file is wanted next to this one, but
    # the instance that Spark shares must go on writing them.
    fs = jvm.org.apache.hadoop.fs.FileSystem.newInstance(hpath.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        fs.setWriteChecksum(False)
        out = fs.create(hpath, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
    finally:
        fs.close()
