"""Session settings and the shared working folder.

Jobs that write tables or cut lineage need a folder every executor can
reach. On a cluster that is the folder the cluster names in
``spark.checkpoint.dir``; it is read from the session and never replaced.
Only a local-mode session without one gets a private folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: wall-clock timestamps are zone-free, so the
# session zone only matters for casts, and UTC keeps those stable.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "logmeter",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or get a session with the defaults above and the UI off."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master and master.startswith("local"):
        # One machine: list partition folders on the driver instead of
        # launching a listing job for every read of a partitioned table.
        builder = builder.config("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
        # Small local inputs: let adaptive execution keep several tasks, so
        # writes of many partition folders use all cores.
        builder = builder.config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "16KB")
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime settings to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. A local-mode session
    without one gets a fresh private folder (local mode has one machine, so
    its local disk is shared by all tasks); a cluster session without one is
    an error rather than a silent fall back to machine-local disk.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="logmeter-")
        sc.setCheckpointDir(root)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder below the shared root, unique per call."""
    return f"{shared_root(spark)}/logmeter/{name}-{uuid.uuid4().hex[:12]}"


def set_aside(rows: DataFrame) -> DataFrame:
    """Write rows to a new shared folder and return them read back.

    What follows neither repeats their work nor sees later changes of the
    tables they came from. As compressed columns they take a fraction of a
    checkpoint's space.
    """
    path = fresh_folder(rows.sparkSession, "rows")
    rows.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme, for the few helpers that use Python file IO."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def is_local_uri(uri: str) -> bool:
    return uri.startswith("file:") or os.path.isabs(uri)
