"""Session helpers: recommended settings and the shared folder for checkpoints and job output."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for. AQE re-plans joins and coalesces partitions at run time and
# splits skewed join partitions (a single customer can hold a large share of the orders).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    # Streaming state (one entry per order id) kept in RocksDB on local disk, not in the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "shoplens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings (the UI stays off)."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def sibling_session(spark: SparkSession) -> SparkSession:
    """A session on the same cluster with the same settings but its own views."""
    other = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            other.conf.set(key, value)
    return other


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written job output.

    Uses the session's checkpoint directory or ``spark.checkpoint.dir``. Only a local-mode
    session with neither gets a fresh private folder; a cluster session must name a shared one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="shoplens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path for job outputs that stays the same from session to session, so that reruns replace them.

    It lies below the setting ``shoplens.output.dir``, or else below the configured checkpoint folder
    (Spark itself writes checkpoints to a new subfolder of it for each session).
    """
    session_dir = checkpoint_dir(spark).rstrip("/")
    base = spark.conf.get("shoplens.output.dir", None) or session_dir.rpartition("/")[0]
    return "/".join([base.rstrip("/"), "shoplens", *parts])


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a folder, on any storage that Spark can read."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique path below this session's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder so later branches read the same rows."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def data_path(data_dir: str, table: str) -> str:
    """Parquet location of ``table`` inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")
