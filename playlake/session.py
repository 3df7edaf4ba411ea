"""Session settings and shared scratch locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for all time parts, adaptive execution so that
# shuffle partitions coalesce and skewed join keys (popular titles, a very active listener)
# are split at run time.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.variant.allowDuplicateKeys": "true",  # a log line may repeat a key; the last one counts
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "playlake",
                  driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the jobs in this package.

    ``driver_memory`` matters in local mode, where the driver's heap is all executors' memory; it
    takes effect only when this call starts the JVM.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    builder = builder.config("spark.ui.enabled", "false")
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in SESSION_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Apply the settings above to an existing session (time zone, AQE)."""
    for key, value in SESSION_CONF.items():
        if key == "spark.sql.sources.partitionOverwriteMode":
            continue
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a location every executor can reach (HDFS, object store). Only when
    the setting is absent and Spark runs in local mode do we fall back to a fresh local folder, which
    the Spark context keeps, so that later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if not root and context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="playlake-"))
    elif context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return (root or context.getCheckpointDir()).rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one run of one job."""
    return f"{shared_root(spark)}/playlake/{name}-{uuid.uuid4().hex[:12]}"


def checkpointed(df):
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage (reliable, survives executor loss)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
