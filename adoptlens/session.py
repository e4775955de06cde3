"""Session settings and shared folders.

The settings matter at scale: adaptive execution re-plans joins at runtime,
coalesces small shuffle partitions and splits skewed ones, and zoneless
timestamps keep wall-clock times as the ERP wrote them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    # Split hot join keys even where a later step then needs another exchange.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Largest lookup side broadcast, by the planner's estimate and again by
    # adaptive execution's measured size.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 128 * 1024 * 1024,
                           minimum: int = 200) -> int:
    """Initial shuffle partitions for a job whose largest shuffle reads
    `input_bytes`: about `target_bytes` per partition.  Adaptive execution
    then coalesces small partitions and splits skewed ones."""
    return max(minimum, -(-input_bytes // target_bytes))


# State store for streams with large state (the last purchase of very many
# customers).
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "adoptlens",
                  shuffle_partitions: int | None = None, **extra: str) -> SparkSession:
    """A session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in SCALE_SETTINGS.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in extra.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Jobs keep their written tables, stream checkpoints and lineage cuts
    under it, so every executor and a restarted driver can reach them.  When
    the setting is absent, a folder under the session's warehouse directory
    (the other location a cluster configures) takes its place; the answer is
    the same on every call, so streams find their state after a restart.  On a
    cluster whose warehouse is a local path, too, that fails: every executor
    would write to a disk of its own."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith(("file:", "/")) and spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = f"{warehouse.rstrip('/')}/_adoptlens_shared"
    if not _has_context_dir(spark):
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def _has_context_dir(spark: SparkSession) -> bool:
    return spark.sparkContext._jsc.getCheckpointDir().isPresent()


def job_dir(spark: SparkSession, job: str) -> str:
    """Stable folder of one job under the shared folder."""
    return f"{shared_dir(spark)}/adoptlens/{job}"


def run_id() -> str:
    """Identifier of one run, used to name the folders it writes."""
    return uuid.uuid4().hex[:12]
