"""Session settings and the shared working folder.

Jobs that write intermediate tables or cut lineage put them under the folder
the cluster names in ``spark.checkpoint.dir`` (a shared file system on a real
cluster).  The folder is read from the session; this module never invents one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Target bytes per task: input splits, shuffle partitions after adaptive coalescing and files
# written all aim at this size, which keeps a task's working set well inside executor memory.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024

# Settings a cluster run should carry; tests use the same with fewer partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def suggested_shuffle_partitions(input_bytes: int, cores: int,
                                 target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Initial shuffle partitions for an input of ``input_bytes``: about one target-sized
    partition per input slice (decoded rows are larger than Parquet, so this errs high),
    at least two waves of ``cores``.  Adaptive execution coalesces what turns out small."""
    return max(2 * cores, -(-input_bytes // target_bytes))


def build_session(master: str | None = None, app_name: str = "caskline",
                  shuffle_partitions: int | None = None,
                  input_bytes: int | None = None, cores: int | None = None) -> SparkSession:
    """A session with the settings above; the master comes from spark-submit if not given.

    Give ``shuffle_partitions``, or ``input_bytes`` and ``cores`` to size them
    from the raw input (100 TB on 8,000 cores gives about 400,000 initial
    partitions of 256 MB, coalesced at run time).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is None and input_bytes and cores:
        shuffle_partitions = suggested_shuffle_partitions(input_bytes, cores)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        builder = builder.config("spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                                 str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises if the cluster names none."""
    path = None
    try:
        path = spark.sparkContext.getCheckpointDir()
    except Exception:
        path = None
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a shared folder for checkpoints "
            "and working tables (SparkContext.setCheckpointDir or --conf spark.checkpoint.dir)")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the checkpoint folder for one run of one job."""
    return f"{checkpoint_dir(spark)}/caskline-work/{label}-{uuid.uuid4().hex[:12]}"
