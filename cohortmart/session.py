"""Session helpers: where jobs keep the tables and checkpoints they write."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "cohortmart.warehouse.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and checkpoints below it, so every executor can
    read them back after a lost task.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can read"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` write below the shared folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")
    return spark.sparkContext.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for warehouse tables: ``cohortmart.warehouse.dir`` or the shared folder."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    return (root or shared_dir(spark) + "/cohortmart").rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of a job."""
    return f"{warehouse_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


MB = 1024 * 1024


def recommended_settings(input_bytes: int, partition_bytes: int = 256 * MB) -> dict[str, str]:
    """Spark settings sized for jobs reading about ``input_bytes`` of raw Parquet.

    Shuffle partitions are sized so each holds about ``partition_bytes``
    before adaptive execution coalesces small ones; adaptive skew handling
    splits a join partition that one hot key makes large; files are split
    into scan tasks of the same size.
    """
    partitions = max(200, -(-int(input_bytes) // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * MB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.session.timeZone": "UTC",
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on ``spark``."""
    for key, value in settings.items():
        spark.conf.set(key, value)


#: Rows of the largest raw table that one task should handle; as sorted rows they take a few hundred MB.
TASK_ROWS = 1_000_000


def fit_tasks(spark: SparkSession, rows: int) -> None:
    """Let work on ``rows`` rows be cut into tasks of about ``TASK_ROWS`` rows, however many rows there are.

    Raises the number of shuffle partitions and the least numbers of scan
    tasks and of merged shuffle partitions where they are lower. Higher ones
    stay, and so does everything where the rows are few.
    """
    tasks = -(-rows // TASK_ROWS)
    if tasks <= spark.sparkContext.defaultParallelism:
        tasks = 0  # Spark cuts small inputs finely enough
    least = {
        "spark.sql.shuffle.partitions": 2 * -(-rows // TASK_ROWS),  # merged again where they turn out small
        "spark.sql.files.minPartitionNum": tasks,
        "spark.sql.adaptive.coalescePartitions.minPartitionNum": tasks,
    }
    for key, count in least.items():
        if count > int(spark.conf.get(key, None) or 0):
            spark.conf.set(key, count)
