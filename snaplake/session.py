"""Session helpers: a local session for development and the shared work folder for writes."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession

# Settings every job assumes. UTC keeps calendar days of instants stable; AQE re-plans joins
# and coalesces shuffle partitions from runtime sizes.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def cluster_conf(total_cores: int, target_partition_mb: int = 128) -> dict[str, str]:
    """Settings for a large cluster: enough shuffle partitions for every core several times over,
    with adaptive execution coalescing small ones and splitting skewed ones at runtime.

    ``total_cores`` is executors x cores per executor. Partitions start at three per core and are
    coalesced towards ``target_partition_mb``; a partition five times the median (and above
    256 MB) counts as skewed and is split.
    """
    partitions = max(200, 3 * total_cores)
    return {
        **RECOMMENDED_CONF,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_partition_mb}m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
        "spark.sql.files.maxPartitionBytes": f"{target_partition_mb}m",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.optimizer.nestedSchemaPruning.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": "64m",
    }


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "snaplake") -> SparkSession:
    """A local session with the settings the jobs expect (for development and tests)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads ``spark.checkpoint.dir`` (or the directory set with ``setCheckpointDir``). When neither is
    set, a local session uses its warehouse directory; on a cluster that is an error, as only the
    operator knows which folder all executors share.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if root:
        spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_snaplake"


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/snaplake/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def remove_run_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created earlier in the same run.

    Only for such folders: never for a path that came from a caller, a setting or the data.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


def run_together(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions (writes of different tables) as concurrent jobs.

    The scheduler interleaves their tasks, so one job's slow stage does not leave the cluster
    idle. Results come back in argument order; the first failure is raised after all finished.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(action) for action in actions]
        errors = [f.exception() for f in futures]
    for error in errors:
        if error is not None:
            raise error
    return [f.result() for f in futures]
