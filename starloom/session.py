"""Spark session helpers.

Every job in this package reads and writes calendar values in UTC, so jobs
call :func:`ensure_utc` before building their plans.  Jobs that materialize
intermediate tables or keep streaming state write under the shared folder
named by ``spark.checkpoint.dir``; :func:`work_dir` hands out a fresh folder
there per run so that no run ever clears another's files.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(
    app_name: str = "starloom",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session configured for the library.

    Adaptive execution is on so that Spark re-plans joins from runtime sizes
    (broadcasting a side only when its measured size is under the threshold)
    and splits skewed shuffle partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_utc(spark)
    return spark


MB = 1024 * 1024


def cluster_conf(input_bytes: int, executor_cores: int, executors: int,
                 target_partition_bytes: int = 256 * MB) -> dict[str, str]:
    """Settings sized for a job reading ``input_bytes`` on a cluster.

    Shuffle partitions are chosen so each holds about
    ``target_partition_bytes`` of input (adaptive execution coalesces them
    when a stage shrinks), never fewer than three waves of tasks; scan
    splits use the same size; skewed shuffle partitions above four times
    the median and the target size are split.
    """
    slots = max(1, executor_cores * executors)
    partitions = max(3 * slots, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
    }


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; all calendar logic assumes it."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It comes from ``spark.checkpoint.dir`` (or a folder already set on the
    context).  Only a local-mode session without one gets a fresh temporary
    folder; on a cluster a machine-local folder would be wrong, so the
    setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder for this job"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder for one run of job ``name``."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/starloom-runs/{name}-{uuid.uuid4().hex[:12]}"


def run_concurrently(*steps: Callable[[], object]) -> list[object]:
    """Run independent Spark actions (such as table writes) as concurrent jobs.

    Each step is submitted from its own thread, so the scheduler can run
    their tasks side by side instead of leaving slots idle between small
    jobs.  The first failure is raised after all steps have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [pool.submit(step) for step in steps]
    return [f.result() for f in futures]
