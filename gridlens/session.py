"""Spark session helpers and the shared work folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC event time, AQE for runtime re-planning
# (partition coalescing, skew-join splitting, broadcast conversion only when
# the measured side is under the threshold).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "gridlens",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_DEFAULTS)
    conf["spark.ui.enabled"] = "false"
    if master and master.startswith("local"):
        conf.setdefault("spark.driver.memory", "16g")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the running context first, then from ``spark.checkpoint.dir``.
    Jobs write intermediate tables and exports below it, so it must be a
    folder every executor can reach (HDFS, object store, shared mount).
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf_value = spark.conf.get("spark.checkpoint.dir", None)
    if conf_value:
        spark.sparkContext.setCheckpointDir(conf_value)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # Single-machine session: a fresh local folder is visible to every executor thread.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder shared by all executors")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path below the shared checkpoint folder (never machine-local)."""
    base = checkpoint_dir(spark)
    return "/".join([base, "gridlens", *parts, uuid.uuid4().hex[:12]])


def output_path(spark: SparkSession, base: str, name: str) -> str:
    """Where a job keeps the table ``name`` derived from the data folder ``base``.

    The same for every run of the job in an application, so a second run
    replaces the table.
    """
    source = hashlib.sha256(base.rstrip("/").encode()).hexdigest()[:12]
    return "/".join([checkpoint_dir(spark), "gridlens", "tables", source, name])


@contextmanager
def scratch_path(spark: SparkSession) -> Iterator[str]:
    """A fresh path below the shared checkpoint folder; what was written there is deleted when the block ends."""
    path = work_path(spark, "scratch")
    try:
        yield path
    finally:
        files, target = file_system(spark, path)
        files.delete(target, True)


@contextmanager
def scratch(df: DataFrame) -> Iterator[DataFrame]:
    """A Parquet copy of ``df`` that is deleted when the block ends."""
    with scratch_path(df.sparkSession) as path:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it takes it."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and continue from the copy.

    Used between the stages of long cascades: it cuts the lineage (a lost
    executor re-reads the stage, not the raw grid), keeps later query plans
    small, and costs one job (``Dataset.checkpoint`` would compute the plan
    twice unless it were cached first).
    """
    spark = df.sparkSession
    path = work_path(spark, "stages")
    df.write.parquet(path)
    return spark.read.parquet(path)
