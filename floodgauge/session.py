"""Spark session setup and shared scratch directories for the jobs."""

from __future__ import annotations

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_DEFAULT_CONF = {
    # Flood traffic is heavily skewed to one key, so splitting it is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def build_session(app_name: str = "floodgauge") -> SparkSession:
    """Start a session without a web UI, applying defaults for configs not set by spark-submit."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    sc = spark.sparkContext
    defaults = dict(_DEFAULT_CONF)
    if sc.master.startswith("local"):
        # Stateful streams keep one state store per shuffle partition, and never coalesce them.
        defaults["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    for key, value in defaults.items():
        if not sc.getConf().contains(key):
            spark.conf.set(key, value)
    set_utc_timezone(spark)
    return spark


def set_utc_timezone(spark: SparkSession) -> None:
    """Set the session time zone to UTC, since all timezone-naive input timestamps are in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session configs for the duration of a ``with`` block."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, for shuffles that must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_min_partitions(rows: DataFrame) -> DataFrame:
    """Repartition an input that has fewer files than cores, to parallelize expensive parsing."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores) if 0 < len(rows.inputFiles()) < num_cores else rows
    )


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Name a new folder that every executor can reach, under ``spark.checkpoint.dir``.

    Only a local master, where all executors share one disk, may leave that setting unset.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_scratch_root()
    return f"{root.rstrip('/')}/floodgauge/{purpose}-{uuid.uuid4().hex[:12]}"


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch directory as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so a join can broadcast a small result before shuffling the other side.
    """
    path = work_folder(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@functools.cache
def _local_scratch_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="floodgauge-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
