"""Checkpointing, staging and caching for intermediate results that must survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tillroll.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Small row groups, with size checks from the first row, limit memory use even for large rows.
STAGING_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is running in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return sc.getCheckpointDir()


def unique_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage, for results that are reused."""
    sc = frame.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(frame.sparkSession))
    return frame.checkpoint()


def checkpoint_and_measure(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return checkpoint(frame.observe(observation, *metric_exprs)), observation.get


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each write in this context, unless already configured.

    Without it, shuffle files accumulate on executor disks until garbage collection removes them.
    """
    if spark.conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP_SETTING)


def stage(frame: DataFrame, path: str) -> DataFrame:
    """Write a large intermediate result as compressed Parquet at a new path, and read it back."""
    with releasing_shuffles(frame.sparkSession):
        frame.write.options(**STAGING_OPTIONS).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


class Scratch:
    """A temporary staging directory on shared storage, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self._folder = unique_folder_path(spark, label)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        files.remove_folder(self.spark, self._folder)

    def new_path(self) -> str:
        """Return a unique path in the scratch directory."""
        return f"{self._folder}/{uuid4().hex}"

    def stage(self, frame: DataFrame) -> DataFrame:
        """Write a DataFrame to the scratch directory and read it back."""
        return stage(frame, self.new_path())


@contextmanager
def cached(frame: DataFrame, fill: bool = False) -> Iterator[DataFrame]:
    """Persist a DataFrame within this context. Lost partitions are recomputed from lineage.

    ``fill`` materializes the cache eagerly, so that concurrent jobs do not each compute it.
    """
    try:
        frame.persist()
        if fill:
            frame.count()
        yield frame
    finally:
        frame.unpersist()
