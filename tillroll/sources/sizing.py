"""Row-based task sizing for stages that hold nearly all of their input in memory.

Spark sizes tasks by core count and compressed bytes. A transaction takes about 10 bytes in Parquet
but about 200 in a sort or a hash table, so these stages are sized by row count instead.
"""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

TASK_ROWS_SETTING = "spark.tillroll.rowsPerTask"
DEFAULT_TASK_ROWS = 500_000
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Per session: the original settings and the task counts requested by its active contexts.
_active_contexts: dict[SparkSession, tuple[dict, list[int]]] = {}
_lock = Lock()


def rows_per_task(spark: SparkSession) -> int:
    """Return the session's target number of rows per task."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def get_task_count(spark: SparkSession, rows: int) -> int:
    """Return the number of tasks needed for the given row count, at least one per core."""
    return max(
        math.ceil(rows / rows_per_task(spark)), spark.sparkContext.defaultParallelism
    )


def _partition_settings(task_count: int) -> dict[str, str]:
    return {
        "spark.sql.files.minPartitionNum": str(task_count),
        SHUFFLE_PARTITIONS_SETTING: str(task_count),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@contextmanager
def sized_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Size scan and shuffle partitions for the given row count, for actions run in this context.

    Query plans are unchanged, so partial aggregation still happens before the shuffle. Scans cannot
    be split below a Parquet row group. The settings are session-wide: when contexts overlap, the
    largest task count applies, and the last context to exit restores the original settings.
    """
    cores = spark.sparkContext.defaultParallelism
    if rows <= rows_per_task(spark) * min(
        cores, int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    ):
        yield
        return
    task_count = get_task_count(spark, rows)
    with _lock:
        current_conf = {
            key: spark.conf.get(key, None) for key in _partition_settings(task_count)
        }
        original_conf, requests = _active_contexts.setdefault(spark, (current_conf, []))
        requests.append(task_count)
        _apply_settings(spark, _partition_settings(max(requests)))
    try:
        yield
    finally:
        with _lock:
            requests.remove(task_count)
            if not requests:
                del _active_contexts[spark]
            _apply_settings(
                spark, _partition_settings(max(requests)) if requests else original_conf
            )
