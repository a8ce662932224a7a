"""Helpers for comparing Spark results with DuckDB and inspecting plans and task metrics."""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.catalogue import with_shared_ctes

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}
WORD_COUNTS_SQL = with_shared_ctes(
    "SELECT word, count(*) AS count FROM words GROUP BY word"
)


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(source)).create_view(path.stem)
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as plain tuples, in the order Spark returns them."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: tuple) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        (type(value).__name__, round(value, 6) if isinstance(value, float) else value)
        for value in floats_last
    ] + [[value is None for value in row]]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12, abs_tol=1e-10)
    return actual == expected


def assert_same_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows equal ``expected``, ignoring order and floating-point rounding."""
    actual = sorted(collect_rows(df), key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, want in zip(actual, expected):
        assert len(got) == len(want) and all(
            map(_values_match, got, want)
        ), f"{got} != {want}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, types))
        assert_same_rows(df, expected.fetchall())


def query(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a DuckDB query that may reference the shared CTEs."""
    with connect(data_dir) as connection:
        return connection.sql(with_shared_ctes(sql)).fetchall()


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the DataFrame's physical plan as printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def capture_spark_events(spark: SparkSession) -> Callable[[str], Iterator[dict]]:
    """Return a function that yields the Spark events of a given type logged after this call."""
    (log_path,) = Path(spark.sparkContext.getConf().get("spark.eventLog.dir")).glob(
        "*.inprogress"
    )

    def drain_listener_bus() -> None:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(120_000)

    def read_events(kind: str) -> Iterator[dict]:
        drain_listener_bus()
        with log_path.open("rb") as log:
            log.seek(start_offset)
            matches = (
                line
                for line in log
                if kind.encode() in line[:100] and line[-1:] == b"\n"
            )
            yield from map(json.loads, matches)

    drain_listener_bus()
    start_offset = log_path.stat().st_size
    return read_events


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list populated on exit with the number of shuffle records written per stage."""
    read_events = capture_spark_events(spark)
    rows_by_stage = Counter()
    row_counts = []
    yield row_counts
    for task in read_events("TaskEnd"):
        write_metrics = task["Task Metrics"]["Shuffle Write Metrics"]
        rows_by_stage[task["Stage ID"]] += write_metrics["Shuffle Records Written"]
    row_counts.extend(rows_by_stage.values())


@contextmanager
def held_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list populated on exit with the input row count of each sorting or hashing task.

    Tasks that output at most a tenth of their input rows buffer little data and are excluded.
    """
    read_events = capture_spark_events(spark)
    row_counts = []
    yield row_counts
    for task in read_events("TaskEnd"):
        metrics = task["Task Metrics"]
        rows_read = metrics["Input Metrics"]["Records Read"]
        rows_read += metrics["Shuffle Read Metrics"]["Total Records Read"]
        rows_written = metrics["Output Metrics"]["Records Written"]
        rows_written += metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        if metrics["Peak Execution Memory"] and 10 * rows_written > rows_read:
            row_counts.append(rows_read)


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the plan of each action, write and checkpoint."""
    read_events = capture_spark_events(spark)
    plans = []
    yield plans
    plans.extend(
        event["physicalPlanDescription"] for event in read_events("SQLExecutionStart")
    )
