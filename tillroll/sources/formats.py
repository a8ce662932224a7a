"""Readers and writers for Parquet, CSV and JSON.

Overwrites replace previous output, but fail if the target path contains anything else.
"""

import json
import logging
import secrets
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tillroll.sources import files

log = logging.getLogger(__name__)

# Override the session config: always write a _SUCCESS marker and overwrite all partitions.
WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "partitionOverwriteMode": "static",
}
# Use standard CSV; Spark's defaults would trim values and escape quotes with a backslash.
# Nulls are written as empty fields and empty strings as a pair of quotes.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark always reads empty fields as null, and by default quoted empty strings too. Setting
# nullValue to a sentinel that never occurs in the data preserves the empty strings.
NULL_SENTINEL = "null-5f0c7e52b1d94a3c8e6a"


def _replace(frame: DataFrame, path: str, **options) -> int:
    """Overwrite ``path`` and return the number of rows written.

    Rows are counted in the write stage, where Spark counts a retried task only once.
    """
    if not files.is_replaceable(frame.sparkSession, path):
        raise files.UnsafePathError(f"{path} holds something other than earlier output")
    observation = Observation()
    writer = frame.observe(observation, count("*").alias("rows")).write
    writer.save(path, mode="overwrite", **WRITE_OPTIONS, **options)
    row_count = observation.get["rows"]
    log.info("Wrote %d rows to %s", row_count, path)
    return row_count


def write_parquet(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping | None = None,
) -> int:
    """Write a Parquet table and return its row count."""
    return _replace(
        frame, path, format="parquet", partitionBy=list(partition_by), **(options or {})
    )


def replace_partitions(
    frame: DataFrame,
    path: str,
    partition_by: Sequence[str],
    options: Mapping | None = None,
) -> None:
    """Overwrite only the partitions of a Parquet table that are present in ``frame``."""
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.options(**(options or {})).partitionBy(*partition_by).parquet(path)


def append_parquet(frame: DataFrame, path: str) -> DataFrame:
    """Append rows to a Parquet table and read back only the appended rows.

    Hadoop's job commit publishes all committed task output under the write's attempt ID, which
    defaults to 0. A random ID excludes output left behind by a killed write. It also goes in the
    file name prefix, to distinguish the new files from existing ones.
    """
    attempt = 1 + secrets.randbelow(2**30)
    prefix = f"part-added{attempt}"
    options = {
        "mapreduce.job.application.attempt.id": attempt,
        "mapreduce.output.basename": prefix,
    }
    frame.write.save(path, "parquet", mode="append", **WRITE_OPTIONS, **options)
    return frame.sparkSession.read.schema(frame.schema).parquet(
        path, pathGlobFilter=f"{prefix}-*"
    )


def save_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back."""
    write_parquet(frame, path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_csv(frame: DataFrame, folder: str, rows_per_file: int = 2_000_000) -> int:
    """Write CSV files with headers and return the row count.

    Values may contain line breaks, so the files are not splittable on read.
    ``rows_per_file`` keeps each file small enough for a single task.
    """
    return _replace(
        frame, folder, format="csv", maxRecordsPerFile=rows_per_file, **CSV_DIALECT
    )


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read :func:`write_csv` output; a header mismatch or malformed row fails the job."""
    strict = {"mode": "FAILFAST", "enforceSchema": "false"}
    reader = spark.read.options(
        **CSV_DIALECT, **strict, multiLine=True, nullValue=NULL_SENTINEL
    )
    return reader.schema(schema).csv(folder)


def write_json_object(spark: SparkSession, fields: dict, path: str) -> None:
    """Atomically write a small dictionary to a file as a single JSON object."""
    files.write_text_atomically(spark, path, json.dumps(fields, indent=4) + "\n")


def read_json_object(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read :func:`write_json_object` output as a single-row DataFrame."""
    return spark.read.schema(schema).json(path, multiLine=True, mode="FAILFAST")


def read_json_fields(spark: SparkSession, path: str) -> dict:
    """Read :func:`write_json_object` output as a dictionary, empty if the file is missing."""
    return json.loads(files.read_text(spark, path)) if files.exists(spark, path) else {}
