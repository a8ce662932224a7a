"""Ingest the raw feed as typed transactions. Each payload is parsed once; nothing is cached."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, isnull, when

from tillroll.reports import feed
from tillroll.sources.files import require_disjoint_paths
from tillroll.sources.formats import append_parquet, write_parquet
from tillroll.sources.tables import FEED, LOADED_FEED, STORED_RECORDS, TRANSACTIONS
from tillroll.sources.workspace import Scratch


def load_feed(spark: SparkSession, feed_path: str, table_path: str) -> dict[str, int]:
    """Overwrite the table with the parsed feed, with malformed records in a separate partition."""
    require_disjoint_paths(spark, feed_path, table_path)
    observation = Observation()
    records = feed.parse_feed(FEED.read(spark, feed_path)).select(*LOADED_FEED.columns)
    observed_df = records.observe(observation, count_if("readable").alias("stored"))
    rows_written = write_parquet(observed_df, table_path, ["readable"])
    return {
        "stored": observation.get["stored"],
        "rejected": rows_written - observation.get["stored"],
    }


def read_valid_records(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the records that :func:`load_feed` parsed successfully."""
    return (
        LOADED_FEED.read(spark, table_path)
        .filter("readable")
        .select(*STORED_RECORDS.columns)
    )


def read_rejected_records(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the ``record_id`` and ``payload`` of records that :func:`load_feed` could not parse."""
    return (
        LOADED_FEED.read(spark, table_path)
        .filter("NOT readable")
        .select("record_id", "payload")
    )


@contextmanager
def sorted_out(messages: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Parse and stage the feed, yielding the valid and rejected records.

    Records that are malformed or have no transaction id are rejected with a ``reason``. Both
    DataFrames are only usable inside the ``with`` block.
    """
    reason = when(~col("readable"), "unreadable").when(
        isnull("transaction_id"), "missing_id"
    )
    with Scratch(messages.sparkSession, "feed") as scratch:
        records = scratch.stage(
            feed.parse_feed(messages).withColumn("reason", reason).drop("readable")
        )
        yield records.filter(isnull("reason")), records.filter(isnotnull("reason"))


def append_new_transactions(
    spark: SparkSession, feed_path: str, table_path: str, rejects_path: str
) -> DataFrame:
    """Append new transactions to a plain Parquet table and return the appended rows.

    The feed is deduplicated against the target table, so rerunning an interrupted job appends only
    the missing rows. Malformed records and those without an id are written to ``rejects_path``.
    """
    require_disjoint_paths(spark, feed_path, table_path, rejects_path)
    existing_df = TRANSACTIONS.read(spark, table_path)
    with sorted_out(FEED.read(spark, feed_path)) as (valid_df, rejected_df):
        write_parquet(rejected_df, rejects_path)
        return append_parquet(feed.new_transactions(valid_df, existing_df), table_path)
