"""Streaming deduplication and distinct customer counts, for use in update output mode.

On a stream, ``dropDuplicates`` shuffles every input row, so a hot account or a resend loop would
skew a single task. An aggregation combines those rows before the shuffle. Its state tracks the
first and last batch timestamp for each key. Spark logs that timestamp before running the batch,
so a replayed batch identifies the same keys as new.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, grouping

from tillroll.functions.money import sum_if, decimal_amount_cents


def _with_batch_time(df: DataFrame) -> DataFrame:
    return df.withColumn("batch_time", current_timestamp())


def _is_new() -> Column:
    return (F.min("batch_time") == F.max("batch_time")).alias("is_new")


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears."""
    return (
        _with_batch_time(df)
        .groupBy(*df.columns)
        .agg(_is_new())
        .filter("is_new")
        .drop("is_new")
    )


def running_totals(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute running totals per group and per customer within it; see :func:`group_updates`.

    One row per customer distributes the state across partitions. A set of customers stored in the
    group's row would grow without bound.
    """
    return (
        _with_batch_time(df)
        .groupingSets(
            [group_cols, [*group_cols, "customer_id"]], *group_cols, "customer_id"
        )
        .agg(
            (grouping("customer_id") == 1).alias("is_total"),
            _is_new(),
            F.sum(decimal_amount_cents()).alias("cents"),
            count("*").alias("row_count"),
            count("transaction_id").alias("transactions"),
        )
    )


def group_updates(batch_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate a micro-batch of :func:`running_totals` to one row per group.

    ``cents``, ``row_count`` and ``transactions`` are cumulative. ``new_customers`` counts the IDs
    this batch adds to the group, and ``new_anonymous`` is 1 if it adds the null customer ID.
    """
    is_total = col("is_total")
    is_new_customer = ~col("is_total") & col("is_new")
    metric_cols = ("cents", "row_count", "transactions")
    return batch_df.groupBy(*group_cols).agg(
        *(sum_if(is_total, name).alias(name) for name in metric_cols),
        count_if(is_new_customer & col("customer_id").isNotNull()).alias(
            "new_customers"
        ),
        count_if(is_new_customer & col("customer_id").isNull()).alias("new_anonymous"),
    )
