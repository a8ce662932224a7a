"""Approximate aggregates from fixed-size sketches or a sample, for when exact ones cost too much.

Each input task produces one sketch per group. A single task cannot merge the output of hundreds of
thousands of tasks, so sketches are merged in two stages: within buckets, then across buckets.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tillroll.functions.money import amount_cents, sum_if, to_currency
from tillroll.reports.text import explode_words
from tillroll.reports.transactions import by_month, by_year, filter_valid_dates

SKETCH_MERGE_BUCKETS = 256
# 2**15 registers: 16 KB and a standard error of 0.6 %.
CUSTOMER_SKETCH_BITS = 15
# About 200 KB and a rank error below 0.04 % at 99 % confidence.
QUANTILE_SKETCH_SIZE = 8192


def _merge_bucket() -> Column:
    return (spark_partition_id() % SKETCH_MERGE_BUCKETS).alias("lane")


def monthly_customer_sketches(transactions: DataFrame) -> DataFrame:
    """Return the ``row_count`` and a HyperLogLog ``sketch`` of customers per calendar month."""
    # Hash first: the sketch would skip an empty string, which is a valid customer id.
    sketch = hll_sketch_agg(xxhash64("customer_id"), CUSTOMER_SKETCH_BITS)
    return (
        filter_valid_dates(transactions, "customer_id")
        .groupBy(by_year(), by_month(), _merge_bucket())
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
        .groupBy("year", "month")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )


def unique_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per month, per year and overall from the monthly sketches."""
    level = (
        when(grouping("year") == 1, "all")
        .when(grouping("month") == 1, "year")
        .otherwise("month")
    )
    return (
        sketches.rollup("year", "month")
        .agg(
            level.alias("level"),
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("unique_customers"),
        )
        .select("level", "year", "month", "row_count", "unique_customers")
    )


def amount_quantiles(
    transactions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate amount percentiles per category with a KLL sketch. Each is an observed amount."""
    amounts = transactions.select("category", amount_cents().alias("cents"))
    percentile_cols = (
        to_currency(kll_sketch_get_quantile_bigint("sketch", lit(p / 100))).alias(
            f"p{p}"
        )
        for p in percentiles
    )
    return (
        amounts.filter(col("cents").isNotNull())
        .groupBy("category", _merge_bucket())
        .agg(kll_sketch_agg_bigint("cents", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy("category")
        .agg(kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .select(
            "category", kll_sketch_get_n_bigint("sketch").alias("n"), *percentile_cols
        )
    )


def frequent_words(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all words with at least ``min_share`` of the text and none with under half of that.

    The frequent-items sketch has ten counters for each word that could qualify. It never
    underestimates a count, and overestimates by less than ``min_share / 3`` of the total words.
    """
    max_words = math.ceil(1 / min_share)
    num_counters = 10 * max_words
    return (
        explode_words(lines)
        .groupBy(_merge_bucket())
        .agg(
            count("*").alias("total_words"),
            expr(f"approx_top_k_accumulate(word, {num_counters})").alias("sketch"),
        )
        # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
        .groupBy(lit(True))
        .agg(
            F.sum("total_words").alias("total_words"),
            expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        )
        .select(
            "total_words",
            expr(f"inline(approx_top_k_estimate(sketch, {2 * max_words}))"),
        )
        .filter(col("count") / col("total_words") >= min_share)
        .select(
            col("item").alias("word"),
            col("count").alias("estimated_count"),
            "total_words",
        )
    )


def sampled_category_revenue(
    transactions: DataFrame, sampling_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate revenue per category from a random sample of a table read from Parquet.

    About one in ``sampling_factor`` rows is sampled, based on a hash of its file and row index.
    Duplicate rows are therefore sampled independently, and a seed selects the same rows regardless
    of how the files are split into tasks.
    """
    row_key = ("_metadata.file_name", "_metadata.file_size", "_metadata.row_index")
    is_sampled = pmod(xxhash64(lit(seed), *row_key), lit(sampling_factor)) == 0
    sampled_cents = sum_if(col("drawn"), amount_cents())
    return (
        transactions.withColumn("drawn", is_sampled)
        .groupBy("category")
        .agg(
            count("*").alias("row_count"),
            count_if("drawn").alias("sample_rows"),
            to_currency(sampled_cents * sampling_factor).alias("estimated_revenue"),
        )
    )
