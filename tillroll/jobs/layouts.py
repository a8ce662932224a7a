"""Partitioned storage layouts for transactions that enable partition pruning on read."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, month, pmod, year

from tillroll.functions.dates import parse_date
from tillroll.functions.money import to_cents, to_currency
from tillroll.sources.files import require_disjoint_paths
from tillroll.sources.formats import write_parquet
from tillroll.sources.tables import TRANSACTIONS

log = logging.getLogger(__name__)

BY_MONTH = TRANSACTIONS.in_folders("year", "month")
BY_CUSTOMER = TRANSACTIONS.in_folders("group_no")


def store_by_month(spark: SparkSession, transactions_path: str, store_path: str) -> int:
    """Write transactions partitioned by year and month, with invalid dates in the null partition.

    Without a shuffle, each task would write a small file per month. The rebalance hint produces
    well-sized files and, unlike a repartition, splits a skewed month across tasks.
    """
    require_disjoint_paths(spark, transactions_path, store_path)
    partition_cols = {"year": year(parse_date()), "month": month(parse_date())}
    df = TRANSACTIONS.read(spark, transactions_path).withColumns(partition_cols)
    return write_parquet(
        df.hint("rebalance", *partition_cols), store_path, list(partition_cols)
    )


def read_period(
    spark: SparkSession, store_path: str, start_date: date, end_date: date
) -> DataFrame:
    """Read transactions in the inclusive date range, scanning only the matching partitions."""
    month_index = col("year") * 12 + col("month")
    partition_filter = month_index.between(
        start_date.year * 12 + start_date.month, end_date.year * 12 + end_date.month
    )
    date_filter = col("date").between(start_date.isoformat(), end_date.isoformat())
    return BY_MONTH.scan(spark, store_path).filter(partition_filter & date_filter)


def store_by_customer(
    spark: SparkSession, transactions_path: str, store_path: str, groups: int = 10
) -> dict[int, int]:
    """Write transactions hash-partitioned by customer and return the row count per partition.

    There is no shuffle: each task writes its own rows to the few partition directories. A skewed
    customer's partition is therefore written, and later read, by as many tasks as any other.
    """
    require_disjoint_paths(spark, transactions_path, store_path)
    group_no = pmod(F.hash("customer_id"), lit(groups))
    df = TRANSACTIONS.read(spark, transactions_path).withColumn("group_no", group_no)
    write_parquet(df, store_path, ["group_no"])
    row_counts = dict(
        BY_CUSTOMER.read(spark, store_path).groupBy("group_no").count().collect()
    )
    partition_sizes = {group: row_counts.get(group, 0) for group in range(groups)}
    log.info("Rows per customer group: %s", partition_sizes)
    return partition_sizes


def customer_price_totals(spark: SparkSession, store_path: str) -> DataFrame:
    """Return each customer's group, row count and sum of unit prices.

    Expects a table written by :func:`store_by_customer`.
    """
    return (
        BY_CUSTOMER.read(spark, store_path)
        .groupBy("customer_id", "group_no")
        .agg(
            count("*").alias("row_count"),
            to_currency(F.sum(to_cents("price"))).alias("total"),
        )
    )
