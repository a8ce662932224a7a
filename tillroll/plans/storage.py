"""Plans that load, update, partition and export the stored transactions.

The four update plans share one store when given the same ``output_dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.functions.money import to_currency
from tillroll.jobs import ingest, layouts
from tillroll.jobs.store import TransactionStore, update_store
from tillroll.reports.corrections import build_version_history
from tillroll.reports.transactions import aggregate_totals
from tillroll.sources.formats import read_csv, save_table, write_csv
from tillroll.sources.tables import CHANGES, FEED, TRANSACTIONS
from tillroll.sources.workspace import unique_folder_path


def transaction_store_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw feed into a typed table, quarantining malformed records."""
    table_path = f"{output_dir or unique_folder_path(spark, 'load')}/transactions"
    ingest.load_feed(spark, FEED.path(data_dir), table_path)
    return ingest.read_valid_records(spark, table_path)


def _open_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> TransactionStore:
    store = TransactionStore(spark, output_dir or unique_folder_path(spark, "store"))
    store.follow(TRANSACTIONS.path(data_dir))
    return store


def feed_append_new(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new feed transactions to the store and return all rows appended to date."""
    store = _open_store(spark, data_dir, output_dir)
    store.deliver(messages=FEED.load(spark, data_dir))
    return store.appended()


def transactions_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge updates, inserts and deletes into the store and return its transactions."""
    store = _open_store(spark, data_dir, output_dir)
    store.deliver(changes=CHANGES.load(spark, data_dir))
    return store.transactions()


def incremental_trend_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Materialise the monthly totals once, then refresh only months with new feed records."""
    store_dir = output_dir or unique_folder_path(spark, "store")
    store = update_store(
        spark, TRANSACTIONS.path(data_dir), store_dir, FEED.load(spark, data_dir)
    )
    metric_cols = ("revenue", "transactions", "unique_customers", "added_rows")
    return (
        store.monthly_totals()
        .dropna(subset="year")
        .select("year", "month", *metric_cols)
    )


def _split_into_batches(df: DataFrame, id_col: str, count: int) -> list[DataFrame]:
    """Split ``df`` into ``count`` batches covering consecutive ranges of ``id_col``."""
    min_id, max_id = (
        bound or 0 for bound in df.agg(F.min(id_col), F.max(id_col)).first()
    )
    boundaries = [min_id + (max_id - min_id + 1) * i // count for i in range(count + 1)]
    return [
        df.filter(col(id_col).between(lo, hi - 1))
        for lo, hi in zip(boundaries, boundaries[1:])
    ]


def store_update_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Apply the feed and change records in batches and return the saved monthly totals."""
    store_dir = output_dir or unique_folder_path(spark, "store")
    source_path = TRANSACTIONS.path(data_dir)
    for feed_batch, change_batch in zip(
        _split_into_batches(FEED.load(spark, data_dir), "record_id", deliveries),
        _split_into_batches(CHANGES.load(spark, data_dir), "change_id", deliveries),
    ):
        update_store(spark, source_path, store_dir, feed_batch, change_batch)
    return TransactionStore(spark, store_dir).monthly_totals().drop("added_rows")


def transaction_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save every version of each transaction with its validity interval (SCD Type 2)."""
    history = build_version_history(
        TRANSACTIONS.load(spark, data_dir), CHANGES.load(spark, data_dir)
    )
    return save_table(
        history, f"{output_dir or unique_folder_path(spark, 'history')}/versions"
    )


def month_partitioned_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the transactions partitioned by month; return row count and revenue per partition."""
    table_path = f"{output_dir or unique_folder_path(spark, 'layout')}/by_month"
    layouts.store_by_month(spark, TRANSACTIONS.path(data_dir), table_path)
    totals = aggregate_totals(layouts.BY_MONTH.read(spark, table_path), "year", "month")
    return totals.select(
        "year", "month", "row_count", to_currency("cents").alias("revenue")
    )


def customer_grouped_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the transactions in ten partitions by customer and sum each customer's unit prices."""
    table_path = f"{output_dir or unique_folder_path(spark, 'layout')}/by_customer"
    layouts.store_by_customer(spark, TRANSACTIONS.path(data_dir), table_path)
    return layouts.customer_price_totals(spark, table_path)


def transactions_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the transactions as lossless CSV and read them back."""
    csv_dir = f"{output_dir or unique_folder_path(spark, 'export')}/transactions_csv"
    write_csv(TRANSACTIONS.load(spark, data_dir), csv_dir)
    return read_csv(spark, csv_dir, TRANSACTIONS.schema)
