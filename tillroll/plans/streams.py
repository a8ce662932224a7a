"""Streaming jobs.

Each job processes the files that arrived since its last run on ``output_dir`` and returns the
result. Given a trigger ``interval`` such as '1 minute', it keeps polling for new files instead.
"""

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.tables import CHANGES, FEED, PRODUCT_COSTS, TRANSACTIONS
from tillroll.sources.workspace import unique_folder_path
from tillroll.streaming import ingest, sales
from tillroll.streaming.runner import StreamJob, await_queries


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return FEED.stream(spark, FEED.path(data_dir))


def _create_job(
    spark: SparkSession, output_dir: str | None, interval: str | None
) -> StreamJob:
    return StreamJob(spark, output_dir or unique_folder_path(spark, "stream"), interval)


def stream_transaction_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Ingest incoming records as typed transactions, dropping exact duplicates."""
    job = _create_job(spark, output_dir, interval)
    feed = _read_feed_stream(spark, data_dir)
    await_queries(
        ingest.start_ingest(feed, job), ingest.start_dead_letter_sink(feed, job)
    )
    return ingest.read_ingested(job)


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain hourly counts of processed and invalid records."""
    job = _create_job(spark, output_dir, interval)
    await_queries(ingest.start_quality_monitor(_read_feed_stream(spark, data_dir), job))
    return job.result()


def stream_apply_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest values of each changed transaction."""
    job = _create_job(spark, output_dir, interval)
    await_queries(
        ingest.start_change_upserts(CHANGES.stream(spark, CHANGES.path(data_dir)), job)
    )
    return job.result()


def stream_dashboard_kpis(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the dashboard KPIs."""
    job = _create_job(spark, output_dir, interval)
    await_queries(sales.start_kpis(_read_feed_stream(spark, data_dir), job))
    return sales.read_kpis(job)


def stream_daily_category_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain sales totals by purchase date and category."""
    job = _create_job(spark, output_dir, interval)
    await_queries(
        sales.start_daily_category_sales(_read_feed_stream(spark, data_dir), job)
    )
    return job.result()


def stream_customer_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each customer's lifetime spend and segment, seeded from historical transactions."""
    job = _create_job(spark, output_dir, interval)
    history = TRANSACTIONS.load(spark, data_dir)
    await_queries(
        sales.start_customer_segments(_read_feed_stream(spark, data_dir), history, job)
    )
    return job.result()


def stream_product_profit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain revenue and profit per product."""
    job = _create_job(spark, output_dir, interval)
    costs = PRODUCT_COSTS.load(spark, data_dir)
    await_queries(
        sales.start_product_profit(_read_feed_stream(spark, data_dir), costs, job)
    )
    return job.result()


def stream_weekly_top_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the five best-selling products in each one-week sliding window."""
    job = _create_job(spark, output_dir, interval)
    await_queries(sales.start_top_products(_read_feed_stream(spark, data_dir), job))
    return job.result()
