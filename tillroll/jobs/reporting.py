"""The whole run from the raw feed, through the stored table, to the saved reports."""

import logging
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tillroll.functions.dates import parse_date
from tillroll.functions.money import amount_cents, sum_or_zero, to_cents, to_currency
from tillroll.jobs.concurrency import run_concurrently
from tillroll.jobs.ingest import load_feed, read_valid_records
from tillroll.reports import activity, dashboard, periods
from tillroll.reports.transactions import roll_up_totals, aggregate_totals
from tillroll.sources import files
from tillroll.sources.formats import read_json_fields, write_json_object, write_parquet
from tillroll.sources.tables import FEED
from tillroll.sources.workspace import checkpoint

log = logging.getLogger(__name__)

TABLE = "transactions"
PROGRESS_FILE = "progress.json"

Transform = Callable[[DataFrame], DataFrame]


class Report(NamedTuple):
    """How a report is built, from the table or from ``shared`` totals, and where its revenue is."""

    build: Transform
    revenue: str
    shared: Transform | None = None


def _customer_months(transactions: DataFrame) -> DataFrame:
    """Totals by customer, with the dated rows of dear items set apart by month."""
    month = when(col("price") > activity.HIGH_PRICE_THRESHOLD, F.month(parse_date()))
    return aggregate_totals(transactions, "customer_id", month.alias("month"))


def _month_over_month(cells: DataFrame) -> DataFrame:
    return activity.month_over_month_from_totals(cells.dropna(subset="month"))


def _kpis(cells: DataFrame) -> DataFrame:
    return dashboard.kpis_from_totals(roll_up_totals(cells, "customer_id"), count("*"))


def _segments(cells: DataFrame) -> DataFrame:
    return dashboard.customer_segments_from_totals(roll_up_totals(cells, "customer_id"))


REPORTS = {
    "monthly_category_summary": Report(periods.monthly_category_summary, "total_sales"),
    "customer_month_over_month": Report(
        _month_over_month, "monthly_spend", _customer_months
    ),
    "dashboard_kpis": Report(_kpis, "total_revenue", _customer_months),
    "top_performers": Report(
        dashboard.top_performers_from_cells, "revenue", dashboard.product_months
    ),
    "monthly_trend": Report(
        dashboard.monthly_trend_from_cells, "revenue", dashboard.product_months
    ),
    "customer_segments": Report(_segments, "total_spend", _customer_months),
}


def write_reports(
    spark: SparkSession, output_dir: str, names: Sequence[str]
) -> Iterator[tuple[str, int]]:
    """Write reports from the stored table, which must be there, in three scans at most.

    Yields each one's name and number of rows as it is finished.
    """
    transactions = read_valid_records(spark, f"{output_dir}/{TABLE}")
    steps = {REPORTS[name].shared for name in names} - {None}
    scans = {step.__name__: partial(checkpoint, step(transactions)) for step in steps}
    shared = dict(run_concurrently(spark, scans))

    def write(name: str) -> int:
        build, _, step = REPORTS[name]
        source = shared[step.__name__] if step else transactions
        return write_parquet(build(source), f"{output_dir}/{name}")

    return run_concurrently(spark, {name: partial(write, name) for name in names})


def _get_completed_outputs(
    spark: SparkSession, output_dir: str, feed: str
) -> dict[str, int]:
    """The outputs that an earlier run made from the same feed and that are still whole."""
    progress = read_json_fields(spark, f"{output_dir}/{PROGRESS_FILE}")
    if progress.get("feed") != feed:
        return {}
    return {
        name: rows
        for name, rows in progress["finished"].items()
        if files.is_write_complete(spark, f"{output_dir}/{name}")
    }


def run_reporting(
    spark: SparkSession, feed_path: str, output_dir: str
) -> dict[str, int]:
    """Store the feed, then write the reports; return the number of rows of each output.

    Progress is noted in the output folder, so a restart writes only what is still missing.
    If the feed has changed since, everything is made anew.
    """
    FEED.require(spark, feed_path)
    feed = files.fingerprint(spark, feed_path)
    finished = _get_completed_outputs(spark, output_dir, feed)

    def note_progress() -> None:
        progress = {"feed": feed, "finished": finished}
        write_json_object(spark, progress, f"{output_dir}/{PROGRESS_FILE}")

    note_progress()
    if finished:
        log.info("Keeping %s from the earlier run", ", ".join(finished))
    if TABLE not in finished:
        finished[TABLE] = load_feed(spark, feed_path, f"{output_dir}/{TABLE}")["stored"]
        note_progress()
    for name, rows in write_reports(
        spark, output_dir, [n for n in REPORTS if n not in finished]
    ):
        finished[name] = rows
        note_progress()
    return {name: finished[name] for name in (TABLE, *REPORTS)}


def summarise_outputs(spark: SparkSession, output_dir: str) -> DataFrame:
    """The rows and the revenue in each saved output, as a check on the run."""

    def summary(name: str, rows: DataFrame, cents: Column) -> DataFrame:
        revenue = to_currency(sum_or_zero(cents)).alias("revenue")
        return rows.agg(
            lit(name).alias("output"), count("*").alias("row_count"), revenue
        )

    summaries = [
        summary(
            TABLE, read_valid_records(spark, f"{output_dir}/{TABLE}"), amount_cents()
        )
    ]
    for name, report in REPORTS.items():
        saved = spark.read.schema(f"{report.revenue} double").parquet(
            f"{output_dir}/{name}"
        )
        summaries.append(summary(name, saved, to_cents(report.revenue)))
    return reduce(DataFrame.union, summaries)
