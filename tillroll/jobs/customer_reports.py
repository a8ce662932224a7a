"""Customer activity and segment reports, computed from a single scan of the transactions.

Run separately, each report scans the table and shuffles it by customer. This job aggregates
purchases by customer and day once and caches them partitioned by customer, so the reports'
aggregations and windows need no further shuffle. Skew is bounded because each customer has at
most one row per day.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.concurrency import run_concurrently
from tillroll.reports import activity, customers
from tillroll.reports.transactions import customer_purchases, aggregate_purchases
from tillroll.sources.formats import write_parquet
from tillroll.sources.tables import TRANSACTIONS
from tillroll.sources.workspace import cached

REPORTS = {
    "cohort_retention": activity.cohort_retention,
    "monthly_customer_flow": activity.customer_flow,
    "customer_spend_drops": activity.spend_drops,
    "repeat_purchase_gaps": activity.purchase_gaps,
    "rolling_active_customers": activity.rolling_active_customers,
    "segment_history": customers.segment_history,
    "segment_migration": customers.segment_migration,
    "customer_rfm_scores": customers.rfm_scores,
}


def aggregate_customer_days(transactions: DataFrame) -> DataFrame:
    """Aggregate purchases by customer and day, then repartition by customer."""
    return aggregate_purchases(customer_purchases(transactions), "day").repartition(
        "customer_id"
    )


def run_customer_reports(
    spark: SparkSession, transactions_path: str, output_dir: str
) -> dict[str, int]:
    """Write each report as Parquet, overwriting existing output, and return the row counts."""
    daily_purchases = aggregate_customer_days(
        TRANSACTIONS.read(spark, transactions_path)
    )

    def write_report(name: str) -> int:
        return write_parquet(REPORTS[name](daily_purchases), f"{output_dir}/{name}")

    with cached(daily_purchases, fill=True):
        rows_written = dict(
            run_concurrently(
                spark, {name: partial(write_report, name) for name in REPORTS}
            )
        )
    return {name: rows_written[name] for name in REPORTS}
