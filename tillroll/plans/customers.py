"""Customer value, purchase behaviour and prediction plans."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.customer_reports import run_customer_reports
from tillroll.models import clusters, outlook, recommendations
from tillroll.reports import activity, customers, dashboard, estimates
from tillroll.reports.transactions import customer_purchases
from tillroll.sources.formats import save_table
from tillroll.sources.tables import TRANSACTIONS
from tillroll.sources.workspace import unique_folder_path


def _load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return customer_purchases(TRANSACTIONS.load(spark, data_dir))


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer ids."""
    return customers.customer_base(TRANSACTIONS.load(spark, data_dir))


def approx_unique_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save monthly sketches and estimate distinct customers per month, per year and overall."""
    output_dir = output_dir or unique_folder_path(spark, "sketches")
    sketches = estimates.monthly_customer_sketches(TRANSACTIONS.load(spark, data_dir))
    return estimates.unique_customers(
        save_table(sketches, f"{output_dir}/customer_sketches")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into high, medium and low value."""
    return dashboard.customer_segments(TRANSACTIONS.load(spark, data_dir))


def segment_tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report segment and price tier sizes, and each segment's purchases by tier."""
    return customers.segment_tier_mix(TRANSACTIONS.load(spark, data_dir))


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year customer transitions between segments."""
    return customers.segment_migration(_load_purchases(spark, data_dir))


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each customer entered and left each segment."""
    return customers.segment_history(_load_purchases(spark, data_dir))


def customer_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spend, with their cumulative share of revenue."""
    return customers.revenue_concentration(TRANSACTIONS.load(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(_load_purchases(spark, data_dir))


def customer_month_over_month(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and count monthly customer spend on items above 100 vs. the prior qualifying month."""
    output_dir = output_dir or unique_folder_path(spark, "month-over-month")
    monthly_spend = activity.month_over_month(TRANSACTIONS.load(spark, data_dir))
    return save_table(monthly_spend, f"{output_dir}/customer_months")


def customer_spend_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which a customer's spend fell by 50% or more."""
    return activity.spend_drops(_load_purchases(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute customer retention by monthly acquisition cohort."""
    return activity.cohort_retention(_load_purchases(spark, data_dir))


def monthly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month."""
    return activity.customer_flow(_load_purchases(spark, data_dir))


def repeat_purchase_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time between purchases for each repeat customer."""
    return activity.purchase_gaps(_load_purchases(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling daily, weekly and monthly active customers for each day."""
    return activity.rolling_active_customers(_load_purchases(spark, data_dir))


def customer_reports_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save eight customer activity reports from a single scan and return their row counts."""
    output_dir = output_dir or unique_folder_path(spark, "customer-reports")
    counts = run_customer_reports(spark, TRANSACTIONS.path(data_dir), output_dir)
    return spark.createDataFrame(
        pa.table({"report": [*counts], "row_count": [*counts.values()]})
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into three groups by spend, frequency and recency."""
    return clusters.cluster_customers(TRANSACTIONS.load(spark, data_dir))


def customer_churn_risk(
    spark: SparkSession, data_dir: str, backtest: bool = True
) -> DataFrame:
    """Predict each customer's 180-day churn risk, backtesting on the last 180 days by default."""
    return outlook.churn_risk(TRANSACTIONS.load(spark, data_dir), backtest=backtest)


def customer_future_spend(
    spark: SparkSession, data_dir: str, backtest: bool = True
) -> DataFrame:
    """Predict each customer's 180-day spend, backtesting on the last 180 days by default."""
    return outlook.future_spend(TRANSACTIONS.load(spark, data_dir), backtest=backtest)


def product_recommendations(
    spark: SparkSession, data_dir: str, backtest: bool = True
) -> DataFrame:
    """Recommend five new products per customer, holding out the last 180 days by default."""
    recommend = (
        recommendations.recommend_before if backtest else recommendations.recommend
    )
    return recommend(TRANSACTIONS.load(spark, data_dir))
