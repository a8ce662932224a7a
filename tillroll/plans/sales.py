"""Sales dashboard and time series plans."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.dashboard import read_overview, run_dashboard
from tillroll.jobs.reporting import run_reporting, summarise_outputs
from tillroll.models import forecast
from tillroll.reports import dashboard, estimates, movements, periods, sql_view
from tillroll.reports.transactions import enrich
from tillroll.sources.formats import save_table
from tillroll.sources.tables import CHANGES, FEED, TRANSACTIONS
from tillroll.sources.workspace import unique_folder_path

QUARTERLY_SALES_STATEMENT = """
SELECT quarter, category, count(*) AS row_count, double(sum(total_amount)) AS revenue
FROM transactions
GROUP BY quarter, category
"""


def sales_dashboard_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the four dashboard reports and return their rows."""
    output_dir = output_dir or unique_folder_path(spark, "dashboard")
    run_dashboard(spark, TRANSACTIONS.path(data_dir), output_dir)
    return read_overview(spark, output_dir)


def records_to_reports_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the raw feed and save six reports, resuming any interrupted run."""
    output_dir = output_dir or unique_folder_path(spark, "reporting")
    run_reporting(spark, FEED.path(data_dir), output_dir)
    return summarise_outputs(spark, output_dir)


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, transaction count, customer count and average order value."""
    return dashboard.kpis(TRANSACTIONS.load(spark, data_dir))


def enriched_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with its amount, month and quarter."""
    return enrich(TRANSACTIONS.load(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and growth by month of year."""
    return dashboard.monthly_trend(TRANSACTIONS.load(spark, data_dir))


def year_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue per calendar month, with month-over-month and year-over-year growth."""
    return periods.year_month_trend(TRANSACTIONS.load(spark, data_dir))


def monthly_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, transactions and customers by month of year and category."""
    return periods.monthly_category_summary(TRANSACTIONS.load(spark, data_dir))


def quarter_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by year, quarter and category, with subtotals."""
    return periods.quarter_category_totals(TRANSACTIONS.load(spark, data_dir))


def daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue per category, with weekly mean and year-to-date total."""
    return periods.daily_category_revenue(TRANSACTIONS.load(spark, data_dir))


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily sales anomalies per category against the same weekday in prior weeks."""
    return periods.detect_daily_anomalies(TRANSACTIONS.load(spark, data_dir))


def yearly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's yearly growth into price, volume, assortment and refund effects."""
    return movements.revenue_bridge(TRANSACTIONS.load(spark, data_dir))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the impact of later corrections and cancellations on monthly revenue."""
    return movements.restatement(
        TRANSACTIONS.load(spark, data_dir), CHANGES.load(spark, data_dir)
    )


def recent_electronics_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Electronics transactions since June 2023."""
    return periods.count_transactions_since(
        TRANSACTIONS.load(spark, data_dir), "Electronics", date(2023, 6, 1)
    )


def daily_sales_forecast(
    spark: SparkSession, data_dir: str, backtest: bool = True
) -> DataFrame:
    """Forecast four weeks of revenue per category, backtesting against actuals by default."""
    return forecast.daily_forecast(
        TRANSACTIONS.load(spark, data_dir), backtest=backtest
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile amount per category."""
    return estimates.amount_quantiles(TRANSACTIONS.load(spark, data_dir))


def sampled_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue per category from a deterministic 10% sample."""
    return estimates.sampled_category_revenue(TRANSACTIONS.load(spark, data_dir))


def adhoc_sql_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    statement: str = QUARTERLY_SALES_STATEMENT,
) -> DataFrame:
    """Run an ad hoc SQL query against the 'transactions' view and save the result."""
    output_dir = output_dir or unique_folder_path(spark, "sql")
    result = sql_view.query(TRANSACTIONS.load(spark, data_dir), statement)
    return save_table(result, f"{output_dir}/answer")
