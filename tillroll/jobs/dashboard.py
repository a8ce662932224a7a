"""Sales dashboard job: reads transactions and writes one JSON file and three CSV directories."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.jobs.concurrency import run_concurrently
from tillroll.reports import dashboard
from tillroll.sources.formats import (
    read_csv,
    read_json_object,
    write_csv,
    write_json_object,
)
from tillroll.sources.tables import TRANSACTIONS
from tillroll.sources.workspace import checkpoint

log = logging.getLogger(__name__)

KPI_FILE = "kpis.json"
CSV_SCHEMAS = {
    "top_products": "product string, revenue double, units_sold long",
    "monthly_sales": (
        "month int, revenue double, transactions long, prev_month_revenue double, "
        "growth_rate double"
    ),
    "customer_segments": (
        "customer_id string, total_spend double, num_purchases long, avg_purchase_value double, "
        "segment string"
    ),
}
OVERVIEW_COLUMNS = {
    "kpis": (
        "total_revenue AS revenue",
        "total_transactions AS tally",
        "avg_order_value AS ratio",
    ),
    "top_products": ("product AS item", "revenue", "units_sold AS tally"),
    "monthly_sales": (
        "string(month) AS item",
        "revenue",
        "transactions AS tally",
        "growth_rate AS ratio",
    ),
    "customer_segments": (
        "customer_id AS item",
        "total_spend AS revenue",
        "num_purchases AS tally",
        "avg_purchase_value AS ratio",
        "segment",
    ),
}


def _write_sales_reports(
    transactions: DataFrame, output_dir: str
) -> tuple[dict, dict[str, int]]:
    """Write the top products and monthly sales reports; return the sales KPIs and row counts."""
    product_month_totals = checkpoint(dashboard.product_months(transactions))
    reports = {
        "top_products": dashboard.top_performers_from_cells(product_month_totals),
        "monthly_sales": dashboard.monthly_trend_from_cells(product_month_totals),
    }
    counts = {
        name: write_csv(report, f"{output_dir}/{name}")
        for name, report in reports.items()
    }
    return (
        dashboard.kpis_from_totals(product_month_totals, customers=lit(None))
        .first()
        .asDict(),
        counts,
    )


def _write_customer_report(transactions: DataFrame, output_dir: str) -> int:
    return write_csv(
        dashboard.customer_segments(transactions), f"{output_dir}/customer_segments"
    )


def run_dashboard(
    spark: SparkSession, transactions_path: str, output_dir: str
) -> dict[str, int]:
    """Write the four reports, overwriting existing output; return input and report row counts.

    The table is never cached. Two concurrent scans read a few columns each: one aggregates by
    customer, the other by product and month. The latter result is small and feeds the other three
    reports. Input that fails schema validation is rejected before any existing report is modified.
    """
    transactions = TRANSACTIONS.read(spark, transactions_path, exact_types=True)
    writes = {
        "sales": partial(_write_sales_reports, transactions, output_dir),
        "customers": partial(_write_customer_report, transactions, output_dir),
    }
    results = dict(run_concurrently(spark, writes))
    kpis, counts = results["sales"]
    kpis["unique_customers"] = counts["customer_segments"] = results["customers"]
    write_json_object(spark, kpis, f"{output_dir}/{KPI_FILE}")
    log.info(
        "Dashboard of %d transactions saved in %s",
        kpis["total_transactions"],
        output_dir,
    )
    return {"transactions": kpis["total_transactions"], "kpis": 1, **counts}


def read_dashboard(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Read the saved reports, keyed by name."""
    return {
        "kpis": read_json_object(
            spark, f"{output_dir}/{KPI_FILE}", dashboard.KPI_SCHEMA
        ),
        **{
            name: read_csv(spark, f"{output_dir}/{name}", ddl)
            for name, ddl in CSV_SCHEMAS.items()
        },
    }


def read_overview(spark: SparkSession, output_dir: str) -> DataFrame:
    """Union the saved reports into shared ``item``, ``revenue``, ``tally`` and ``ratio`` columns."""
    reports = (
        report.selectExpr(f"'{name}' AS report", *OVERVIEW_COLUMNS[name])
        for name, report in read_dashboard(spark, output_dir).items()
    )
    overview = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reports)
    return overview.select("report", "item", "revenue", "tally", "ratio", "segment")
