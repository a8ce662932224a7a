"""The four dashboard reports: KPIs, top products, monthly trend and customer segments.

The ``*_from_totals`` and ``*_from_cells`` variants let a job build several reports from one scan.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    lag,
    lit,
    month,
    try_divide,
)

from tillroll.functions.dates import parse_date
from tillroll.functions.labels import SEGMENT_BOUNDARIES, Boundaries, value_segment
from tillroll.functions.money import percent_change, sum_or_zero, to_currency
from tillroll.reports.transactions import (
    by_month,
    filter_valid_dates,
    roll_up_totals,
    aggregate_totals,
)
from tillroll.sources.tables import schema_of

TOP_PRODUCTS = 5
KPI_SCHEMA = schema_of(
    total_revenue="double",
    total_transactions="long",
    unique_customers="long",
    avg_order_value="double",
)


def kpis(transactions: DataFrame) -> DataFrame:
    """Return a single row of KPIs. Null customer ids count as one additional customer."""
    return kpis_from_totals(aggregate_totals(transactions, "customer_id"), count("*"))


def kpis_from_totals(group_totals: DataFrame, customers: Column) -> DataFrame:
    """Compute :func:`kpis` from ``cents`` and ``row_count``, given a customer count aggregate."""
    cents = sum_or_zero("cents")
    row_count = sum_or_zero("row_count")
    return group_totals.agg(
        to_currency(cents).alias("total_revenue"),
        row_count.alias("total_transactions"),
        customers.cast("long").alias("unique_customers"),
        coalesce(try_divide(to_currency(cents), row_count), lit(0.0)).alias(
            "avg_order_value"
        ),
    )


def top_performers(transactions: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """Return the top ``k`` products in descending order of revenue, with units sold."""
    return top_performers_from_totals(aggregate_totals(transactions, "product"), k)


def top_performers_from_totals(
    product_totals: DataFrame, k: int = TOP_PRODUCTS
) -> DataFrame:
    """Compute :func:`top_performers` from totals by product."""
    return (
        product_totals.orderBy(desc_nulls_last("cents"), asc_nulls_last("product"))
        .limit(k)
        .select("product", to_currency("cents").alias("revenue"), "units_sold")
    )


def monthly_trend(transactions: DataFrame) -> DataFrame:
    """Return revenue per month of the year, with growth over the previous month that has sales."""
    return monthly_trend_from_totals(
        aggregate_totals(filter_valid_dates(transactions), by_month())
    )


def monthly_trend_from_totals(month_totals: DataFrame) -> DataFrame:
    """Compute :func:`monthly_trend` from totals by month. The window has at most twelve rows."""
    prev_cents = lag("cents").over(Window.orderBy("month"))
    return month_totals.select(
        "month",
        to_currency("cents").alias("revenue"),
        "transactions",
        to_currency(prev_cents).alias("prev_month_revenue"),
        percent_change("cents", prev_cents).alias("growth_rate"),
    ).orderBy("month")


def product_months(transactions: DataFrame) -> DataFrame:
    """Aggregate totals by product and month of the year for the ``*_from_cells`` reports."""
    return aggregate_totals(transactions, "product", month(parse_date()).alias("month"))


def top_performers_from_cells(cells: DataFrame) -> DataFrame:
    """Compute :func:`top_performers` from the output of :func:`product_months`."""
    return top_performers_from_totals(roll_up_totals(cells, "product"))


def monthly_trend_from_cells(cells: DataFrame) -> DataFrame:
    """Compute :func:`monthly_trend` from the output of :func:`product_months`."""
    return monthly_trend_from_totals(
        roll_up_totals(cells, "month").dropna(subset="month")
    )


def customer_segments(
    transactions: DataFrame, boundaries: Boundaries = SEGMENT_BOUNDARIES
) -> DataFrame:
    """Return each customer's lifetime spend, purchase count, mean purchase and value segment."""
    return customer_segments_from_totals(
        aggregate_totals(transactions, "customer_id"), boundaries
    )


def customer_segments_from_totals(
    customer_totals: DataFrame, boundaries: Boundaries = SEGMENT_BOUNDARIES
) -> DataFrame:
    """Compute :func:`customer_segments` from totals by customer."""
    return customer_totals.select(
        "customer_id",
        to_currency("cents").alias("total_spend"),
        col("transactions").alias("num_purchases"),
        try_divide(to_currency("cents"), "priced_rows").alias("avg_purchase_value"),
        value_segment(col("cents"), boundaries).alias("segment"),
    )
