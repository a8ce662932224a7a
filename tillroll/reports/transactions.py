"""Derived columns and base aggregations shared by most reports.

No cleaning is applied: duplicate rows count, strings compare exactly and null keys form a group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, month, quarter, year

from tillroll.functions.dates import is_valid_date, parse_date
from tillroll.functions.money import amount_cents, to_currency

TOTAL_COLUMNS = ("cents", "row_count", "priced_rows", "transactions", "units_sold")


def enrich(transactions: DataFrame) -> DataFrame:
    """Add ``total_amount``, ``month`` and ``quarter``, using null where they cannot be derived."""
    day = parse_date()
    return transactions.withColumns(
        {
            "total_amount": to_currency(amount_cents()),
            "month": month(day),
            "quarter": quarter(day),
        }
    )


def filter_valid_dates(transactions: DataFrame, *required_cols: str) -> DataFrame:
    """Keep rows with a valid date and non-null ``required_cols``, and parse the date as ``day``."""
    for name in required_cols:
        transactions = transactions.filter(col(name).isNotNull())
    return transactions.filter(is_valid_date()).withColumn(
        "day", col("date").try_cast("date")
    )


def by_month() -> Column:
    """Return the month-of-year grouping key for rows from :func:`filter_valid_dates`."""
    return month("day").alias("month")


def by_year() -> Column:
    """Return the calendar-year grouping key for rows from :func:`filter_valid_dates`."""
    return year("day").alias("year")


def aggregate_totals(transactions: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate additive measures per group. Spark prunes any that a report does not use.

    ``cents`` is null if all amounts in a group are null. ``priced_rows`` counts non-null amounts
    and ``transactions`` counts non-null transaction IDs.
    """
    amount = amount_cents()
    return transactions.groupBy(*keys).agg(
        F.sum(amount).alias("cents"),
        count("*").alias("row_count"),
        count(amount).alias("priced_rows"),
        count("transaction_id").alias("transactions"),
        F.sum("quantity").alias("units_sold"),
    )


def roll_up_totals(group_totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up the output of :func:`aggregate_totals` to a coarser grain."""
    return group_totals.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in TOTAL_COLUMNS)
    )


def aggregate_spend(transactions: DataFrame, *keys: Column | str) -> DataFrame:
    """Return :func:`aggregate_totals` with null amounts and quantities filled with 0."""
    return aggregate_totals(transactions, *keys).fillna(0, ["cents", "units_sold"])


def customer_purchases(transactions: DataFrame) -> DataFrame:
    """Select additive measures for rows with a non-null ``customer_id`` and a valid ``day``.

    Customer time-series reports take these ``purchases`` either as is or pre-aggregated by day
    with :func:`aggregate_purchases`. Null amounts count as 0.
    """
    return filter_valid_dates(transactions, "customer_id").select(
        "customer_id",
        "day",
        coalesce(amount_cents(), lit(0)).alias("cents"),
        lit(1).alias("row_count"),
        col("transaction_id").isNotNull().cast("int").alias("num_purchases"),
    )


def purchase_aggregates() -> list[Column]:
    """Return the sum expressions for the :func:`customer_purchases` measures."""
    return [F.sum(name).alias(name) for name in ("cents", "row_count", "num_purchases")]


def aggregate_purchases(purchases: DataFrame, period: Column | str) -> DataFrame:
    """Aggregate :func:`customer_purchases` by customer and period."""
    return purchases.groupBy("customer_id", period).agg(*purchase_aggregates())
