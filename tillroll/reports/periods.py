"""Sales reports by day, month, quarter and year.

Window functions run on aggregates, so window size depends on the date range, not the row count.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    col,
    count,
    dayofweek,
    grouping,
    lag,
    lit,
    unix_date,
    when,
    year,
)

from tillroll.functions.dates import (
    explode_date_range,
    from_day_number,
    is_valid_date,
    parse_date,
)
from tillroll.functions.money import percent_change, sum_or_zero, to_currency
from tillroll.reports.transactions import (
    by_month,
    by_year,
    filter_valid_dates,
    aggregate_spend,
    aggregate_totals,
)
from tillroll.sources.workspace import checkpoint_and_measure

LEVELS = ("category", "quarter", "year", "all")


def monthly_category_summary(transactions: DataFrame) -> DataFrame:
    """Return sales, transactions and distinct customers, sorted by month of year and category."""
    month = F.month(parse_date()).alias("month")
    return (
        aggregate_totals(transactions, month, "category", "customer_id")
        .groupBy("month", "category")
        .agg(
            to_currency(F.sum("cents")).alias("total_sales"),
            F.sum("transactions").alias("num_transactions"),
            count("customer_id").alias("unique_customers"),
        )
        .orderBy(asc_nulls_last("month"), asc_nulls_last("category"))
    )


def count_transactions_since(
    transactions: DataFrame, category: str, start_date: date
) -> DataFrame:
    """Count a category's transactions on or after ``start_date``.

    Valid ISO dates sort lexicographically, and a string comparison lets Parquet skip row groups.
    """
    predicate = (col("category") == category) & (col("date") >= start_date.isoformat())
    return transactions.filter(predicate & is_valid_date()).agg(count("*").alias("n"))


def year_month_trend(transactions: DataFrame) -> DataFrame:
    """Return monthly revenue with growth since the last month with sales and year over year."""
    month_window = Window.orderBy("serial")
    prev_month_cents = lag("cents").over(month_window)
    prev_year_cents = F.max("cents").over(month_window.rangeBetween(-12, -12))
    return (
        aggregate_totals(filter_valid_dates(transactions), by_year(), by_month())
        .withColumn("serial", col("year") * 12 + col("month"))
        .select(
            "year",
            "month",
            to_currency("cents").alias("revenue"),
            "transactions",
            to_currency(prev_month_cents).alias("prev_month_revenue"),
            percent_change("cents", prev_month_cents).alias("growth_rate"),
            to_currency(prev_year_cents).alias("prev_year_revenue"),
            percent_change("cents", prev_year_cents).alias("yearly_growth_rate"),
        )
    )


def quarter_category_totals(transactions: DataFrame) -> DataFrame:
    """Return sales per year, quarter and category, with subtotals and a grand total.

    A distinct count in a rollup would shuffle every customer once per level. Instead, each
    customer's first row per quarter, per year and overall is flagged, and the flags are summed.
    """
    group_keys = ("year", "quarter", "category")
    quarter = F.quarter("day").alias("quarter")
    customer_totals = aggregate_totals(
        filter_valid_dates(transactions), by_year(), quarter, "category", "customer_id"
    )

    customer_window = Window.partitionBy("customer_id").orderBy("year", "quarter")
    prev_year, prev_quarter = (
        lag(name).over(customer_window) for name in ("year", "quarter")
    )
    is_new_year = ~prev_year.eqNullSafe(col("year"))
    is_first_in = {
        "category": lit(True),
        "quarter": is_new_year | (prev_quarter != col("quarter")),
        "year": is_new_year,
        "all": prev_year.isNull(),
    }
    has_id = col("customer_id").isNotNull()
    flags = {
        f"new_in_{level}": (has_id & is_first_in[level]).cast("long")
        for level in LEVELS
    }
    sum_exprs = [F.sum(name).alias(name) for name in ("cents", "transactions", *flags)]
    group_totals = (
        customer_totals.withColumns(flags).groupBy(*group_keys).agg(*sum_exprs)
    )

    # A rollup of empty input has no grand total, so add an all-null row to guarantee one.
    placeholder_row = transactions.sparkSession.range(0, 1, 1, 1).select()
    rollup_level = (
        sum(grouping(name) for name in group_keys).cast("int").alias("height")
    )
    return (
        group_totals.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*group_keys)
        .agg(rollup_level, *sum_exprs)
        .withColumn("level", lit(list(LEVELS))[col("height")])
        .filter(col("year").isNotNull() | (col("level") == "all"))
        .select(
            "level",
            *group_keys,
            to_currency("cents").alias("total_sales"),
            col("transactions").alias("num_transactions"),
            array(*flags)[col("height")].alias("unique_customers"),
        )
        .fillna(0, ["num_transactions", "unique_customers"])
    )


def _gap_filled_daily_spend(transactions: DataFrame) -> DataFrame:
    """Return ``cents`` per ``category`` and ``day``, zero-filled over the data's date range."""
    daily_spend, date_bounds = checkpoint_and_measure(
        aggregate_spend(filter_valid_dates(transactions), "category", "day").select(
            "category", "day", "cents"
        ),
        first=F.min(unix_date("day")),
        last=F.max(unix_date("day")),
    )
    start = from_day_number(date_bounds["first"])
    end = from_day_number(date_bounds["last"])
    date_spine = (
        daily_spend.select("category")
        .distinct()
        .select("*", explode_date_range(start, end), lit(0))
    )
    return (
        daily_spend.union(date_spine)
        .groupBy("category", "day")
        .agg(sum_or_zero("cents").alias("cents"))
    )


def daily_category_revenue(transactions: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue per category with its 7-day moving average and YTD total."""
    rolling_window = (
        Window.partitionBy("category").orderBy("day").rowsBetween(-6, Window.currentRow)
    )
    ytd_window = Window.partitionBy("category", year("day")).orderBy("day")
    return _gap_filled_daily_spend(transactions).select(
        "category",
        "day",
        to_currency("cents").alias("revenue"),
        to_currency(avg("cents").over(rolling_window)).alias("mean_7d"),
        to_currency(F.sum("cents").over(ytd_window)).alias("year_to_date"),
    )


def detect_daily_anomalies(
    transactions: DataFrame, weeks: int = 8, factor: int = 2
) -> DataFrame:
    """Return days when a category's revenue is outside its baseline by more than ``factor`` times.

    The baseline is the range for the same weekday over the preceding ``weeks``. A category is
    checked only if it had positive revenue on all of those days. Days with no sales are included.
    """
    weekday_window = Window.partitionBy("category", dayofweek("day")).orderBy("day")
    lookback_window = weekday_window.rowsBetween(-weeks, -1)
    cents = col("cents")
    baseline_aggs = {
        "known": count(cents),
        "lowest": F.min(cents),
        "highest": F.max(cents),
    }
    is_high = cents > factor * col("highest")
    is_low = factor * cents < col("lowest")
    return (
        _gap_filled_daily_spend(transactions)
        .withColumns(
            {name: agg.over(lookback_window) for name, agg in baseline_aggs.items()}
        )
        .filter((col("known") == weeks) & (col("lowest") > 0) & (is_high | is_low))
        .select(
            "category",
            "day",
            to_currency(cents).alias("revenue"),
            to_currency("lowest").alias("usual_low"),
            to_currency("highest").alias("usual_high"),
            when(is_high, "high").otherwise("low").alias("direction"),
        )
    )
