"""Customer purchase activity over time.

Rows are aggregated to one per customer and day or month before any window is applied, so a window
partition's size is bounded by the date range rather than the purchase count. ``purchases`` is
derived from the transactions by :func:`tillroll.reports.transactions.customer_purchases`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_max,
    coalesce,
    col,
    collect_set,
    count_if,
    date_add,
    datediff,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    months_between,
    posexplode,
    sequence,
    size,
    sort_array,
    unix_date,
    when,
    zip_with,
)

from tillroll.functions.dates import explode_date_range, from_day_number, month_start
from tillroll.functions.money import percent_change, sum_if, to_currency
from tillroll.reports.transactions import (
    by_month,
    by_year,
    filter_valid_dates,
    aggregate_purchases,
    aggregate_totals,
)
from tillroll.sources.workspace import checkpoint

HIGH_PRICE_THRESHOLD = 100


def _monthly_spend(purchases: DataFrame) -> DataFrame:
    """Sum ``cents`` per customer and calendar month; ``day`` is the first day of the month."""
    return aggregate_purchases(purchases, month_start().alias("day"))


def month_over_month(
    transactions: DataFrame, min_price: float = HIGH_PRICE_THRESHOLD
) -> DataFrame:
    """Return spend per customer and month of the year, with that of their previous active month.

    Only rows priced above ``min_price`` are included.
    """
    high_priced = filter_valid_dates(transactions.filter(col("price") > min_price))
    return month_over_month_from_totals(
        aggregate_totals(high_priced, "customer_id", by_month())
    )


def month_over_month_from_totals(month_totals: DataFrame) -> DataFrame:
    """Compute :func:`month_over_month` from totals of high-priced rows by customer and month."""
    prev_cents = lag("cents").over(Window.partitionBy("customer_id").orderBy("month"))
    return month_totals.select(
        "customer_id",
        "month",
        to_currency("cents").alias("monthly_spend"),
        to_currency(prev_cents).alias("prev_month_spend"),
    )


def spend_drops(purchases: DataFrame) -> DataFrame:
    """Return the months in which a customer spent at most half as much as in the previous month.

    Each active month is compared with the next calendar month, so inactive months need no gap
    filling.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    next_month = add_months("day", 1)
    is_retained = lead("day").over(customer_window) == next_month
    month_pairs = _monthly_spend(purchases).select(
        "customer_id",
        col("cents").alias("before"),
        when(is_retained, lead("cents").over(customer_window))
        .otherwise(0)
        .alias("after"),
        next_month.alias("day"),
    )
    is_drop = (col("before") > 0) & (2 * col("after") <= col("before"))
    observation = Observation()
    exclusive_end = F.max(unix_date("day")).alias("end")
    drops = checkpoint(month_pairs.observe(observation, exclusive_end).filter(is_drop))
    return drops.filter(col("day") < from_day_number(observation.get["end"])).select(
        "customer_id",
        by_year(),
        by_month(),
        to_currency("after").alias("monthly_spend"),
        to_currency("before").alias("prev_month_spend"),
        percent_change("after", "before").alias("growth_rate"),
    )


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Return monthly active customers, retention and revenue for each acquisition cohort."""
    cohort_month = F.min("day").over(Window.partitionBy("customer_id"))
    cohort_window = Window.partitionBy("cohort_month")
    return (
        _monthly_spend(purchases)
        .withColumn("cohort_month", cohort_month)
        .groupBy("cohort_month", "day")
        .agg(F.count("*").alias("active_customers"), F.sum("cents").alias("cents"))
        .select(
            "cohort_month",
            months_between("day", "cohort_month").cast("int").alias("months_since"),
            "active_customers",
            (
                col("active_customers") / F.max("active_customers").over(cohort_window)
            ).alias("retention"),
            to_currency("cents").alias("revenue"),
        )
    )


def customer_flow(purchases: DataFrame) -> DataFrame:
    """Count new, retained, returned (reactivated) and lapsed customers per calendar month.

    Lapsed customers bought in the previous month but not in this one. They are computed as the
    previous month's customers minus those retained, so they need no rows of their own. Every month
    from the first purchase to the last is included, even if it has no purchases.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    gap_months, day = col("pause"), col("day")
    statuses = {
        "new_customers": gap_months.isNull(),
        "retained_customers": gap_months == 1,
        "returned_customers": gap_months > 1,
    }
    month_window = Window.orderBy(day)
    fill_end_month = coalesce(add_months(lead(day).over(month_window), -1), day)
    monthly_counts = (
        _monthly_spend(purchases)
        .withColumn("pause", months_between(day, lag(day).over(customer_window)))
        .groupBy("day")
        .agg(*(count_if(condition).alias(name) for name, condition in statuses.items()))
        .withColumn("span", sequence(day, fill_end_month, expr("INTERVAL 1 MONTH")))
        .select(*statuses, posexplode("span").alias("silence", "day"))
        .withColumns(
            {c: when(col("silence") == 0, col(c)).otherwise(0) for c in statuses}
        )
    )
    prev_active = lag(sum(map(col, statuses)), default=0).over(month_window)
    lapsed = prev_active - col("retained_customers")
    return monthly_counts.select(
        by_year(), by_month(), *statuses, lapsed.alias("lapsed_customers")
    )


def purchase_gaps(purchases: DataFrame) -> DataFrame:
    """Return the mean, median and maximum gap between purchase days for each repeat customer.

    A customer's distinct days are bounded by the date range, so they are safe to collect in an
    array.
    """
    days = col("days")
    gaps = col("gaps")
    num_gaps = size("days") - 1
    day_diffs = zip_with(
        F.slice(days, 2, num_gaps), F.slice(days, 1, num_gaps), datediff
    )
    median_low, median_high = (
        gaps[(i / 2).cast("int")] for i in (num_gaps - 1, num_gaps)
    )
    return (
        purchases.groupBy("customer_id")
        .agg(sort_array(collect_set("day")).alias("days"))
        .filter(num_gaps > 0)
        .withColumn("gaps", sort_array(day_diffs))
        .select(
            "customer_id",
            size(days).cast("long").alias("purchase_days"),
            (datediff(days[num_gaps], days[0]) / num_gaps).alias("mean_gap_days"),
            ((median_low + median_high) / 2).alias("median_gap_days"),
            array_max(gaps).alias("max_gap_days"),
        )
    )


def rolling_active_customers(
    purchases: DataFrame, periods: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Return the exact distinct customer count for each day and trailing period.

    Each purchase starts an active interval that lasts until the period ends or the customer buys
    again. A customer's intervals never overlap, so the counts are additive. Intervals with the
    same start and length are aggregated before being exploded into the days they cover.
    """
    max_period = max(periods)
    next_purchase_day = lead("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    intervals = (
        aggregate_purchases(purchases, "day")
        .withColumn("gap", datediff(next_purchase_day, "day"))
        .groupBy(
            col("day").alias("start"), least("gap", lit(max_period)).alias("length")
        )
        .agg(F.count("*").alias("customers"))
    )
    # Extend each interval to the next start so that days with no active customers still get a row.
    start_window = Window.orderBy("start")
    last_day = F.max("start").over(Window.partitionBy())
    extended_end = greatest(
        date_add("start", "length"), lead("start").over(start_window)
    )
    offset = datediff("day", "start")
    counts = (
        sum_if(offset < least("length", lit(days)), "customers") for days in periods
    )
    return (
        intervals.withColumn("end", least(extended_end, last_day))
        .withColumn("day", explode_date_range("start", "end"))
        .groupBy("day")
        .agg(*(count.alias(f"active_{days}d") for count, days in zip(counts, periods)))
    )
