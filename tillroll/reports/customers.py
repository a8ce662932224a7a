"""Customer value and segmentation reports.

Every report aggregates a customer's rows before the shuffle, which reduces even the most active
account to at most one row per day. ``purchases`` is derived from the transactions by
:func:`tillroll.reports.transactions.customer_purchases`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    asc,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)

from tillroll.functions.dates import from_day_number
from tillroll.functions.labels import (
    PRICE_TIERS,
    SEGMENT_BOUNDARIES,
    TIER_BOUNDARIES,
    Boundaries,
    price_tier,
    value_segment,
)
from tillroll.functions.money import amount_cents, sum_or_zero, to_currency
from tillroll.operators.ranking import rank_distinct_values, with_running_totals
from tillroll.reports.transactions import (
    by_year,
    purchase_aggregates,
    aggregate_purchases,
    aggregate_spend,
)
from tillroll.sources.workspace import checkpoint_and_measure

ALL = "All"
INACTIVE = "Inactive"


def customer_base(transactions: DataFrame) -> DataFrame:
    """Return the distinct customer ids."""
    return transactions.select("customer_id").distinct()


def build_customer_profiles(purchases: DataFrame) -> DataFrame:
    """Compute each customer's ``cents``, ``row_count``, ``num_purchases`` and ``recency_days``.

    Recency is relative to the latest purchase across all customers. The result is checkpointed.
    """
    customers, metrics = checkpoint_and_measure(
        purchases.groupBy("customer_id").agg(
            *purchase_aggregates(), F.max("day").alias("last_day")
        ),
        latest=F.max(unix_date("last_day")),
    )
    recency = datediff(from_day_number(metrics["latest"]), "last_day")
    return customers.withColumn("recency_days", recency).drop("last_day")


def revenue_concentration(transactions: DataFrame) -> DataFrame:
    """Rank all customers by spend and compute the cumulative share of revenue."""
    with_customer = transactions.filter(col("customer_id").isNotNull())
    ranked = with_running_totals(
        aggregate_spend(with_customer, "customer_id").select("customer_id", "cents"),
        order=[desc("cents"), asc("customer_id")],
        terms={"cents": col("cents"), "customers": lit(1)},
    )
    return ranked.select(
        "customer_id",
        to_currency("cents").alias("total_spend"),
        col("running_customers").alias("position"),
        to_currency("running_cents").alias("cumulative_spend"),
        try_divide("running_cents", "overall_cents").alias("cumulative_share"),
    )


def rfm_scores(purchases: DataFrame, grades: int = 5) -> DataFrame:
    """Score customers on recency, frequency and spend by the share of customers ranked below them.

    The minimum value for each grade is computed from the exact distributions. Comparing customers
    with these few thresholds avoids a skewed join on values that most of them share.
    """
    customers = build_customer_profiles(purchases)
    metrics = {
        "recency_score": -col("recency_days").cast("long"),
        "frequency_score": col("num_purchases"),
        "spend_score": col("cents"),
    }
    metric_values = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    grade = expr(f"1 + {grades:d} * rows_below div group_rows").alias("grade")
    thresholds = (
        rank_distinct_values(metric_values, ["score"], "merit")
        .groupBy("score", grade)
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    def build_score(name: str) -> Column:
        matches = (
            when(metrics[name] >= t.lowest, t.grade)
            for t in thresholds
            if t.score == name
        )
        return array_max(array(lit(1), *matches)).alias(name)

    return customers.select(
        "customer_id",
        "recency_days",
        "num_purchases",
        to_currency("cents").alias("total_spend"),
        *map(build_score, metrics),
    )


def segment_tier_mix(
    transactions: DataFrame,
    segment_boundaries: Boundaries = SEGMENT_BOUNDARIES,
    tier_boundaries: Boundaries = TIER_BOUNDARIES,
) -> DataFrame:
    """Aggregate rows, customers and revenue by value segment and price tier, with 'All' subtotals.

    Each customer's tiers are summed by conditional aggregation, so the segment is computed in the
    same pass and no join back to the transactions is needed.
    """
    tiered = transactions.select(
        "customer_id",
        price_tier(col("price"), tier_boundaries).alias("tier"),
        amount_cents().alias("cents"),
    )

    def aggregate_tier(label: str | None) -> Column:
        in_tier = lit(True) if label == ALL else col("tier").eqNullSafe(label)
        return struct(
            lit(label).cast("string").alias("price_category"),
            count_if(in_tier).alias("row_count"),
            F.sum(when(in_tier, col("cents"))).alias("cents"),
        )

    tier_totals = (
        tiered.groupBy("customer_id")
        .agg(
            value_segment(F.sum("cents"), segment_boundaries).alias("segment"),
            array(*map(aggregate_tier, (*PRICE_TIERS, None, ALL))).alias("cells"),
        )
        .select("segment", inline("cells"))
        .filter(col("row_count") > 0)
    )
    return (
        tier_totals.withColumn("segment", explode(array("segment", lit(ALL))))
        .filter(~((col("segment") == ALL) & col("price_category").eqNullSafe(ALL)))
        .groupBy("segment", "price_category")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("customers"),
            to_currency(sum_or_zero("cents")).alias("revenue"),
        )
    )


def segment_migration(
    purchases: DataFrame, boundaries: Boundaries = SEGMENT_BOUNDARIES
) -> DataFrame:
    """Count the customers in each year-over-year segment transition."""
    yearly_segments = aggregate_purchases(purchases, by_year()).withColumn(
        "segment", value_segment(col("cents"), boundaries)
    )
    customer_window = Window.partitionBy("customer_id").orderBy("year")
    year = col("year")
    is_retained = lead("year").over(customer_window) == year + 1
    with_next_segment = yearly_segments.select(
        "year",
        "segment",
        when(is_retained, lead("segment").over(customer_window))
        .otherwise(INACTIVE)
        .alias("next_segment"),
        (~lag("year").over(customer_window).eqNullSafe(year - 1)).alias("arrives"),
    )
    counts = with_next_segment.groupBy(*with_next_segment.columns).agg(
        count("*").alias("customers")
    )

    def build_transition(from_year: Column, source: Column, target: Column) -> Column:
        return struct(
            from_year.alias("from_year"),
            source.alias("from_segment"),
            target.alias("to_segment"),
        )

    # An unpartitioned window is safe here: only a couple of dozen rows per year remain.
    global_window = Window.partitionBy()
    first_year = F.min("year").over(global_window)
    last_year = F.max("year").over(global_window)
    outgoing = build_transition(year, col("segment"), col("next_segment"))
    incoming = build_transition(year - 1, lit(INACTIVE), col("segment"))
    transitions = array(
        when(year < last_year, outgoing),
        when(col("arrives") & (year > first_year), incoming),
    )
    return (
        counts.select("customers", transitions.alias("moves"))
        .select("customers", inline(array_compact("moves")))
        .groupBy("from_year", "from_segment", "to_segment")
        .agg(F.sum("customers").alias("customers"))
    )


def segment_history(
    purchases: DataFrame, boundaries: Boundaries = SEGMENT_BOUNDARIES
) -> DataFrame:
    """Return each customer's segment history (SCD Type 2); ``valid_to`` is null if current."""
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    return (
        aggregate_purchases(purchases, "day")
        .withColumn("cents_to_date", F.sum("cents").over(customer_window))
        .withColumn("segment", value_segment(col("cents_to_date"), boundaries))
        .withColumn(
            "unchanged", lag("segment").over(customer_window).eqNullSafe(col("segment"))
        )
        .filter(~col("unchanged"))
        .select(
            "customer_id",
            col("day").alias("valid_from"),
            lead("day").over(customer_window).alias("valid_to"),
            "segment",
            to_currency("cents_to_date").alias("spend_to_date"),
        )
    )
