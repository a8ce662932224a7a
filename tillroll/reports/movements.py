"""Revenue variance reports: the year-over-year bridge and restatements from later changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, lit, month, year

from tillroll.functions.dates import parse_date
from tillroll.functions.money import amount_cents, sum_if, to_currency
from tillroll.operators.lookups import SparseLookup
from tillroll.reports.corrections import get_latest_changes
from tillroll.reports.transactions import by_year, filter_valid_dates, aggregate_totals
from tillroll.sources.workspace import checkpoint_and_measure


def revenue_bridge(transactions: DataFrame) -> DataFrame:
    """Split each category's yearly revenue change into five components that reconcile to the cent.

    For products sold in both years, ``volume_effect`` values the change in units at the previous
    year's mean price and ``price_effect`` is the remainder. Other products are new or dropped.
    ``adjustments`` is the change in refunds and other rows whose price or quantity is not positive.
    """
    sale_flag = (
        ((col("price") > 0) & (col("quantity") > 0)).eqNullSafe(True).alias("is_sale")
    )
    is_prev_year = col("shift") == 1
    is_sale = col("is_sale")
    # Emit each year's totals twice: once for that year and once as the next year's baseline.
    product_totals = (
        aggregate_totals(
            filter_valid_dates(transactions),
            by_year(),
            "category",
            "product",
            sale_flag,
        )
        .withColumn("shift", explode(lit([0, 1])))
        .groupBy((col("year") + col("shift")).alias("year"), "category", "product")
        .agg(
            sum_if(is_sale & is_prev_year, "cents").alias("before"),
            sum_if(is_sale & ~is_prev_year, "cents").alias("after"),
            sum_if(is_sale & is_prev_year, "units_sold").alias("units_before"),
            sum_if(is_sale & ~is_prev_year, "units_sold").alias("units_after"),
            sum_if(~is_sale & is_prev_year, "cents").alias("other_before"),
            sum_if(~is_sale & ~is_prev_year, "cents").alias("other_after"),
        )
    )
    prev_cents = col("before")
    curr_cents = col("after")
    is_new = col("units_before") == 0
    is_dropped = col("units_after") == 0
    volume_effect = F.expr(
        "cast(before AS decimal(19)) * (units_after - units_before) div units_before"
    )
    aggregates = {
        "prev_revenue": F.sum(prev_cents) + F.sum("other_before"),
        "price_effect": sum_if(
            ~is_new & ~is_dropped, curr_cents - prev_cents - volume_effect
        ),
        "volume_effect": sum_if(~is_new & ~is_dropped, volume_effect),
        "new_products": sum_if(is_new, curr_cents),
        "dropped_products": sum_if(is_dropped, -prev_cents),
        "adjustments": F.sum("other_after") - F.sum("other_before"),
        "revenue": F.sum(curr_cents) + F.sum("other_after"),
    }
    bridges, bounds = checkpoint_and_measure(
        product_totals.groupBy("year", "category").agg(
            *(to_currency(expr).alias(name) for name, expr in aggregates.items())
        ),
        first=F.min("year"),
        beyond=F.max("year"),
    )
    return bridges.filter(
        (col("year") > bounds["first"]) & (col("year") < bounds["beyond"])
    )


def restatement(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Preview how merging the changes would affect monthly revenue, without writing anything.

    A correction replaces the stored rows with its own, which may fall in a different month. Rows
    without a valid date are grouped under a null year and month.
    """
    changed_ids = changes.select(
        "transaction_id", lit(True).alias("removed")
    ).distinct()
    stored = SparseLookup(changed_ids, "transaction_id").join(transactions, "left")
    stored = stored.withColumn("added", lit(False))
    upserts = (
        get_latest_changes(changes)
        .filter(~col("cancelled"))
        .withColumn("added", lit(True))
    )
    is_added = col("added")
    is_removed = col("removed")
    cents = amount_cents()
    day = parse_date()
    stored_cents, removed_cents, added_cents = (
        sum_if(cond, cents) for cond in (~is_added, is_removed, is_added)
    )
    return (
        stored.unionByName(upserts, allowMissingColumns=True)
        .groupBy(year(day).alias("year"), month(day).alias("month"))
        .agg(
            to_currency(stored_cents).alias("stored_revenue"),
            count_if(is_removed).alias("removed_rows"),
            count_if(is_added).alias("added_rows"),
            to_currency(added_cents - removed_cents).alias("adjustment"),
            to_currency(stored_cents + added_cents - removed_cents).alias(
                "restated_revenue"
            ),
        )
    )
