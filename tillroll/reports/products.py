"""Product sales and profitability reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    greatest,
    lit,
    try_divide,
    when,
)

from tillroll.functions.money import CENTS_PER_UNIT, sum_if, to_cents, to_currency
from tillroll.operators.lookups import as_lookup
from tillroll.operators.ranking import top_per_group, with_running_totals
from tillroll.reports.transactions import (
    by_month,
    by_year,
    filter_valid_dates,
    roll_up_totals,
    aggregate_spend,
    aggregate_totals,
)


def revenue_above_price(transactions: DataFrame, min_price: float = 100) -> DataFrame:
    """Return revenue per product from transactions priced strictly above ``min_price``."""
    high_priced = transactions.filter(col("price") > min_price)
    return aggregate_totals(high_priced, "product").select(
        "product", to_currency("cents").alias("total_amount")
    )


def count_and_price_total(transactions: DataFrame) -> DataFrame:
    """Return the row count and the sum of unit prices per product."""
    return transactions.groupBy("product").agg(
        count("*").alias("count"),
        to_currency(F.sum(to_cents("price"))).alias("total_price"),
    )


def revenue_and_category_mean(transactions: DataFrame) -> DataFrame:
    """Compute revenue per product and mean amount per category in one scan, without caching."""
    dimension_map = create_map(lit("product"), "product", lit("category"), "category")
    exploded_totals = aggregate_totals(transactions, "product", "category").select(
        "*", explode(dimension_map).alias("dimension", "member")
    )
    divisor = when(col("dimension") == "category", col("priced_rows")).otherwise(1)
    return roll_up_totals(exploded_totals, "dimension", "member").select(
        "dimension",
        "member",
        try_divide(to_currency("cents"), divisor).alias("measure"),
    )


def top_per_category_month(transactions: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by revenue for each category and calendar month."""
    group_keys = ("year", "month", "category")
    valid_sales = filter_valid_dates(transactions, "product", "category")
    monthly_totals = aggregate_spend(
        valid_sales, by_year(), by_month(), "category", "product"
    )
    return top_per_group(
        monthly_totals, group_keys, [desc("cents"), asc("product")], k
    ).select(
        *group_keys,
        "position",
        "product",
        to_currency("cents").alias("revenue"),
        "units_sold"
    )


def abc_classes(
    transactions: DataFrame, cutoffs: tuple[int, int] = (80, 95)
) -> DataFrame:
    """Rank products by revenue and assign ABC classes using cumulative percentage ``cutoffs``.

    A product that crosses a cutoff stays in the higher class. Products with negative net
    revenue rank last and contribute a share of 0.
    """
    weight = greatest("cents", lit(0))
    ranked = with_running_totals(
        aggregate_spend(transactions.dropna(subset="product"), "product").select(
            "product", "cents"
        ),
        order=[desc("cents"), asc("product")],
        terms={"weight": weight, "products": lit(1)},
    )
    preceding_share = try_divide(col("running_weight") - weight, "overall_weight")
    within_a, within_b = (preceding_share < cutoff / 100 for cutoff in cutoffs)
    return ranked.select(
        "product",
        to_currency("cents").alias("revenue"),
        col("running_products").alias("position"),
        try_divide("running_weight", "overall_weight").alias("cumulative_share"),
        when(within_a, "A").when(within_b, "B").otherwise("C").alias("abc_class"),
    )


def unit_cost_cents() -> Column:
    """Convert the joined ``cost`` to cents, defaulting to 0 for products not in the cost table."""
    return coalesce(col("cost").cast("long") * CENTS_PER_UNIT, lit(0))


def with_unit_cost(transactions: DataFrame, costs: DataFrame) -> DataFrame:
    """Add ``cost_cents`` from the cost table."""
    joined = transactions.join(
        as_lookup(costs.select("product", "cost")), "product", "left"
    )
    return joined.select(*transactions.columns, unit_cost_cents().alias("cost_cents"))


def unit_profit(transactions: DataFrame, costs: DataFrame) -> DataFrame:
    """Return unit price minus unit cost for each transaction."""
    profit = to_currency(to_cents("price") - col("cost_cents")).alias("profit")
    return with_unit_cost(transactions, costs).select(
        "transaction_id", "product", "price", profit
    )


def profitability(transactions: DataFrame, costs: DataFrame) -> DataFrame:
    """Return revenue, cost of goods, profit, margin and below-cost row count per product.

    Pre-aggregating by product and price limits skew from best sellers in the cost table join.
    """
    price_totals = aggregate_totals(
        transactions.dropna(subset=["price", "quantity"]), "product", "price"
    )
    revenue = F.sum("cents")
    cost = F.sum(col("cost_cents") * col("units_sold"))
    return (
        with_unit_cost(price_totals, costs)
        .groupBy("product")
        .agg(
            F.sum("units_sold").alias("units_sold"),
            to_currency(revenue).alias("revenue"),
            to_currency(cost).alias("cost_of_goods"),
            to_currency(revenue - cost).alias("profit"),
            (try_divide(revenue - cost, revenue) * 100).alias("margin_pct"),
            sum_if(to_cents("price") < col("cost_cents"), "row_count").alias(
                "below_cost_rows"
            ),
        )
    )


def cost_list_gaps(transactions: DataFrame, costs: DataFrame) -> DataFrame:
    """Return products with sales but no cost, and products in the cost table with no sales."""
    product_totals = aggregate_totals(
        transactions.filter(col("product").isNotNull()), "product"
    )
    missing_cost = col("cost").isNull()
    never_sold = col("row_count").isNull()
    return (
        product_totals.join(costs, "product", "full")
        .filter(missing_cost | never_sold)
        .select(
            "product",
            when(missing_cost, "no_cost").otherwise("never_sold").alias("status"),
            "row_count",
            to_currency("cents").alias("revenue"),
        )
        .fillna(0, ["row_count", "revenue"])
    )
