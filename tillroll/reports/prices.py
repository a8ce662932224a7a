"""Price tiers, price outliers and price elasticity of demand."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, covar_pop, log, try_divide, var_pop, when

from tillroll.functions.labels import TIER_BOUNDARIES, Boundaries, price_tier
from tillroll.functions.money import to_cents, to_currency
from tillroll.operators.lookups import as_lookup
from tillroll.operators.ranking import median_bounds


def tiers(
    transactions: DataFrame, boundaries: Boundaries = TIER_BOUNDARIES
) -> DataFrame:
    """Assign each transaction a tier based on its unit price."""
    tier = price_tier(col("price"), boundaries).alias("price_category")
    return transactions.select("transaction_id", "product", "price", tier)


def find_price_outliers(transactions: DataFrame, factor: int = 3) -> DataFrame:
    """Return transactions priced more than ``factor`` times above or below the product median."""
    priced = transactions.filter(col("product").isNotNull() & (col("price") > 0))
    priced = priced.withColumn("cents", to_cents("price"))
    # Twice the median is an integer number of cents, so the comparisons below are exact.
    medians = median_bounds(priced, ["product"], "cents").select(
        "product", (col("lower_middle") + col("upper_middle")).alias("twice_median")
    )
    twice_price = 2 * col("cents")
    twice_median = col("twice_median")
    is_high = twice_price > factor * twice_median
    is_low = factor * twice_price < twice_median
    return (
        priced.join(as_lookup(medians), "product")
        .filter(is_high | is_low)
        .select(
            "transaction_id",
            "product",
            "price",
            (to_currency(twice_median) / 2).alias("median_price"),
            when(is_high, "high").otherwise("low").alias("direction"),
        )
    )


def estimate_elasticity(transactions: DataFrame) -> DataFrame:
    """Estimate elasticity per category as the within-product slope of log quantity on log price.

    Product fixed effects avoid bias from cheaper products selling in larger quantities.
    The slope needs only each product's variance and covariance, so a single pass is enough.
    """
    sales = transactions.dropna(subset=["product", "category"]).filter(
        (col("price") > 0) & (col("quantity") > 0)
    )
    log_price = log("price")
    log_quantity = log("quantity")
    n = count("*")
    # Check the raw values so that floating-point error is not mistaken for variation.
    price_varies, quantity_varies = (
        F.min(name) < F.max(name) for name in ("price", "quantity")
    )
    moments = sales.groupBy("category", "product").agg(
        n.alias("n"),
        when(price_varies, n * var_pop(log_price)).alias("xx"),
        when(price_varies & quantity_varies, n * covar_pop(log_price, log_quantity))
        .otherwise(0.0)
        .alias("xy"),
    )
    return moments.groupBy("category").agg(
        F.sum("n").alias("n"), try_divide(F.sum("xy"), F.sum("xx")).alias("elasticity")
    )
