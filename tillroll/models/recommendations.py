"""Product recommendations based on each customer's category affinity.

    score = products the customer bought in the category x product's share of the category's buyers
            + prior x product's share of all buyers

The score increases with popularity within a category, and likewise across all categories a customer
has never bought from. The top recommendations are therefore among the highest-ranked unpurchased
products on the bestseller lists for the customer's categories and for the whole shop. Only those
candidates are scored, which gives the same result as scoring the full catalogue for every customer.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    date_sub,
    desc,
    explode,
    isnotnull,
    lit,
    max_by,
    sequence,
    size,
    struct,
    unix_date,
    when,
    xxhash64,
)

from tillroll.functions.dates import from_day_number
from tillroll.operators.lookups import as_lookup
from tillroll.operators.ranking import top_per_group, with_running_totals
from tillroll.reports.transactions import filter_valid_dates
from tillroll.sources.sizing import sized_tasks, get_task_count
from tillroll.sources.workspace import checkpoint_and_measure

# A category's list id is a hash of its name, since numeric values avoid a sort-based aggregation.
SHOP_LIST, UNCATEGORISED_LIST = 0, 1


def _rank_bestsellers(purchased: DataFrame) -> DataFrame:
    """Return each product's ``rank`` and buyer ``share`` on its category and shop-wide ``list``."""
    modal_category = max_by(
        "category", struct(isnotnull("category"), "count", "category")
    )
    products = (
        purchased.groupBy("product", "category")
        .count()
        .groupBy("product")
        .agg(F.sum("count").alias("buyers"), modal_category.alias("category"))
    )
    list_ids = array(lit(SHOP_LIST), coalesce("category", lit(UNCATEGORISED_LIST)))
    ranked = with_running_totals(
        products.select("product", "buyers", explode(list_ids).alias("list")),
        order=[desc("buyers"), asc("product")],
        terms={"products": lit(1), "buyers": col("buyers")},
        group=["list"],
    )
    total_buyers = ranked.select(F.max("overall_buyers")).scalar()
    return ranked.select(
        "list",
        col("running_products").cast("int").alias("rank"),
        "product",
        (col("buyers") / col("overall_buyers")).alias("share"),
        (col("buyers") / total_buyers).alias("shop_share"),
    )


def recommend(history: DataFrame, k: int = 5, prior: float = 3.0) -> DataFrame:
    """Return the top ``k`` products for each customer, excluding those already purchased.

    ``prior`` weights overall popularity against category affinity, as a pseudo-count of products.
    """
    category_hash = when(col("category").isNotNull(), xxhash64("category"))
    spark = history.sparkSession
    history = history.dropna(subset=["customer_id", "product"])
    with sized_tasks(spark, history.count()):
        purchased, metrics = checkpoint_and_measure(
            history.groupBy("customer_id", "product").agg(
                F.min(category_hash).alias("category")
            ),
            rows=count("*"),
        )
    bestsellers = as_lookup(_rank_bestsellers(purchased))

    num_purchased = size("taken")
    candidate_ranks = F.slice(
        array_except(sequence(lit(1), num_purchased + k), "taken"), 1, k
    )
    affinity = when(col("list") != SHOP_LIST, num_purchased * col("share")).otherwise(
        0.0
    )
    scores = (
        purchased.join(bestsellers, "product")
        # All steps below reuse this shuffle; the catalogue size bounds the rows per customer.
        # Size the partitions for the candidates, up to ``k`` per purchased product.
        .repartition(get_task_count(spark, metrics["rows"] * k), "customer_id")
        .groupBy("customer_id", "list")
        .agg(collect_list("rank").alias("taken"))
        .withColumn("rank", explode(candidate_ranks))
        .join(bestsellers, ["list", "rank"])
        .groupBy("customer_id", "product")
        .agg(F.max(affinity + prior * col("shop_share")).alias("score"))
    )
    top_k = top_per_group(scores, ["customer_id"], [desc("score"), asc("product")], k)
    return top_k.select("customer_id", "position", "product")


def recommend_before(transactions: DataFrame, days: int = 180, k: int = 5) -> DataFrame:
    """Return recommendations as of ``days`` days before the latest purchase."""
    purchases = filter_valid_dates(transactions, "customer_id", "product")
    latest_day = purchases.agg(unix_date(F.max("day"))).first()[0]
    cutoff = date_sub(from_day_number(latest_day), days)
    return recommend(purchases.filter(col("day") <= cutoff), k)
