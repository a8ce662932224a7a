"""Market basket analysis. A basket is the set of products one customer bought on one day."""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    get,
    monotonically_increasing_id,
    sort_array,
)

from tillroll.operators import graphs, itemsets
from tillroll.operators.lookups import as_lookup
from tillroll.reports.transactions import filter_valid_dates
from tillroll.sources.workspace import checkpoint, checkpoint_and_measure

CLIQUE_SIZE = 256


@dataclass(frozen=True)
class Baskets:
    """Baskets of integer item ids, with a catalogue that maps the ids to product names.

    Ids are much cheaper to shuffle and count than names, and they preserve the names' sort order.
    Products are deduplicated within a basket, so its size is bounded by the catalogue size.
    """

    contents: DataFrame
    catalogue: DataFrame

    @classmethod
    def of(cls, transactions: DataFrame, min_baskets: int = 1) -> "Baskets":
        """Build baskets from the rows that have a customer, a product and a valid date.

        Products with fewer than ``min_baskets`` rows are pruned, but their baskets are kept.
        """
        sales = transactions.dropna(subset="product")
        products = sales.groupBy("product").count().filter(col("count") >= min_baskets)
        item_id = monotonically_increasing_id().alias("item")
        catalogue = as_lookup(products.orderBy("product").select("product", item_id))
        contents = (
            filter_valid_dates(sales, "customer_id")
            .join(catalogue, "product", "left")
            # Spark sorts by these keys, and dates compare faster than ids with a common prefix.
            .groupBy("day", "customer_id")
            .agg(sort_array(collect_set("item")).alias("items"))
        )
        return cls(contents.select("items"), catalogue)

    def named(self, df: DataFrame, **names: str) -> DataFrame:
        """Add the product name for each item column, given as ``name_column=item_column``."""
        for name_col, item_col in names.items():
            df = df.join(self.catalogue.toDF(name_col, item_col), item_col, "left")
        return df

    def links(self, min_baskets: int = 1) -> DataFrame:
        """Return the edges of the product co-occurrence graph, weighted by shared basket count."""
        multi_item = self.contents.filter(F.size("items") >= 2)
        is_edge = (col("item") < col("partner")) & (col("baskets") >= min_baskets)
        pairs = itemsets.count_item_pairs(
            multi_item, longest=self.catalogue.count()
        ).filter(is_edge)
        return pairs.toDF("node", "neighbour", "weight")

    def links_and_cliques(self) -> tuple[DataFrame, DataFrame]:
        """Return the co-occurrence graph as edges for small baskets and cliques for large ones.

        Expanding a single large basket into pairs could add billions of edges.
        """
        size = F.size("items")
        multi_item = checkpoint(self.contents.filter(size >= 2))
        pairs = itemsets.count_item_pairs(
            multi_item.filter(size < CLIQUE_SIZE), longest=CLIQUE_SIZE
        )
        edges = pairs.filter(col("item") < col("partner")).toDF(
            "node", "neighbour", "weight"
        )
        cliques = multi_item.filter(size >= CLIQUE_SIZE).select(
            "items",
            monotonically_increasing_id().alias("clique"),
            (size - 1).alias("weight"),
        )
        members = cliques.select("clique", explode("items").alias("node"), "weight")
        return edges, checkpoint(members)


def frequent_product_pairs(transactions: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return frequent product pairs with their ``lift``: observed over expected co-occurrence."""
    baskets = Baskets.of(transactions, min_baskets)
    contents, metrics = checkpoint_and_measure(baskets.contents, n=count("*"))
    pairs = itemsets.count_item_pairs(contents, longest=baskets.catalogue.count())
    counts = checkpoint(pairs.filter(col("baskets") >= min_baskets))
    is_self_pair = col("item") == col("partner")
    item_counts = as_lookup(
        baskets.named(counts.filter(is_self_pair), product="item").select(
            "item", "product", "baskets"
        )
    )
    lift = col("baskets") / col("with_a") * metrics["n"] / col("with_b")
    return (
        counts.filter(~is_self_pair)
        .join(item_counts.toDF("item", "product_a", "with_a"), "item")
        .join(item_counts.toDF("partner", "product_b", "with_b"), "partner")
        .select("product_a", "product_b", "baskets", lift.alias("lift"))
    )


def frequent_bundles(
    transactions: DataFrame,
    min_support: Fraction = Fraction("0.0005"),
    min_baskets: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Return itemsets of 2 to ``max_size`` products found in at least ``min_support`` of baskets."""
    baskets = Baskets.of(transactions, min_baskets)
    contents, metrics = checkpoint_and_measure(baskets.contents, n=count("*"))
    min_count = max(min_baskets, math.ceil(min_support * metrics["n"]))
    column_map = {f"product_{i + 1}": f"item_{i + 1}" for i in range(max_size)}
    frequent_itemsets = itemsets.find_frequent_itemsets(
        contents, min_count, max_size
    ).withColumns(
        {item_col: get("items", i) for i, item_col in enumerate(column_map.values())}
    )
    return baskets.named(frequent_itemsets, **column_map).select(
        *column_map, F.size("items").alias("set_size"), "baskets"
    )


def families(transactions: DataFrame, min_baskets: int = 2) -> DataFrame:
    """Cluster products into families by linking each to the one it is most often bought with."""
    baskets = Baskets.of(transactions, min_baskets)
    components = graphs.strongest_edge_components(baskets.links(min_baskets))
    return baskets.named(
        components, product="node", partner="neighbour", family="smallest"
    ).select("product", "partner", "family", col("members").alias("family_size"))


def product_page_rank(
    transactions: DataFrame, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the co-occurrence graph. Scores sum to 1."""
    baskets = Baskets.of(transactions)
    edges, cliques = baskets.links_and_cliques()
    ranks = graphs.page_rank(edges, steps, damping, cliques)
    return baskets.named(ranks, product="node").select(
        "product", col("neighbours").alias("partners"), "score"
    )
