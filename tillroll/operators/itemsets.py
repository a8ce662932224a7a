"""Exact item co-occurrence counts and frequent itemset mining.

``baskets`` has an ``items`` column: an ascending array of distinct item ids. A basket of a
thousand items contains half a million pairs and forty billion 4-itemsets, so baskets are never
exploded into their combinations. Each task aggregates locally and only the counts are shuffled.
"""

import math
from functools import partial, reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_remove,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from tillroll.operators import basket_counting
from tillroll.operators.lookups import as_lookup
from tillroll.sources.workspace import checkpoint, checkpoint_and_measure

# Pickle the counting functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(basket_counting)

# Memory budget per counting task: 32 MB of four-item candidates and 80 MB of baskets.
CANDIDATES_PER_TASK = 1_000_000
ITEMS_PER_TASK = 10_000_000
PACKS_PER_TASK = 64
# Baskets longer than LONG_BASKET are too expensive for one task. They are replicated to several
# tasks, each of which counts co-occurrences for its own stripe of items (item % stripes).
LONG_BASKET, MOST_STRIPES = 4096, 256


def _count_cooccurrences(baskets: DataFrame, stripes: int = 1) -> DataFrame:
    count_fn = partial(basket_counting.count_partners, stripes=stripes)
    return baskets.mapInArrow(count_fn, "item long, partner long, baskets long")


def count_item_pairs(baskets: DataFrame, longest: float = math.inf) -> DataFrame:
    """Count the ``baskets`` that contain both ``item`` and ``partner``, with item <= partner.

    An item paired with itself gives the number of baskets containing it. ``longest`` is an upper
    bound on basket length; if it is at most ``LONG_BASKET``, the long-basket pass is skipped.
    """
    is_long = F.size("items") > LONG_BASKET
    counts = _count_cooccurrences(baskets.filter(~is_long))
    if longest > LONG_BASKET:
        num_partitions = int(
            baskets.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        stripes = min(num_partitions, MOST_STRIPES)
        stripe_ids = array_distinct(transform("items", lambda item: item % stripes))
        striped = baskets.filter(is_long).withColumn("stripe", explode(stripe_ids))
        counts = counts.union(
            _count_cooccurrences(striped.repartition(stripes, "stripe"), stripes)
        )
    return counts.groupBy("item", "partner").agg(F.sum("baskets").alias("baskets"))


def find_frequent_itemsets(
    baskets: DataFrame,
    min_baskets: int,
    max_size: int,
    candidates_per_task: int = CANDIDATES_PER_TASK,
) -> DataFrame:
    """Return all itemsets of size 2 to ``max_size`` found in at least ``min_baskets`` baskets.

    Itemsets grow one item per level. Only candidates whose subsets are all frequent are counted,
    on a grid of tasks (Apriori with hybrid distribution, Han, Karypis and Kumar 1997). Spark's
    FP-growth has no size limit and would enumerate every subset of the items large baskets share.
    """
    baskets, basket_stats = checkpoint_and_measure(
        _prune_infrequent_items(baskets, min_baskets),
        longest=F.max(F.size("items")),
        items=F.sum(F.size("items")),
    )
    level_itemsets = checkpoint(
        count_item_pairs(baskets.select("items"), basket_stats["longest"] or 0)
        .filter((col("item") < col("partner")) & (col("baskets") >= min_baskets))
        .select(array("item", "partner").alias("items"), "baskets")
    )
    frequent_itemsets = level_itemsets
    for size in range(3, max_size + 1):
        candidates, candidate_stats = checkpoint_and_measure(
            _generate_candidates(level_itemsets, size), n=count("*")
        )
        if not candidate_stats["n"]:
            break
        grid_rows = math.ceil(candidate_stats["n"] / candidates_per_task)
        cores = baskets.sparkSession.sparkContext.defaultParallelism
        grid_columns = max(
            math.ceil(basket_stats["items"] / ITEMS_PER_TASK), cores // grid_rows
        )
        support = _count_candidate_support(
            baskets, candidates, size, grid_rows, grid_columns
        )
        level_itemsets = checkpoint(support.filter(col("baskets") >= min_baskets))
        frequent_itemsets = frequent_itemsets.union(level_itemsets)
    return frequent_itemsets


def _prune_infrequent_items(baskets: DataFrame, min_baskets: int) -> DataFrame:
    """Assign basket ids, then drop infrequent items and baskets left with fewer than two items."""
    eligible = baskets.filter(F.size("items") >= 2)
    with_ids = checkpoint(
        eligible.select(monotonically_increasing_id().alias("basket"), "items")
    )
    basket_items = with_ids.select("basket", explode("items").alias("item"))
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_baskets)
    )
    return (
        basket_items.join(as_lookup(frequent_items.select("item")), "item", "left_semi")
        .groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .filter(F.size("items") >= 2)
    )


def _generate_candidates(prev_itemsets: DataFrame, size: int) -> DataFrame:
    """Return the ``size``-itemsets whose ``size - 1`` subsets are all in ``prev_itemsets``."""
    suffixes = prev_itemsets.groupBy(F.slice("items", 1, size - 2).alias("stem")).agg(
        collect_list(col("items")[size - 2]).alias("endings")
    )
    itemsets = prev_itemsets.select("items")
    for i in range(size - 1):
        prefix = array_remove("items", col("items")[i])
        itemsets = (
            itemsets.withColumn("stem", prefix)
            .join(suffixes.withColumnRenamed("endings", f"endings_{i}"), "stem")
            .drop("stem")
        )
    common_suffixes = reduce(array_intersect, (f"endings_{i}" for i in range(size - 1)))
    extended = itemsets.select("items", explode(common_suffixes).alias("ending"))
    return extended.select(array_append("items", col("ending")).alias("items"))


def _count_candidate_support(
    baskets: DataFrame, candidates: DataFrame, size: int, rows: int, columns: int
) -> DataFrame:
    """Count support on a task grid, partitioning candidates by row and baskets by column."""

    def explode_range(n: int) -> Column:
        return explode(sequence(lit(0).cast("long"), lit(n - 1)))

    def count_support(candidate_table: pa.Table, basket_table: pa.Table) -> pa.Table:
        itemsets = (
            candidate_table["sets"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, size)
        )
        return pa.Table.from_batches(
            basket_counting.count_itemsets(basket_table.to_batches(10_000), itemsets)
        )

    candidate_shards = (
        candidates.groupBy(
            pmod(xxhash64("items"), lit(rows * PACKS_PER_TASK)).alias("pack")
        )
        .agg(flatten(collect_list("items")).alias("sets"))
        .select(
            "sets",
            (col("pack") % rows).alias("row"),
            explode_range(columns).alias("column"),
        )
    )
    basket_shards = baskets.filter(F.size("items") >= size).select(
        "items",
        explode_range(rows).alias("row"),
        (col("basket") % columns).alias("column"),
    )
    grid = candidate_shards.groupBy("row", "column").cogroup(
        basket_shards.groupBy("row", "column")
    )
    counts = grid.applyInArrow(count_support, "items array<long>, baskets long")
    return counts.groupBy("items").agg(F.sum("baskets").alias("baskets"))
