"""Test the generic operators against brute-force reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import combinations, combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import (
    array_repeat,
    asc,
    col,
    desc,
    lit,
    repeat,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    shuffled_rows,
)
from tillroll.operators import basket_counting, graphs, itemsets
from tillroll.operators.lookups import BROADCAST_LIMIT_SETTING, SparseLookup, as_lookup
from tillroll.operators.ranking import (
    GROUP_LIMIT_SETTING,
    median_bounds,
    top_per_group,
    with_running_totals,
    with_next_value,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
BASKETS = st.lists(st.sets(st.integers(0, 12), min_size=1).map(sorted), max_size=150)


@pytest.fixture(scope="module")
def scores():
    """Return (group, id, value) rows with many ties, skewed towards one group."""
    rng = random.Random(3)
    groups = rng.choices(["hot", "small", None], [20, 1, 2], k=600)
    return [
        (group, n, rng.randint(-5, 30)) for n, group in enumerate([*groups, "single"])
    ]


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(5)
    small_baskets = [
        sorted(rng.sample(range(25), rng.randint(1, 5))) for _ in range(400)
    ]
    return small_baskets + [list(range(0, 30, step)) for step in (1, 1, 1, 2, 2, 3)]


def group_by_rank(scores):
    groups = defaultdict(list)
    for row in sorted(scores, key=lambda row: (-row[2], row[1])):
        groups[row[0]].append(row)
    return groups.values()


def table(spark, rows, *column_names):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), column_names)
    ).repartition(3)


def to_record_batches(baskets):
    return (
        pa.record_batch({"items": baskets[n : n + 7]})
        for n in range(0, len(baskets), 7)
    )


@pytest.mark.parametrize("threshold", ["1000", "-1"])
def test_top_per_group_with_and_without_window_group_limit(
    spark, configure, scores, threshold
):
    configure({GROUP_LIMIT_SETTING: threshold})
    top_df = top_per_group(
        table(spark, scores, "g", "id", "v"), ["g"], [desc("v"), asc("id")], 4
    )
    expected = [
        (*row, n + 1)
        for rows in group_by_rank(scores)
        for n, row in enumerate(rows[:4])
    ]
    assert_same_rows(top_df, expected)


def test_running_totals_accumulate_across_partitions(spark, configure, scores):
    configure(NO_COALESCE_CONF)
    scores_df = table(spark, scores, "g", "id", "v")
    result_df = with_running_totals(
        scores_df, [desc("v"), asc("id")], {"v": col("v")}, ["g"]
    )
    expected = [
        (*row, sum(r[2] for r in group[: n + 1]), sum(r[2] for r in group))
        for group in group_by_rank(scores)
        for n, row in enumerate(group)
    ]
    assert_same_rows(result_df, expected)
    partition_ids_df = (
        result_df.withColumn("task", spark_partition_id())
        .filter("g = 'hot'")
        .select("task")
    )
    assert partition_ids_df.distinct().count() > 2


def test_median_bounds_match_exact_low_and_high_medians(spark, configure, scores):
    configure(NO_COALESCE_CONF)
    scores = [*scores, ("even", 0, 1), ("even", 1, 9)]
    values_by_group = {
        group[0][0]: [row[2] for row in group] for group in group_by_rank(scores)
    }
    assert_same_rows(
        median_bounds(table(spark, scores, "g", "id", "v"), ["g"], "v"),
        [
            (g, statistics.median_low(v), statistics.median_high(v))
            for g, v in values_by_group.items()
        ],
    )


def test_next_value_crosses_partitions_but_not_groups(spark, configure, scores):
    configure(NO_COALESCE_CONF)
    rows = [(group or "other", n) for group, n, _ in scores]
    expected = [
        (g, n, next((m for h, m in rows if h == g and m > n), None)) for g, n in rows
    ]
    assert_same_rows(with_next_value(table(spark, rows, "g", "n"), "g", "n"), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_lookup_avoids_shuffling_unmatched_rows(spark, configure, how):
    configure({BROADCAST_LIMIT_SETTING: "0"})
    large_df = spark.range(20_000).select(
        when(col("id") % 3 > 0, col("id")).alias("key"), "id"
    )
    lookup_df = spark.range(0, 30_000, 100).select(
        col("id").alias("key"), lit("x").alias("value")
    )
    expected = collect_rows(large_df.join(lookup_df, "key", how))
    with shuffled_rows(spark) as shuffle_row_counts:
        assert_same_rows(SparseLookup(lookup_df, "key").join(large_df, how), expected)
    assert 0 < max(shuffle_row_counts) <= 300


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark, configure):
    configure({BROADCAST_LIMIT_SETTING: "5000"})
    large_df = spark.range(1000)
    for payload_col, should_broadcast in (
        (lit("x"), True),
        (repeat(lit("x"), 1000), False),
        (array_repeat("id", 1000), False),
    ):
        lookup_df = as_lookup(spark.range(10).withColumn("text", payload_col))
        assert (
            "BroadcastHashJoin" in get_physical_plan(large_df.join(lookup_df, "id"))
        ) == should_broadcast


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_uses_skew_join_when_lookup_exceeds_broadcast_limit(spark, configure, how):
    configure(
        {
            BROADCAST_LIMIT_SETTING: "0",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_key = when(col("id") % 10 > 0, 0).otherwise(col("id")).alias("key")
    large_df = spark.range(20_000).select(skewed_key, xxhash64("id"))
    lookup_df = as_lookup(spark.range(10_000).groupBy(col("id").alias("key")).count())
    joined_df = large_df.join(lookup_df, "key", how)
    assert len(joined_df.collect()) == {"left": 20_000, "left_anti": 1000}.get(
        how, 19_000
    )
    assert "skew=true" in get_physical_plan(joined_df)


@settings(deadline=None, database=None)
@given(BASKETS, st.integers(1, 400))
def test_pair_counts_are_independent_of_chunk_size(baskets, chunk_size):
    counts = Counter()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(basket_counting, "ITEMS_PER_CHUNK", chunk_size)
        for batch in basket_counting.count_partners(to_record_batches(baskets)):
            for row in batch.to_pylist():
                counts[row["item"], row["partner"]] += row["baskets"]
    assert counts == Counter(
        p for b in baskets for p in combinations_with_replacement(b, 2)
    )


@settings(deadline=None, database=None)
@given(BASKETS, st.integers(1, 400))
def test_itemset_counts_are_independent_of_chunk_size(baskets, chunk_size):
    candidates = list(combinations(range(2, 15, 2), 3))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(basket_counting, "ITEMS_PER_CHUNK", chunk_size)
        patch.setattr(basket_counting, "WORDS_PER_STEP", 8)
        (batch,) = basket_counting.count_itemsets(
            to_record_batches(baskets), np.array(candidates)
        )
    counts = {tuple(row["items"]): row["baskets"] for row in batch.to_pylist()}
    assert counts == Counter(
        s for b in baskets for s in combinations(b, 3) if s in candidates
    )


@pytest.mark.parametrize("candidates_per_task", [10**6, 700])
def test_frequent_itemsets_are_independent_of_partitioning(
    spark, baskets, candidates_per_task
):
    counts = Counter(
        s for b in baskets for size in (2, 3, 4) for s in combinations(b, size)
    )
    itemsets_df = itemsets.find_frequent_itemsets(
        table(spark, zip(baskets), "items"), 5, 4, candidates_per_task
    )
    expected = sorted((list(items), n) for items, n in counts.items() if n >= 5)
    assert {len(items) for items, _ in expected} == {2, 3, 4}
    assert sorted(collect_rows(itemsets_df)) == expected


def test_striped_pair_counts_are_exact_for_long_baskets(spark, monkeypatch, baskets):
    monkeypatch.setattr(itemsets, "LONG_BASKET", 4)
    counts = Counter(
        pair for b in baskets for pair in combinations_with_replacement(b, 2)
    )
    pairs_df = itemsets.count_item_pairs(table(spark, zip([*baskets, []]), "items"))
    assert "hashpartitioning(stripe" in get_physical_plan(pairs_df)
    assert_same_rows(pairs_df, [(*pair, n) for pair, n in counts.items()])


def test_frequent_itemsets_match_reference_without_broadcast(spark, configure, baskets):
    configure({BROADCAST_LIMIT_SETTING: "0"})
    counts = Counter(pair for b in baskets for pair in combinations(b, 2))
    itemsets_df = itemsets.find_frequent_itemsets(
        table(spark, zip(baskets), "items"), 5, 2
    )
    assert sorted(collect_rows(itemsets_df)) == sorted(
        (list(s), n) for s, n in counts.items() if n >= 5
    )


def test_huge_baskets_are_counted_without_combinatorial_explosion(spark):
    huge_baskets = [list(range(1500))] * 2
    itemsets_df = itemsets.find_frequent_itemsets(
        table(spark, zip([*huge_baskets, [3, 700, 900, 1499]]), "items"), 3, 4
    )
    assert Counter((len(items), n) for items, n in collect_rows(itemsets_df)) == {
        (2, 3): 6,
        (3, 3): 4,
        (4, 3): 1,
    }


@pytest.mark.parametrize("limit", ["1000000", "0"])
def test_page_rank_matches_power_iteration(spark, configure, limit):
    configure({BROADCAST_LIMIT_SETTING: limit})
    edges = [(0, n, n) for n in range(1, 6)] + [(1, 2, 7), (6, 7, 1)]
    weights = np.zeros((8, 8))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    scores = np.full(8, 1 / 8)
    for _ in range(7):
        scores = 0.2 / 8 + 0.8 * weights @ (scores / weights.sum(axis=0))
    ranks_df = graphs.page_rank(
        table(spark, edges, "node", "neighbour", "weight"), 7, 0.8
    )
    assert_same_rows(
        ranks_df, zip(range(8), (weights > 0).sum(axis=0).tolist(), scores.tolist())
    )


def test_long_chain_of_strongest_edges_forms_one_component(spark):
    chain = random.Random(2).sample(range(100, 170), 70)
    edges = [(a, b, 10 + n) for n, (a, b) in enumerate(pairwise(chain))]
    # Add an equal-weight triangle, joined to the chain by an edge that is neither node's strongest.
    edges += [(1, 2, 5), (2, 3, 5), (1, 3, 5), (3, chain[0], 2)]
    components_df = graphs.strongest_edge_components(
        table(spark, edges, "node", "neighbour", "weight")
    )
    expected = [(a, b, 100, 70) for a, b in pairwise([*chain, chain[-2]])]
    assert_same_rows(
        components_df, [*expected, (1, 2, 1, 3), (2, 1, 1, 3), (3, 1, 1, 3)]
    )
