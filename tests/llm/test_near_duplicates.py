"""Tests for signatures, connected components and duplicate clusters against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.compare import collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    count_shingles,
    replace_random_words,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tillroll.llm import near_duplicates, queries
from tillroll.llm.components import connected_components
from tillroll.llm.kernels.arrays import Lists, mix64, sizes_to_offsets
from tillroll.llm.kernels.darts import compute_signatures
from tillroll.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tillroll.operators.lookups import BROADCAST_LIMIT_SETTING


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def reference_clusters(rows, threshold=0.8):
    shingles = {text or "": count_shingles(text) for _, text in rows}
    totals = {text: counts.total() for text, counts in shingles.items()}

    def is_similar(left, right):
        common = shingles[left].keys() & shingles[right].keys()
        overlap = sum(
            min(shingles[left][shingle], shingles[right][shingle]) for shingle in common
        )
        return (
            overlap and overlap / (totals[left] + totals[right] - overlap) >= threshold
        )

    components = reference_components(
        shingles, (pair for pair in combinations(shingles, 2) if is_similar(*pair))
    )
    for doc_id, text in rows:
        ids = [
            other_id
            for other_id, other in rows
            if (other or "") in components[text or ""]
        ]
        yield doc_id, min((n for n in ids if n is not None), default=None), len(ids)


@pytest.mark.parametrize(
    "size, scale", [(1, 1.0), (40, 0.01), (40, 300.0), (5000, 2.0)]
)
def test_signatures_estimate_weighted_jaccard_similarity(size, scale):
    weights_a, weights_b = np.random.default_rng(size).exponential(scale, (2, size))
    elements = mix64(np.arange(size, dtype=np.uint64))
    sets = Lists(np.tile(elements, 3), sizes_to_offsets([size, 0, size, size]))
    signatures = compute_signatures(
        sets, np.concatenate([weights_a, weights_b, weights_a]), 2000
    )
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (signatures[0] == signatures[2]).mean() == pytest.approx(
        similarity, abs=0.04
    )
    assert (signatures[0] == signatures[3]).all() and np.isfinite(signatures[0]).all()
    assert np.isinf(signatures[1]).all()


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(2)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((299, n) for n in range(200, 300))]
    edges += [tuple(rng.sample(range(400, 500), 2)) for _ in range(70)]
    components = reference_components(range(500), edges)
    result_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert sorted(collect_rows(result_df)) == [
        (n, min(nodes)) for n, nodes in components.items() if n != min(nodes)
    ]


@pytest.mark.parametrize("threshold, broadcast_limit", [(0.8, 10**7), (0.6, 0)])
def test_clusters_match_all_pairs_reference(
    spark, configure, threshold, broadcast_limit
):
    configure({BROADCAST_LIMIT_SETTING: broadcast_limit})
    base = generate_text("base", 200)
    passage = generate_text("passage", 120)
    words = generate_text("drift", 500).split()
    texts = [replace_random_words(base, n, 1 + n % 6) for n in range(60)]
    texts += [f"{passage} {generate_text(n, 4 + 2 * n)}" for n in range(50)]
    texts += [" ".join(words[n : n + 200]) for n in range(0, 300, 20)]
    texts += [base.upper(), "ab " * 900, "ab " * 500, "...", "!!!", "One."]
    texts += [" ".join(words[:12]), " ".join(words[:14])]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    clusters_df = near_duplicate_classes(
        create_documents_df(spark, rows), SimilarityConfig(threshold, rows_per_band=4)
    )
    assert Counter(collect_rows(clusters_df)) == Counter(
        reference_clusters(rows, threshold)
    )


def test_finds_edges_missed_by_central_nodes_over_multiple_rounds(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "FIRST_WAVE", 12)
    monkeypatch.setattr(near_duplicates, "PARTNERS_PER_SALT", 10)
    # The original text is not in the corpus, so variants match only if their edits overlap.
    rows = [
        (n, replace_random_words(generate_text("absent", 110), n, 1 + n % 3))
        for n in range(240)
    ]
    clusters_df = near_duplicate_classes(create_documents_df(spark, rows))
    assert Counter(collect_rows(clusters_df)) == Counter(reference_clusters(rows))


def test_large_cluster_and_shared_passage_avoid_quadratic_comparisons(
    spark, monkeypatch
):
    base = generate_text("base", 300)
    passage = generate_text("passage", 150)
    pair_counts = []
    rows = [(n, replace_random_words(base, n, 2)) for n in range(1200)]
    rows += [(n, f"{passage} {generate_text(n, 60)}") for n in range(2000, 3200)]
    original_links = near_duplicates._links

    def spy_on_links(pairs_df, *args):
        pair_counts.append(pairs_df.select("node", "other").distinct().count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", spy_on_links)
    actual = collect_rows(near_duplicate_classes(create_documents_df(spark, rows)))
    assert sorted(actual) == [(n, 0, 1200) if n < 2000 else (n, n, 1) for n, _ in rows]
    assert sum(pair_counts) < 10 * len(rows)


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = make_edge_case_rows() + [
        (0, replace_random_words(generate_text("twice", 80), 1, 1)),
        *[(30, generate_text("thrice", 40))] * 3,
    ]
    deduplicated_df = drop_near_duplicates(create_documents_df(spark, rows))
    dropped_rows = {(2, ""), (None, None), (6, generate_text("twice", 80))}
    assert Counter(collect_rows(deduplicated_df)) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in set(rows) - dropped_rows
    )


def test_near_duplicates_query_matches_reference(spark, small_dir):
    actual = collect_rows(queries.near_duplicates(spark, small_dir))
    assert sorted(actual) == sorted(reference_clusters(read_table_rows(small_dir)))


def test_empty_table_has_no_clusters(spark):
    assert near_duplicate_classes(create_documents_df(spark, [])).collect() == []
