"""Tests for benchmark containment search against a brute-force reference."""

from collections import Counter

import pytest

from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    count_shingles,
    replace_random_words,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tillroll.llm import queries
from tillroll.llm.decontamination import drop_contaminated, find_benchmark_items

ITEMS = [
    (n, generate_text(f"item {n}", num_words))
    for n, num_words in enumerate([5, 9, 14, 30, 60, 400])
]
EDGE_CASE_ITEMS = [
    (10, None),
    (11, ""),
    (12, "One"),
    (None, generate_text("no item id", 20)),
    ITEMS[2],
]


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def reference_matches(rows, items, threshold):
    item_shingles = [
        (item_id, count_shingles(text).keys())
        for item_id, text in set(items)
        if count_shingles(text)
    ]
    for doc_id, text in rows:
        doc_shingles = count_shingles(text).keys()
        scores = (
            (item_id, len(doc_shingles & shingles) / len(shingles))
            for item_id, shingles in item_shingles
        )
        yield doc_id, frozenset(match for match in scores if match[1] >= threshold)


def make_contaminated_rows():
    rows = [
        (
            99,
            f"{generate_text('a', 20_000)} {ITEMS[1][1]} {generate_text('b', 9000)} {EDGE_CASE_ITEMS[3][1]}",
        )
    ]
    for item_id, item in ITEMS:
        words = item.split()
        fragments = (" ".join(words[n : n + 9]) for n in range(0, 400, 5))
        scattered = f" {generate_text(item_id, 40)} ".join(fragments)
        variants = [
            item,
            item.upper().replace(" ", ",\n"),
            replace_random_words(item, 1, 1),
            scattered,
        ]
        variants += [
            " ".join(words[: len(words) * tenths // 10]) for tenths in (3, 6, 8, 9)
        ]
        rows += [
            (100 + 10 * item_id + n, f"{generate_text(n, 90)} {variant}")
            for n, variant in enumerate(variants)
        ]
    return rows + make_edge_case_rows()


@pytest.mark.parametrize("threshold, shard_bytes", [(0.8, 10**8), (0.4, 30_000)])
def test_finds_all_contained_items(spark, threshold, shard_bytes):
    rows = make_contaminated_rows()
    items = ITEMS + EDGE_CASE_ITEMS
    actual = find_benchmark_items(
        create_documents_df(spark, rows),
        create_benchmark_df(spark, items),
        threshold,
        shard_bytes=shard_bytes,
    ).collect()
    assert all(len(row.matches) == len(set(row.matches)) for row in actual)
    actual = Counter((row.doc_id, frozenset(map(tuple, row.matches))) for row in actual)
    assert actual == Counter(reference_matches(rows, items, threshold))


def test_drops_only_contaminated_rows(spark):
    rows = make_contaminated_rows()
    clean_df = drop_contaminated(
        create_documents_df(spark, rows), create_benchmark_df(spark, ITEMS)
    )
    expected = [
        row
        for row, (_, matches) in zip(rows, reference_matches(rows, ITEMS, 0.8))
        if not matches
    ]
    assert Counter(collect_rows(clean_df)) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_contamination_query_matches_reference_without_shuffle(spark, medium_dir):
    result_df = queries.benchmark_contamination(spark, medium_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    items = read_table_rows(medium_dir, "benchmark", ("item_id", "text"))
    expected = {
        doc_id: len(matches)
        for doc_id, matches in reference_matches(
            read_table_rows(medium_dir), items, 0.8
        )
    }
    assert dict(
        collect_rows(result_df.select("doc_id", "n_items"))
    ) == expected and any(expected.values())


def test_empty_tables_have_no_matches(spark):
    assert (
        find_benchmark_items(
            create_documents_df(spark, []), create_benchmark_df(spark, ITEMS)
        ).collect()
        == []
    )
    for items in ([], [(1, None)]):
        clean_df = drop_contaminated(
            create_documents_df(spark, make_edge_case_rows()),
            create_benchmark_df(spark, items),
        )
        assert clean_df.count() == len(make_edge_case_rows())
