"""Tests for the suffix index and substring deduplication against brute-force window counts."""

import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpus import (
    replace_random_words,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tillroll.llm import queries, suffix_index
from tillroll.llm.repeats import remove_repeats, deduplicate_indexed_documents
from tillroll.llm.suffix_index import SuffixIndex
from tillroll.operators.lookups import BROADCAST_LIMIT_SETTING


def reference_remove_repeats(rows, length=200):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        t[n : n + length] for _, t in texts for n in range(len(t) - length + 1)
    )
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                mask[start : start + length] = b"\1" * length
        spans = tuple(run.span() for run in re.finditer(b"\1+", mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, drop in zip(text, mask) if not drop
        )


def collect_results(df):
    return Counter(
        (doc_id, size, tuple((span["start"], span["end"]) for span in spans), retained)
        for doc_id, size, spans, retained in collect_rows(df)
    )


def test_removes_repeats_at_exact_byte_offsets(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    passage = generate_text("passage", 60)
    base = generate_text("base", 300)
    letters = "".join(random.Random(3).choices("abcdefgh", k=399))
    texts = [
        generate_text(n, n % 50)
        + passage[n % 7 : -1 - n % 11]
        + generate_text(-n, n % 9)
        for n in range(150)
    ]
    texts += [replace_random_words(base, n, 6) for n in range(12)]
    texts += [
        part.join(brackets)
        for part in (letters[:200], letters[200:])
        for brackets in ("<>", "[]")
    ]
    texts += [
        generate_text("inner", 50).join("xyz"),
        "q" * 200,
        "r" * 201,
        "0123456" * 12_000,
    ]
    texts += [generate_text("long", 30_000)[65_000:66_000]]
    rows = make_edge_case_rows() + list(enumerate(texts, 100))
    assert collect_results(remove_repeats(create_documents_df(spark, rows))) == Counter(
        reference_remove_repeats(rows)
    )


def test_removes_random_repeats_with_small_alphabet(spark, configure):
    configure(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "300",
            BROADCAST_LIMIT_SETTING: "0",
        }
    )
    rng = random.Random(4)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(300)))) for n in range(100)]
    result_df = remove_repeats(
        create_documents_df(spark, rows), min_length=21, batches=3
    )
    assert collect_results(result_df) == Counter(reference_remove_repeats(rows, 21))


def test_index_merges_equal_size_levels_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    documents = [
        (n, generate_text(n % 5, 60) + generate_text(-n, 40)) for n in range(8)
    ]
    batches = [documents[n : n + 2] for n in range(0, 8, 2)]
    index_dir = str(tmp_path / "index")
    level_sizes = []
    plans = []
    merge = suffix_index.merge

    def interrupt_merge(*arrays):
        plans.extend(
            get_physical_plan(step(*arrays))
            for step in (merge, suffix_index.merge_scan)
        )
        raise InterruptedError

    for batch_idx, rows in enumerate(batches):
        if batch_idx == 1:
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                patch.setattr(suffix_index, "merge", interrupt_merge)
                SuffixIndex(spark, index_dir).add(create_documents_df(spark, rows))
        SuffixIndex(spark, index_dir, buckets=3).add(create_documents_df(spark, rows))
        level_sizes.append(
            [level["batches"] for level in SuffixIndex(spark, index_dir).levels]
        )
    assert level_sizes == [[1], [2], [2, 1], [4]]
    assert all("SortMergeJoin" in plan and "Exchange" not in plan for plan in plans)
    expected = list(reference_remove_repeats(sum(batches, [])))
    assert collect_results(
        deduplicate_indexed_documents(SuffixIndex(spark, index_dir), since=2)
    ) == Counter(expected[4:])
    with pytest.raises(ValueError, match="200 bytes"):
        SuffixIndex(spark, index_dir, min_length=100)


def test_repeated_passages_query_matches_reference(spark, small_dir):
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, size, spans, retained in reference_remove_repeats(
            read_table_rows(small_dir)
        )
    ]
    assert sorted(collect_rows(queries.repeated_passages(spark, small_dir))) == sorted(
        expected
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_table_and_texts_shorter_than_window(spark, rows):
    assert collect_results(
        remove_repeats(create_documents_df(spark, rows), batches=2)
    ) == Counter(reference_remove_repeats(rows))
