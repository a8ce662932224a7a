"""Tests for fingerprint computation and similarity scoring."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.compare import collect_rows
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tillroll.llm import fingerprints
from tillroll.llm.fingerprints import ENTROPY_CLASSES, FILTER_BYTES, WINDOW, compare
from tillroll.llm.kernels.arrays import Lists
from tillroll.llm.kernels.landmarks import find_minimizers

RANKS = np.random.default_rng(0).permutation(ENTROPY_CLASSES).astype(np.uint32)


def compute_digests(*texts):
    return fingerprints.digests(pa.array(texts), RANKS).to_pylist()


def reference_entropy_classes(data):
    windows = (Counter(data[n : n + WINDOW]) for n in range(len(data) - WINDOW + 1))
    return [
        sum(round(8 * c * math.log2(c)) for c in counts.values()) for counts in windows
    ]


@pytest.mark.parametrize(
    "text", ["", "short", "a" * WINDOW, generate_text(1, 300) + "z" * 99]
)
def test_rolling_entropy_matches_reference(text):
    data = text.encode()
    actual = fingerprints.compute_entropy_classes(np.frombuffer(data, np.uint8))
    assert actual.tolist() == reference_entropy_classes(data)


def test_minimizers_are_leftmost_minima_across_tiles_and_texts():
    sizes = [0, 5, 70_000, 19, 20, 66_000, 300]
    data = np.random.default_rng(1).integers(0, 40, sum(sizes), np.uint8)
    texts = Lists(data, np.cumsum([0, *sizes]))
    minimizers = [
        row for tile in find_minimizers(texts, np.asarray, 1, 20) for row in zip(*tile)
    ]
    assert len({pos for _, pos, _, _ in minimizers}) == len(minimizers)
    assert [
        (text_idx, n, pos)
        for text_idx, pos, lo, hi in minimizers
        for n in range(lo, hi)
    ] == [
        (text_idx, n, n + texts.values[n : n + 20].argmin())
        for text_idx in range(len(sizes))
        for n in range(texts.offsets[text_idx], texts.offsets[text_idx + 1] - 19)
    ]


def test_entropy_ranks_follow_frequency_across_all_windows(spark):
    rows = [(n, generate_text(n, 3 * n)) for n in range(40)] + [
        (40, generate_text(40, 12_000))
    ]
    counts = Counter(
        class_id
        for _, text in rows
        for class_id in reference_entropy_classes(text.encode())
    )
    by_frequency = sorted(range(ENTROPY_CLASSES), key=counts.__getitem__)
    assert (
        np.argsort(
            fingerprints.compute_entropy_ranks(create_documents_df(spark, rows))
        ).tolist()
        == by_frequency
    )


@pytest.mark.parametrize("words", [150, 6000])
def test_similarity_increases_with_overlap(words):
    text = generate_text(1, words)
    other = generate_text(2, words)
    splits = [len(text) * quarters // 4 for quarters in (4, 3, 1, 0)]
    original, *variants = compute_digests(
        text, *(text[:split] + other[split : len(text)] for split in splits)
    )
    identical, high, low, disjoint = (compare(original, digest) for digest in variants)
    assert identical == 1 and 0.55 < high < 0.9 and low < 0.4 and disjoint < 0.02
    assert compare(variants[1], original) == pytest.approx(high)
    assert compare(original, compute_digests("A new beginning. " + text)[0]) > 0.85


def test_empty_and_short_texts_match_only_if_equal():
    empty, short, other = compute_digests("", "short", "shore")
    assert (empty, len(short)) == (b"", FILTER_BYTES)
    assert [compare(empty, None), compare(empty, short), compare(short, other)] == [
        1,
        0,
        0,
    ]


def test_fingerprint_depends_only_on_text(spark):
    fingerprints_df = fingerprints.fingerprint_documents(
        create_documents_df(spark, make_edge_case_rows()), RANKS
    )
    self_similarity = fingerprints.fingerprint_similarity(
        spark, col("fingerprint"), col("fingerprint")
    )
    expected = [
        (doc_id, compute_digests(text or "")[0], 1.0)
        for doc_id, text in make_edge_case_rows()
    ]
    assert Counter(
        collect_rows(fingerprints_df.select("*", self_similarity))
    ) == Counter(expected)


def test_empty_table_has_no_fingerprints(spark):
    assert (
        fingerprints.fingerprint_documents(create_documents_df(spark, [])).collect()
        == []
    )
