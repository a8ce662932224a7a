"""Tests for license detection against a brute-force comparison of blocks and templates."""

import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from tests.compare import collect_rows
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tillroll.llm import queries
from tillroll.llm.license_notices import LICENSE_NAMES, NOTICES, Notice
from tillroll.llm.licenses import scan_licenses


def reference_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_mentions(text):
    words = reference_words(text)
    phrases = [(name.split(), label) for name, label in LICENSE_NAMES.items()]
    positions = range(len(words))
    return [
        (n, label)
        for n in positions
        for phrase, label in phrases
        if words[n : n + len(phrase)] == phrase
    ]


def reference_notices(text, notices, threshold):
    stride = max(len(reference_words(notice.text)) for notice in notices)
    bigrams = list(pairwise(reference_words(text)))
    for notice in notices:
        template = set(pairwise(reference_words(notice.text)))
        blocks = {
            n: bigrams[n : n + 2 * stride] for n in range(0, len(bigrams), stride)
        }
        scores = {
            n: len(template.intersection(block)) / len(template)
            for n, block in blocks.items()
        }
        if max(scores.values(), default=0) >= threshold:
            yield notice.label, max(scores.values()), max(scores, key=scores.get)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_candidate_filters_keep_all_matching_blocks(spark, threshold):
    rng = random.Random(threshold)

    def generate_letters(count):
        return " ".join(rng.choices("abcde", weights=[6, 4, 2, 1, 1], k=count))

    notices = [Notice(str(n), str(n), generate_letters(3 + n)) for n in range(10)]
    rows = [(n, generate_letters(n % 90)) for n in range(300)]
    actual = scan_licenses(
        create_documents_df(spark, rows), threshold, notices, {}
    ).collect()
    expected = {
        n: list(reference_notices(text, notices, threshold)) for n, text in rows
    }
    assert {row.doc_id: list(map(tuple, row.notices)) for row in actual} == expected
    assert 0 < sum(map(len, expected.values())) < len(rows) * len(notices)


def test_distinguishes_similar_notices_at_any_offset(spark):
    wrapped = [notice.text.replace(" ", "\n * ", 3) for notice in NOTICES]
    rows = [
        (n, f"{generate_text(n, 7 * n)} {text} {generate_text(-n, 50)}")
        for n, text in enumerate(wrapped)
    ]
    for row in scan_licenses(create_documents_df(spark, rows)).collect():
        assert [notice.label for notice in row.notices] == [NOTICES[row.doc_id].label]
        assert row.score == 1


def test_mentions_and_word_counts_for_edge_cases(spark):
    rows = make_edge_case_rows() + [
        (20, "CC-BY cc_by éCC by MIT"),
        (21, "license mit\nLICENSE"),
        (22, "cc"),
    ]
    actual = scan_licenses(create_documents_df(spark, rows, partitions=1)).collect()
    assert Counter(
        (r.doc_id, r.n_words, *map(tuple, r.mentions)) for r in actual
    ) == Counter(
        (doc_id, len(reference_words(text)), *reference_mentions(text))
        for doc_id, text in rows
    )
    assert {(*row.labels, row.score) for row in actual} == {
        (0,),
        ("cc-by", 0.5),
        ("mit", 0.5),
    }


def test_license_labels_query_matches_reference(spark, medium_dir):
    actual = {
        row[0]: row[1:]
        for row in collect_rows(queries.license_labels(spark, medium_dir))
    }
    for doc_id, text in read_table_rows(medium_dir):
        mentions = dict(reference_mentions(text))
        bounds = min(mentions, default=None), max(mentions, default=None)
        *base_fields, labels, score = actual.pop(doc_id)
        mentioned_labels = sorted(set(mentions.values()))
        assert base_fields == [
            len(reference_words(text)),
            len(mentions),
            *bounds,
            ",".join(mentioned_labels),
        ]
        assert not mentioned_labels or (
            set(mentioned_labels) <= set(labels.split(",")) and score == 1
        )
    assert not actual


def test_empty_table_has_no_licenses(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
