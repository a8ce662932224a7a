"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256

from tests.compare import get_physical_plan, collect_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    create_documents_df,
    make_edge_case_rows,
    read_table_rows,
)
from tillroll.llm import queries
from tillroll.llm.pii import find_personal_data, mask_personal_data


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


def detect_spans(spark, texts):
    spans_by_id = dict(
        collect_rows(
            find_personal_data(create_documents_df(spark, list(enumerate(texts))))
        )
    )
    return [spans_by_id[doc_id] for doc_id in range(len(texts))]


def test_common_pii_types_match_reference_regexes(spark):
    parts = [
        *"0125.. -+@_(é😀\n",
        "a@b.c",
        "4111111111111111",
        "1.2.3.4",
        "256",
        "+49 30 1234567",
    ]
    parts += ["00000000000", " version ", " order "]
    rng = random.Random(1)
    rows = make_edge_case_rows() + [
        (n, "".join(rng.choices(parts, k=n % 60))) for n in range(100, 1500)
    ]
    actual = [
        (
            doc_id,
            tuple(
                (s["kind"], s["start"], s["end"])
                for s in spans
                if s["kind"] in REFERENCE_RULES
            ),
        )
        for doc_id, spans in collect_rows(
            find_personal_data(create_documents_df(spark, rows))
        )
    ]
    assert Counter(actual) == Counter(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )
    assert {kind for _, spans in actual for kind, *_ in spans} == set(REFERENCE_RULES)


def test_validates_checksums_and_adjusts_score_for_context(spark):
    cases = {
        "to GB82 WEST 1234 5698 7654 32.": [("iban", 0.8)],
        "to GB83 WEST 1234 5698 7654 32.": [],
        "Bank: DE89370400440532013000": [("iban", 1.0)],
        "4111 1111 1111 1111": [("card", 0.7)],
        "4111 1111 1111 1112": [],
        "é" * 50 + " 4111 1111 1111 1111 (Visa)": [("card", 1.0)],
        "version 1.2.3.4": [("ip", 0.5)],
        "my SSN is 123-45-6789": [("ssn", 0.6)],
        "my SSN is 666-45-6789": [],
        "part 123-45-6789": [],
        "call (555) 010-0199": [("localphone", 0.6)],
        "call +1 (555) 010-0199": [("phone", 1.0)],
        "call" + " " * 50 + "(555) 010-0199": [],
    }
    actual = detect_spans(spark, list(cases))
    assert [[(s["kind"], s["score"]) for s in spans] for spans in actual] == list(
        cases.values()
    )


def test_long_runs_and_many_spans_do_not_hang_or_overflow_stack(spark):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 100_000 + "c",
    ]
    *non_pii, long_email, many_emails = detect_spans(
        spark, [*texts, "é a@b.co " * 20_000]
    )
    assert non_pii == [[], [], []] and long_email[0]["end"] == 200_003
    assert [span["start"] for span in many_emails] == list(range(2, 180_000, 9))


def test_masking_changes_only_pii_spans(spark):
    cases = {
        "é a@b.co, then 10.0.0.1": "é <EMAIL>, then <IP>",
        "1.2.3.4@mail.example.com 😀": "<EMAIL> 😀",
        "+1 (555) 010-0199": "<PHONE>",
    }
    documents_df = create_documents_df(
        spark, make_edge_case_rows() + list(enumerate(cases))
    )
    masked_df = mask_personal_data(documents_df)
    assert masked_df.columns == documents_df.columns
    expected = make_edge_case_rows() + list(enumerate(cases.values()))
    assert Counter(collect_rows(masked_df)) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )


def test_masks_ibans_and_cards_despite_trailing_text(spark):
    cases = {
        "BE68 5390 0754 7034 BIC ABCDBEBB": "<IBAN> BIC ABCDBEBB",
        "AT611904300234573201 100 EUR": "<IBAN> 100 EUR",
        "ES91 2100 0418 4502 0005 1332 BE68 5390 0754 7034": "<IBAN> <IBAN>",
        "BE69 5390 0754 7034 BIC": "BE69 5390 0754 7034 BIC",
        "4111 1111 1111 1111 12/29, thanks": "<DATEDCARD>, thanks",
        "3782-822463-10005 01/2031": "<DATEDCARD>",
        "4111 1111 1111 1112 12/29": "4111 1111 1111 1112 12/29",
    }
    masked_df = mask_personal_data(
        create_documents_df(spark, list(enumerate(cases)))
    ).orderBy("doc_id")
    assert [row.text for row in masked_df.collect()] == list(cases.values())


def test_pii_query_matches_reference_without_python_udfs_or_shuffle(spark, medium_dir):
    result_df = queries.personal_data(spark, medium_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))
    expected = []
    for doc_id, text in read_table_rows(medium_dir):
        spans = reference_spans(text)
        kind_counts, serialized = Counter(s[0] for s in spans), ",".join(
            "%s:%d:%d" % s for s in spans
        )
        counts = (kind_counts[kind] for kind in REFERENCE_RULES)
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    assert sorted(collect_rows(result_df)) == sorted(expected)


def test_empty_table_has_no_pii(spark):
    assert find_personal_data(create_documents_df(spark, [])).collect() == []
    assert mask_personal_data(create_documents_df(spark, [])).collect() == []
