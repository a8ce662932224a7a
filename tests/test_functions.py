"""Edge-case tests for column expressions."""

import json
import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql.functions import col, lit

from tests.compare import collect_rows
from tests.shop import NEW_YEAR, EDGE_CASE_DATES, MALFORMED_PAYLOADS, Sale, create_df
from tillroll.functions.dates import is_valid_date, parse_date
from tillroll.functions.labels import Boundaries, price_tier, value_segment
from tillroll.functions.money import amount_cents, percent_change, to_cents, to_decimal
from tillroll.reports import feed, text
from tillroll.sources.tables import FEED, PAYLOAD_SCHEMA, TEXT_LINES


def evaluate(spark, expression, field, values):
    sales = [Sale()._replace(**{field: value}) for value in values]
    return [
        value for (value,) in collect_rows(create_df(spark, sales).select(expression))
    ]


def parse_payloads(spark, payloads):
    rows = [(n, NEW_YEAR, n, payload) for n, payload in enumerate(payloads)]
    return feed.parse_feed(create_df(spark, rows, FEED)).collect()


def test_to_cents_is_exact_across_magnitudes(spark):
    rng = random.Random(1)
    cents = [
        rng.randint(-(10**digits), 10**digits)
        for digits in range(1, 16)
        for _ in range(200)
    ]
    assert (
        evaluate(spark, to_cents("price"), "price", [c / 100 for c in cents]) == cents
    )


def test_to_decimal_preserves_precision(spark):
    assert evaluate(
        spark, to_decimal("quantity"), "quantity", [2**63 - 1, -1, None]
    ) == [
        Decimal("92233720368547758.07"),
        Decimal("-0.01"),
        None,
    ]


def test_amount_cents_raises_on_int64_overflow(spark):
    with pytest.raises(ArithmeticException):
        create_df(spark, [Sale(quantity=2**62)]).select(amount_cents()).collect()


def test_percent_change_is_null_for_zero_or_null_baseline(spark):
    growth = percent_change(lit(150), "quantity")
    assert evaluate(spark, growth, "quantity", [100, 300, 0, None]) == [
        50.0,
        -50.0,
        None,
        None,
    ]


def test_date_parsing_accepts_only_valid_iso_dates(spark):
    def parse_iso_date(value):
        try:
            return date.fromisoformat(value)
        except ValueError:
            return None

    years = (0, 1, 1582, 1900, 2000, 2023, 2024, 9999)
    well_formed = [
        f"{y:04d}-{m:02d}-{d:02d}" for y in years for m in range(14) for d in range(33)
    ]
    invalid = [None, "２０２３-03-15", " 2023-3-15", "12023-3-15", *EDGE_CASE_DATES]
    expected = [*map(parse_iso_date, well_formed), *[None] * len(invalid)]
    assert evaluate(spark, parse_date(), "date", well_formed + invalid) == expected
    assert evaluate(spark, is_valid_date(), "date", well_formed + invalid) == [
        d is not None for d in expected
    ]


def test_is_valid_date_matches_python_on_mutated_dates(spark):
    def generate_mutations(value):
        for pos in range(len(value) + 1):
            for char in ("", *"01-+ T:/\t\0\x7fé"):
                yield from (
                    value[:pos] + char + value[pos + num_deleted :]
                    for num_deleted in (0, 1)
                )

    def is_iso_date(value):
        try:
            return date.fromisoformat(value).isoformat() == value
        except ValueError:
            return False

    candidates = sorted(
        {
            two_edits
            for one_edit in generate_mutations("2023-11-21")
            for two_edits in generate_mutations(one_edit)
        }
    )
    assert evaluate(spark, is_valid_date(), "date", candidates) == list(
        map(is_iso_date, candidates)
    )


def test_price_tier_lower_bound_is_inclusive(spark):
    tiers = {-5.0: "Budget", 99.99: "Budget", 100.0: "Mid-range", 499.99: "Mid-range"}
    tiers |= {500.0: "Premium", None: None}
    assert evaluate(spark, price_tier(col("price")), "price", tiers) == list(
        tiers.values()
    )


def test_value_segment_lower_bound_is_exclusive(spark):
    segments = {None: "Low Value", -1.0: "Low Value", 5000.0: "Low Value"}
    segments |= {
        5000.01: "Medium Value",
        10000.0: "Medium Value",
        10000.01: "High Value",
    }
    segment = value_segment(to_cents("price"))
    assert evaluate(spark, segment, "price", segments) == list(segments.values())


def test_boundaries_are_configurable(spark):
    boundaries = Boundaries(0.29, 20)
    assert evaluate(spark, price_tier(col("price"), boundaries), "price", [0.29]) == [
        "Mid-range"
    ]
    segment = value_segment(to_cents("price"), boundaries)
    assert evaluate(spark, segment, "price", [0.29]) == ["Low Value"]


def test_word_counts_match_python_string_methods(spark):
    whitespace = [
        chr(code_point)
        for code_point in range(0x20, 0x3001)
        if chr(code_point).isspace()
    ] + list("\t\v\f")
    lines = [
        "",
        " ",
        "... .,a.b,. \"Said: it's",
        "ΟΔΟΣ İ ẞ ǅ",
        "X".join(whitespace),
        "x" * 100_000,
    ]
    expected = Counter(
        token.lower().strip(".,") for line in lines for token in line.split()
    )
    rows = [(n, "a.txt", line) for n, line in enumerate([None, *lines])]
    assert (
        dict(collect_rows(text.word_counts(create_df(spark, rows, TEXT_LINES))))
        == expected
    )


def test_malformed_payloads_are_flagged_unreadable_and_preserved(spark):
    # Synthetic payloads; those on the second line attempt injection into the parser's JSON envelope.
    payloads = [
        *MALFORMED_PAYLOADS,
        '{"price": 1,}',
        '{"price": 01}',
        "{},null",
        '{"a":[1',
    ]
    payloads += [
        '{}],"seal":0}',
        '{}],"x":[{}',
        '{}],"objects":[{}',
        '{},{"seal":true}]}',
    ]
    parsed = parse_payloads(spark, payloads)
    assert [(row.readable, row.price, row.payload) for row in parsed] == [
        (False, None, payload) for payload in payloads
    ]


def test_valid_payloads_match_python_json_parser(spark):
    payloads = [
        "{}",
        '\n { "quantity" : -3 ,\t"price" : 12 }\r\n',
        '{"price": 1.5e2, "quantity": 9223372036854775807, "date": "n/a"}',
        '{"price": null, "product": "", "Price": "ignored", "corrupt": 1, "seal": 2}',
        '{"product": "\\u00f8 \\"x\\" \\\\ \\n \\ud83d\\ude42 }]", "extra": {"a": 1, "a": [2]}}',
        json.dumps({"note": "x" * 50_000, "category": " Toys "}),
    ]
    fields = PAYLOAD_SCHEMA.fieldNames()
    for row, payload in zip(parse_payloads(spark, payloads), payloads, strict=True):
        assert row.readable
        assert [row[name] for name in fields] == [
            json.loads(payload).get(name) for name in fields
        ]
