"""Detect and mask PII using built-in Spark functions, without a shuffle.

A regex finds candidate spans, a validator checks them, and context words adjust their score.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    concat,
    conv,
    flatten,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from tillroll.llm.expressions import (
    slice_bytes,
    document_id,
    document_text,
    let,
    merge_spans,
    replace_spans,
    prefix_scan,
)

CONTEXT_BYTES = 40
SUPPORT, DOUBT = 0.3, 0.2
MIN_SCORE = 0.5
# Countries whose IBANs end with a full group of four characters, keyed by IBAN length.
IBAN_COUNTRIES = {
    16: "BE",
    20: "AT BA EE KZ LT LU MN XK",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    28: "AL AZ BY CY DO GT HU LB NI PL SV",
    32: "LC",
}


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether the digits pass the Luhn (mod 10) checksum."""

    def luhn_term(character: Column, index: Column) -> Column:
        value = character.cast("int") * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    terms = transform(split(reverse(digits), ""), luhn_term)
    return aggregate(terms, lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Check that an IBAN is 1 mod 97, with its first four characters moved last and A as 10."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = regexp_replace(replace(account, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    return when(
        F.length(_extract_digits(value)).between(12, 19),
        passes_luhn(_extract_digits(value)),
    )


def _build_iban_pattern() -> str:
    """Build the IBAN regex.

    A short final group ends the match. For IBANs without one, the country's known length prevents
    the match from including a trailing "BIC".
    """
    fixed_length_pattern = "|".join(
        rf"(?<=(?:{countries.replace(' ', '|')})..)(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
        for length, countries in IBAN_COUNTRIES.items()
    )
    fallback_pattern = r"(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
    return (
        rf"[A-Z](?<!\w.)[A-Z][0-9]{{2}}(?:{fixed_length_pattern}|{fallback_pattern})\b"
    )


@dataclass(frozen=True)
class Recogniser:
    """Detection rules for one kind of PII.

    Matches of ``pattern`` are leftmost and non-overlapping. A match that fails ``valid`` is dropped
    without a retry. Texts that do not contain the literal substring ``needs`` are skipped.
    ``support`` and ``doubt`` are space-separated context words that raise and lower the score.
    """

    kind: str
    pattern: str
    score: float
    support: str
    doubt: str = "order invoice serial tracking isbn sku"
    needs: str = ""
    valid: Callable[[Column], Column] = isnotnull


# The possessive quantifiers and lookbehinds do not change the matches. They keep matching time
# linear and stack depth constant on long runs of letters or digits.
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.8,
        support="email mail contact write reply",
        doubt="git ssh",
        needs="@",
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        score=0.7,
        support="ip address host server client login",
        doubt="version release section chapter",
        valid=_is_ipv4_address,
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        score=0.7,
        support="card credit debit visa mastercard amex cvv karte carte tarjeta",
        valid=_is_card_number,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.7,
        support="phone tel call mobile fax telefon",
        needs="+",
        valid=lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
    Recogniser(
        "iban",
        _build_iban_pattern(),
        score=0.8,
        support="iban bank account transfer konto compte cuenta",
        valid=passes_mod_97,
    ),
    # The basic card pattern also consumes a trailing expiry month, which breaks the checksum.
    Recogniser(
        "datedcard",
        r"[0-9](?<![0-9].)(?:[ -]?[0-9]){14,15} (?:0[1-9]|1[0-2])/(?:20)?[0-9]{2}(?![0-9])",
        score=0.7,
        support="card credit debit visa mastercard amex cvv karte carte tarjeta",
        needs="/",
        valid=lambda value: _is_card_number(regexp_replace(value, " [^ ]*$", "")),
    ),
    # These two have no checksum, so they need a supporting context word to reach MIN_SCORE.
    Recogniser(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[0-9])",
        score=0.3,
        support="ssn social security taxpayer",
        needs="-",
        valid=lambda value: ~value.rlike("^(000|666|9)|-00-|-0000$"),
    ),
    Recogniser(
        "localphone",
        r"(?<![0-9][ .-]?)(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}(?!-?[0-9])",
        score=0.3,
        support="phone tel call mobile fax",
        needs="-",
    ),
)


def _score_match(
    recogniser: Recogniser, content: Column, start: Column, end: Column
) -> Column:
    before = slice_bytes(content, greatest(start - CONTEXT_BYTES, lit(0)), start)
    context = concat(before, lit(b" "), slice_bytes(content, end, end + CONTEXT_BYTES))

    def score_context(words: str, weight: float) -> Column:
        has_keyword = context.cast("string").rlike(
            rf"(?i)\b(?:{'|'.join(words.split())})\b"
        )
        return when(has_keyword, weight).otherwise(0.0) if words else lit(0.0)

    score = (
        recogniser.score
        + score_context(recogniser.support, SUPPORT)
        - score_context(recogniser.doubt, DOUBT)
    )
    return F.round(least(score, lit(1.0)), 2)


def _find_recogniser_spans(
    recogniser: Recogniser, order: int, text: Column, content: Column
) -> Column:
    """Return one recogniser's validated spans, or null if its pattern has no matches.

    Offsets are cumulative sums of the lengths of the matches and the gaps between them.
    """

    def end_offsets(
        matches: Column, gaps: Column, length_fn: Callable[[Column], Column]
    ) -> Column:
        lengths = transform(
            matches, lambda value, i: length_fn(gaps[i]) + length_fn(value)
        )
        return prefix_scan(lengths, operator.add)

    def build_span(value: Column, end: Column, byte_end: Column) -> Column:
        byte_start = byte_end - octet_length(value)
        return struct(
            (end - F.length(value)).alias("start"),
            lit(order).alias("order"),
            end.alias("end"),
            lit(recogniser.kind).alias("kind"),
            _score_match(recogniser, content, byte_start, byte_end).alias("score"),
            byte_start.alias("byte_start"),
            byte_end.alias("byte_end"),
        )

    def build_valid_spans(matches: Column, gaps: Column) -> Column:
        candidates = arrays_zip(
            matches.alias("value"),
            end_offsets(matches, gaps, F.length).alias("end"),
            end_offsets(matches, gaps, octet_length).alias("byte_end"),
        )
        valid_matches = F.filter(
            candidates, lambda match: recogniser.valid(match["value"])
        )
        return transform(
            valid_matches, lambda m: build_span(m["value"], m["end"], m["byte_end"])
        )

    def matches_to_spans(matches: Column) -> Column:
        spans = let(
            split(text, recogniser.pattern),
            lambda gaps: build_valid_spans(matches, gaps),
        )
        return when(size(matches) > 0, spans)

    matches = regexp_extract_all(text, lit(recogniser.pattern), 0)
    return when(text.contains(recogniser.needs), let(matches, matches_to_spans))


def _find_spans(
    text: Column, recognisers: Sequence[Recogniser], min_score: float
) -> Column:
    def run_recognisers(content: Column) -> Column:
        span_arrays = (
            _find_recogniser_spans(rec, order, text, content)
            for order, rec in enumerate(recognisers)
        )
        return flatten(array_compact(array(*span_arrays)))

    spans = F.filter(
        let(text.cast("binary"), run_recognisers),
        lambda span: span["score"] >= min_score,
    )
    return transform(sort_array(spans), lambda span: span.dropFields("order"))


def find_personal_data(
    documents: DataFrame,
    min_score: float = MIN_SCORE,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Return each row's ``doc_id`` and the PII ``spans`` that score at least ``min_score``.

    A span has ``start`` and an exclusive ``end`` in code points, ``kind``, ``score``,
    ``byte_start`` and ``byte_end``. Spans are sorted by start, then by recogniser order, and spans
    of different kinds may overlap. Null or empty texts have no spans, and long texts are searched
    in full. Duplicate rows and rows with null ids are preserved. Other columns are ignored, and
    empty input returns no rows.
    """
    spans = let(document_text(), lambda text: _find_spans(text, recognisers, min_score))
    return documents.select(document_id(), spans.alias("spans"))


def mask_personal_data(
    documents: DataFrame,
    min_score: float = MIN_SCORE,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Replace each PII span in ``text`` with a tag like ``<EMAIL>``, keeping all rows and columns.

    Overlapping or adjacent spans are merged into one tag. A null text stays null.
    """

    def to_byte_span(span: Column) -> Column:
        start = span["byte_start"].alias("start")
        end = span["byte_end"].alias("end")
        return struct(
            start, (-end).alias("longest_first"), end, span["kind"].alias("kind")
        )

    def format_tag(span: Column) -> Column:
        return concat(lit("<"), upper(span["kind"]), lit(">"))

    def mask_text(text: Column) -> Column:
        spans = merge_spans(
            transform(_find_spans(text, recognisers, min_score), to_byte_span)
        )
        return replace_spans(text.cast("binary"), spans, format_tag).cast("string")

    return documents.withColumn(
        "text", when(isnotnull("text"), let(document_text(), mask_text))
    )
