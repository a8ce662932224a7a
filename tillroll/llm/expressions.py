"""Column expressions for document text and text spans."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    get,
    greatest,
    length,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    sha2,
    size,
    sort_array,
    substring,
    transform,
    unhex,
    when,
)

DIGEST_BYTES = 16


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def document_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def text_digest() -> Column:
    """Return a truncated SHA-256 digest that identifies the text."""
    return substring(unhex(sha2(document_text(), 256)), 1, DIGEST_BYTES)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding a recompute or copy per use."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array using an associative function.

    The stride doubles on each pass. Appending to an array in one pass would take quadratic time.
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def scan(array: Column) -> Column:
        powers = sequence(lit(0), log2(size(array) + 1).cast("int"))
        return aggregate(
            transform(powers, lambda n: F.pow(2, n).cast("int")), array, scan_step
        )

    return let(values, scan)


def slice_bytes(content: Column, start: Column, end: Column) -> Column:
    """Return the bytes in the zero-based range ``[start, end)``."""
    return substring(content, (start + 1).cast("int"), (end - start).cast("int"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans, taking other fields from the first span of each group.

    The spans are structs with ``start`` as their first field and an exclusive ``end``.
    """

    def merge_sorted(sorted_spans: Column, max_ends: Column) -> Column:
        def mark_group_start(span: Column, i: Column) -> Column:
            return when(span["start"] > coalesce(get(max_ends, i - 1), lit(-1)), i)

        def merge_groups(group_starts: Column) -> Column:
            def merge_group(group_start: Column, i: Column) -> Column:
                next_start = coalesce(get(group_starts, i + 1), size(sorted_spans))
                return sorted_spans[group_start].withField(
                    "end", max_ends[next_start - 1]
                )

            return transform(group_starts, merge_group)

        return let(
            array_compact(transform(sorted_spans, mark_group_start)), merge_groups
        )

    def scan_and_merge(sorted_spans: Column) -> Column:
        return let(
            prefix_scan(sorted_spans["end"], greatest),
            lambda max_ends: merge_sorted(sorted_spans, max_ends),
        )

    return let(sort_array(spans), scan_and_merge)


def replace_spans(
    content: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each byte span with its ``replacement`` string. Spans must be sorted and disjoint."""

    def rewrite(data: Column, ranges: Column) -> Column:
        def slice_gap_before(i: Column, end: Column) -> Column:
            start = coalesce(get(ranges, i - 1)["end"], lit(0))
            return slice_bytes(data, start, end).cast("string")

        parts = transform(
            ranges,
            lambda span, i: concat(
                slice_gap_before(i, span["start"]), replacement(span)
            ),
        )
        return concat(
            array_join(parts, ""), slice_gap_before(size(ranges), length(data))
        )

    return let(
        content, lambda data: let(spans, lambda ranges: rewrite(data, ranges))
    ).cast("binary")
