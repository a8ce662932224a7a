"""Exact substring deduplication: remove long byte strings that occur more than once in the corpus.

The suffix index groups suffixes with a common prefix, and a window can only have duplicates among
the windows that selected suffixes in the same group. This module compares those candidate windows
in full. They are range-partitioned, sorted by group and compared chunk by chunk, so no group has to
fit in one task. The first and last group of a chunk may continue in other chunks, so their windows
are also matched by 128-bit digest in an additional shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
)

from tillroll.llm.expressions import slice_bytes, let, merge_spans, replace_spans
from tillroll.llm.kernels import arrays
from tillroll.llm.suffix_index import MIN_LENGTH, SuffixIndex
from tillroll.llm.tasks import Columns, map_partitions
from tillroll.operators.lookups import SparseLookup
from tillroll.sources.workspace import Scratch, unique_folder_path, stage

NUM_BATCHES = 4
# Each context byte can start a window, which is then materialized in full.
WINDOW_BYTES_PER_CHUNK = 128 * 1024 * 1024
FINDING_SCHEMA = "doc_key long, start long, end long, digest binary"


def _extract_contexts(texts: DataFrame, matches: DataFrame, length: int) -> DataFrame:
    """Extract the bytes covered by each distinct match's windows as ``context``."""

    def slice_contexts(content):
        def with_context(match):
            end = match["start"] + match["windows"] + (length - 1)
            return match.withField("context", slice_bytes(content, match["start"], end))

        return transform("matches", with_context)

    matches_by_doc = matches.groupBy("doc_key").agg(
        collect_set(struct("group", "start", "windows")).alias("matches")
    )
    with_texts = texts.join(matches_by_doc, "doc_key")
    return with_texts.select(
        "doc_key", inline(let(col("content"), slice_contexts))
    ).drop("windows")


def _find_repeated_windows(
    chunks: Iterator[pa.RecordBatch], length: int
) -> Iterator[Columns]:
    """Yield spans repeated within a chunk and digests of windows that may repeat across chunks."""
    for chunk in chunks:
        groups, doc_keys, starts = (
            chunk[name].to_numpy() for name in ("group", "doc_key", "start")
        )
        contexts = arrays.Lists.from_binary(chunk["context"])

        def build_findings(
            first_starts, last_starts, digests=None, already_reported=None
        ) -> Columns:
            row_indices = contexts.owner_at(first_starts)
            shift = starts[row_indices] - contexts.offsets[row_indices]
            return {
                "doc_key": pa.array(doc_keys[row_indices], mask=already_reported),
                "start": first_starts + shift,
                "end": last_starts + shift + length,
                "digest": pa.nulls(len(row_indices)) if digests is None else digests,
            }

        is_first, has_duplicate = arrays.flag_occurrences(chunk["context"])
        yield build_findings(
            contexts.offsets[:-1][has_duplicate],
            contexts.offsets[1:][has_duplicate] - length,
        )

        at_boundary = (groups == groups[0]) | (groups == groups[-1])
        rows = np.flatnonzero(
            is_first & (at_boundary | np.isin(groups, groups[~has_duplicate]))
        )
        window_counts = contexts.sizes[rows] - length + 1
        window_starts = arrays.concat_ranges(contexts.offsets[rows], window_counts)
        windows = arrays.to_binary_array(
            arrays.gather_windows(contexts.values, window_starts, length)
        )
        is_first, is_repeated = arrays.flag_occurrences(windows)
        repeat_starts = window_starts[is_repeated]
        run_starts = arrays.find_run_starts(
            repeat_starts - np.arange(len(repeat_starts))
        )
        yield build_findings(
            repeat_starts[run_starts], np.maximum.reduceat(repeat_starts, run_starts)
        )

        to_hash = np.flatnonzero(is_first & np.repeat(at_boundary[rows], window_counts))
        digests = list(
            map(xxhash.xxh3_128_digest, windows.take(to_hash).to_numpy(False))
        )
        already_reported = is_repeated | np.repeat(has_duplicate[rows], window_counts)
        yield build_findings(
            window_starts[to_hash],
            window_starts[to_hash],
            digests,
            already_reported[to_hash],
        )


def find_repeated_spans(index: SuffixIndex, since: int = 0) -> DataFrame:
    """Return the maximal ``spans`` of repeated bytes for each ``doc_key`` that has any.

    Results are complete for deliveries numbered ``since`` or later.
    """
    matches = index.matches()
    if since:
        groups = index.matches(since).select("group").distinct()
        matches = SparseLookup(groups, "group").join(matches, "left_semi")
    with Scratch(index.spark, "repeats") as scratch:
        with Scratch(index.spark, "contexts") as context_scratch:
            contexts = context_scratch.stage(
                _extract_contexts(index.texts(), matches, index.min_length)
            )
            sorted_contexts = contexts.repartitionByRange(
                "group", "doc_key"
            ).sortWithinPartitions("group")
            find_repeats = partial(_find_repeated_windows, length=index.min_length)
            chunk_bytes = WINDOW_BYTES_PER_CHUNK // index.min_length
            findings = scratch.stage(
                map_partitions(
                    sorted_contexts, find_repeats, FINDING_SCHEMA, chunk_bytes
                )
            )
        # A chunk emits each distinct window at most once, so there are few rows per digest.
        cross_chunk_repeats = (
            findings.filter(isnotnull("digest"))
            .withColumn("chunks", count("*").over(Window.partitionBy("digest")))
            .filter((col("chunks") > 1) & isnotnull("doc_key"))
        )
        spans = findings.filter(isnull("digest")).union(
            cross_chunk_repeats.drop("chunks")
        )
        span_list = collect_list(struct("start", "end"))
        spans_by_doc = spans.groupBy("doc_key").agg(span_list.alias("spans"))
        spans_by_doc = spans_by_doc.withColumn("spans", merge_spans(col("spans")))
        return stage(spans_by_doc, unique_folder_path(index.spark, "repeated-spans"))


def deduplicate_indexed_documents(index: SuffixIndex, since: int = 0) -> DataFrame:
    """Remove spans repeated anywhere in the index from documents in delivery ``since`` or later.

    Each row has ``doc_id``, ``n_bytes``, the removed ``spans`` (``start`` and exclusive ``end``)
    and the remaining bytes as ``kept``. A span may split a multi-byte character; use
    ``make_valid_utf8`` to repair the result if needed.
    """
    spans = coalesce("spans", array())
    return (
        SparseLookup(find_repeated_spans(index, since), "doc_key")
        .join(index.texts(since), "left")
        .select(
            "doc_id",
            F.length("content").cast("long").alias("n_bytes"),
            spans.alias("spans"),
            replace_spans(col("content"), spans, lambda span: lit("")).alias("kept"),
        )
    )


def remove_repeats(
    documents: DataFrame, min_length: int = MIN_LENGTH, batches: int = NUM_BATCHES
) -> DataFrame:
    """Index the documents in ``batches`` and apply :func:`deduplicate_indexed_documents`.

    A byte is removed if it is part of a substring of ``min_length`` bytes that also starts at
    another position, in the same document or a different one. All occurrences are removed,
    including the first, so duplicate rows lose all their text unless it is shorter than
    ``min_length``. Null or empty texts yield empty output, long texts are searched in full, and
    rows with null ids are preserved. Other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    index = SuffixIndex(spark, unique_folder_path(spark, "suffix-index"), min_length)
    index.add(documents, batches)
    return deduplicate_indexed_documents(index)
