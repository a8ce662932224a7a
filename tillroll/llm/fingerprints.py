"""Similarity digests from statistically improbable features, based on sdhash (Roussev, 2010).

Each sliding window is ranked by how rare its entropy is in the corpus. A window that is the rarest
in enough neighbourhoods is selected as a feature. Features are inserted, in order, into a chain of
small Bloom filters, and similarity is the bit overlap of two chains beyond that expected by chance.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tillroll.llm.expressions import document_id, document_text
from tillroll.llm.kernels import arrays
from tillroll.llm.kernels.arrays import Lists
from tillroll.llm.kernels.landmarks import TILE_BYTES, find_minimizers
from tillroll.llm.tasks import Columns, make_arrow_udf, map_partitions

# Half the sizes typically used for disk images, since many documents are only a few hundred bytes.
WINDOW, NEIGHBOURHOOD, MIN_WINS = 32, 32, 8
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
FILTER_BYTES = FILTER_BITS // 8
# Filters count as unrelated below this normalised overlap (0 is chance, 1 is the maximum possible).
MIN_OVERLAP = 0.3

# A window's entropy decreases as the sum of count x log2(count) over its bytes increases. The sum
# is stored in fixed point (units of 1/8) so that rolling updates are exact.
_ENTROPY_TERMS = np.array(
    [round(8 * n * np.log2(max(n, 1))) for n in range(WINDOW + 1)]
)
_ENTROPY_DELTAS = np.diff(_ENTROPY_TERMS).astype(np.int16)
ENTROPY_CLASSES = int(_ENTROPY_TERMS[-1]) + 1


def compute_entropy_classes(data: np.ndarray) -> np.ndarray:
    """Return each window's entropy class: 0 if all bytes differ, the maximum if all are equal."""
    matches_before, matches_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW):
        is_equal = (data[distance:] == data[:-distance]).view(np.uint8)
        matches_before[distance:] += is_equal
        matches_after[:-distance] += is_equal
    deltas = _ENTROPY_DELTAS.take(matches_before)
    deltas[WINDOW:] -= _ENTROPY_DELTAS.take(matches_after[:-WINDOW])
    return np.cumsum(deltas, dtype=np.int16)[WINDOW - 1 :]


def _count_classes(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    counts = np.zeros(ENTROPY_CLASSES, np.int64)
    for chunk in chunks:
        data, offsets = Lists.from_binary(chunk["text"])
        is_valid_start = np.ones(len(data), bool)
        tail_sizes = np.minimum(np.diff(offsets), WINDOW - 1)
        is_valid_start[arrays.concat_ranges(offsets[1:] - tail_sizes, tail_sizes)] = (
            False
        )
        for start in range(0, len(data), TILE_BYTES):
            classes = compute_entropy_classes(
                data[start : start + TILE_BYTES + WINDOW - 1]
            )
            valid_classes = classes[is_valid_start[start : start + len(classes)]]
            counts += np.bincount(valid_classes, minlength=ENTROPY_CLASSES)
    yield {"entropy_class": np.arange(ENTROPY_CLASSES), "windows": counts}


def compute_entropy_ranks(documents: DataFrame) -> np.ndarray:
    """Rank the entropy classes by frequency across all windows of the corpus, rarest first.

    Fingerprints are comparable only if built with the same ranks, so save the ranks for later data.
    """
    partial_counts = map_partitions(
        documents.select(document_text()),
        _count_classes,
        "entropy_class long, windows long",
    )
    counts = np.zeros(ENTROPY_CLASSES, np.int64)
    for entropy_class, count in (
        partial_counts.groupBy("entropy_class").sum("windows").collect()
    ):
        counts[entropy_class] = count
    return np.argsort(np.argsort(counts, kind="stable")).astype(np.uint32)


def _extract_features(texts: pa.Array, ranks: np.ndarray) -> Lists:
    """Return each text's distinct feature hashes. A non-empty text with none is hashed whole."""
    content = Lists.from_binary(texts)
    text_idx = [np.empty(0, np.int64)]
    hashes = [np.empty(0, np.uint64)]
    span_bytes = WINDOW + NEIGHBOURHOOD - 1
    for tile in find_minimizers(
        content,
        lambda data: ranks.take(compute_entropy_classes(data)),
        WINDOW,
        span_bytes,
    ):
        is_feature = tile.stop - tile.first >= MIN_WINS
        tile_hashes = np.zeros(np.count_nonzero(is_feature), np.uint64)
        for word in (
            arrays.gather_windows(content.values, tile.place[is_feature], WINDOW)
            .view("<u8")
            .T
        ):
            tile_hashes = arrays.mix64(tile_hashes + arrays.GOLDEN_GAMMA + word)
        text_idx.append(tile.text[is_feature])
        hashes.append(tile_hashes)
    featureless_idx = np.setdiff1d(
        np.flatnonzero(content.sizes), np.concatenate(text_idx)
    )
    text_idx = np.concatenate([*text_idx, featureless_idx])
    hashes = np.concatenate([*hashes, arrays.hash_strings(texts.take(featureless_idx))])
    unique_idx = np.flatnonzero(
        arrays.flag_occurrences(pa.array(arrays.combine_hashes(hashes, text_idx)))[0]
    )
    sizes = np.bincount(text_idx[unique_idx], minlength=len(texts))
    return Lists(
        hashes[unique_idx[np.argsort(text_idx[unique_idx], kind="stable")]],
        arrays.sizes_to_offsets(sizes),
    )


def digests(texts: pa.Array, ranks: np.ndarray) -> pa.Array:
    """Return each text's digest as a serialised chain of Bloom filters."""
    features = _extract_features(texts, ranks)
    filter_offsets = arrays.sizes_to_offsets(-(-features.sizes // FEATURES_PER_FILTER))
    filter_idx = (
        filter_offsets[features.owners()]
        + arrays.concat_ranges(0, features.sizes) // FEATURES_PER_FILTER
    )
    bits = np.zeros((filter_offsets[-1], FILTER_BITS), bool)
    hashes = features.values
    for _ in range(BITS_PER_FEATURE):
        bits[filter_idx, hashes % FILTER_BITS] = True
        hashes = hashes // FILTER_BITS
    return Lists(np.packbits(bits), filter_offsets * FILTER_BYTES).to_binary()


def _unpack_bloom_filters(digest: bytes) -> list[int]:
    starts = range(0, len(digest), FILTER_BYTES)
    return [
        int.from_bytes(digest[start : start + FILTER_BYTES], "big") for start in starts
    ]


def _estimate_shared_bits(one: int, other: int) -> float:
    """Estimate how many bits two Bloom filters share due to common features."""
    min_bits, max_bits = sorted((one.bit_count(), other.bit_count()))
    expected = min_bits * max_bits / FILTER_BITS
    overlap = (
        ((one & other).bit_count() - expected) / (min_bits - expected)
        if min_bits > expected
        else 0
    )
    return overlap * min_bits if overlap >= MIN_OVERLAP else 0.0


def compare(one: bytes | None, other: bytes | None) -> float:
    """Return the fraction of set bits two digests share, pairing each filter with its best match."""
    if not one or not other:
        return float(not one and not other)
    if one == other:
        return 1.0
    left = _unpack_bloom_filters(one)
    right = _unpack_bloom_filters(other)
    left_total, right_best = 0.0, [0.0] * len(right)
    for bits in left:
        shared = [_estimate_shared_bits(bits, candidate) for candidate in right]
        left_total = left_total + max(shared)
        right_best = list(map(max, right_best, shared))
    return (left_total + sum(right_best)) / sum(
        bits.bit_count() for bits in left + right
    )


def fingerprint(spark: SparkSession, text: Column, ranks: np.ndarray) -> Column:
    """Compute the fingerprint of a text column: 256 bytes per roughly 4,000 bytes of text."""
    digest_udf = make_arrow_udf(spark, lambda texts: digests(texts, ranks), "binary")
    return digest_udf(coalesce(text, lit("")))


def fingerprint_similarity(spark: SparkSession, one: Column, other: Column) -> Column:
    """Score two fingerprints from 0 (unrelated) to 1 (identical). Null is treated as empty."""

    def compare_rows(left: pa.Array, right: pa.Array) -> list[float]:
        return list(map(compare, left.to_pylist(), right.to_pylist()))

    return make_arrow_udf(spark, compare_rows, "double")(one, other)


def fingerprint_documents(
    documents: DataFrame, ranks: np.ndarray | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and ``fingerprint``, computing ``ranks`` if not provided.

    Null or empty texts get an empty fingerprint, and fingerprints grow with text length. Ties
    between equally rare windows go to the leftmost. Duplicate rows and rows with null ids are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    ranks = compute_entropy_ranks(documents) if ranks is None else ranks
    digest = fingerprint(documents.sparkSession, document_text(), ranks)
    return documents.select(document_id(), digest.alias("fingerprint"))
