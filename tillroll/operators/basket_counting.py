"""Per-partition co-occurrence and itemset counting for baskets.

A basket is a list of distinct item ids in ascending order. Both counters process chunks of bounded
size and return partial counts for Spark to aggregate.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

ITEMS_PER_CHUNK = 2_000_000
WORDS_PER_STEP = 200_000


def _chunk_baskets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine batches of baskets into chunks of roughly ``ITEMS_PER_CHUNK`` items."""
    buffer, num_items = [], 0
    for batch in batches:
        buffer.append(batch)
        num_items += len(batch["items"].flatten())
        if num_items >= ITEMS_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, num_items = [], 0
    if num_items:
        yield pa.Table.from_batches(buffer)


def _flatten_baskets(chunk: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk's flattened items and the size of each basket."""
    baskets = chunk["items"].combine_chunks()
    return baskets.flatten().to_numpy(), baskets.value_lengths().to_numpy()


def count_partners(
    batches: Iterable[pa.RecordBatch], stripes: int = 1
) -> Iterator[pa.RecordBatch]:
    """Count each item's co-occurrences with itself and with items that have a higher id.

    This is the sparse product of the basket matrix with itself, computed row by row. The work per
    row is bounded by the chunk's item count, regardless of basket size. With multiple ``stripes``,
    each basket has a ``stripe`` and is counted only for items where ``item % stripes == stripe``.
    """
    for chunk in _chunk_baskets(batches):
        items, sizes = _flatten_baskets(chunk)
        basket_end = np.repeat(np.cumsum(sizes), sizes)
        stripe = np.repeat(chunk["stripe"].to_numpy(), sizes) if stripes > 1 else 0
        indices = np.flatnonzero(items % stripes == stripe)
        sorted_indices = indices[np.argsort(items[indices])]
        _, group_starts = np.unique(items[sorted_indices], return_index=True)
        for starts in np.split(sorted_indices, group_starts)[1:]:
            lengths = basket_end[starts] - starts
            offsets = np.repeat(basket_end[starts] - np.cumsum(lengths), lengths)
            partners, counts = np.unique(
                items[offsets + np.arange(len(offsets))], return_counts=True
            )
            item = np.full_like(partners, items[starts[0]])
            yield pa.record_batch(
                {"item": item, "partner": partners, "baskets": counts}
            )


def count_itemsets(
    batches: Iterable[pa.RecordBatch], itemsets: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Count the baskets containing each row of ``itemsets`` by intersecting per-item bitmaps."""
    candidate_items = np.unique(itemsets)
    bitmap_rows = np.searchsorted(candidate_items, itemsets)
    counts = np.zeros(len(itemsets), np.int64)
    for items, sizes in map(_flatten_baskets, _chunk_baskets(batches)):
        is_candidate = np.isin(items, candidate_items)
        basket_ids = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)[
            is_candidate
        ]
        bitmaps = np.zeros((len(candidate_items), len(sizes) // 64 + 1), np.uint64)
        indices = (
            np.searchsorted(candidate_items, items[is_candidate]),
            basket_ids // 64,
        )
        np.bitwise_or.at(bitmaps, indices, 1 << (basket_ids % 64))
        step = max(1, WORDS_PER_STEP // bitmaps.shape[1])
        for start in range(0, len(itemsets), step):
            intersection = np.bitwise_and.reduce(
                bitmaps[bitmap_rows[start : start + step].T]
            )
            counts[start : start + step] += np.bitwise_count(intersection).sum(
                axis=1, dtype=np.int64
            )
    has_support = counts > 0
    item_lists = pa.FixedSizeListArray.from_arrays(
        itemsets[has_support].ravel(), itemsets.shape[1]
    )
    yield pa.record_batch(
        {"items": item_lists.cast(pa.list_(pa.int64())), "baskets": counts[has_support]}
    )
