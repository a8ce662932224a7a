"""A MinHash containment index for short items in long texts (LSH Ensemble, Zhu et al., 2016).

MinHash estimates Jaccard similarity, which is tiny between a short item and a long text even if the
text contains the whole item. Items are therefore partitioned by size, and for each partition a text
is split into blocks no larger than the smallest item. If the text contains a fraction ``c`` of an
item's shingles, at any positions, each hash function gives the item and some block the same MinHash
value with probability at least ``c / 2``. One collision yields a candidate, which is then verified.
"""

import math
from typing import NamedTuple

import numpy as np

from tillroll.llm.kernels.arrays import (
    Lists,
    mix64,
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_starts,
    iter_bounded_slices,
    combine_hashes,
)

MISS_PROBABILITY = 1e-9
MAX_BLOCK_SIZE = 64
PREFILTER_SLOTS_PER_ITEM = 16
SHINGLES_PER_BATCH = 1 << 20


class Partition(NamedTuple):
    """An inverted index for one size class, from sorted MinHash keys to item ids.

    Each key in ``minima`` stores its hash function's index in the upper 32 bits, and ``members``
    holds its posting list. ``sieve`` is a prefilter with one row of flags per hash function, which
    rejects most values by their low bits before the binary search.
    """

    block_size: int
    sieve: np.ndarray
    minima: np.ndarray
    members: Lists

    @classmethod
    def of(
        cls,
        items: Lists,
        item_ids: np.ndarray,
        block_size: int,
        multipliers: np.ndarray,
    ):
        """Build a partition from the items selected by ``item_ids``."""
        values, offsets = items.take(item_ids)
        values = values.astype(np.uint32)
        slots = PREFILTER_SLOTS_PER_ITEM * max(len(item_ids), 1000)
        prefilter = np.zeros((len(multipliers), 1 << slots.bit_length()), bool)
        keys = []
        for hash_idx, multiplier in enumerate(multipliers):
            minhashes = np.minimum.reduceat(values * multiplier, offsets[:-1])
            prefilter[hash_idx, minhashes % prefilter.shape[1]] = True
            keys.append(minhashes.astype(np.int64) | hash_idx << 32)
        keys = np.concatenate(keys)
        order = np.argsort(keys)
        starts = find_run_starts(keys[order])
        postings = Lists(item_ids[order % len(item_ids)], np.append(starts, len(keys)))
        return cls(block_size, prefilter, keys[order[starts]], postings)

    def candidates(self, texts: Lists, multipliers: np.ndarray) -> np.ndarray:
        """Return packed (text, item) pairs that share a MinHash, text id in the upper 32 bits."""
        block_counts = -(-texts.sizes // self.block_size)
        block_text_ids = parent_indices(block_counts)
        starts = (
            texts.offsets[block_text_ids]
            + concat_ranges(0, block_counts) * self.block_size
        )
        # Pad each text's last block by repeating its last shingle.
        last = texts.offsets[block_text_ids + 1] - 1
        positions = np.minimum(starts + np.arange(self.block_size)[:, None], last)
        blocks = texts.values.astype(np.uint32)[positions]
        collisions = []
        for hash_idx, (multiplier, prefilter) in enumerate(
            zip(multipliers, self.sieve)
        ):
            minhashes = (blocks * multiplier).min(axis=0)
            passed = np.flatnonzero(prefilter.take(minhashes & (len(prefilter) - 1)))
            keys = minhashes[passed].astype(np.int64) | hash_idx << 32
            key_idx = np.searchsorted(self.minima[:-1], keys)
            collisions.append(
                (block_text_ids[passed] << 32 | key_idx)[self.minima[key_idx] == keys]
            )
        text_ids, key_idx = np.divmod(np.unique(np.concatenate(collisions)), 1 << 32)
        postings = self.members.take(key_idx)
        return np.unique(text_ids[postings.owners()] << 32 | postings.values)


class ContainmentIndex:
    """An index for finding items, each a list of distinct shingles, contained in texts."""

    def __init__(self, items: Lists, threshold: float):
        self.items, self.threshold = items, threshold
        seeds = np.arange(1, self.functions_for(threshold) + 1, dtype=np.uint64)
        self.factors = mix64(seeds).astype(np.uint32) | 1
        non_empty = np.flatnonzero(items.sizes)
        size_classes = np.minimum(
            1 << np.log2(items.sizes[non_empty]).astype(int), MAX_BLOCK_SIZE
        )
        self.partitions = [
            Partition.of(
                items, non_empty[size_classes == size], int(size), self.factors
            )
            for size in np.unique(size_classes)
        ]

    @staticmethod
    def functions_for(threshold: float) -> int:
        """Return how many hash functions meet ``MISS_PROBABILITY`` for an item at the threshold."""
        return math.ceil(math.log(MISS_PROBABILITY) / math.log(1 - threshold / 2))

    def _containment(
        self, texts: Lists, text_ids: np.ndarray, item_ids: np.ndarray
    ) -> np.ndarray:
        unique_text_ids = np.unique(text_ids)
        text_shingles = texts.take(unique_text_ids)
        item_shingles = self.items.take(item_ids)
        present = np.isin(
            combine_hashes(item_shingles.values, text_ids[item_shingles.owners()]),
            combine_hashes(
                text_shingles.values, unique_text_ids[text_shingles.owners()]
            ),
        )
        return (
            np.diff(sizes_to_offsets(present)[item_shingles.offsets])
            / item_shingles.sizes
        )

    def search(self, texts: Lists) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return text ids, item ids and exact containment scores for pairs meeting the threshold.

        Results are sorted by text id, then item id.
        """
        pairs = [
            partition.candidates(texts, self.factors) for partition in self.partitions
        ]
        text_ids, item_ids = np.divmod(
            np.sort(np.concatenate([np.empty(0, np.int64), *pairs])), 1 << 32
        )
        scores = np.zeros(len(text_ids))
        for batch in iter_bounded_slices(
            self.items.sizes[item_ids], SHINGLES_PER_BATCH
        ):
            scores[batch] = self._containment(texts, text_ids[batch], item_ids[batch])
        is_match = scores >= self.threshold
        return text_ids[is_match], item_ids[is_match], scores[is_match]
