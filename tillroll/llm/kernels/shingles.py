"""Word shingles as 64-bit hashes.

A word is a lowercased run of letters, marks and digits. A text shorter than the shingle size yields
a single shingle of all its words, and a text without words yields none.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    Lists,
    hash_strings,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    combine_hashes,
)
from tillroll.llm.kernels.pretokens import Pretokens, split_words

SHINGLE_WORDS = 5
SEPARATORS = r"[^\pL\pM\pN]+"


def shingles(texts: pa.Array, size: int) -> Lists:
    """Return each text's shingle hashes in order, including duplicates."""
    pretokens = Pretokens.of(texts)
    parts, offsets = split_words(pc.utf8_lower(pretokens.distinct), SEPARATORS)
    words = pretokens.spread(Lists(hash_strings(parts), offsets))

    padded = np.insert(words.values, np.repeat(words.offsets[1:], size - 1), 0)
    rolling_hashes = padded[: len(padded) - size + 1].copy()
    for shift in range(1, size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = np.maximum(words.sizes - size + 1, words.sizes > 0)
    starts = sizes_to_offsets(words.sizes + size - 1)[:-1]
    return Lists(
        mix64(rolling_hashes[concat_ranges(starts, counts)]), sizes_to_offsets(counts)
    )


class Bags(NamedTuple):
    """Shingle multisets: each text's distinct ``shingles``, with ``counts`` in the same layout."""

    shingles: Lists
    counts: Lists

    @classmethod
    def of(cls, texts: pa.Array, size: int) -> "Bags":
        """Count the shingles of each text."""
        hashes = shingles(texts, size)
        codes = (
            pa.array(combine_hashes(hashes.values, hashes.owners()))
            .dictionary_encode()
            .indices
        )
        first_idx = np.flatnonzero(
            np.diff(np.maximum.accumulate(codes.to_numpy()), prepend=-1)
        )
        offsets = np.searchsorted(first_idx, hashes.offsets)
        return cls(
            Lists(hashes.values[first_idx], offsets), Lists(np.bincount(codes), offsets)
        )

    def similarity(self, left: int, right: int) -> float:
        """Return two texts' weighted Jaccard similarity: sum(min counts) / sum(max counts)."""
        (values, offsets), counts = self.shingles, self.counts.values
        left_slice, right_slice = (
            slice(offsets[i], offsets[i + 1]) for i in (left, right)
        )
        _, left_idx, right_idx = np.intersect1d(
            values[left_slice], values[right_slice], True, return_indices=True
        )
        overlap = np.minimum(
            counts[left_slice][left_idx], counts[right_slice][right_idx]
        ).sum()
        return overlap / max(
            counts[left_slice].sum() + counts[right_slice].sum() - overlap, 1
        )
