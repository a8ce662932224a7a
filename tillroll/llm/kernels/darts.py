"""DartMinHash (Christiani, 2020): MinHash signatures of weighted sets.

Each element has a weight-by-rank plane of random points ("darts") with unit density. A dart hits a
set if it lies below the element's weight in that set. Each dart maps to one coordinate of the
signature, which keeps the lowest-ranked hit. The probability that two sets match in a coordinate
equals their weighted Jaccard similarity.

Each plane is divided into regions that double along both axes, and each region into unit-area cells
whose darts are derived from the cell's hash. Only cells up to a rank of about ``k ln k`` divided by
the set's weight are visited, so a signature costs about ``k ln k`` darts plus one cell per element.
"""

import math
from collections.abc import Iterator

import numpy as np

from tillroll.llm.kernels.arrays import (
    Lists,
    mix64,
    parent_indices,
    concat_ranges,
    combine_hashes,
)

LEVELS = 64
ELEMENTS_PER_BATCH = 100_000
_REGION_SEEDS = mix64(np.arange(1, LEVELS**2 + 1, dtype=np.uint64)).reshape(
    LEVELS, LEVELS
)
# Lookup table from 16 bits of a cell's hash to its dart count, Poisson distributed with mean 1.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


def _to_unit_interval(bits: np.ndarray, bit_width: int) -> np.ndarray:
    return bits.view(np.int64) * 2.0**-bit_width


def _find_dart_hits(
    elements: np.ndarray,
    weights: np.ndarray,
    rank_limits: np.ndarray,
    weight_level: int,
    rank_level: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the darts in one region that fall within each element's weight and rank limit.

    Returns the element index, the rank and 32 additional random bits for each hit.
    """
    min_weight = 2.0**weight_level - 1
    min_rank = 2.0**rank_level - 1
    width = 2.0 ** (weight_level - rank_level)
    n_cols = np.minimum(
        np.ceil((weights - min_weight) / width), 2**rank_level
    ).astype(np.int64)
    n_rows = np.minimum(
        np.ceil((rank_limits - min_rank) * width), 2**weight_level
    ).astype(np.int64)
    element_idx = parent_indices(n_cols * n_rows)
    grid_idx = concat_ranges(0, n_cols * n_rows)
    column, row = (
        np.divmod(grid_idx, n_rows[element_idx])
        if weight_level
        else (grid_idx, np.zeros_like(grid_idx))
    )
    cell_hashes = mix64(
        combine_hashes(
            (elements ^ _REGION_SEEDS[weight_level, rank_level])[element_idx],
            (column << weight_level) + row,
        )
    )

    counts = _POISSON_DART_COUNTS[(cell_hashes >> 48).view(np.int64)]
    cell_idx = parent_indices(counts)
    darts = mix64(combine_hashes(cell_hashes[cell_idx], concat_ranges(1, counts)))
    element_idx = element_idx[cell_idx]
    rank = min_rank + (row[cell_idx] + _to_unit_interval(darts >> 11, 53)) / width
    darts = mix64(darts)
    weight = (
        min_weight + (column[cell_idx] + _to_unit_interval(darts >> 32, 32)) * width
    )
    hits = np.flatnonzero(
        (weight < weights[element_idx]) & (rank < rank_limits[element_idx])
    )
    return element_idx[hits], rank[hits], (darts[hits] & 0xFFFFFFFF).view(np.int64)


def _iter_regions(
    indices: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield each region's levels with bounded batches of the element indices that overlap it."""
    weight_level = 0
    while len(indices := indices[weights[indices] > 2**weight_level - 1]):
        active, rank_level = indices, 0
        while len(active := active[rank_limits[active] > 2**rank_level - 1]):
            for start in range(0, len(active), ELEMENTS_PER_BATCH):
                yield weight_level, rank_level, active[
                    start : start + ELEMENTS_PER_BATCH
                ]
            rank_level += 1
        weight_level += 1


def compute_signatures(sets: Lists, weights: np.ndarray, length: int) -> np.ndarray:
    """Return each set's minimum dart rank per signature coordinate, or infinity for an empty set.

    Each set holds distinct 64-bit hashes, and ``weights`` gives each hash a positive weight.
    """
    set_ids, n_sets = sets.owners(), len(sets.sizes)
    total_weights = np.bincount(set_ids, weights, n_sets)
    signatures = np.full((n_sets, length), np.inf)
    dart_budget = length * (math.log(length) + 2)
    pending = np.arange(len(set_ids))
    while len(pending):
        rank_limits = dart_budget / total_weights[set_ids]
        for weight_level, rank_level, batch in _iter_regions(
            pending, weights, rank_limits
        ):
            hits, rank, bits = _find_dart_hits(
                sets.values[batch],
                weights[batch],
                rank_limits[batch],
                weight_level,
                rank_level,
            )
            coordinate = (bits * length) >> 32
            np.minimum.at(
                signatures.ravel(), set_ids[batch][hits] * length + coordinate, rank
            )
        # Retry sets that still have an empty coordinate with double the rank limit.
        pending = pending[np.isinf(signatures).any(axis=1)[set_ids[pending]]]
        dart_budget = 2 * dart_budget
    return signatures
