"""Minimizers: content-defined positions, so identical passages select the same anchors."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from tillroll.llm.kernels.arrays import Lists, find_run_starts

# A tile fits in the CPU cache, and an offset within it packs into 32 bits together with a rank.
TILE_BYTES = 1 << 16
_TILE_OFFSETS = np.arange(TILE_BYTES, dtype=np.uint32)


class Minimizers(NamedTuple):
    """Each ``place`` in a ``text`` is the minimizer of the windows starting in ``[first, stop)``.

    Positions are byte offsets from the start of the chunk.
    """

    text: np.ndarray
    place: np.ndarray
    first: np.ndarray
    stop: np.ndarray


def _sliding_minima(keys: np.ndarray, window_size: int) -> np.ndarray:
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return keys


def find_minimizers(
    texts: Lists,
    rank_fn: Callable[[np.ndarray], np.ndarray],
    ngram_size: int,
    window_size: int,
) -> Iterator[Minimizers]:
    """Yield, per tile, the minimizer of every ``window_size``-byte window within a single text.

    ``rank_fn`` returns a 16-bit rank for each n-gram of ``ngram_size`` bytes. A window's minimizer
    is its lowest-ranked n-gram, with ties going to the leftmost.
    """
    start = 0
    n_windows = len(texts.values) - window_size + 1
    while start < n_windows:
        ranks = rank_fn(texts.values[start : start + TILE_BYTES]).astype(
            np.uint32, copy=False
        )
        minima = _sliding_minima(
            ranks << 16 | _TILE_OFFSETS[: len(ranks)], window_size - ngram_size + 1
        )
        bounds = find_run_starts(minima)
        # The last run may continue into the next tile, so defer it unless this is the final tile.
        if start + len(minima) == n_windows:
            bounds = np.append(bounds, len(minima))
        positions = start + (minima[bounds[:-1]] % TILE_BYTES).astype(np.int64)
        text_ids = texts.owner_at(positions)
        first = np.maximum(start + bounds[:-1], texts.offsets[text_ids])
        stop = np.minimum(
            start + bounds[1:], texts.offsets[text_ids + 1] - window_size + 1
        )
        yield Minimizers(
            *(column[first < stop] for column in (text_ids, positions, first, stop))
        )
        start += int(bounds[-1])
