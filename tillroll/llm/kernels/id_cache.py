"""A per-worker cache from pre-tokens to token ids, backed by flat fixed-size arrays."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tillroll.llm.kernels.arrays import Lists, mix64, sizes_to_offsets, gather_windows

# Key layout: the pre-token's bytes, zero padding, and its length in the last byte.
KEY_BYTES, MOST_IDS = 24, 8
_KEY_MASKS = (np.tri(KEY_BYTES, k=-1) * 0xFF).astype(np.uint8).view(np.uint64)


class IdCache:
    """A direct-mapped cache. Pre-tokens that are too long for a slot always miss.

    Eviction is second-chance: an entry that was hit since the last eviction attempt keeps its slot,
    so the many one-off words do not evict frequent ones.
    """

    def __init__(self, size_bytes: int, highest_id: int):
        id_type = np.min_scalar_type(highest_id)
        n_slots = max(size_bytes // (KEY_BYTES + MOST_IDS * id_type.itemsize + 2), 1)
        self.keys = np.zeros((n_slots, KEY_BYTES // 8), np.uint64)
        self.ids = np.zeros((n_slots, MOST_IDS), id_type)
        self.counts = np.zeros(n_slots, np.uint8)
        self.used = np.zeros(n_slots, bool)

    def _locate(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each pre-token's key and slot, and whether it fits in a key."""
        content = Lists.from_binary(pretokens)
        sizes = np.where(content.sizes < KEY_BYTES, content.sizes, 0)
        keys = gather_windows(
            np.pad(content.values, (0, KEY_BYTES)), content.offsets[:-1], KEY_BYTES
        )
        keys = keys.view(np.uint64) & _KEY_MASKS.take(sizes, axis=0)
        keys.view(np.uint8)[:, -1], hashes = sizes, np.zeros(len(keys), np.uint64)
        for word in keys.T:
            hashes = mix64(hashes + word)
        return keys, (hashes % len(self.keys)).view(np.int64), sizes > 0

    def _admit(self, keys: np.ndarray, slots: np.ndarray, ids: Lists) -> None:
        slots, first_idx = np.unique(slots, return_index=True)
        evictable, self.used[slots] = ~self.used[slots], False
        slots = slots[evictable]
        admitted = ids.take(first_idx[evictable])
        rows = np.zeros((len(slots), MOST_IDS), self.ids.dtype)
        rows[np.arange(MOST_IDS) < admitted.sizes[:, None]] = admitted.values
        self.keys[slots], self.ids[slots] = keys[first_idx[evictable]], rows
        self.counts[slots] = admitted.sizes

    def look_up(
        self, pretokens: pa.Array, encode: Callable[[pa.Array], Lists]
    ) -> Lists:
        """Return each pre-token's ids. Misses are encoded in one batch and cached if possible."""
        keys, slots, fits_key = self._locate(pretokens)
        is_hit = fits_key & (self.keys.take(slots, axis=0) == keys).all(axis=1)
        hit_slots = slots[is_hit]
        misses = np.flatnonzero(~is_hit)
        self.used[hit_slots], encoded = True, encode(pretokens.take(misses))

        sizes = self.counts[slots].astype(np.int64)
        sizes[misses] = encoded.sizes
        ids = np.empty(sizes.sum(), encoded.values.dtype)
        from_cache = np.repeat(is_hit, sizes)
        is_valid = np.arange(MOST_IDS) < sizes[is_hit, None]
        ids[from_cache], ids[~from_cache] = (
            self.ids.take(hit_slots, axis=0)[is_valid],
            encoded.values,
        )

        cacheable = np.flatnonzero(fits_key[misses] & (encoded.sizes <= MOST_IDS))
        self._admit(
            keys[misses[cacheable]], slots[misses[cacheable]], encoded.take(cacheable)
        )
        return Lists(ids, sizes_to_offsets(sizes))
