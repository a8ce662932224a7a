"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Ids are assigned codes by descending frequency, and each code is split into bytes. Level 0 holds the
lowest byte of every code, level 1 the next byte of those that have one, and so on. Each level has
its ``chunks``, a continuation bitmap (``more``) and a rank directory (``ranks``) counting the set
bits before each 512-bit block. A bit's rank is the position of the code's next chunk, so random
access to an id takes a few lookups per level.
"""

from typing import NamedTuple

import numpy as np

from tillroll.llm.kernels.arrays import sizes_to_offsets

SCHEMA = """
    struct<alphabet: binary, levels: array<struct<chunks: binary, more: binary, ranks: binary>>>
"""
CHUNK_BITS, WORD_BITS, WORDS_PER_RANK = 8, 64, 8
ID_TYPE = np.dtype("<u4")
LEVEL_TYPES = {
    "chunks": np.dtype("u1"),
    "more": np.dtype("<u8"),
    "ranks": np.dtype("<u4"),
}


class Level(NamedTuple):
    """One chunk of every code that reaches this level. The last level needs no bitmap."""

    chunks: np.ndarray
    more: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, chunks: np.ndarray, has_next: np.ndarray) -> "Level":
        """Pack the continuation flags into a bitmap and build its rank directory."""
        packed = np.packbits(
            has_next if has_next.any() else has_next[:0], bitorder="little"
        )
        padding = -len(packed) % (WORDS_PER_RANK * WORD_BITS // 8)
        bitmap = np.pad(packed, (0, padding)).view(LEVEL_TYPES["more"])
        ranks = sizes_to_offsets(np.bitwise_count(bitmap))[:-1:WORDS_PER_RANK]
        return cls(chunks, bitmap, ranks.astype(LEVEL_TYPES["ranks"]))

    def follow(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the continuation mask at ``positions`` and the continuing codes' next positions."""
        word = positions // WORD_BITS
        bit = (positions % WORD_BITS).astype(np.uint64)
        has_next = (self.more[word] >> bit) & 1 == 1
        word, bit = word[has_next], bit[has_next]
        block, word_offset = np.divmod(word, WORDS_PER_RANK)
        popcounts = np.bitwise_count(self.more.reshape(-1, WORDS_PER_RANK)[block])
        rank_in_block = popcounts.sum(
            1, np.int64, where=np.arange(WORDS_PER_RANK) < word_offset[:, None]
        )
        rank_in_word = np.bitwise_count(self.more[word] & ((np.uint64(1) << bit) - 1))
        return has_next, self.ranks[block] + rank_in_block + rank_in_word


class DirectCodes(NamedTuple):
    """An encoded sequence of ids. ``alphabet`` lists the distinct ids, most frequent first."""

    alphabet: np.ndarray
    levels: list[Level]

    @classmethod
    def encode(cls, ids: np.ndarray) -> "DirectCodes":
        """Encode a non-empty array of ids."""
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.uint32)
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, levels = id_to_code[ids], []
        while len(codes):
            high_bits = codes >> CHUNK_BITS
            levels.append(Level.of(codes.astype(np.uint8), high_bits > 0))
            codes = np.compress(high_bits > 0, high_bits)
        return cls(alphabet.astype(ID_TYPE), levels)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at ``positions`` without decoding the rest of the sequence."""
        codes = np.zeros(len(positions), np.int64)
        pending = np.arange(len(positions))
        for depth, level in enumerate(self.levels):
            codes[pending] |= level.chunks[positions].astype(np.int64) << (
                CHUNK_BITS * depth
            )
            if len(level.more):
                has_next, positions = level.follow(positions)
                pending = pending[has_next]
        return self.alphabet[codes]

    def decode(self) -> np.ndarray:
        """Decode all ids in order. Sequential decoding does not need the rank directories."""
        codes = self.levels[-1].chunks.astype(np.uint32)
        for level in reversed(self.levels[:-1]):
            has_next = np.unpackbits(level.more.view(np.uint8), bitorder="little").view(
                bool
            )
            high_bits = codes
            codes = level.chunks.astype(np.uint32)
            codes[np.flatnonzero(has_next)] |= high_bits << CHUNK_BITS
        return self.alphabet[codes]

    def to_record(self) -> dict:
        """Serialize the codes to a record of little-endian bytes matching ``SCHEMA``."""
        levels = [
            {name: array.tobytes() for name, array in level._asdict().items()}
            for level in self.levels
        ]
        return {"alphabet": self.alphabet.tobytes(), "levels": levels}

    @classmethod
    def from_record(cls, record: dict) -> "DirectCodes":
        """Deserialize the output of :meth:`to_record` as a zero-copy view."""
        levels = [
            Level(
                **{
                    name: np.frombuffer(level[name], dtype)
                    for name, dtype in LEVEL_TYPES.items()
                }
            )
            for level in record["levels"]
        ]
        return cls(np.frombuffer(record["alphabet"], ID_TYPE), levels)
