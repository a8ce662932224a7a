"""Split texts into pre-tokens: words with their leading whitespace.

Most pre-tokens repeat, so expensive work runs once per distinct pre-token and the results are
mapped back to the texts.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.kernels.arrays import Lists

SPACE, LINE_FEED, FULL_STOP, COMMA = b" \n.,"


class Pretokens(NamedTuple):
    """Dictionary-encoded texts: the ``distinct`` pre-tokens and each text's ``codes`` into them."""

    distinct: pa.Array
    codes: Lists

    @classmethod
    def of(cls, texts: pa.Array, cut: bool = True) -> "Pretokens":
        """Split texts into pre-tokens and dictionary-encode them.

        Splits before a space or line feed that follows non-whitespace, and before a period or comma
        that follows an ASCII letter. Splitting is lossless: concatenating a text's pre-tokens
        restores it. With ``cut=False``, each text is a single pre-token.
        """
        data, offsets = Lists.from_binary(texts)
        is_start = np.zeros(len(data) + 1, bool)
        if cut:
            is_start[1:-1] = ((data[1:] == SPACE) | (data[1:] == LINE_FEED)) & (
                data[:-1] > SPACE
            )
            # In UTF-8, all non-ASCII whitespace has a lead byte of C2 or E1 to E3.
            is_start[2:-1] &= data[:-2] != 0xC2
            is_start[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
            is_letter = (data[:-1] | 0x20) - np.uint8(ord("a")) < 26
            is_start[1:-1] |= (
                (data[1:] == FULL_STOP) | (data[1:] == COMMA)
            ) & is_letter
        is_start[offsets] = True
        bounds = np.flatnonzero(is_start)
        encoded = Lists(data, bounds).to_binary().dictionary_encode()
        codes = Lists(encoded.indices.to_numpy(), np.searchsorted(bounds, offsets))
        return cls(encoded.dictionary.view(pa.large_string()), codes)

    def spread(self, lists: Lists) -> Lists:
        """Given one list per distinct pre-token, concatenate the lists for each text in order."""
        gathered = Lists.from_binary(
            lists.to_binary().take(self.codes.values), lists.values.dtype
        )
        return Lists(gathered.values, gathered.offsets[self.codes.offsets])


def split_words(strings: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Split on a regex and return the non-empty parts with each string's offset into them."""
    parts = pc.split_pattern_regex(strings, pattern)
    non_empty = np.flatnonzero(pc.binary_length(parts.values).to_numpy())
    return parts.values.take(non_empty), np.searchsorted(
        non_empty, parts.offsets.to_numpy()
    )
