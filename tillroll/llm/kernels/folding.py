"""Normalize obfuscated words by folding case, accents, homoglyphs and leetspeak."""

import sys
import unicodedata
from functools import cache

import numpy as np

from tillroll.llm.kernels.arrays import (
    sizes_to_offsets,
    parent_indices,
    find_run_starts,
)

# Cyrillic and Greek letters that look like a Latin one, in lower or upper case.
HOMOGLYPHS = {
    "a": "аα",
    "b": "вβ",
    "c": "с",
    "d": "ԁ",
    "e": "еε",
    "h": "нһη",
    "i": "іι",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "ν",
    "o": "оο",
    "p": "рρ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "x": "хχ",
    "y": "у",
    "z": "ζ",
}
# Digits and symbols that substitute for a letter when they are part of a word.
LEET_SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "1!",
    "o": "0",
    "s": "5$",
    "t": "7",
}
# These are treated as punctuation at a word boundary.
WORD_INTERNAL_SYMBOLS = "@!"

DROPPED = 0
SPACE = ord(" ")
END_OF_TEXT = ord("\n")


def _fold_character(character: str) -> int:
    category = unicodedata.category(character)
    if category in ("Mn", "Me", "Cf"):
        return DROPPED
    base, *rest = unicodedata.normalize("NFKD", character)
    folded = (base if all(map(unicodedata.combining, rest)) else character).lower()[0]
    return ord(folded) if folded.isalnum() or category == "Mc" else SPACE


@cache
def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build the code point folding table and the ASCII leetspeak-to-letter table."""
    assigned_limit = 0x32400
    fold_table = np.full(sys.maxunicode + 1, SPACE, np.uint32)
    fold_table[:assigned_limit] = [
        _fold_character(chr(code)) for code in range(assigned_limit)
    ]
    for letter, variants in HOMOGLYPHS.items():
        fold_table[np.isin(fold_table, list(map(ord, variants)))] = ord(letter)
    leet_table = np.arange(128, dtype=np.uint32)
    for letter, variants in LEET_SUBSTITUTIONS.items():
        symbols = list(map(ord, variants))
        fold_table[symbols], leet_table[symbols] = symbols, ord(letter)
    return fold_table, leet_table


def _decode_leetspeak(codes: np.ndarray, leet_table: np.ndarray) -> None:
    """Decode digit and symbol runs adjacent to a letter, in place. Standalone numbers are kept."""
    positions = np.flatnonzero((codes > SPACE) & (codes < ord("a")))
    bounds = np.append(
        find_run_starts(positions - np.arange(len(positions))), len(positions)
    )
    run_ids = parent_indices(np.diff(bounds))
    symbols = codes[positions]
    letter_before = (codes[positions[bounds[:-1]] - 1] > SPACE)[run_ids]
    letter_after = (codes[positions[bounds[1:] - 1] + 1] > SPACE)[run_ids]
    internal_only = np.isin(symbols, list(map(ord, WORD_INTERNAL_SYMBOLS)))
    in_word = np.where(
        internal_only, letter_before & letter_after, letter_before | letter_after
    )
    is_digit = (symbols >= ord("0")) & (symbols <= ord("9"))
    codes[positions] = np.where(
        in_word, leet_table[symbols], np.where(is_digit, symbols, SPACE)
    )


def fold(texts: list[str]) -> list[str]:
    """Normalize each text to its folded words, with one space before, between and after them."""
    fold_table, leet_table = _build_lookup_tables()
    joined = "".join(f" {text} \n" for text in texts)
    codes = fold_table.take(np.frombuffer(joined.encode("utf-32-le"), "<u4"))
    codes[sizes_to_offsets([len(text) + 3 for text in texts])[1:] - 1] = END_OF_TEXT
    codes = codes[codes != DROPPED]
    _decode_leetspeak(codes, leet_table)
    is_space = codes == SPACE
    codes = np.delete(codes, np.flatnonzero(is_space[1:] & is_space[:-1]))
    return (
        codes.astype("<u4", copy=False).tobytes().decode("utf-32-le").split("\n")[:-1]
    )
