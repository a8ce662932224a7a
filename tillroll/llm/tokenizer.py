"""Run pretrained tokenizers on executors, encoding each distinct pre-token once."""

import os
import re
from array import array
from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tillroll.llm.kernels.arrays import Lists, sizes_to_offsets
from tillroll.llm.kernels.direct_codes import ID_TYPE
from tillroll.llm.kernels.id_cache import IdCache
from tillroll.llm.kernels.pretokens import Pretokens
from tillroll.shipping import ship_library

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
STRINGS_PER_CALL = 128
CACHE_BYTES = 32 * 1024 * 1024
# Varied whitespace patterns, used to detect tokenization that crosses pre-token boundaries.
PROBE_TEXT = "It's one of the  best,\nin a\n\n way. \n  Of 12 345\t x\r\nï \u0301я 語 <s> ( ) .\nA "
# Latin and Cyrillic letters that remain a single character when lowercased.
LETTERS = "A-Za-zÀ-ÖØ-öø-įı-ſЀ-џ"
# Byte-level vocabularies map unprintable non-ASCII bytes to characters starting at Ģ.
_UNPRINTABLE = [*range(0x80, 0xA1), 0xAD]
BYTE_TO_UNICODE = [
    ord("Ģ") + _UNPRINTABLE.index(b) if b in _UNPRINTABLE else b for b in range(256)
]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to a vocabulary file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, name)


def _encode_in_batches(
    encode: Callable[[list[str]], list[list[int]]], pretokens: pa.Array
) -> Lists:
    strings = pretokens.to_numpy(False).tolist()
    values = array("I")
    sizes = array("q")
    for start in range(0, len(strings), STRINGS_PER_CALL):
        encoded = encode(strings[start : start + STRINGS_PER_CALL])
        values.extend(chain.from_iterable(encoded))
        sizes.extend(map(len, encoded))
    return Lists(np.array(values, ID_TYPE), sizes_to_offsets(sizes))


class Tokenizer:
    """A wrapper for a SentencePiece ``.model`` or Hugging Face tokenizers ``.json`` file.

    Produces the same ids as the underlying library, without added special tokens, truncation or
    padding. Only the file contents are sent to executors; each worker loads them once and keeps
    its own cache.
    """

    def __init__(self, path: str):
        self.is_sentencepiece = path.endswith(".model")
        self.content = Path(path).read_bytes()

    @classmethod
    def broadcast(cls, spark: SparkSession, path: str) -> Broadcast:
        """Broadcast the tokenizer. Its size is independent of the corpus."""
        ship_library(spark)
        return spark.sparkContext.broadcast(cls(path))

    @cached_property
    def _library(self):
        if self.is_sentencepiece:
            return sentencepiece.SentencePieceProcessor(model_proto=self.content)
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _vocabulary(self) -> dict[str, int]:
        if self.is_sentencepiece:
            ids = list(range(len(self._library)))
            return dict(zip(self._library.id_to_piece(ids), ids))
        return self._library.get_vocab()

    def _encode(self, strings: list[str]) -> list[list[int]]:
        if self.is_sentencepiece:
            return self._library.encode(strings, num_threads=1)
        return [
            encoding.ids
            for encoding in self._library.encode_batch_fast(strings, False, False)
        ]

    @cached_property
    def _lead(self) -> str:
        """The SentencePiece dummy prefix (a space), or an empty string if the model adds none."""
        return (
            " " if self.is_sentencepiece and self._library.normalize("a") != "a" else ""
        )

    def _encode_within(self, pretokens: list[str]) -> list[list[int]]:
        """Encode pre-tokens as if mid-text, using a placeholder word to absorb any dummy prefix."""
        if not self._lead:
            return self._encode(pretokens)
        prefix_length = len(self._encode(["a"])[0])
        return [
            ids[prefix_length:]
            for ids in self._encode(["a" + pretoken for pretoken in pretokens])
        ]

    @cached_property
    def is_separable(self) -> bool:
        """Whether pre-tokens can be encoded independently. If not, texts are encoded whole."""
        # Vocabularies represent a space as ▁ or Ġ and a newline as Ċ.
        if any(
            map(re.compile("[!-~][ \n▁ĠĊ]|[A-Za-z][.,]").search, self._vocabulary())
        ):
            return False
        probe = Pretokens.of(pa.array([self._lead + PROBE_TEXT]))
        probe_ids = self._encode_within(
            probe.distinct.take(probe.codes.values).to_pylist()
        )
        return list(chain.from_iterable(probe_ids)) == self._encode([PROBE_TEXT])[0]

    def pretokens(self, texts: pa.Array) -> Pretokens:
        """Split texts into the smallest units that can be encoded independently."""
        if self.is_separable and self._lead:
            content = Lists.from_binary(texts)
            is_nonempty = content.sizes > 0
            prefixed = np.insert(
                content.values, content.offsets[:-1][is_nonempty], ord(self._lead)
            )
            texts = Lists(
                prefixed, sizes_to_offsets(content.sizes + is_nonempty)
            ).to_binary()
        return Pretokens.of(texts, cut=self.is_separable)

    def _encode_plain(self, words: list[str]) -> list[list[int]]:
        """Normalise words in one call and pass each to the model, bypassing the pre-tokenizer."""
        normalised = self._library.normalizer.normalize_str(" ".join(words))
        byte_level_words = (
            normalised.encode().decode("latin-1").translate(BYTE_TO_UNICODE).split()
        )
        return [
            [t.id for t in tokens]
            for tokens in map(self._library.model.tokenize, byte_level_words)
        ]

    @cached_property
    def takes_plain_words(self) -> bool:
        """Whether alphabetic words reach the model unsplit, byte-encoded and without whitespace."""
        if (
            self.is_sentencepiece
            or not self.is_separable
            or self._library.normalizer is None
        ):
            return False
        added_tokens = self._library.get_added_tokens_decoder().values()
        if any(
            re.fullmatch(rf"[\s{LETTERS}]+", token.content) for token in added_tokens
        ):
            return False
        letters = re.findall(f"[{LETTERS}]", "".join(map(chr, range(0x500))))
        probe_words = [*letters, "".join(letters), " word", "\nWord", " camelCase"]
        return self._encode_plain(probe_words) == self._encode(probe_words)

    def encode_pretokens(self, pretokens: pa.Array) -> Lists:
        """Return the token ids of each pre-token, bypassing the cache."""
        if not self.takes_plain_words:
            return _encode_in_batches(
                self._encode_within if self.is_separable else self._encode, pretokens
            )
        is_plain = pc.match_substring_regex(pretokens, f"^[ \n]?[{LETTERS}]+$")
        other_ids = _encode_in_batches(
            self._encode, pretokens.filter(pc.invert(is_plain))
        )
        plain_ids = _encode_in_batches(self._encode_plain, pretokens.filter(is_plain))
        inverse_permutation = np.argsort(
            np.argsort(is_plain.to_numpy(False), kind="stable")
        )
        combined_ids = pa.concat_arrays([other_ids.to_binary(), plain_ids.to_binary()])
        return Lists.from_binary(combined_ids.take(inverse_permutation), ID_TYPE)

    @cached_property
    def _cache(self) -> IdCache:
        return IdCache(CACHE_BYTES, max(self._vocabulary().values()))

    def look_up(self, pretokens: pa.Array) -> Lists:
        """Return the token ids of each pre-token, using this worker's cache."""
        return self._cache.look_up(pretokens, self.encode_pretokens)

    def encode(self, texts: pa.Array, eos_id: int) -> Lists:
        """Return the token ids of each text, with ``eos_id`` appended."""
        pretokens = self.pretokens(texts)
        ids = pretokens.spread(self.look_up(pretokens.distinct))
        return Lists(
            np.insert(ids.values, ids.offsets[1:], eos_id),
            sizes_to_offsets(ids.sizes + 1),
        )
