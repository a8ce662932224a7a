"""Detect license notices with an exact set-similarity join between text blocks and templates.

A token is a word bigram. Blocks overlap by the length of the longest template, so every notice fits
entirely within some block. A block matches a template if it contains a given fraction of the
template's tokens. With tokens sorted by ascending corpus frequency, the prefix, length and
positional filters of PPJoin (Xiao et al., 2008) prune most pairs without false negatives.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_min,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from tillroll.llm.expressions import document_id, document_text
from tillroll.llm.kernels.arrays import Lists, find_run_starts, to_struct_lists
from tillroll.llm.kernels.pretokens import Pretokens, split_words
from tillroll.llm.license_notices import LICENSE_NAMES, NOTICES, Notice
from tillroll.llm.tasks import Columns, map_chunks
from tillroll.sources.workspace import unique_folder_path, stage

MIN_CONTAINMENT = 0.8
# Score for a text that mentions a license by name but has no notice.
MENTION_SCORE = 0.5
# Matches runs of non-alphanumeric ASCII characters. Assumes A-Z have already been lowercased.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SCAN_SCHEMA = """
    doc_id long, n_words long, mentions array<struct<word: long, label: string>>,
    blocks array<struct<block: long, tokens: array<long>>>
"""


def words_of(text: str) -> list[str]:
    """Split a license name or notice into words, lowercasing ASCII letters."""
    lowered = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return list(filter(None, re.split(SEPARATORS, lowered)))


class _Scanner:
    """Extracts license name mentions and blocks of template tokens from texts."""

    def __init__(self, notices: Sequence[Notice], names: Mapping[str, str]):
        notice_words = [words_of(n.text) for n in notices]
        phrases = list(map(words_of, names))
        if not all(phrases) or any(len(words) < 2 for words in notice_words):
            raise ValueError("A license name needs a word, and a notice at least two")
        vocabulary = sorted(
            {word for words in notice_words + phrases for word in words}
        )
        word_to_id = {word: idx for idx, word in enumerate(vocabulary)}
        self.vocabulary = pa.array(vocabulary, pa.large_string())
        self.unknown = len(vocabulary)
        self.phrases = [[word_to_id[word] for word in words] for words in phrases]
        self.labels = pa.array(names.values(), pa.string())
        bigram_sets = [
            {self._pair(word_to_id[a], word_to_id[b]) for a, b in pairwise(words)}
            for words in notice_words
        ]
        self.tokens = np.array(sorted(set().union(*bigram_sets)), np.int64)
        self.templates = [
            np.searchsorted(self.tokens, sorted(bigrams)) for bigrams in bigram_sets
        ]
        self.stride = max(map(len, notice_words), default=1)

    def _pair(self, first, second):
        return first * (self.unknown + 1) + second

    def _mentions(self, words: Lists, positions: np.ndarray, n_rows: int) -> pa.Array:
        remaining_words = words.offsets[words.owner_at(positions) + 1] - positions
        matches = [np.empty(0, np.int64)]
        for phrase_idx, phrase in enumerate(self.phrases):
            starts = positions[remaining_words >= len(phrase)]
            for offset, word in enumerate(phrase):
                starts = starts[words.values[starts + offset] == word]
            matches.append(starts * len(self.phrases) + phrase_idx)
        starts, phrase = np.divmod(
            np.sort(np.concatenate(matches)), max(len(self.phrases), 1)
        )
        row = words.owner_at(starts)
        word = starts - words.offsets[row]
        return to_struct_lists(row, n_rows, word=word, label=self.labels.take(phrase))

    def _blocks(self, words: Lists, positions: np.ndarray, n_rows: int) -> pa.Array:
        positions = positions[
            positions + 1 < words.offsets[words.owner_at(positions) + 1]
        ]
        bigrams = self._pair(
            words.values[positions].astype(np.int64), words.values[positions + 1]
        )
        in_template = np.isin(bigrams, self.tokens)
        row = words.owner_at(positions[in_template])
        token = np.searchsorted(self.tokens, bigrams[in_template])
        block = (positions[in_template] - words.offsets[row]) // self.stride
        # Blocks are two strides long, so each token also belongs to the previous block.
        entries = np.hstack(
            [[row, block, token], [row, np.maximum(block - 1, 0), token]]
        )
        entries = entries[:, np.lexsort(entries[::-1])]
        row, block, token = entries[:, find_run_starts(*entries)]
        starts = find_run_starts(row, block)
        tokens = Lists(token, np.append(starts, len(token))).to_arrow()
        return to_struct_lists(row[starts], n_rows, block=block[starts], tokens=tokens)

    def __call__(self, chunk: pa.RecordBatch) -> Columns:
        pretokens = Pretokens.of(chunk["text"])
        parts, offsets = split_words(pc.ascii_lower(pretokens.distinct), SEPARATORS)
        word_ids = (
            pc.index_in(parts, self.vocabulary).fill_null(self.unknown).to_numpy()
        )
        words = pretokens.spread(Lists(word_ids, offsets))
        positions = np.flatnonzero(words.values != self.unknown)
        return {
            "doc_id": chunk["doc_id"],
            "n_words": words.sizes,
            "mentions": self._mentions(words, positions, chunk.num_rows),
            "blocks": self._blocks(words, positions, chunk.num_rows),
        }


def _rank_tokens(blocks: DataFrame, n_tokens: int) -> np.ndarray:
    """Rank template tokens by the number of blocks that contain them, rarest first."""
    counts = np.zeros(n_tokens, np.int64)
    for token, count in (
        blocks.select(explode("tokens")).groupBy("col").count().collect()
    ):
        counts[token] = count
    return np.argsort(np.argsort(counts, kind="stable"))


def _match_notices(
    blocks: DataFrame, scanner: _Scanner, notices: Sequence[Notice], threshold: float
) -> DataFrame:
    """Join each ``row`` and ``block`` to the notices whose ``containment`` meets the threshold."""
    ranks = _rank_tokens(blocks, len(scanner.tokens))
    prefix_rows = []
    for notice, tokens in zip(notices, scanner.templates):
        template = sorted(ranks[tokens].tolist())
        min_overlap = math.ceil(round(threshold * len(template), 9))
        # Prefix filter: a block with enough overlap must contain one of these rarest tokens.
        prefix = template[: len(template) - min_overlap + 1]
        prefix_rows += [
            (token, notice.label, notice.family, template, min_overlap)
            for token in prefix
        ]
    templates = blocks.sparkSession.createDataFrame(
        prefix_rows,
        "token long, label string, family string, template array<long>, needed int",
    )

    ranked_tokens = sort_array(
        transform("tokens", lambda token: lit(ranks)[token.cast("int")])
    )
    size, min_overlap = F.size("tokens"), col("needed")
    overlap = array_intersect("tokens", "template")
    return (
        blocks.withColumn("tokens", ranked_tokens)
        .select("*", posexplode("tokens").alias("position", "token"))
        .join(broadcast(templates), "token")
        # Length and positional filters: require enough tokens in total and from the first match on.
        .filter((size >= min_overlap) & (size - col("position") >= min_overlap))
        # Verify each pair only at its first common token to avoid duplicates.
        .filter((array_min(overlap) == col("token")) & (F.size(overlap) >= min_overlap))
        .withColumn("containment", F.size(overlap) / F.size("template"))
        .select("row", "block", "label", "family", "containment")
    )


def scan_licenses(
    documents: DataFrame,
    threshold: float = MIN_CONTAINMENT,
    notices: Sequence[Notice] = NOTICES,
    names: Mapping[str, str] = LICENSE_NAMES,
) -> DataFrame:
    """Detect license mentions and notices in each document.

    Returns ``doc_id``, ``n_words``, ``mentions``, ``notices``, ``labels`` and ``score`` per row.
    ``mentions`` holds the zero-based ``word`` offset and ``label`` of each match of ``names``.
    ``notices`` holds each matched ``label`` with its highest ``containment`` and the ``word``
    offset of the first block with that score. Notices in a family that tie at a position are all
    kept. ``labels`` is the union of both sets of labels, and ``score`` is the highest containment,
    with a floor of ``MENTION_SCORE`` if there is a mention.

    Null or empty texts have no words and score 0, and long texts are not truncated. Duplicate rows
    and null ids are preserved, other columns are ignored, and empty input returns no rows. The
    notices are broadcast, which is suitable for up to several thousand templates.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The containment threshold must be above 0 and at most 1")
    scanner = _Scanner(notices, names)
    scanned = map_chunks(
        documents.select(document_id(), document_text()), scanner, SCAN_SCHEMA
    )
    with_row_id = scanned.withColumn("row", monotonically_increasing_id())
    scanned = stage(
        with_row_id, unique_folder_path(documents.sparkSession, "license-blocks")
    )

    containment = col("containment")
    word_offset = col("block") * scanner.stride
    best_match_offset = min_by(word_offset, struct(-containment, word_offset))
    overlap_window = (
        Window.partitionBy("row", "family").orderBy("block").rangeBetween(-1, 1)
    )
    matched_notices = (
        _match_notices(
            scanned.select("row", inline("blocks")), scanner, notices, threshold
        )
        .repartition("row")
        .withColumn("best", F.max(containment).over(overlap_window))
        .filter(containment == col("best"))
        .groupBy("row", "label")
        .agg(F.max(containment).alias("containment"), best_match_offset.alias("word"))
        .groupBy("row")
        .agg(collect_list(struct("label", "containment", "word")).alias("notices"))
    )
    mention_score = when(F.size("mentions") > 0, MENTION_SCORE).otherwise(0.0)
    return (
        scanned.join(matched_notices, "row", "left")
        .withColumn("notices", sort_array(coalesce("notices", array())))
        .select(
            "doc_id",
            "n_words",
            "mentions",
            "notices",
            sort_array(array_union("mentions.label", "notices.label")).alias("labels"),
            greatest(array_max("notices.containment"), mention_score).alias("score"),
        )
    )
