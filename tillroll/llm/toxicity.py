"""Toxicity scoring with a weighted lexicon.

Texts and terms are normalised the same way. An Aho-Corasick automaton matches terms as whole words
or as stems (word prefixes), and matches inside an exception phrase are ignored. The score is a
logistic function of the total matched weight and its density in the text. Terms, weights and
coefficients can be learned from labelled documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    expr,
    greatest,
    least,
    left,
    lit,
    log,
    log1p,
    sequence,
    when,
)

from tillroll.llm.expressions import document_id, document_text
from tillroll.llm.kernels.arrays import hash_strings, to_struct_array
from tillroll.llm.kernels.folding import fold
from tillroll.llm.tasks import Columns, make_arrow_udf, map_chunks
from tillroll.operators.lookups import SparseLookup
from tillroll.sources.workspace import Scratch

# Common English insults and threats. Terms with fewer benign uses have higher weights.
DEFAULT_TOXIC_TERMS = {
    **dict.fromkeys(
        ("asshole", "bastard", "bitch", "cretin", "dumbass", "idiot", "idiots"), 1.0
    ),
    **dict.fromkeys(("imbecile", "moron", "morons", "scumbag"), 1.0),
    **dict.fromkeys(("drop dead", "fuck you", "go to hell", "kill yourself"), 1.0),
    **dict.fromkeys(("dumb", "jerk", "loser", "scum", "shut up", "stupid"), 0.6),
    **dict.fromkeys(("freak", "garbage", "trash", "ugly"), 0.3),
}
# Benign phrases that would otherwise cause false positives.
DEFAULT_EXCEPTIONS = (
    "class clown",
    "dumb luck",
    "freak accident",
    "garbage can",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
    "ugly duckling",
)

STEM_WILDCARD = "*"
MAX_TERMS = 100_000
MIN_TOXIC_SHARE, MIN_EVIDENCE = 0.6, 12.0
# Length bounds for a learned stem, and its minimum number of distinct continuations in toxic texts.
SHORTEST_STEM = 4
LONGEST_STEM = 10
MIN_ENDINGS = 3
CONTEXT_COUNT_RSD = 0.15
# Strength of the L2 regularisation towards the initial lexicon's coefficients.
PRIOR_STRENGTH = 0.1
CHUNK_BYTES = 1024 * 1024


@dataclass(frozen=True)
class Lexicon:
    """Terms with positive ``weights``, allowlisted ``exceptions`` and scoring coefficients.

    A term that ends in ``*`` is a stem: ``idiot*`` also matches "idiotic". A stem match counts only
    if no longer stem or whole term starts at the same word.

    The log odds of toxicity are the dot product of ``coefficients`` with 1, ``log(1 + weight)`` and
    ``log(1 + weight per 100 words)``. With the defaults, one strong insult is enough to flag a
    sentence, but not a full page.
    """

    weights: Mapping[str, float] = field(default_factory=DEFAULT_TOXIC_TERMS.copy)
    exceptions: Sequence[str] = DEFAULT_EXCEPTIONS
    coefficients: Sequence[float] = (-3.0, 1.0, 2.0)


def _patterns(terms: list[str]) -> list[str]:
    """Normalise terms into search patterns. Stems drop the trailing space to match as prefixes."""
    pairs = zip(terms, fold(terms))
    return [
        pattern[:-1] if term.endswith(STEM_WILDCARD) else pattern
        for term, pattern in pairs
    ]


class _LexiconMatcher:
    """A broadcastable lexicon matcher that lazily builds its automaton once per worker."""

    def __init__(self, lexicon: Lexicon):
        self.phrases = dict(
            zip(_patterns(list(lexicon.weights)), lexicon.weights.values())
        )
        self.phrases.update(dict.fromkeys(_patterns(list(lexicon.exceptions))))

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for phrase, weight in self.phrases.items():
            if phrase.strip():
                automaton.add_word(phrase, (len(phrase), weight))
        automaton.make_automaton()
        return automaton

    def _weights(self, text: str) -> list[float]:
        """Return the weights of the terms matched in a normalised text.

        Matches arrive ordered by end offset, longest first, so an exception only needs to check
        the most recent ones.
        """
        hits, exception_end = [], -1
        for end, (length, weight) in (
            self._automaton.iter(text) if self._automaton else ()
        ):
            if weight is None:
                exception_end, start, first_overlap = end, end - length, len(hits)
                while first_overlap and hits[first_overlap - 1][1] > start:
                    first_overlap -= 1
                hits[first_overlap:] = [
                    hit for hit in hits[first_overlap:] if hit[0] < start
                ]
            elif end != exception_end:
                hits.append((end - length, end, weight))
        max_end = {start: end for start, end, _ in hits}
        return [
            weight
            for start, end, weight in hits
            if text[end] == " " or end == max_end[start]
        ]

    def measure(self, texts: pa.Array) -> pa.Array:
        """Return the word count, match count and total matched weight of each text."""
        normalised = fold(texts.to_pylist())
        match_weights = list(map(self._weights, normalised))
        return to_struct_array(
            n_words=np.array([text.count(" ") - 1 for text in normalised]),
            n_matches=np.array(list(map(len, match_weights))),
            weight=np.array(list(map(sum, match_weights)), float),
        )


def _match_stats(spark: SparkSession, lexicon: Lexicon) -> Column:
    matcher = spark.sparkContext.broadcast(_LexiconMatcher(lexicon))
    schema = "struct<n_words: long, n_matches: long, weight: double>"
    stats_udf = make_arrow_udf(
        spark, lambda texts: matcher.value.measure(texts), schema, CHUNK_BYTES
    )
    return stats_udf(document_text())


def _features(stats: Column) -> list[Column]:
    density = 100 * stats["weight"] / greatest(stats["n_words"], lit(1))
    return [lit(1.0), log1p(stats["weight"]), log1p(density)]


def _score(stats: Column, lexicon: Lexicon) -> Column:
    log_odds = sum(coef * x for coef, x in zip(lexicon.coefficients, _features(stats)))
    return 1 / (1 + exp(-log_odds))


def score_toxicity(documents: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_words``, ``n_matches`` and ``weight`` per row.

    The score depends only on the text. Null or empty texts are scored as having no matches, and
    long texts are not truncated. Overlapping terms all count. Duplicate rows and null ids are
    preserved, other columns are ignored, and an empty input returns no rows.
    """
    stats = documents.select(
        document_id(), _match_stats(documents.sparkSession, lexicon).alias("m")
    )
    return stats.select("doc_id", _score(col("m"), lexicon).alias("score"), "m.*")


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon = Lexicon(), threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with all their columns."""
    return documents.filter(
        _score(_match_stats(documents.sparkSession, lexicon), lexicon) < threshold
    )


def _extract_contexts(chunk: pa.RecordBatch) -> Columns:
    """Return the distinct (word, hash of the preceding word, label) combinations in a chunk."""
    words = pc.split_pattern(
        pa.array(fold(chunk["text"].to_pylist()), pa.string()), " "
    )
    encoded = words.values.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    vocabulary = encoded.dictionary
    toxic = np.repeat(
        chunk["toxic"].to_numpy(zero_copy_only=False), words.value_lengths()
    )
    packed_keys = pc.unique(
        (codes[1:] * len(vocabulary) + codes[:-1]) * 2 + toxic[1:]
    ).to_numpy()
    word_codes, previous_codes = np.divmod(packed_keys // 2, len(vocabulary))
    return {
        "word": vocabulary.take(word_codes),
        "context": hash_strings(vocabulary).view(np.int64)[previous_codes],
        "toxic": packed_keys % 2 == 1,
    }


def _aggregate_stem_counts(counts: DataFrame) -> DataFrame:
    """Sum word counts by stem, keeping stems with enough distinct continuations in toxic texts."""
    word = col("word")
    stem_length = col("letters")
    lengths = sequence(lit(SHORTEST_STEM), least(F.length(word), lit(LONGEST_STEM)))
    # Track the next characters in a 64-bit mask to keep the aggregation buffer fixed in size.
    next_char_bit = expr(
        "IF(toxic > 0, shiftleft(1L, ascii(substr(word, letters + 1, 1)) % 64), 0)"
    )
    return (
        counts.filter(F.length(word) >= SHORTEST_STEM)
        .withColumn("letters", explode(lengths))
        .groupBy(concat(left(word, stem_length), lit(STEM_WILDCARD)))
        .agg(F.sum("toxic"), F.sum("clean"), bit_count(bit_or(next_char_bit)))
        .toDF("word", "toxic", "clean", "endings")
        .filter(col("endings") >= MIN_ENDINGS)
        .drop("endings")
    )


def _learn_terms(counts: DataFrame, max_terms: int) -> dict[str, float]:
    """Select toxic terms by log-likelihood ratio and weight each by its toxic share."""
    toxic, clean = col("toxic"), col("clean")
    totals = counts.agg(F.sum(toxic), F.sum(clean)).first()
    if not all(totals):
        return {}
    base_rate = totals[0] / sum(totals)
    share = toxic / (toxic + clean)
    llr = toxic * log(share / base_rate) + coalesce(
        clean * log((1 - share) / (1 - base_rate)), lit(0.0)
    )
    is_significant = (share >= max(MIN_TOXIC_SHARE, (1 + base_rate) / 2)) & (
        llr >= MIN_EVIDENCE
    )
    terms = counts.union(_aggregate_stem_counts(counts.filter(~is_significant))).filter(
        is_significant
    )
    top_terms = terms.orderBy(llr.desc(), "word").limit(max_terms)
    return dict(top_terms.select("word", share).collect())


def _fit_coefficients(examples: DataFrame, lexicon: Lexicon) -> tuple[float, ...]:
    """Fit a logistic regression on all examples, aggregated into at most a few thousand bins."""
    stats = examples.select(
        "toxic", _match_stats(examples.sparkSession, lexicon).alias("m")
    )
    bin_key = array(*(F.round(x * 8) / 8 for x in _features(col("m"))))
    bins = sorted(stats.groupBy(bin_key).agg(count("*"), count_if("toxic")).collect())
    prior = coefs = np.array(lexicon.coefficients)
    if bins:
        features, counts, toxic_counts = map(np.array, zip(*bins))
        for _ in range(100):
            probs = (1 + np.tanh(features @ coefs / 2)) / 2
            gradient = features.T @ (counts * probs - toxic_counts) + PRIOR_STRENGTH * (
                coefs - prior
            )
            hessian = features.T * (counts * probs * (1 - probs)) @ features
            step = np.linalg.solve(
                hessian + PRIOR_STRENGTH * np.eye(len(prior)), gradient
            )
            coefs = coefs - step / max(1.0, np.linalg.norm(step))
    return tuple(coefs.tolist())


def fit_lexicon(
    documents: DataFrame,
    labels: DataFrame,
    initial: Lexicon = Lexicon(),
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Extend ``initial`` with up to ``max_terms`` learned words and stems, then refit coefficients.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored, and an id with
    conflicting labels is treated as toxic. With no labels, the lexicon is unchanged.

    A word is counted once per distinct preceding word, so duplicates of a toxic text do not turn
    its benign words into terms. Word forms too rare to be significant on their own are pooled by
    stem. Words that already qualify as terms are excluded from the stem counts, to avoid false
    positives on words that only share a prefix with them.
    """
    valid_labels = labels.select(document_id(), col("toxic").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(bool_or("toxic").alias("toxic"))
    with Scratch(documents.sparkSession, "lexicon") as scratch:
        texts = documents.select(document_id(), document_text())
        labelled = SparseLookup(doc_labels, "doc_id").join(texts, "inner")
        examples = scratch.stage(labelled.drop("doc_id"))
        contexts = map_chunks(
            examples, _extract_contexts, "word string, context long, toxic boolean"
        )
        counts = (
            contexts.filter(col("word") != "")
            .groupBy("word")
            .agg(
                _approx_distinct_contexts(toxic=True),
                _approx_distinct_contexts(toxic=False),
            )
            .toDF("word", "toxic", "clean")
        )
        terms = _learn_terms(scratch.stage(counts), max_terms)
        lexicon = replace(initial, weights={**initial.weights, **terms})
        return replace(lexicon, coefficients=_fit_coefficients(examples, lexicon))


def _approx_distinct_contexts(toxic: bool) -> Column:
    return approx_count_distinct(
        when(col("toxic") == toxic, col("context")), CONTEXT_COUNT_RSD
    )
