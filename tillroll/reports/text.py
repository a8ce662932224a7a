"""Word counts over lines of text in a ``value`` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, explode

from tillroll.functions.words import split_on_whitespace, normalize_word
from tillroll.operators.ranking import top_per_group


def _frequency_order() -> list[Column]:
    return [desc("count"), asc("word")]


def explode_words(lines: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode lines into one row per ``word`` occurrence, retaining ``keep_cols``."""
    tokens = lines.select(
        *keep_cols, explode(split_on_whitespace("value")).alias("piece")
    )
    return tokens.filter(col("piece") != "").select(
        *keep_cols, normalize_word("piece").alias("word")
    )


def word_counts(lines: DataFrame, *group_keys: str) -> DataFrame:
    """Count words in a batch or streaming DataFrame, optionally grouped by ``group_keys``."""
    return explode_words(lines, *group_keys).groupBy(*group_keys, "word").count()


def most_frequent(counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent words from the output of :func:`word_counts`."""
    return counts.orderBy(*_frequency_order()).limit(k)


def top_words_per_file(lines: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most frequent words for each ``file_name``."""
    counts = word_counts(lines, "file_name")
    top_words = top_per_group(counts, ["file_name"], _frequency_order(), k)
    return top_words.select("file_name", "position", "word", "count")
