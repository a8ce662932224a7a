"""Word count and key-value aggregation plans."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillroll.reports import estimates, pairs, text
from tillroll.sources.tables import KEYED_VALUES, TEXT_LINES
from tillroll.sources.workspace import checkpoint

log = logging.getLogger(__name__)


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words."""
    return text.most_frequent(text.word_counts(TEXT_LINES.load(spark, data_dir)))


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each file."""
    return text.top_words_per_file(TEXT_LINES.load(spark, data_dir))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of the text, using bounded memory."""
    return estimates.frequent_words(TEXT_LINES.load(spark, data_dir))


def value_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact sum of all values."""
    return pairs.grand_total(KEYED_VALUES.load(spark, data_dir))


def mean_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean value per key and log the means of the three smallest keys."""
    means = checkpoint(pairs.mean_by_key(KEYED_VALUES.load(spark, data_dir)))
    log.info(
        "Means of the smallest keys: %s", dict(pairs.smallest_keys(means).collect())
    )
    return means
