"""Word tokenization and normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, split

# Java's plain \s would miss non-breaking and other Unicode spaces.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}+"
# Punctuation stripped from both ends of a word.
EDGE_PUNCTUATION = ".,"


def split_on_whitespace(line: Column | str) -> Column:
    """Split a line on whitespace. Leading or trailing whitespace produces an empty token."""
    return split(line, WHITESPACE_PATTERN)


def normalize_word(token: Column | str) -> Column:
    """Lowercase a token and strip surrounding punctuation; '...' becomes an empty string."""
    return btrim(lower(token), lit(EDGE_PUNCTUATION))
