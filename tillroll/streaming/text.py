"""Streaming word count over incoming text files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.reports.text import word_counts
from tillroll.streaming.runner import StreamJob


def start_word_count(lines_df: DataFrame, job: StreamJob) -> StreamingQuery:
    """Start a streaming word count; each batch writes counts only for the words it contains."""
    return job.keep_current(word_counts(lines_df), ["word"])
