"""Streaming ingestion of transactions and change records, with data quality monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, hour, to_date
from pyspark.sql.streaming import StreamingQuery

from tillroll.reports.corrections import get_latest_changes
from tillroll.reports.feed import parse_feed, parse_valid_records
from tillroll.reports.quality import row_violation_conditions
from tillroll.sources import files
from tillroll.sources.formats import write_parquet
from tillroll.sources.tables import TRANSACTIONS
from tillroll.sources.versioned import REMOVED
from tillroll.streaming.distinct import deduplicate_stream
from tillroll.streaming.runner import StreamJob

TRANSACTIONS_TABLE = "transactions"
REJECTS_TABLE = "unreadable_records"


def start_ingest(feed: DataFrame, job: StreamJob) -> StreamingQuery:
    """Append deduplicated transactions to a Parquet table.

    Each micro-batch writes its own partition, so replaying a batch is idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_parquet(batch_df, job.path(f"{TRANSACTIONS_TABLE}/batch={batch_id}"))

    return job.on_update(
        deduplicate_stream(parse_valid_records(feed).select(*TRANSACTIONS.columns)),
        write_batch,
    )


def start_dead_letter_sink(feed: DataFrame, job: StreamJob) -> StreamingQuery:
    """Append malformed records to a Parquet table. Each arrives once, so no state is needed."""
    malformed_df = (
        parse_feed(feed).filter(~col("readable")).select("record_id", "payload")
    )
    writer = malformed_df.writeStream.format("parquet").option(
        "path", job.path(REJECTS_TABLE)
    )
    return job.start(writer, REJECTS_TABLE)


def read_ingested(job: StreamJob) -> DataFrame:
    """Read the transactions written by :func:`start_ingest`."""
    if not files.exists(job.spark, job.path(TRANSACTIONS_TABLE)):
        return TRANSACTIONS.from_rows(job.spark, [])
    return TRANSACTIONS.read(job.spark, job.path(TRANSACTIONS_TABLE)).drop("batch")


def start_quality_monitor(feed: DataFrame, job: StreamJob) -> StreamingQuery:
    """Maintain counts of processed and invalid records per arrival hour."""
    violations = row_violation_conditions()
    is_parsed = col("readable")
    hourly_counts = (
        parse_feed(feed)
        .groupBy(to_date("received_at").alias("day"), hour("received_at").alias("hour"))
        .agg(
            count("*").alias("processed"),
            count_if(~is_parsed).alias("unreadable"),
            count_if(is_parsed & violations["negative_price"]).alias("errors"),
            count_if(is_parsed & violations["missing_price"]).alias("missing_price"),
        )
    )
    return job.keep_current(hourly_counts, ["day", "hour"])


def start_change_upserts(changes: DataFrame, job: StreamJob) -> StreamingQuery:
    """Upsert the latest change for each transaction, handling out-of-order arrivals.

    A cancellation deletes the row from the table but remains in the state as a tombstone, so it
    takes precedence over older changes that arrive late.
    """
    latest_df = get_latest_changes(changes).select(
        *TRANSACTIONS.columns, "change_id", col("cancelled").alias(REMOVED)
    )
    return job.keep_current(latest_df, ["transaction_id"])
