"""Transaction cleaning: validation, deduplication, category correction and change merging."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when

from tillroll.operators.lookups import SparseLookup, as_lookup
from tillroll.operators.ranking import with_next_value
from tillroll.reports.quality import row_violation_conditions
from tillroll.sources.tables import PAYLOAD_SCHEMA, TRANSACTIONS

REJECTION_RULES = ("negative_price", "missing_price", "bad_date")


def with_rejection_reason(
    transactions: DataFrame, rules: Sequence[str] = REJECTION_RULES
) -> DataFrame:
    """Add ``reason``: the first rule that the row violates, or null if it is valid."""
    violations = row_violation_conditions()
    return transactions.withColumn(
        "reason", coalesce(*(when(violations[r], r) for r in rules))
    )


def deduplicate_with_counts(transactions: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in ``copies``."""
    return transactions.groupBy(*TRANSACTIONS.columns).agg(count("*").alias("copies"))


def flag_id_conflicts(distinct_rows: DataFrame) -> DataFrame:
    """Add ``id_conflict``: whether another row has the same id.

    Ids are counted and joined back because a window would send all rows of a skewed id to one task.
    """
    duplicate_ids = (
        distinct_rows.filter(col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg((count("*") > 1).alias("id_conflict"))
        .filter("id_conflict")
    )
    flagged = SparseLookup(duplicate_ids, "transaction_id").join(distinct_rows, "left")
    return flagged.fillna(False, ["id_conflict"])


def most_frequent_categories(counts: DataFrame) -> DataFrame:
    """Return each product's most frequent category as ``usual``, weighting rows by ``count``."""
    return (
        counts.filter(col("product").isNotNull() & (col("category") != ""))
        .groupBy("product", "category")
        .agg(F.sum("count").alias("count"))
        .groupBy("product")
        .agg(min_by("category", struct(-col("count"), "category")).alias("usual"))
    )


def with_most_frequent_category(transactions: DataFrame) -> DataFrame:
    """Add ``new_category``: the product's most frequent category, falling back to the row's own."""
    top_categories = most_frequent_categories(transactions.withColumn("count", lit(1)))
    return transactions.join(as_lookup(top_categories), "product", "left").select(
        *transactions.columns, coalesce("usual", "category").alias("new_category")
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per transaction in a table or stream, including cancellations."""
    change = struct(
        "changed_at", "change_id", "cancelled", *PAYLOAD_SCHEMA.fieldNames()
    )
    latest = changes.groupBy("transaction_id").agg(F.max(change).alias("change"))
    return latest.select("transaction_id", "change.*")


def apply_changes(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each id's latest change as an upsert, or as a delete if cancelled. Idempotent."""
    changed_ids = SparseLookup(
        changes.select("transaction_id").distinct(), "transaction_id"
    )
    unchanged = changed_ids.join(transactions, "left_anti")
    upserts = get_latest_changes(changes).filter(~col("cancelled"))
    return unchanged.select(*TRANSACTIONS.columns).union(
        upserts.select(*TRANSACTIONS.columns)
    )


def build_version_history(transactions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every stored row and correction with its validity interval (SCD Type 2).

    A stored row is valid until its id's first change, and a correction from its timestamp until
    the next change. ``ended_by`` records whether that change was a 'correction' or a
    'cancellation'. The open-ended rows match the table after all changes are applied.
    """
    change = struct("changed_at", "change_id", "cancelled").alias("change")
    distinct_changes = changes.select(*TRANSACTIONS.columns, change).distinct()
    with_successor = with_next_value(distinct_changes, "transaction_id", "change")
    corrections = with_successor.filter("NOT change.cancelled")
    first_changes = changes.groupBy("transaction_id").agg(
        F.min(change).alias("successor")
    )
    stored = SparseLookup(first_changes, "transaction_id").join(transactions, "left")
    cancelled = col("successor.cancelled")
    return stored.unionByName(corrections, allowMissingColumns=True).select(
        *TRANSACTIONS.columns,
        "change.change_id",
        col("change.changed_at").alias("valid_from"),
        col("successor.changed_at").alias("valid_to"),
        when(cancelled, "cancellation")
        .when(~cancelled, "correction")
        .alias("ended_by"),
    )
