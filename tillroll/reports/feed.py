"""Parse raw feed messages into typed purchase records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from tillroll.functions.dates import month_start
from tillroll.functions.money import amount_cents, sum_or_zero, to_currency
from tillroll.functions.payloads import unwrap_envelope, parse_envelope
from tillroll.operators.lookups import SparseLookup
from tillroll.reports.transactions import filter_valid_dates
from tillroll.sources.tables import PAYLOAD_SCHEMA
from tillroll.sources.workspace import checkpoint


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add the payload's fields and a ``readable`` flag to every message in a table or stream.

    A payload is readable if it is one complete JSON object whose price is a number and whose
    quantity is an integer, where present. Values are not cleaned. Only unreadable messages
    keep their raw ``payload``.
    """
    payload = col("payload")
    # A generator blocks predicate pushdown, which would otherwise parse the payload twice.
    envelope = explode(array(parse_envelope(payload, PAYLOAD_SCHEMA)))
    return (
        feed.withColumn("envelope", envelope)
        .withColumn("fields", unwrap_envelope(col("envelope")))
        .select(
            "record_id",
            "received_at",
            "transaction_id",
            *(f"fields.{name}" for name in PAYLOAD_SCHEMA.fieldNames()),
            col("fields").isNotNull().alias("readable"),
            when(col("fields").isNull(), payload).alias("payload"),
        )
    )


def parse_valid_records(feed: DataFrame) -> DataFrame:
    """Return the readable messages in a table or stream, with typed fields."""
    return parse_feed(feed).filter("readable").drop("readable", "payload")


def _payload_struct() -> Column:
    return struct(*PAYLOAD_SCHEMA.fieldNames())


def _first_record_per_id(records: DataFrame) -> DataFrame:
    """Return each id with its ``first_record_id`` and that record's values as ``first``."""
    return checkpoint(
        records.filter(isnotnull("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            F.min("record_id").alias("first_record_id"),
            min_by(_payload_struct(), "record_id").alias("first"),
        )
    )


def _filter_to_delivered_ids(delivered: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the stored rows whose id is in ``delivered``, without shuffling the other rows."""
    delivered_ids = SparseLookup(delivered.select("transaction_id"), "transaction_id")
    return delivered_ids.join(stored, "left_semi")


def new_transactions(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the first record for each id that is not already in ``stored``."""
    delivered = _first_record_per_id(records)
    existing_ids = (
        _filter_to_delivered_ids(delivered, stored).select("transaction_id").distinct()
    )
    return delivered.join(existing_ids, "transaction_id", "left_anti").select(
        "transaction_id", "first.*"
    )


def audit_feed(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each message by how an append would handle it, exposing the conflicts it would skip.

    The ``status`` is 'unreadable' or 'no_id' for a quarantined message. If the id is already
    stored, the message is a 'replay' when it matches one of that id's rows and a 'stored_conflict'
    otherwise. For any other id, the first record is 'new', and a later one is a 'resend' when its
    values match and a 'resend_conflict' otherwise. These last three populate ``first_record_id``.
    """
    # Struct comparison is null-safe, and rows with a null join key bypass the joins.
    is_valid = col("readable") & isnotnull("transaction_id")
    sale_key = struct("transaction_id", _payload_struct().alias("values"))
    messages = checkpoint(parse_feed(feed).drop("received_at", "payload"))
    delivered = _first_record_per_id(messages.filter("readable"))
    existing = _filter_to_delivered_ids(delivered, stored).select(
        sale_key.alias("sale"), lit(True).alias("replay")
    )
    existing = SparseLookup(existing.distinct(), "sale")
    existing_ids = existing.rows.select("sale.transaction_id").distinct()
    new_records = delivered.join(existing_ids, "transaction_id", "left_anti")
    new_records = SparseLookup(
        new_records.withColumnRenamed("transaction_id", "id"), "id"
    )

    keyed = messages.withColumn("sale", when(is_valid, sale_key))
    keyed = keyed.withColumn("id", col("sale.transaction_id"))
    status = (
        when(~col("readable"), "unreadable")
        .when(isnull("transaction_id"), "no_id")
        .when(col("replay"), "replay")
        .when(isnull("first_record_id"), "stored_conflict")
        .when(col("record_id") == col("first_record_id"), "new")
        .when(_payload_struct() == col("first"), "resend")
        .otherwise("resend_conflict")
    )
    joined = new_records.join(existing.join(keyed, "left"), "left")
    return joined.select(
        "record_id", "transaction_id", status.alias("status"), "first_record_id"
    )


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Report late records, maximum delay and closed-month revenue per day of arrival."""
    received_day = to_date("received_at")
    delay_days = datediff(received_day, "day")
    closed_month_cents = when(col("day") < month_start(received_day), amount_cents())
    return (
        filter_valid_dates(parse_valid_records(feed))
        .groupBy(received_day.alias("received_day"))
        .agg(
            count("*").alias("records"),
            count_if(delay_days > 0).alias("late_records"),
            F.max(delay_days).alias("max_delay_days"),
            to_currency(sum_or_zero(closed_month_cents)).alias("closed_month_revenue"),
        )
    )
