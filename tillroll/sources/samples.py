"""Generators for sample data of any size, for trying out the jobs.

Values are derived from a hash of the row ID and the seed, so the output is deterministic across
clusters and task retries.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    format_string,
    lit,
    make_dt_interval,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from tillroll.functions.money import to_currency
from tillroll.sources.tables import PAYLOAD_SCHEMA, PRODUCT_COSTS

# Sample products as (product, category, wholesale cost), followed by the ranges to sample from.
CATALOGUE = (
    ("Laptop", "Electronics", 800),
    ("Phone", "Electronics", 400),
    ("Tablet", "Electronics", 300),
    ("Watch", "Accessories", 150),
    ("Headphones", "Accessories", 50),
)
PRICE_RANGE_CENTS = (50_00, 2000_00)
QUANTITY_RANGE = (1, 5)
PAIR_KEYS = "ABCDEFGHIJ"
PAIR_VALUE_RANGE = (1, 100)
# Phrases used to build sample product reviews.
REVIEW_PHRASES = ("works well", "arrived late", "is good value", "was sent back")
SECONDS_PER_DAY = 24 * 60 * 60


def _random_int(
    salt: str, seed: int, low: int, high: int, id_col: str = "id"
) -> Column:
    """Return a pseudorandom integer in ``[low, high]``, independent for each salt."""
    hash_value = xxhash64(id_col, lit(seed), lit(salt))
    return pmod(hash_value, lit(high - low + 1)) + low


def _random_choice(salt: str, seed: int, choices: Sequence[str]) -> Column:
    """Pick one of ``choices``. The same salt picks the same index in lists of equal length."""
    return lit(list(choices))[_random_int(salt, seed, 0, len(choices) - 1).cast("int")]


def _random_timestamp(seed: int, within_days: int) -> Column:
    """Return a timestamp up to ``within_days`` days after the start of the transaction date."""
    seconds = _random_int(
        "delay", seed, 0, within_days * SECONDS_PER_DAY, "transaction_id"
    )
    return col("date").cast("timestamp_ntz") + make_dt_interval(secs=seconds)


def sample_transactions(
    spark: SparkSession,
    rows: int = 10_000,
    customers: int = 100,
    first_day: date = date(2023, 1, 1),
    days: int = 365,
    seed: int = 0,
) -> DataFrame:
    """Generate valid transactions with uniformly sampled customers, products, prices and dates."""
    products, categories, _ = zip(*CATALOGUE)
    day = date_add(lit(first_day), _random_int("day", seed, 0, days - 1).cast("int"))
    return spark.range(1, rows + 1).select(
        col("id").alias("transaction_id"),
        format_string("CUST%04d", _random_int("customer", seed, 1, customers)).alias(
            "customer_id"
        ),
        _random_choice("product", seed, products).alias("product"),
        _random_choice("product", seed, categories).alias("category"),
        to_currency(_random_int("price", seed, *PRICE_RANGE_CENTS)).alias("price"),
        _random_int("quantity", seed, *QUANTITY_RANGE).alias("quantity"),
        day.cast("string").alias("date"),
    )


def sample_feed(
    spark: SparkSession, rows: int, after_id: int, customers: int = 100, seed: int = 0
) -> DataFrame:
    """Generate raw feed records for Q1 2024, with transaction IDs starting after ``after_id``."""
    transactions = sample_transactions(
        spark, rows, customers, date(2024, 1, 1), 91, seed + 1
    )
    return transactions.select(
        col("transaction_id").alias("record_id"),
        _random_timestamp(seed, within_days=2).alias("received_at"),
        (col("transaction_id") + after_id).alias("transaction_id"),
        to_json(struct(*PAYLOAD_SCHEMA.fieldNames())).alias("payload"),
    )


def sample_changes(
    spark: SparkSession, rows: int, last_id: int, customers: int = 100, seed: int = 0
) -> DataFrame:
    """Generate changes for transaction IDs up to ``last_id``; about 20% are cancellations."""
    transactions = sample_transactions(spark, rows, customers, seed=seed + 2)
    return transactions.select(
        col("transaction_id").alias("change_id"),
        _random_timestamp(seed, within_days=30).alias("changed_at"),
        (_random_int("cancelled", seed, 1, 5, "transaction_id") == 1).alias(
            "cancelled"
        ),
        _random_int("target", seed, 1, last_id, "transaction_id").alias(
            "transaction_id"
        ),
        *PAYLOAD_SCHEMA.fieldNames(),
    )


def sample_text(spark: SparkSession, rows: int, seed: int = 0) -> DataFrame:
    """Generate one-line product reviews, with one file name per product."""
    product = _random_choice("reviewed", seed, [name for name, *_ in CATALOGUE])
    phrase = _random_choice("verdict", seed, REVIEW_PHRASES)
    return spark.range(rows).select(
        col("id").alias("line_id"),
        format_string("%s.txt", product).alias("file_name"),
        format_string("My %s order %s.", product, phrase).alias("value"),
    )


def sample_costs(spark: SparkSession) -> DataFrame:
    """Return the product cost lookup table for :func:`sample_transactions`."""
    return PRODUCT_COSTS.from_rows(
        spark, [(product, cost) for product, _, cost in CATALOGUE]
    )


def sample_pairs(spark: SparkSession, rows: int = 100_000, seed: int = 0) -> DataFrame:
    """Generate key-value pairs with single-letter keys and integer values."""
    return spark.range(rows).select(
        _random_choice("key", seed, PAIR_KEYS).alias("key"),
        _random_int("value", seed, *PAIR_VALUE_RANGE).alias("value"),
    )
