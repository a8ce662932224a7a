"""Data quality and cleaning plans."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.jobs import cleaning
from tillroll.reports import feed, quality
from tillroll.sources.tables import (
    CHANGES,
    FEED,
    KEYED_VALUES,
    PRODUCT_COSTS,
    TRANSACTIONS,
)
from tillroll.sources.workspace import unique_folder_path


def data_quality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows, negative prices and missing prices."""
    return quality.count_invalid_prices(TRANSACTIONS.load(spark, data_dir))


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions that violate each of eight data quality rules."""
    costs = PRODUCT_COSTS.load(spark, data_dir)
    return quality.count_rule_violations(TRANSACTIONS.load(spark, data_dir), costs)


def key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key skew: the most frequent customers, products, categories and dates."""
    return quality.key_skew(TRANSACTIONS.load(spark, data_dir))


def customer_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how evenly a shuffle by customer would distribute rows across ten partitions."""
    return quality.shuffle_partition_sizes(
        TRANSACTIONS.load(spark, data_dir), "customer_id", 10
    )


def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue left unattributed by the product, month and customer reports."""
    return quality.reconcile_revenue(TRANSACTIONS.load(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report feed arrival delays and late-arriving revenue for closed months."""
    return feed.late_arrivals(FEED.load(spark, data_dir))


def input_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the input tables against the transactions schema, column by column."""

    def check_table(name: str, path: str) -> DataFrame:
        results = quality.check_schema(spark.read.parquet(path), TRANSACTIONS)
        return results.select(lit(name).alias("table_name"), "*")

    tables = (TRANSACTIONS, CHANGES, FEED, KEYED_VALUES)
    return reduce(
        DataFrame.union,
        (check_table(table.name, table.path(data_dir)) for table in tables),
    )


def feed_record_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each feed record as new, a duplicate, or a conflict that an append would skip."""
    return feed.audit_feed(
        FEED.load(spark, data_dir), TRANSACTIONS.load(spark, data_dir)
    )


def transactions_cleaning_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise, repair, deduplicate and quarantine in one run; return both tables' rows."""
    output_dir = output_dir or unique_folder_path(spark, "cleaning")
    clean_path = f"{output_dir}/clean"
    quarantine_path = f"{output_dir}/quarantine"
    cleaning.clean(spark, TRANSACTIONS.path(data_dir), clean_path, quarantine_path)
    quarantined = spark.read.parquet(quarantine_path)
    return spark.read.parquet(clean_path).unionByName(
        quarantined, allowMissingColumns=True
    )


def quarantine_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save valid and quarantined transactions separately; return both with rejection reasons."""
    output_dir = output_dir or unique_folder_path(spark, "quarantine")
    valid_path = f"{output_dir}/valid"
    quarantine_path = f"{output_dir}/quarantine"
    cleaning.quarantine(spark, TRANSACTIONS.path(data_dir), valid_path, quarantine_path)
    quarantined = spark.read.parquet(quarantine_path)
    return TRANSACTIONS.read(spark, valid_path).unionByName(
        quarantined, allowMissingColumns=True
    )


def deduplicate_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save deduplicated transactions and flag ids shared by conflicting rows."""
    output_dir = output_dir or unique_folder_path(spark, "deduplicate")
    return cleaning.deduplicate(
        spark, TRANSACTIONS.path(data_dir), f"{output_dir}/deduplicated"
    )


def category_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the transactions with one category per product and return the corrections."""
    output_dir = output_dir or unique_folder_path(spark, "category-repair")
    return cleaning.repair_categories(
        spark, TRANSACTIONS.path(data_dir), f"{output_dir}/repaired"
    )


def standardise_spelling(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the transactions with standardised names and dates, and return the changed values."""
    output_dir = output_dir or unique_folder_path(spark, "standardise")
    return cleaning.standardise(
        spark, TRANSACTIONS.path(data_dir), f"{output_dir}/standardised"
    )
