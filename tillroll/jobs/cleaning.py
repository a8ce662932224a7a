"""Jobs that write a cleaned copy of the transactions."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if

from tillroll.functions.money import sum_or_zero
from tillroll.jobs.concurrency import run_concurrently
from tillroll.reports import corrections, spelling
from tillroll.sources.files import require_disjoint_paths
from tillroll.sources.formats import save_table, write_parquet
from tillroll.sources.sizing import sized_tasks
from tillroll.sources.tables import TRANSACTIONS

log = logging.getLogger(__name__)


def quarantine(
    spark: SparkSession, transactions_path: str, valid_path: str, quarantine_path: str
) -> dict[str, int]:
    """Write valid rows to one table and rejected rows, with their ``reason``, to another."""
    require_disjoint_paths(spark, transactions_path, valid_path, quarantine_path)
    df = corrections.with_rejection_reason(TRANSACTIONS.read(spark, transactions_path))
    is_rejected = col("reason").isNotNull()
    writes = {
        "valid": partial(
            write_parquet, df.filter(~is_rejected).drop("reason"), valid_path
        ),
        "refused": partial(write_parquet, df.filter(is_rejected), quarantine_path),
    }
    rows_written = dict(run_concurrently(spark, writes))
    counts = {
        "processed": sum(rows_written.values()),
        "refused": rows_written["refused"],
    }
    log.info("Processed %(processed)d rows and refused %(refused)d", counts)
    return counts


def deduplicate(
    spark: SparkSession, transactions_path: str, table_path: str
) -> DataFrame:
    """Write the distinct rows and return them with id conflicts flagged."""
    require_disjoint_paths(spark, transactions_path, table_path)
    transactions = TRANSACTIONS.read(spark, transactions_path)
    with sized_tasks(spark, transactions.count()):
        deduplicated_df = save_table(
            corrections.deduplicate_with_counts(transactions), table_path
        )
        return corrections.flag_id_conflicts(deduplicated_df)


def repair_categories(
    spark: SparkSession, transactions_path: str, table_path: str
) -> DataFrame:
    """Write the table using each product's most frequent category; return the changed rows."""
    require_disjoint_paths(spark, transactions_path, table_path)
    df = corrections.with_most_frequent_category(
        TRANSACTIONS.read(spark, transactions_path)
    )
    old = col("category")
    new = col("new_category")
    write_parquet(
        df.withColumn("category", new).select(*TRANSACTIONS.columns), table_path
    )
    changed_df = df.filter(~old.eqNullSafe(new))
    return changed_df.select(
        "transaction_id", "product", old.alias("old_category"), new
    )


def standardise(
    spark: SparkSession, transactions_path: str, table_path: str
) -> DataFrame:
    """Write the table with standardised names and dates; return the changed values."""
    require_disjoint_paths(spark, transactions_path, table_path)
    transactions = TRANSACTIONS.read(spark, transactions_path)
    changes = spelling.find_spelling_corrections(transactions)
    write_parquet(
        spelling.apply_spelling_corrections(transactions, changes), table_path
    )
    return changes


def clean(
    spark: SparkSession, transactions_path: str, clean_path: str, quarantine_path: str
) -> dict[str, int]:
    """Standardise spellings, repair categories, deduplicate and quarantine invalid rows.

    Both tables record each row's number of occurrences in ``copies``, and the quarantine table
    adds a ``reason``. Returns the number of input rows read, respelled, recategorised and removed
    as duplicates, and the number of rows written to each table.
    """
    require_disjoint_paths(spark, transactions_path, clean_path, quarantine_path)
    count_exprs = {
        "copies": count("*"),
        **{n: count_if(n) for n in ("respelled", "moved")},
    }
    transactions = TRANSACTIONS.read(spark, transactions_path)
    deduplicated_df = corrections.with_rejection_reason(
        spelling.standardise_transactions(transactions)
        .groupBy(*TRANSACTIONS.columns)
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )

    def write_with_metrics(df: DataFrame, path: str) -> dict[str, int]:
        observation = Observation()
        df = df.observe(
            observation, *(sum_or_zero(name).alias(name) for name in count_exprs)
        )
        return {
            "rows": write_parquet(df.drop("respelled", "moved"), path),
            **observation.get,
        }

    # Spark pushes each filter below the aggregation, so every row is shuffled for one table only.
    is_rejected = col("reason").isNotNull()
    writes = {
        "clean": partial(
            write_with_metrics,
            deduplicated_df.filter(~is_rejected).drop("reason"),
            clean_path,
        ),
        "refused": partial(
            write_with_metrics, deduplicated_df.filter(is_rejected), quarantine_path
        ),
    }
    with sized_tasks(spark, transactions.count()):
        metrics = dict(run_concurrently(spark, writes))
    totals = {
        name: metrics["clean"][name] + metrics["refused"][name]
        for name in metrics["clean"]
    }
    counts = {
        "read": totals["copies"],
        "respelled": totals["respelled"],
        "moved": totals["moved"],
        "merged": totals["copies"] - totals["rows"],
        **{name: metrics[name]["rows"] for name in writes},
    }
    log.info("Cleaned the transactions: %s", counts)
    return counts
