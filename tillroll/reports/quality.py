"""Data quality reports for transactions.

Counts use aggregates rather than accumulators, so they stay exact when Spark retries tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    grouping,
    inline,
    lit,
    month,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from tillroll.functions.dates import is_valid_date, parse_date
from tillroll.functions.money import amount_cents, sum_if, sum_or_zero, to_currency
from tillroll.operators.ranking import top_per_group
from tillroll.sources.tables import Table

CUSTOMER_ID_PATTERN = r"^CUST[0-9]{4,}\z"
EXPECTED_QUANTITY_RANGE = (1, 5)
KEY_COLUMNS = ("customer_id", "product", "category", "date")


def row_violation_conditions() -> dict[str, Column]:
    """Map each row-level rule name to a condition that is true when the rule is violated."""
    customer_id = col("customer_id")
    quantity = col("quantity")
    return {
        "negative_price": col("price") < 0,
        "missing_price": col("price").isNull(),
        "bad_quantity": quantity.isNull() | ~quantity.between(*EXPECTED_QUANTITY_RANGE),
        "bad_date": ~is_valid_date(),
        "missing_id": col("transaction_id").isNull(),
        "bad_customer": customer_id.isNull() | ~customer_id.rlike(CUSTOMER_ID_PATTERN),
    }


def count_invalid_prices(transactions: DataFrame) -> DataFrame:
    """Count total rows, negative prices and null prices."""
    violations = row_violation_conditions()
    return transactions.agg(
        count("*").alias("processed"),
        count_if(violations["negative_price"]).alias("errors"),
        count_if(violations["missing_price"]).alias("missing_price"),
    )


def count_rule_violations(transactions: DataFrame, costs: DataFrame) -> DataFrame:
    """Count failing rows per rule: row-level checks, duplicate IDs and products with no cost.

    Violations are pre-aggregated by product, so only the counts are joined to the cost table.
    """
    violations = row_violation_conditions()
    product_counts = (
        transactions.groupBy("product")
        .agg(
            count("*").alias("processed"),
            *(count_if(c).alias(n) for n, c in violations.items()),
        )
        .join(costs, "product", "left")
        .withColumn("unknown_product", when(col("cost").isNull(), col("processed")))
    )
    duplicate_ids = (
        transactions.filter(~violations["missing_id"])
        .groupBy("transaction_id")
        .agg(count("*").alias("repeated_id"))
        .filter(col("repeated_id") > 1)
    )
    rule_names = [*violations, "repeated_id", "unknown_product"]
    return (
        product_counts.unionByName(duplicate_ids, allowMissingColumns=True)
        .agg(*(sum_or_zero(name).alias(name) for name in ("processed", *rule_names)))
        .unpivot("processed", rule_names, "rule", "failed")
        .select("rule", "processed", "failed")
    )


def key_skew(
    transactions: DataFrame, columns: Sequence[str] = KEY_COLUMNS, k: int = 10
) -> DataFrame:
    """Return each column's ``k`` most frequent values and its distinct value count."""
    value_counts = (
        transactions.select(*(col(name).cast("string") for name in columns))
        .unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
    )
    column_stats = value_counts.groupBy("column_name").agg(
        F.sum("row_count").alias("table_rows"), count("*").alias("distinct_values")
    )
    order = [desc("row_count"), asc_nulls_last("value")]
    return (
        top_per_group(value_counts, ["column_name"], order, k)
        .join(column_stats, "column_name")
        .withColumn("share", col("row_count") / col("table_rows"))
        .select("column_name", "value", "row_count", "share", "distinct_values")
    )


def partition_sizes(df: DataFrame) -> DataFrame:
    """Count the rows in each non-empty partition to show partition skew."""
    partition_id = spark_partition_id().alias("partition")
    return df.groupBy(partition_id).agg(count("*").alias("row_count"))


def shuffle_partition_sizes(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Predict partition sizes for ``repartition(num_partitions, key)`` without running it."""
    partition_id = pmod(F.hash(key), lit(num_partitions)).alias("partition")
    row_count = col("count")
    zero_counts = df.sparkSession.range(num_partitions).select(
        col("id").cast("int"), lit(0)
    )
    return (
        df.groupBy(key)
        .count()
        .select(partition_id, row_count)
        .union(zero_counts)
        .groupBy("partition")
        .agg(
            F.sum(row_count).alias("row_count"),
            count_if(row_count > 0).alias("distinct_keys"),
            F.max(row_count).alias("largest_key_rows"),
        )
    )


def check_schema(df: DataFrame, table: Table) -> DataFrame:
    """Validate a DataFrame, read with its stored schema, against a table definition.

    Return one row per declared column with its ``status`` and ``null_rows`` (null if the column
    is missing). ``accepted`` is true only if every column's status is 'ok'.
    """
    statuses = table.column_status(df.schema)
    row_count = count("*")
    stored_names = {name.lower(): name for name in df.columns}

    def check_column(name: str, status: str) -> Column:
        null_count = (
            lit(None) if status == "missing" else row_count - count(stored_names[name])
        )
        return struct(
            lit(name).alias("column_name"),
            lit(status).alias("status"),
            lit(set(statuses.values()) == {"ok"}).alias("accepted"),
            row_count.alias("row_count"),
            null_count.cast("long").alias("null_rows"),
        )

    results = array(*(check_column(name, status) for name, status in statuses.items()))
    return df.agg(results.alias("verdicts")).select(inline("verdicts"))


def reconcile_revenue(transactions: DataFrame) -> DataFrame:
    """Return attributed and unattributed revenue for the product, month and customer dimensions."""
    dimensions = ("product", "month", "customer")
    sales = transactions.select(
        "product",
        month(parse_date()).alias("month"),
        col("customer_id").alias("customer"),
        amount_cents().alias("cents"),
    )
    group_totals = sales.groupingSets([[name] for name in dimensions], *dimensions).agg(
        F.sum("cents").alias("cents"),
        count("*").alias("row_count"),
        *((grouping(name) == 0).alias(f"by_{name}") for name in dimensions),
    )

    def sum_revenue(condition: Column) -> Column:
        return to_currency(sum_if(condition, "cents"))

    def reconcile_dimension(name: str) -> Column:
        is_unattributed = col(f"by_{name}") & col(name).isNull()
        return struct(
            lit(name).alias("dimension"),
            count(name).alias("members"),
            sum_revenue(col(name).isNotNull()).alias("attributed_revenue"),
            sum_if(is_unattributed, "row_count").alias("unattributed_rows"),
            sum_revenue(is_unattributed).alias("unattributed_revenue"),
            sum_revenue(col(f"by_{name}")).alias("total_revenue"),
        )

    results = group_totals.agg(
        array(*map(reconcile_dimension, dimensions)).alias("balances")
    )
    return results.select(inline("balances"))
