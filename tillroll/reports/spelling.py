"""Standardisation of customer IDs, products, categories and dates.

Reports compare strings exactly, so 'Toys', 'toys' and 'Toys ' count as three categories, and a
purchase dated 15/03/2023 has a null month. Standardising the table first fixes both problems.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    min_by,
    nullif,
    regexp_replace,
    struct,
    trim,
    upper,
    when,
)

from tillroll.functions.dates import is_valid_date
from tillroll.operators.lookups import as_lookup
from tillroll.reports.corrections import most_frequent_categories
from tillroll.sources.workspace import checkpoint

NAME_COLUMNS = ("product", "category")
TEXT_COLUMNS = ("customer_id", *NAME_COLUMNS, "date")
# Regex replacements that convert dd/MM/yyyy and yyyyMMdd dates to yyyy-MM-dd.
DATE_REPLACEMENTS = {
    r"^(\d\d)/(\d\d)/(\d{4})\z": "$3-$2-$1",
    r"^(\d{4})(\d\d)(\d\d)\z": "$1-$2-$3",
}


def _canonical_spellings(counts: DataFrame, name: str) -> DataFrame:
    """Map each value to its most frequent trimmed variant, matching case-insensitively."""
    trimmed = trim(name)
    variants = counts.withColumn("folded", lower(trimmed))
    canonical = (
        variants.groupBy("folded", trimmed.alias(name))
        .agg(F.sum("count").alias("count"))
        .groupBy("folded")
        .agg(min_by(name, struct(-col("count"), name)).alias(f"new_{name}"))
    )
    return (
        variants.select(name, "folded")
        .distinct()
        .join(canonical, "folded")
        .drop("folded")
    )


def _with_standard_date(df: DataFrame) -> DataFrame:
    iso_date = col("date")
    for pattern, replacement in DATE_REPLACEMENTS.items():
        iso_date = regexp_replace(iso_date, pattern, replacement)
    df = df.withColumn("new_date", when(~col("date").contains("-"), iso_date))
    valid_date = when(is_valid_date("new_date"), col("new_date"))
    return df.withColumn("new_date", coalesce(valid_date, "date"))


def _with_standard_id_and_date(df: DataFrame) -> DataFrame:
    customer_id = nullif(upper(trim("customer_id")), lit(""))
    return _with_standard_date(df).withColumn("new_customer_id", customer_id)


def find_spelling_corrections(transactions: DataFrame) -> DataFrame:
    """Find non-standard values with their corrections and row counts in a single scan.

    Customer IDs are trimmed and uppercased, names use their most frequent spelling, and blank
    IDs and names become null. A date is reformatted only if the result is a valid date.
    """
    column_name = col("column_name")
    old_value = col("old_value")
    new_value = col("new_value")

    def build_candidate(name: str) -> Column:
        # Canonical product and category spellings are unknown until all values are counted.
        standardised = (
            lit(None).cast("string") if name in NAME_COLUMNS else col(f"new_{name}")
        )
        fields = lit(name).alias("column_name"), col(name).alias("old_value")
        differs = ~standardised.eqNullSafe(col(name))
        return when(differs, struct(*fields, standardised.alias("new_value")))

    counts = checkpoint(
        _with_standard_id_and_date(transactions)
        .select(inline(array(*map(build_candidate, TEXT_COLUMNS))))
        .filter(column_name.isNotNull())
        .groupBy(column_name, old_value, new_value)
        .count()
    )
    corrections = counts.filter(~column_name.isin(*NAME_COLUMNS))
    for name in NAME_COLUMNS:
        value_counts = counts.filter(column_name == name).drop("new_value")
        canonical = _canonical_spellings(
            value_counts.filter(trim(old_value) != ""), "old_value"
        )
        canonical = canonical.toDF("old_value", "new_value")
        corrections = corrections.unionByName(
            value_counts.join(canonical, "old_value", "left")
        )
    return checkpoint(
        corrections.filter(~old_value.eqNullSafe(new_value)).withColumnRenamed(
            "count", "row_count"
        )
    )


def apply_spelling_corrections(
    transactions: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Apply the output of :func:`find_spelling_corrections` to the transactions."""
    df = _with_standard_id_and_date(transactions)
    for name in NAME_COLUMNS:
        variants = corrections.filter(col("column_name") == name).select(
            col("old_value").alias(name), struct("new_value").alias("change")
        )
        corrected = when(isnull("change"), col(name)).otherwise(col("change.new_value"))
        df = df.join(as_lookup(variants), name, "left")
        df = df.withColumn(f"new_{name}", corrected).drop("change")
    df = df.withColumns({name: col(f"new_{name}") for name in TEXT_COLUMNS})
    return df.select(*transactions.columns)


def _replace_variants(df: DataFrame, variants: DataFrame) -> DataFrame:
    """Replace values using a lookup table that maps ``<column>`` to ``new_<column>``."""
    name, new_name = variants.columns
    updates = {
        name: coalesce(new_name, name),
        "respelled": col("respelled") | isnotnull(new_name),
    }
    return df.join(variants, name, "left").withColumns(updates).drop(new_name)


def standardise_transactions(transactions: DataFrame) -> DataFrame:
    """Standardise spellings and categories, flagging changes in ``respelled`` and ``moved``.

    Customer IDs, products and categories use the most frequent spelling of their trimmed value,
    and blank values stay empty. Each product is then assigned its most frequent category. Both
    mappings are built from counts by customer and by product and category, so the transaction
    rows go through the joins only once.
    """
    pair_counts = checkpoint(transactions.groupBy(*NAME_COLUMNS).count())
    counts_by_column = {"customer_id": transactions.groupBy("customer_id").count()}
    counts_by_column |= dict.fromkeys(NAME_COLUMNS, pair_counts)
    new_date = col("new_date")
    # The explode stops the optimiser from inlining the long date expression into later filters.
    df = _with_standard_date(transactions).withColumn(
        "new_date", explode(array(new_date))
    )
    df = df.withColumns(
        {"date": new_date, "respelled": ~new_date.eqNullSafe(col("date"))}
    )
    pair_counts = pair_counts.withColumn("respelled", lit(False))
    for name, counts in counts_by_column.items():
        spellings = _canonical_spellings(counts, name)
        variants = as_lookup(spellings.filter(col(name) != col(f"new_{name}")))
        df = _replace_variants(df, variants)
        pair_counts = (
            _replace_variants(pair_counts, variants)
            if name in NAME_COLUMNS
            else pair_counts
        )
    category = coalesce("usual", "category")
    return (
        df.join(as_lookup(most_frequent_categories(pair_counts)), "product", "left")
        .withColumns(
            {"category": category, "moved": ~category.eqNullSafe(col("category"))}
        )
        .select(*transactions.columns, "respelled", "moved")
    )
