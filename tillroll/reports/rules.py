"""Derived columns from user-defined rules."""

import inspect
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tillroll.operators.lookups import as_lookup

Rule = Callable[..., Column]


def apply_rule(
    transactions: DataFrame,
    rule: Rule,
    lookup: DataFrame | None = None,
    on: str = "product",
) -> DataFrame:
    """Add a column named after ``rule``, passing it the columns that match its parameter names.

    The rule can use native Column expressions (fastest), or be a ``pandas_udf`` or ``udf``.
    It can also reference ``lookup`` columns, which are null if the join key ``on`` has no match.
    """
    df = transactions
    if lookup is not None:
        lookup = as_lookup(lookup.where(col(on).isNotNull()))
        duplicate = lookup.groupBy(on).count().where(col("count") > 1).first()
        if duplicate:
            raise ValueError(f"The lookup lists {on} {duplicate[on]!r} more than once")
        df = transactions.join(lookup, on, "left")
    input_columns = map(col, inspect.signature(rule).parameters)
    return df.select(*transactions.columns, rule(*input_columns).alias(rule.__name__))


def margin_band(price: Column, cost: Column) -> Column:
    """Classify a sale's margin as loss, thin (under 20%), healthy or unknown (example rule)."""
    return (
        when(price.isNull() | cost.isNull(), "unknown")
        .when(price < cost, "loss")
        .when(price < cost * 1.25, "thin")
        .otherwise("healthy")
    )
