"""Sums and means over pairs of a ``key`` and an integer ``value``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, count, lit, try_divide


def _exact_sum() -> Column:
    """Sum ``value`` as a decimal, since partial sums of 64-bit values could overflow a long."""
    return F.sum(col("value").cast("decimal(28,0)"))


def grand_total(pairs: DataFrame) -> DataFrame:
    """Return the exact sum and count of all non-null values."""
    total = coalesce(_exact_sum().cast("long"), lit(0))
    return pairs.agg(total.alias("total"), count("value").alias("n"))


def mean_by_key(pairs: DataFrame) -> DataFrame:
    """Return the mean value per key, or null if all of a key's values are null."""
    mean = try_divide(_exact_sum().cast("double"), count("value"))
    return pairs.groupBy("key").agg(mean.alias("mean_value"))


def smallest_keys(means: DataFrame, k: int = 3) -> DataFrame:
    """Return the rows with the ``k`` smallest keys, as a preview."""
    return means.orderBy(asc_nulls_last("key")).limit(k)
