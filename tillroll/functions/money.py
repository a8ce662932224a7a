"""Monetary arithmetic in integer cents.

Floating-point sums depend on row order, so a customer near a threshold could change segment
between runs. Amounts are therefore summed as 64-bit cents and converted to doubles only in the
final report. This supports about 9e16 currency units; on overflow, ANSI mode fails the job.
A streaming query would fail again on every restart, so streaming jobs sum decimals instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, rint, try_divide, when

CENTS_PER_UNIT = 100


def _column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def to_cents(price: Column | str) -> Column:
    """Convert a price to integer cents, rounding to the nearest cent."""
    return rint(_column(price) * float(CENTS_PER_UNIT)).cast("long")


def to_currency(cents: Column | str) -> Column:
    """Convert cents to currency units as a double, for output."""
    return _column(cents).cast("double") / CENTS_PER_UNIT


def to_decimal(cents: Column | str) -> Column:
    """Convert cents to currency units as an exact decimal, for downstream aggregation."""
    return _column(cents).cast("decimal(19,0)") * expr("0.01BD")


def amount_cents() -> Column:
    """Return price times quantity in cents, or null if either is null."""
    return to_cents("price") * col("quantity")


def decimal_quantity() -> Column:
    """Cast the quantity to a decimal so that sums do not overflow."""
    return col("quantity").cast("decimal(19,0)")


def decimal_amount_cents() -> Column:
    """Return :func:`amount_cents` as an overflow-safe decimal; null for prices of 1e13 or more."""
    price_cents = rint(col("price") * float(CENTS_PER_UNIT)).try_cast("long")
    return price_cents.try_cast("decimal(15,0)") * decimal_quantity()


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum a column over the rows matching the condition, returning 0 if none match."""
    return sum_or_zero(when(condition, _column(value)))


def percent_change(current: Column | str, previous: Column | str) -> Column:
    """Return the percentage change, or null if either value is null or ``previous`` is 0."""
    return try_divide(_column(current) - _column(previous), previous) * 100
