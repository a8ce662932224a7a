"""Date expressions. Purchase dates are stored as strings and must be valid yyyy-MM-dd dates."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    explode,
    expr,
    lit,
    sequence,
    trunc,
    when,
)

# Spark's cast validates the digits and the calendar date, but also accepts '2023', '2023-1-5',
# signs, padding, a time of day and year zero. These checks reject those forms. Combined with the
# cast, they take less than half the time of a regular expression or of parsing with a format.
ISO_FORMAT_SQL = """
    octet_length({0}) = 10 AND {0} >= '0001'
    AND substr({0}, 5, 1) = '-' AND substr({0}, 8, 1) = '-'
    AND substr({0}, 10) IN ('0', '1', '2', '3', '4', '5', '6', '7', '8', '9')
"""


def _has_iso_format(col_name: str) -> Column:
    return expr(ISO_FORMAT_SQL.format(f"`{col_name}`"))


def parse_date(col_name: str = "date") -> Column:
    """Parse a yyyy-MM-dd string column as a date, returning null for invalid values."""
    return when(_has_iso_format(col_name), col(col_name).try_cast("date"))


def is_valid_date(col_name: str = "date") -> Column:
    """Check whether the column holds a valid yyyy-MM-dd date. The result is never null."""
    return col(col_name).try_cast("date").isNotNull() & _has_iso_format(col_name)


def from_day_number(number: int | None) -> Column:
    """Convert days since the Unix epoch, as returned by ``unix_date``, to a date.

    Dates are passed to and from Python as integers because dates before 1583 do not round-trip.
    """
    return date_from_unix_date(lit(number).cast("int"))


def month_start(date_col: Column | str = "day") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def explode_date_range(start_date: Column | str, end_date: Column | str) -> Column:
    """Generate one row per day in the inclusive range, or no rows if either bound is null."""
    return explode(sequence(start_date, end_date))
