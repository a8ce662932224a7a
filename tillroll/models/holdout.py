"""Time-based holdout splits for backtesting predictions against actuals."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_date

from tillroll.functions.dates import from_day_number
from tillroll.sources.workspace import checkpoint_and_measure


class Holdout(NamedTuple):
    """The training history's last day (in days since the Unix epoch) and its length in days."""

    cutoff: int
    history_days: int

    def cutoff_day(self) -> Column:
        """Return the last day of the training history as a date."""
        return from_day_number(self.cutoff)


def split_holdout(daily_totals: DataFrame, days: int) -> tuple[DataFrame, Holdout]:
    """Checkpoint the daily totals and hold out the last ``days`` days.

    The ``day`` column is replaced by ``age``, the number of days before the cutoff, which is
    negative for held-out rows. If ``days`` is 0, the whole date range is training history.
    """
    epoch_day = unix_date("day")
    totals, span = checkpoint_and_measure(
        daily_totals, first=F.min(epoch_day), last=F.max(epoch_day)
    )
    holdout = Holdout(0, 0)
    if span["last"] is not None:
        holdout = Holdout(
            span["last"] - days, max(0, span["last"] - days - span["first"] + 1)
        )
    return totals.withColumn("age", holdout.cutoff - epoch_day).drop("day"), holdout
