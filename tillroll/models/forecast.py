"""Daily revenue forecasts per category, using multiplicative decomposition.

    forecast = category share x current shop level x seasonal factor x weekday factor

The level, seasonal and weekday factors are estimated from total daily revenue, which is far less
noisy than a single category's. That series has one value per calendar day, so it is fitted on the
driver. The full history is used; medians and winsorised means limit the effect of outliers.
A factor defaults to 1 if there is too little history to estimate it.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    element_at,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
)

from tillroll.functions.money import to_currency
from tillroll.models.holdout import Holdout, split_holdout
from tillroll.reports.transactions import filter_valid_dates, aggregate_spend

WEEK, YEAR = 7, 365.25
LEVEL_DAYS = 13 * WEEK
# A date above this multiple of the weekly baseline in every year is an event, such as a sale day.
EVENT_FACTOR = 2


def _safe_ratio(part, whole):
    return (part / whole.where(whole > 0)).clip(lower=0)


def _winsorised_mean(values: pd.Series) -> float:
    return values.clip(*values.quantile([0.05, 0.95])).mean()


def _prior_year_ages(holdout: Holdout, ages: np.ndarray) -> np.ndarray:
    """For each day, return the ages of the same calendar date in every prior year of history."""
    cutoff = np.datetime64(holdout.cutoff, "D")
    days = (cutoff - ages)[:, None]
    years = np.arange(1, int(holdout.history_days / YEAR) + 1)
    months = days.astype("datetime64[M]")
    return (cutoff - (months - 12 * years + (days - months))).astype(int)


def _seasonal_factors(adjusted: pd.Series, prior_ages: np.ndarray) -> np.ndarray:
    """Estimate each forecast date's seasonal factor from the same date in prior years.

    Each year's revenue is taken relative to the quarter preceding its forecast window.
    """
    smoothed = adjusted.rolling(WEEK, center=True, min_periods=1).median()
    baselines = pd.Series(
        [smoothed[age + 1 :][:LEVEL_DAYS].median() for age in prior_ages[0]],
        dtype=float,
    )

    def compute_yearly_ratios(series: pd.Series) -> pd.DataFrame:
        values = series.reindex(prior_ages.ravel()).to_numpy()
        return _safe_ratio(pd.DataFrame(values.reshape(prior_ages.shape)), baselines)

    smoothed_ratio = compute_yearly_ratios(smoothed).mean(axis=1)
    ratios = compute_yearly_ratios(adjusted)
    is_event = (ratios.count(axis=1) > 1) & (
        ratios.min(axis=1) > EVENT_FACTOR * smoothed_ratio
    )
    return ratios.mean(axis=1).where(is_event, smoothed_ratio).fillna(1.0).to_numpy()


def _forecast_total_revenue(
    cents: pd.Series, holdout: Holdout, horizon: int
) -> tuple[float, np.ndarray]:
    """Return the current level and daily forecast, given total revenue in cents indexed by age."""
    cents = cents.reindex(range(holdout.history_days), fill_value=0)
    ages = -np.arange(1, horizon + 1)
    weekly_mean = cents.rolling(WEEK, center=True).mean()
    weekday_factors = (
        _safe_ratio(cents, weekly_mean)
        .groupby(cents.index % WEEK)
        .agg(_winsorised_mean)
    )
    weekday_factors = (
        (weekday_factors / weekday_factors.mean())
        .reindex(range(WEEK))
        .fillna(1.0)
        .to_numpy()
    )
    adjusted = _safe_ratio(cents, pd.Series(weekday_factors[cents.index % WEEK]))
    recent = weekly_mean[:LEVEL_DAYS] if len(cents) >= WEEK else cents
    level = float(np.nan_to_num(recent.median()))
    return (
        level,
        level
        * _seasonal_factors(adjusted, _prior_year_ages(holdout, ages))
        * weekday_factors[ages % WEEK],
    )


def daily_forecast(
    transactions: DataFrame, horizon: int = 4 * WEEK, backtest: bool = True
) -> DataFrame:
    """Forecast daily revenue per category for ``horizon`` days.

    With ``backtest``, the latest days are held out and forecast, and the result includes their
    actual revenue. Otherwise the forecast starts after the last observed day.
    """
    totals = aggregate_spend(
        filter_valid_dates(transactions, "category"), "category", "day"
    )
    daily, holdout = split_holdout(
        totals.select("category", "day", "cents"), horizon if backtest else 0
    )
    age, cents = col("age"), col("cents")
    shop_totals = (
        daily.where(age >= 0).groupBy("age").agg(F.sum(cents).alias("shop_cents"))
    )
    level, shop_forecast = _forecast_total_revenue(
        pd.Series(dict(shop_totals.collect()), dtype=float), holdout, horizon
    )

    # Weights for the category shares have a one-year half-life and cap outlier days at the level.
    weight = F.pow(0.5, age / YEAR) / greatest(
        F.abs("shop_cents"), lit(max(level, 1.0))
    )
    weighted = (
        daily.join(shop_totals, "age")
        .groupBy("category")
        .agg(F.sum(weight * cents).alias("part"))
    )
    share = try_divide("part", weighted.select(F.sum("part")).scalar())
    forecasts = (
        weighted.withColumn("age", explode(sequence(lit(-horizon), lit(-1))))
        .join(daily.where(age < 0), ["category", "age"], "left")
        .select(
            "category",
            date_sub(holdout.cutoff_day(), age).alias("day"),
            to_currency(cents).alias("actual_revenue"),
            to_currency(share * element_at(lit(shop_forecast), -age)).alias(
                "forecast_revenue"
            ),
        )
        .fillna(0.0)
    )
    return forecasts if backtest else forecasts.drop("actual_revenue")
