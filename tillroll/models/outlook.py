"""Churn risk and future spend predictions per customer.

A single aggregation builds two snapshots of each customer: one as of the cutoff and one as of a
horizon earlier. Models are trained on the earlier snapshot, whose labels are known by the cutoff,
and then score the later one.

With ``backtest``, the cutoff is one horizon before the latest purchase, and the held-out days are
used only to report actual outcomes. Otherwise the cutoff is the latest day.
"""

import logging

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    exp,
    expm1,
    greatest,
    inline,
    least,
    lit,
    log1p,
    struct,
    when,
)

from tillroll.functions.money import sum_if, to_currency
from tillroll.models.holdout import split_holdout
from tillroll.reports.transactions import customer_purchases, aggregate_purchases
from tillroll.sources.workspace import checkpoint_and_measure

log = logging.getLogger(__name__)

HORIZON_DAYS = 180
REGULARISATION = 0.001


def _log_spend(cents_col: str) -> Column:
    return log1p(to_currency(greatest(cents_col, lit(0))))


def _features(horizon: int) -> list[Column]:
    count_cols = ("idle_days", "tenure_days", "visits", "recent_visits")
    # Expected number of visits since the last one, at the customer's average visit rate.
    missed_visits = col("idle_days") * col("visits") / (col("tenure_days") + 1)
    return [
        *map(log1p, count_cols),
        log1p(missed_visits),
        least(col("idle_days") / horizon, lit(2.0)),
        _log_spend("lifetime_cents"),
        _log_spend("recent_cents"),
    ]


def _snapshots(
    transactions: DataFrame, horizon: int, backtest: bool
) -> tuple[DataFrame, float]:
    """Build each customer's features and labels, once for ``training`` and once at the cutoff.

    A history shorter than two horizons is split evenly into feature and label windows. The second
    return value is the ratio of the horizon to the length of the training label window.
    """
    daily = aggregate_purchases(customer_purchases(transactions), "day")
    daily, holdout = split_holdout(
        daily.select("customer_id", "day", "cents"), horizon if backtest else 0
    )
    label_days = min(horizon, max(holdout.history_days // 2, 1))

    def build_snapshot(training: bool) -> Column:
        age = col("age") - (label_days if training else 0)
        in_history = age >= 0
        is_recent = age.between(0, horizon - 1)
        in_label_window = age.between(-(label_days if training else horizon), -1)
        return struct(
            lit(training).alias("training"),
            F.min(when(in_history, age)).alias("idle_days"),
            F.max(age).alias("tenure_days"),
            count_if(in_history).alias("visits"),
            count_if(is_recent).alias("recent_visits"),
            sum_if(in_history, "cents").alias("lifetime_cents"),
            sum_if(is_recent, "cents").alias("recent_cents"),
            sum_if(in_label_window, "cents").alias("later_cents"),
            (~bool_or(in_label_window)).alias("churned"),
        )

    snapshots = (
        daily.groupBy("customer_id")
        .agg(
            array(build_snapshot(training=True), build_snapshot(training=False)).alias(
                "snapshots"
            )
        )
        .select("customer_id", inline("snapshots"))
        .filter(col("idle_days").isNotNull())
    )
    return snapshots, horizon / label_days if holdout.history_days > 1 else 1.0


def _fit_and_score(
    snapshots: DataFrame, horizon: int, label: Column, estimator: Estimator
) -> DataFrame:
    """Fit a linear model to ``label`` and return the cutoff snapshots with its ``score``."""
    snapshots, metrics = checkpoint_and_measure(
        snapshots, examples=count_if("training")
    )
    features, score = _features(horizon), lit(0.0)
    if metrics["examples"]:
        model = estimator.fit(
            snapshots.filter("training").select(
                array_to_vector(array(*features)).alias("features"),
                label.alias("label"),
            )
        )
        terms = (
            float(weight) * feature
            for weight, feature in zip(model.coefficients, features)
        )
        score = sum(terms, lit(model.intercept))
    else:
        log.warning(
            "Under two days of history: nothing was learned, so all predictions are alike"
        )
    return snapshots.filter(~col("training")).withColumn("score", score)


def churn_risk(
    transactions: DataFrame, horizon: int = HORIZON_DAYS, backtest: bool = True
) -> DataFrame:
    """Predict the probability that each customer makes no purchase within the horizon."""
    estimator = LogisticRegression(family="binomial", regParam=REGULARISATION, tol=1e-4)
    snapshots, periods = _snapshots(transactions, horizon, backtest)
    # Churn means no purchase in any period of the horizon, so compound the per-period probability.
    risk = F.pow(1 / (1 + exp(-col("score"))), periods)
    predictions = _fit_and_score(
        snapshots, horizon, col("churned").cast("double"), estimator
    ).select("customer_id", "idle_days", "churned", risk.alias("risk"))
    return predictions if backtest else predictions.drop("churned")


def future_spend(
    transactions: DataFrame, horizon: int = HORIZON_DAYS, backtest: bool = True
) -> DataFrame:
    """Predict each customer's spend over the next horizon, alongside their spend in the last one.

    The model is fitted on log spend, so it predicts the typical outcome and is robust to a few
    very large accounts. As a result, the predictions sum to less than the expected revenue.
    """
    estimator = LinearRegression(solver="normal", regParam=REGULARISATION)
    snapshots, periods = _snapshots(transactions, horizon, backtest)
    predictions = _fit_and_score(
        snapshots, horizon, _log_spend("later_cents"), estimator
    ).select(
        "customer_id",
        to_currency("recent_cents").alias("recent_spend"),
        to_currency("later_cents").alias("actual_spend"),
        (periods * expm1(greatest("score", lit(0.0)))).alias("predicted_spend"),
    )
    return predictions if backtest else predictions.drop("actual_spend")
