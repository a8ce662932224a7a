"""Test model fits against brute-force references and predictions against holdout data."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, datediff, lit, substring, when

from tests.compare import assert_same_rows, held_rows, query, collect_rows
from tests.shop import Sale, append_parquet_file, create_df
from tillroll.functions.labels import PRICE_TIERS
from tillroll.models import clusters, forecast, outlook, price_tiers, recommendations
from tillroll.reports.transactions import filter_valid_dates, aggregate_totals
from tillroll.sources.sizing import TASK_ROWS_SETTING
from tillroll.sources.tables import TRANSACTIONS

CUTOFF_FEATURES_SQL = """
    SELECT
        customer_id,
        min(age) FILTER (age >= 0),
        min(age) >= 0,
        coalesce(sum(amount) FILTER (age BETWEEN 0 AND 179), 0)::DOUBLE,
        coalesce(sum(amount) FILTER (age < 0), 0)::DOUBLE
    FROM (SELECT *, max(day) OVER () - 180 - day AS age FROM purchases)
    GROUP BY customer_id
    HAVING max(age) >= 0
"""


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def date_from_offset(offset_days):
    return (date(2022, 1, 3) + timedelta(days=offset_days)).isoformat()


def reference_price_tiers(cents, max_steps):
    def split_into_tiers(low, high):
        return [
            [c for c in cents if (c >= low) + (c >= high) == tier] for tier in range(3)
        ]

    bounds = [10000, 50000]
    tiers = split_into_tiers(*bounds)
    for _ in range(max_steps):
        if not all(tiers):
            break
        a, b, c = (Fraction(sum(tier), len(tier)) for tier in tiers)
        bounds = [(a + b) / 2, (b + c) / 2]
        previous_tiers, tiers = tiers, split_into_tiers(*bounds)
        if tiers == previous_tiers:
            break
    lower_bounds = [None, *(float(bound / 100) for bound in bounds)]
    return [
        (name, bound, len(tier), statistics.mean(tier) / 100)
        for name, bound, tier in zip(PRICE_TIERS, lower_bounds, tiers)
        if tier
    ]


def area_under_curve(scores, labels):
    positive_count = labels.sum()
    u_statistic = (
        scores.rank()[labels].sum() - positive_count * (positive_count + 1) / 2
    )
    return u_statistic / positive_count / (len(labels) - positive_count)


def assert_good_clusters(customers_pdf):
    features = np.log1p(
        customers_pdf[["total_spend", "row_count", "recency_days"]].clip(lower=0)
    )
    features = (features / features.std().where(features.nunique() > 1)).fillna(0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    assert set(customers_pdf.cluster) == {0, 1, 2}
    centroids = features.groupby(customers_pdf.cluster).mean().to_numpy()
    nearest_cluster = (
        ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert (nearest_cluster == customers_pdf.cluster).mean() >= 0.99
    segments = np.digitize(customers_pdf.total_spend, [5000, 10000], right=True)
    assert compute_inertia(customers_pdf.cluster) <= compute_inertia(segments)


@pytest.mark.parametrize(("max_steps", "reach"), [(100, 50_000), (100, 2000), (2, 1)])
def test_price_tiers_match_reference(spark, small_dir, max_steps, reach):
    prices = query(
        small_dir, "SELECT round(price * 100)::BIGINT FROM sales WHERE price > 0"
    )
    sales_df = TRANSACTIONS.load(spark, small_dir)
    tiers_df = price_tiers.fit_price_tiers(sales_df, max_steps=max_steps, reach=reach)
    assert_same_rows(
        tiers_df, reference_price_tiers([cents for (cents,) in prices], max_steps)
    )


@pytest.mark.parametrize(
    "cents",
    [
        pytest.param([500, 10000], id="a tier is empty at the start"),
        pytest.param([9999, 10000, 49999, 50000], id="a tier runs empty"),
        pytest.param([5000, 10000, 20000, 10**9], id="a price lies on a boundary"),
    ],
)
def test_price_tiers_match_reference_on_edge_cases(spark, cents):
    sales = [
        Sale(price=price) for price in (None, 0.0, -3.0, *(c / 100 for c in cents))
    ]
    tiers_df = price_tiers.fit_price_tiers(create_df(spark, sales))
    assert_same_rows(tiers_df, reference_price_tiers(cents, 100))


def test_clusters_converge_with_inertia_no_higher_than_fixed_segments(spark, data_dir):
    result_df = clusters.cluster_customers(TRANSACTIONS.load(spark, data_dir))
    profiles_sql = """
        SELECT customer_id, sum(amount)::DOUBLE, count(*), max(max(day)) OVER () - max(day)
        FROM purchases GROUP BY customer_id
    """
    assert_same_rows(result_df.drop("cluster"), query(data_dir, profiles_sql))
    assert_good_clusters(result_df.toPandas())


def test_finds_three_clusters_within_single_segment(spark):
    rng = random.Random(9)
    sales = [Sale(n, f"C{n}", price=rng.randrange(1, 400)) for n in range(120)]
    assert_good_clusters(clusters.cluster_customers(create_df(spark, sales)).toPandas())


def test_identical_customers_share_a_cluster(spark):
    result_df = clusters.cluster_customers(
        create_df(spark, [Sale(1, "A"), Sale(2, "B")])
    )
    assert [row.cluster for row in result_df.collect()] == [0, 0]


def test_churn_risk_on_holdout(spark, data_dir):
    result_df = outlook.churn_risk(TRANSACTIONS.load(spark, data_dir))
    assert_same_rows(
        result_df.drop("risk"),
        [row[:3] for row in query(data_dir, CUTOFF_FEATURES_SQL)],
    )
    result_pdf = result_df.toPandas()
    assert result_pdf.risk.between(0, 1).all()
    if len(result_pdf) >= 1000:
        baseline_auc = area_under_curve(result_pdf.idle_days, result_pdf.churned)
        assert area_under_curve(result_pdf.risk, result_pdf.churned) > baseline_auc
        assert (
            (result_pdf.risk - result_pdf.churned) ** 2
        ).mean() < 0.8 * result_pdf.churned.var(ddof=0)


def test_future_spend_on_holdout(spark, data_dir):
    result_df = outlook.future_spend(TRANSACTIONS.load(spark, data_dir))
    expected = [(row[0], *row[3:]) for row in query(data_dir, CUTOFF_FEATURES_SQL)]
    assert_same_rows(result_df.drop("predicted_spend"), expected)
    result_pdf = result_df.drop("customer_id").toPandas()
    assert result_pdf.predicted_spend.between(0, math.inf, inclusive="left").all()
    if len(result_pdf) >= 1000:
        recent, actual, predicted = np.log1p(result_pdf.clip(lower=0)).to_numpy().T
        baseline_mse = min(((recent - actual) ** 2).mean(), actual.var())
        assert ((predicted - actual) ** 2).mean() < 0.8 * baseline_mse


def test_forecast_on_holdout(spark, data_dir):
    daily_revenue_sql = """
        SELECT category, day, coalesce(sum(amount), 0)::DOUBLE
        FROM sales WHERE category IS NOT NULL AND day IS NOT NULL GROUP BY ALL
    """
    revenue = {
        (category, day): total
        for category, day, total in query(data_dir, daily_revenue_sql)
    }
    cutoff = max(day for _, day in revenue) - timedelta(days=28)
    last_year_totals = defaultdict(float)
    for (category, day), total in revenue.items():
        if day <= cutoff:
            last_year_totals[category] += total if (cutoff - day).days < 364 else 0
    forecast_keys = [
        (c, cutoff + timedelta(days=n + 1)) for c in last_year_totals for n in range(28)
    ]

    result_df = forecast.daily_forecast(TRANSACTIONS.load(spark, data_dir))
    assert_same_rows(
        result_df.drop("forecast_revenue"),
        [(*key, revenue.get(key, 0.0)) for key in forecast_keys],
    )
    rows = collect_rows(result_df)
    assert all(math.isfinite(row[3]) for row in rows)
    if len(revenue) > 10_000:
        baseline_sse = sum(
            (actual - last_year_totals[category] / 364) ** 2
            for category, _, actual, _ in rows
        )
        assert (
            sum((actual - predicted) ** 2 for *_, actual, predicted in rows)
            < 0.95 * baseline_sse
        )


@pytest.mark.parametrize("weeks", [6, 80])
def test_forecast_captures_weekly_seasonality(spark, weeks):
    sales = [
        Sale(
            category=category, price=price, quantity=day % 7, date=date_from_offset(day)
        )
        for category, price in (("Toys", 10.0), ("Garden", 30.0))
        for day in range(7 * weeks)
    ]
    rows = collect_rows(forecast.daily_forecast(create_df(spark, sales)))
    assert len(rows) == 56
    assert [row[3] for row in rows] == pytest.approx([row[2] for row in rows])


@pytest.mark.parametrize("spike_day", [130, 180, 400, 530])
def test_forecast_is_robust_to_single_day_bulk_import(spark, spike_day):
    sales = [
        Sale(category=name, date=date_from_offset(day))
        for name in "AB"
        for day in range(560)
    ]
    sales += [Sale(category="A", date=date_from_offset(spike_day))] * 560
    forecasts = [
        row[3] for row in collect_rows(forecast.daily_forecast(create_df(spark, sales)))
    ]
    assert forecasts == pytest.approx([10.0] * 56, rel=0.01)


@pytest.mark.parametrize("peak", [("12-09", "12-22"), ("12-12", "12-12")])
def test_forecast_captures_annual_peak(spark, medium_dir, peak):
    factor = when(substring("date", 6, 5).between(*peak), 4).otherwise(1)
    sales_df = TRANSACTIONS.load(spark, medium_dir).withColumn(
        "quantity", col("quantity") * factor
    )
    result_pdf = forecast.daily_forecast(sales_df).toPandas()
    age_days = datediff(lit(result_pdf.day.min()), "day")
    last_year_totals = aggregate_totals(
        filter_valid_dates(sales_df).where(age_days.between(1, 364)), "category"
    ).collect()
    baseline = result_pdf.category.map(
        {row.category: (row.cents or 0) / 100 / 364 for row in last_year_totals}
    )
    predictions = result_pdf.forecast_revenue, baseline
    errors = [
        ((predicted - result_pdf.actual_revenue) ** 2).sum()
        for predicted in predictions
    ]
    assert errors[0] < 0.7 * errors[1]


def test_peak_day_purchase_counts_as_repeat_purchase(spark):
    sales = [Sale(1, "Regular", date=date_from_offset(day)) for day in range(720)]
    sales += [
        Sale(1, f"C{n}", date=date_from_offset(day))
        for n in range(100)
        for day in (3 * n, 600)
    ]
    risks = outlook.churn_risk(create_df(spark, sales), backtest=False).collect()
    spends = outlook.future_spend(create_df(spark, sales), backtest=False).collect()
    assert (
        max(row.risk for row in risks) < 0.1
        and min(row.predicted_spend for row in spends) > 9
    )


def test_future_spend_covers_full_horizon_with_short_history(spark):
    sales = [
        Sale(1, f"C{n}", date=date_from_offset(day))
        for n in range(5)
        for day in range(60)
    ]
    spends = outlook.future_spend(create_df(spark, sales), backtest=False).collect()
    assert [row.predicted_spend for row in spends] == pytest.approx([1800] * 5)


def test_churn_risk_logs_missing_training_data(spark, caplog):
    outlook.churn_risk(create_df(spark, [Sale()]), backtest=False)
    assert "nothing was learned" in caplog.text


def test_recommendations_on_holdout(spark, data_dir):
    purchases_sql = """
        SELECT customer_id, product, day <= max(day) OVER () - 180
        FROM purchases WHERE product IS NOT NULL
    """
    history = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, in_history in query(data_dir, purchases_sql):
        (history if in_history else holdout)[customer].add(product)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommended = defaultdict(dict)
    for row in recommendations.recommend_before(
        TRANSACTIONS.load(spark, data_dir)
    ).collect():
        recommended[row.customer_id][row.product] = row.position
    assert recommended.keys() <= history.keys()
    hits = baseline_hits = 0
    for customer, purchased in history.items():
        eligible = [product for product in popular_products if product not in purchased]
        assert recommended[customer].keys() <= set(eligible)
        assert (
            sorted(recommended[customer].values()) == [1, 2, 3, 4, 5][: len(eligible)]
        )
        hits += len(holdout[customer] & recommended[customer].keys())
        baseline_hits += len(holdout[customer] & set(eligible[:5]))
    assert len(history) < 1000 or hits >= 1.5 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(10)
    categories = {f"P{n:02d}": rng.choice(["A", "B", "C", None]) for n in range(40)}
    history = {
        f"C{n}": set(rng.sample(list(categories), 1 + n * n // 22)) for n in range(30)
    }
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    category_counts = Counter(
        categories[p] for products in history.values() for p in products
    )

    expected = []
    for customer, purchased in history.items():
        affinity = Counter(categories[product] for product in purchased)
        scores = {
            p: affinity[categories[p]] * (n / category_counts[categories[p]])
            + 3 * (n / buyer_counts.total())
            for p, n in buyer_counts.items()
            if p not in purchased
        }
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :5
        ]
        expected += [
            (customer, n, product) for n, product in enumerate(top_products, start=1)
        ]
    sales = [
        Sale(1, c, p, categories[p])
        for c, products in history.items()
        for p in products
    ]
    assert_same_rows(recommendations.recommend(create_df(spark, sales * 2)), expected)


def test_recommend_bounds_rows_per_task(spark, configure, tmp_path):
    for part in range(4 * spark.sparkContext.defaultParallelism):
        sales = [
            Sale(n, f"C{part}-{n // 2}", f"P{n % 7}", f"K{n % 7 % 2}")
            for n in range(100)
        ]
        table_path = append_parquet_file(tmp_path / "sales", sales)
    history_df = TRANSACTIONS.read(spark, table_path)
    expected = collect_rows(recommendations.recommend(history_df))
    configure({TASK_ROWS_SETTING: "100"})
    with held_rows(spark) as rows_per_task:
        recommendations.recommend(history_df).write.parquet(
            output_dir := str(tmp_path / "saved")
        )
    assert max(rows_per_task) <= 200
    assert_same_rows(spark.read.parquet(output_dir), expected)


@pytest.mark.parametrize(
    ("predict", "held_out_from", "outcome"),
    [
        (outlook.churn_risk, "2024-07-05", "churned"),
        (outlook.future_spend, "2024-07-05", "actual_spend"),
        (recommendations.recommend_before, "2024-07-05", ""),
        (forecast.daily_forecast, "2024-12-04", "actual_revenue"),
    ],
)
def test_holdout_data_does_not_leak_into_predictions(
    spark, small_dir, predict, held_out_from, outcome
):
    sales_df = TRANSACTIONS.load(spark, small_dir).where(col("date") < "2025")
    last_sale_df = create_df(
        spark, [Sale(1, "Newcomer", "Novelty", "New", date="2024-12-31")]
    )
    history_df = sales_df.where(col("date") < held_out_from)
    with_holdout_df, without_holdout_df = (
        predict(df.union(last_sale_df)).drop(outcome) for df in (sales_df, history_df)
    )
    for a, b in zip(
        sorted(collect_rows(with_holdout_df)),
        sorted(collect_rows(without_holdout_df)),
        strict=True,
    ):
        assert a[:-1] == b[:-1]
        assert a[-1] == b[-1] or math.isclose(a[-1], b[-1], rel_tol=1e-7)


@pytest.mark.parametrize(
    ("predict", "cutoff", "outcome"),
    [
        (outlook.churn_risk, "2024-07-04", "churned"),
        (outlook.future_spend, "2024-07-04", "actual_spend"),
        (forecast.daily_forecast, "2024-12-03", "actual_revenue"),
    ],
)
def test_backtest_matches_live_run_at_cutoff(
    spark, small_dir, predict, cutoff, outcome
):
    boundary_sales_df = create_df(spark, [Sale(date=cutoff), Sale(date="2024-12-31")])
    sales_df = (
        TRANSACTIONS.load(spark, small_dir)
        .where(col("date") < "2025")
        .union(boundary_sales_df)
    )
    backtest_rows = sorted(collect_rows(predict(sales_df).drop(outcome)))
    live_rows = sorted(
        collect_rows(predict(sales_df.where(col("date") <= cutoff), backtest=False))
    )
    assert [row[:-1] for row in live_rows] == [row[:-1] for row in backtest_rows]
    assert [row[-1] for row in live_rows] == pytest.approx(
        [row[-1] for row in backtest_rows]
    )


@pytest.mark.parametrize(
    "days",
    [
        pytest.param([[0, 180]], id="one day of history"),
        pytest.param([[0, 600], [3]], id="nobody came back"),
        pytest.param([[0, 400, 600], [1, 400]], id="everybody came back"),
    ],
)
def test_outlook_handles_insufficient_training_data(spark, days):
    sales = [
        Sale(1, f"C{n}", date=date_from_offset(day))
        for n, purchase_days in enumerate(days)
        for day in purchase_days
    ]
    risks = [row.risk for row in outlook.churn_risk(create_df(spark, sales)).collect()]
    spends = [
        row.predicted_spend
        for row in outlook.future_spend(create_df(spark, sales)).collect()
    ]
    assert len(risks) == len(spends) == len(days)
    assert all(0 <= risk <= 1 for risk in risks) and all(
        0 <= spend < 100 for spend in spends
    )
