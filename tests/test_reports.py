"""Worked examples, parameters, and the physical plans that the reports rely on."""

import re
from datetime import date, timedelta

import pandas as pd
import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pandas_udf, udf

from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    shuffled_rows,
)
from tests.shop import Sale, make_change_row, create_df
from tillroll.operators.lookups import BROADCAST_LIMIT_SETTING
from tillroll.plans.catalogue import get_all_plans
from tillroll.reports import (
    activity,
    baskets,
    customers,
    dashboard,
    movements,
    pairs,
    periods,
    products,
    quality,
    sql_view,
)
from tillroll.reports.corrections import apply_changes, flag_id_conflicts
from tillroll.reports.rules import apply_rule
from tillroll.reports.transactions import customer_purchases
from tillroll.sources.tables import CHANGES, KEYED_VALUES, PRODUCT_COSTS, TRANSACTIONS


def count_operators(plan, name):
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def test_the_trend_skips_missing_months_and_zero_bases(spark):
    prices = {
        "2023-01-09": 200.0,
        "2022-03-09": 20.0,
        "2023-03-09": 30.0,
        "2023-04-09": 0.0,
    }
    prices |= {"2023-05-09": 7.0, "2023-06-09": None}
    sales = create_df(
        spark, [Sale(price=price, date=day) for day, price in prices.items()]
    )
    assert collect_rows(dashboard.monthly_trend(sales)) == [
        (1, 200.0, 1, None, None),
        (3, 50.0, 2, 200.0, -75.0),
        (4, 0.0, 1, 50.0, -100.0),
        (5, 7.0, 1, 0.0, None),
        (6, None, 1, 7.0, None),
    ]


def test_ties_among_top_products_go_by_name_and_nulls_come_last(spark):
    sales = [Sale(product=name) for name in (None, "b", "B")] + [
        Sale(product="A", price=None)
    ]
    top = dashboard.top_performers(create_df(spark, sales), k=4)
    assert [row.product for row in top.collect()] == ["B", "b", None, "A"]


def test_the_category_summary_comes_in_order(spark, awkward_dir):
    summary = periods.monthly_category_summary(TRANSACTIONS.load(spark, awkward_dir))
    keys = [(m is None, m, c is None, c) for m, c, *_ in collect_rows(summary)]
    assert keys == sorted(keys)


def test_active_customers_expire_and_silent_days_have_rows(spark):
    days = {"A": ["2023-01-01", "2023-01-02"], "B": ["2023-01-02", "2023-01-08"]}
    sales = create_df(
        spark, [Sale(1, name, date=day) for name in days for day in days[name]]
    )
    active = sorted(
        collect_rows(activity.rolling_active_customers(customer_purchases(sales), [3]))
    )
    assert active == [
        (date(2023, 1, n + 1), c) for n, c in enumerate([1, 2, 2, 2, 0, 0, 0, 1])
    ]


def test_the_bridge_splits_growth_into_its_causes(spark):
    sales = [
        Sale(price=10.0, quantity=4, date="2022-05-01"),
        Sale(price=12.0, quantity=5, date="2023-05-01"),
        Sale(product="Candle", price=3.0, date="2022-05-01"),
        Sale(product="Torch", price=7.0, date="2023-05-01"),
        Sale(price=-1.0, date="2022-06-01"),
        Sale(price=12.0, quantity=-1, date="2023-06-01"),
    ]
    bridge = movements.revenue_bridge(create_df(spark, sales))
    assert collect_rows(bridge) == [
        (2023, "Lighting", 42.0, 10.0, 10.0, 7.0, -3.0, -11.0, 55.0)
    ]


def test_the_bridge_leads_from_one_reported_yearly_revenue_to_the_next(
    spark, small_dir
):
    sales = TRANSACTIONS.load(spark, small_dir)
    yearly = periods.quarter_category_totals(sales).where("level = 'year'").collect()
    reported = {row.year: round(100 * row.total_sales) for row in yearly}
    bridge = movements.revenue_bridge(sales).drop("category").toPandas()
    years = (100 * bridge.groupby("year").sum()).round()
    assert len(years) >= 2
    for year, before, *parts, after in years.itertuples():
        assert (before, after) == (reported[year - 1], reported[year])
        assert before + sum(parts) == after


def test_a_restatement_foretells_the_merged_tables_revenue(spark, awkward_dir):
    stored, changes = (
        table.load(spark, awkward_dir) for table in (TRANSACTIONS, CHANGES)
    )
    merged = periods.year_month_trend(apply_changes(stored, changes)).where(
        "revenue <> 0"
    )
    restated = movements.restatement(stored, changes).where(
        "year > 0 AND restated_revenue <> 0"
    )
    expected = collect_rows(merged.select("year", "month", "revenue"))
    assert_same_rows(restated.select("year", "month", "restated_revenue"), expected)


def test_a_spike_and_an_outage_are_unusual_but_busy_weekends_are_not(spark):
    days = [date(2023, 1, 2) + timedelta(days=n) for n in range(70)]
    units = {day: 10 if day.weekday() >= 5 else 2 for day in days} | {
        days[58]: 5,
        days[59]: 4,
    }
    del units[days[64]]
    sales = create_df(
        spark, [Sale(quantity=n, date=day.isoformat()) for day, n in units.items()]
    )
    assert sorted(collect_rows(periods.detect_daily_anomalies(sales))) == [
        ("Lighting", days[58], 50.0, 20.0, 20.0, "high"),
        ("Lighting", days[64], 0.0, 20.0, 20.0, "low"),
    ]


def test_a_vast_basket_of_one_off_products_still_counts(spark):
    one_offs = [Sale(1, "Reseller", f"Lot {n}") for n in range(100_000)]
    pairs_bought = [
        Sale(1, name, product) for name in ("Reseller", "A", "B") for product in "XY"
    ]
    sales = create_df(spark, [*one_offs, *pairs_bought, Sale(1, "C", "Rarity")])
    assert_same_rows(baskets.frequent_product_pairs(sales), [("X", "Y", 3, 4 / 3)])
    assert_same_rows(baskets.families(sales), [("X", "Y", "X", 2), ("Y", "X", "X", 2)])


def test_a_vast_basket_is_ranked_without_listing_its_links(spark):
    n = 20_000
    lots = [Sale(1, "Reseller", f"Lot {number}") for number in range(n - 1)]
    sales = create_df(
        spark, [*lots, Sale(1, "Reseller", "X"), Sale(1, "A", "X"), Sale(1, "A", "Y")]
    )
    links, cliques = baskets.Baskets.of(sales).links_and_cliques()
    assert (links.count(), cliques.count()) == (1, n)

    ranks = baskets.product_page_rank(sales, steps=1, damping=1.0)
    received = {
        "X": (n, 2),
        "Y": (1, 1 / n),
        "Lot 7": (n - 1, (n - 2) / (n - 1) + 1 / n),
    }
    assert_same_rows(
        ranks.where(col("product").isin(*received)),
        [(name, partners, got / (n + 1)) for name, (partners, got) in received.items()],
    )


def test_the_numbers_up_to_a_thousand(spark):
    rows = [(None, None), *(("AB"[n % 2], n) for n in range(1, 1001))]
    numbers = create_df(spark, rows, KEYED_VALUES)
    assert collect_rows(pairs.grand_total(numbers)) == [(500500, 1000)]
    means = pairs.smallest_keys(pairs.mean_by_key(numbers))
    assert collect_rows(means) == [("A", 501.0), ("B", 500.0), (None, None)]


def test_the_predicted_balance_is_that_of_a_real_repartition(spark, awkward_dir):
    predicted = get_all_plans()["customer_partition_balance"](spark, awkward_dir)
    shuffled = TRANSACTIONS.load(spark, awkward_dir).repartition(10, "customer_id")
    sizes = quality.partition_sizes(shuffled)
    assert_same_rows(predicted.select("partition", "row_count"), collect_rows(sizes))
    keys = [n for _, n in collect_rows(shuffled.groupBy("customer_id").count())]
    overall = predicted.agg(F.sum("distinct_keys"), F.max("largest_key_rows"))
    assert collect_rows(overall) == [(len(keys), max(keys))]


def test_the_balance_lists_empty_partitions_too(spark):
    balance = quality.shuffle_partition_sizes(
        create_df(spark, [Sale(), Sale()]), "customer_id", 10
    )
    assert sorted(row[0] for row in collect_rows(balance)) == list(range(10))
    assert sorted(row[1:] for row in collect_rows(balance)) == [(0, 0, 0)] * 9 + [
        (2, 1, 2)
    ]


def test_hot_products_and_null_ids_stay_out_of_joins_that_cannot_broadcast(
    spark, configure
):
    configure(
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    configure({"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"})
    sales = create_df(
        spark, [Sale(1), Sale(1, "B"), *(Sale(None, f"C{n}") for n in range(5000))]
    )
    changes = create_df(spark, [make_change_row(1, 0, Sale(1))], CHANGES)
    with shuffled_rows(spark) as shuffles:
        products.profitability(
            sales, create_df(spark, [("Lamp", 4)], PRODUCT_COSTS)
        ).collect()
        assert sum(row.id_conflict for row in flag_id_conflicts(sales).collect()) == 2
        assert len(apply_changes(sales, changes).collect()) == 5001
        assert movements.restatement(sales, changes).first().removed_rows == 2
    assert 0 < max(shuffles) < 100


def test_own_sql_may_use_parameters_terms_and_an_order(spark):
    sales = create_df(spark, [Sale(n, price=0.1, quantity=n) for n in range(1, 5)])
    statement = """
        WITH large AS (SELECT * FROM transactions WHERE quantity >= :least)
        SELECT string(total_amount), month, quarter FROM large ORDER BY quantity DESC;
    """
    answer = sql_view.query(sales, statement, {"least": 3})
    assert collect_rows(answer) == [("0.40", 3, 1), ("0.30", 3, 1)]


def test_own_sql_cannot_change_anything(spark):
    with pytest.raises(ParseException):
        sql_view.query(create_df(spark, [Sale()]), "DROP VIEW transactions")
    assert spark.table(sql_view.VIEW_NAME).count() == 1


def test_rules_may_be_expressions_pandas_functions_or_plain_python(spark):
    def native(cost, price):
        return price - coalesce(cost, lit(0))

    @pandas_udf("double")
    def vectorised(price: pd.Series, cost: pd.Series) -> pd.Series:
        return price - cost.fillna(0)

    @udf("double", useArrow=True)
    def plain(price, cost):
        return price - (cost or 0)

    sales = [Sale(1), Sale(1), Sale(2, product="Unlisted"), Sale(3, product=None)]
    costs = create_df(spark, [("Lamp", 4), ("Unsold", 1)], PRODUCT_COSTS)
    for rule in (native, vectorised, plain):
        result = apply_rule(create_df(spark, sales), rule, costs)
        assert result.columns == [*Sale._fields, rule.__name__]
        assert_same_rows(
            result, [(*s, p) for s, p in zip(sales, [6.0, 6.0, 10.0, 10.0])]
        )


def test_a_lookup_that_would_multiply_rows_is_refused(spark):
    costs = create_df(spark, [("Lamp", 4), ("Lamp", 5)], PRODUCT_COSTS)
    with pytest.raises(ValueError, match="'Lamp' more than once"):
        apply_rule(create_df(spark, [Sale()]), lambda cost: cost, costs)


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("enriched_transactions", " ".join(Sale._fields), 0),
        ("price_tiers", "transaction_id product price", 0),
        ("unit_profit", "transaction_id product price", 0),
        ("price_outliers", "transaction_id product price", 0),
        ("data_quality_check", "price", 1),
        ("recent_electronics_count", "category date", 1),
        ("top_performers", "product price quantity", 1),
        ("top_products_sql", "product category price quantity", 1),
        ("product_profitability", "product price quantity", 2),
        ("customer_segments", "transaction_id customer_id price quantity", 1),
        ("dashboard_kpis", "customer_id price quantity", 2),
        ("segment_tier_mix", "customer_id price quantity", 2),
        ("product_revenue_and_category_mean", "product category price quantity", 2),
        ("report_reconciliation", "customer_id product price quantity date", 2),
        ("late_arrival_report", "received_at payload", 1),
    ],
)
def test_one_scan_of_the_needed_columns_and_few_shuffles(
    spark, small_dir, name, columns, shuffles
):
    plan = get_physical_plan(get_all_plans()[name](spark, small_dir))
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == columns.split()
    assert count_operators(plan, "Exchange") == shuffles


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("recent_electronics_count", "EqualTo(category,Electronics)"),
        ("recent_electronics_count", "GreaterThanOrEqual(date,2023-06-01)"),
        ("product_revenue_above_price", "GreaterThan(price,100.0)"),
    ],
)
def test_filters_reach_the_parquet_reader(spark, small_dir, name, condition):
    (pushed,) = re.findall(
        "PushedFilters: .*", get_physical_plan(get_all_plans()[name](spark, small_dir))
    )
    assert condition in pushed


def test_a_payload_is_parsed_once(spark, small_dir):
    assert (
        get_physical_plan(
            get_all_plans()["late_arrival_report"](spark, small_dir)
        ).count("from_json")
        == 1
    )


@pytest.mark.parametrize(
    "name", ["key_skew_report", "top_words_per_file", "top_products_per_category_month"]
)
def test_groups_are_cut_to_their_top_before_the_shuffle(spark, small_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_physical_plan(get_all_plans()[name](spark, small_dir)),
    )


def test_ranking_all_customers_gathers_only_the_sums_of_slices(spark, small_dir):
    ranked = customers.revenue_concentration(TRANSACTIONS.load(spark, small_dir))
    (gathered,) = re.findall(
        r"Input .*\nArguments: SinglePartition", get_physical_plan(ranked)
    )
    assert "_part" in gathered and "customer_id" not in gathered
