"""Tests of queries on small datasets against hand-calculated results."""

import logging
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, collect_rows
from tests.shop import NEW_YEAR, Sale, make_change_row, create_df, message, write_tables
from tillroll.plans.catalogue import get_all_plans
from tillroll.reports.quality import check_schema
from tillroll.sources.tables import CHANGES, FEED, KEYED_VALUES, TRANSACTIONS

LOW = "Low Value"
MEDIUM = "Medium Value"
HIGH = "High Value"
OTHER_TABLES = {"feed": FEED, "changes": CHANGES, "pairs": KEYED_VALUES}


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(name, sales=(), **other_rows):
        tables = {
            table.name: other_rows.get(key, []) for key, table in OTHER_TABLES.items()
        }
        tables[TRANSACTIONS.name] = sales
        return get_all_plans()[name](spark, write_tables(tmp_path, tables))

    return run_plan


def make_sales(**customers):
    """Build sales from a ``{date: price}`` mapping for each customer."""
    return [
        Sale(1, customer, price=float(price), date=day)
        for customer, prices in customers.items()
        for day, price in prices.items()
    ]


def test_cohort_retention(run):
    sales = make_sales(
        A={"2022-12-31": 1, "2023-02-01": 2, "2023-02-09": 4},
        B={"2022-12-01": 8},
        C={"2023-02-28": 16, "n/a": 32},
    )
    december = date(2022, 12, 1)
    february = date(2023, 2, 1)
    assert_same_rows(
        run("cohort_retention", sales),
        [
            (december, 0, 2, 1.0, 9.0),
            (december, 2, 1, 0.5, 6.0),
            (february, 0, 1, 1.0, 16.0),
        ],
    )


def test_segment_migration(run):
    sales = make_sales(
        A={"2021-05-01": 5000, "2022-05-01": 10000}, B={"2024-01-01": 10000.01}
    )
    assert_same_rows(
        run("segment_migration", sales),
        [
            (2021, LOW, MEDIUM, 1),
            (2022, MEDIUM, "Inactive", 1),
            (2023, "Inactive", HIGH, 1),
        ],
    )


def test_segment_history(run):
    prices = {
        "2023-01-01": 4000,
        "2023-01-02": 1000,
        "2023-01-03": 6000,
        "2023-01-04": -9000,
    }
    first, _, third, fourth = map(date.fromisoformat, prices)
    assert_same_rows(
        run("segment_history", make_sales(A=prices)),
        [
            ("A", first, third, LOW, 4000.0),
            ("A", third, fourth, HIGH, 11000.0),
            ("A", fourth, None, LOW, 2000.0),
        ],
    )


def test_segment_tier_mix(run):
    sales = [
        Sale(1, "A", price=500.0, quantity=11),
        Sale(2, "A"),
        Sale(3, None),
        Sale(4, None),
    ]
    assert_same_rows(
        run("segment_tier_mix", sales),
        [
            (MEDIUM, "Premium", 1, 1, 5500.0),
            (MEDIUM, "Budget", 1, 1, 10.0),
            (LOW, "Budget", 2, 1, 20.0),
            (MEDIUM, "All", 2, 1, 5510.0),
            (LOW, "All", 2, 1, 20.0),
            ("All", "Premium", 1, 1, 5500.0),
            ("All", "Budget", 3, 2, 30.0),
        ],
    )


def test_spend_drops(run):
    sales = make_sales(
        A={"2022-12-01": 100, "2023-01-31": 50, "2023-02-01": 26, "2023-03-01": 26},
        B={"2023-01-15": 8},
    )
    assert_same_rows(
        run("customer_spend_drops", sales),
        [("A", 2023, 1, 50.0, 100.0, -50.0), ("B", 2023, 2, 0.0, 8.0, -100.0)],
    )


def test_rfm_scores(run):
    sales = make_sales(
        A={"2023-01-01": 1, "2023-01-11": 1}, B={"2023-01-08": 9}, C={"2023-01-01": 9}
    )
    assert_same_rows(
        run("customer_rfm_scores", sales),
        [
            ("A", 0, 2, 2.0, 4, 4, 1),
            ("B", 3, 1, 9.0, 2, 1, 2),
            ("C", 10, 1, 9.0, 1, 1, 2),
        ],
    )


def test_month_over_month_returns_totals_and_logs_row_count(run, caplog):
    caplog.set_level(logging.INFO, "tillroll")
    sales = make_sales(
        A={"2023-01-09": 101, "2022-01-09": 200, "2023-02-09": 100, "2022-05-09": 150}
    )
    assert_same_rows(
        run("customer_month_over_month", sales),
        [("A", 1, 301.0, None), ("A", 5, 150.0, 301.0)],
    )
    assert "Wrote 2 rows" in caplog.text


def test_mean_by_key_logs_three_smallest_keys(run, caplog):
    caplog.set_level(logging.INFO, "tillroll")
    run("mean_by_key", pairs=[("D", 9), ("B", 4), ("A", 1), ("C", None), ("A", 2)])
    assert "{'A': 1.5, 'B': 4.0, 'C': None}" in caplog.text


def test_quarter_category_totals(run):
    sales = [
        Sale(1, "A", date="2023-03-31"),
        Sale(None, "A", category=None, price=None, date="2023-01-01"),
        Sale(3, "B", quantity=2, date="2023-04-01"),
    ]
    assert_same_rows(
        run("quarter_category_totals", sales),
        [
            ("category", 2023, 1, "Lighting", 10.0, 1, 1),
            ("category", 2023, 1, None, None, 0, 1),
            ("category", 2023, 2, "Lighting", 20.0, 1, 1),
            ("quarter", 2023, 1, None, 10.0, 1, 1),
            ("quarter", 2023, 2, None, 20.0, 1, 1),
            ("year", 2023, None, None, 30.0, 2, 2),
            ("all", None, None, None, 30.0, 2, 2),
        ],
    )


def test_price_elasticity(run):
    varying_price = [Sale(price=10.0, quantity=4), Sale(price=40.0, quantity=2)]
    fixed_price = [Sale(category="Toys", quantity=quantity) for quantity in (1, 2)]
    other_sales = [Sale(product="Torch", price=900.0, quantity=5), Sale(price=-1.0)]
    assert_same_rows(
        run("price_elasticity", varying_price + fixed_price + other_sales),
        [("Lighting", 3, -0.5), ("Toys", 2, None)],
    )


def test_repeat_purchase_gaps(run):
    prices = dict.fromkeys((f"2023-01-{day:02}" for day in (1, 2, 4, 9, 21)), 1)
    sales = make_sales(A=prices, B={"2023-01-01": 1}) * 2
    assert collect_rows(run("repeat_purchase_gaps", sales)) == [("A", 5, 5.0, 3.5, 12)]


def test_late_arrivals(run):
    prices = {
        "2025-01-31": 1,
        "2025-02-01": 2,
        "2025-02-03": 4,
        "2025-02-04": 8,
        "20250101": 16,
    }
    feed = [
        message(n, sale, datetime(2025, 2, 3, 23))
        for n, sale in enumerate(make_sales(A=prices))
    ]
    assert collect_rows(run("late_arrival_report", feed=feed)) == [
        (date(2025, 2, 3), 4, 2, 3, 1.0)
    ]


def test_abc_classes(run):
    prices = {"Desk": 70.0, "Chair": 20.0, "Lamp": 6.0, "Pen": 4.0, "Refunded": -5.0}
    assert_same_rows(
        run(
            "product_abc_classes",
            [Sale(product=name, price=p) for name, p in prices.items()],
        ),
        [
            ("Desk", 70.0, 1, 0.7, "A"),
            ("Chair", 20.0, 2, 0.9, "A"),
            ("Lamp", 6.0, 3, 0.96, "B"),
            ("Pen", 4.0, 4, 1.0, "C"),
            ("Refunded", -5.0, 5, 1.0, "C"),
        ],
    )


def test_customer_flow_includes_months_without_sales(run):
    sales = make_sales(
        A={"2023-01-31": 1, "2023-02-01": 1}, B={"2023-01-01": 1, "2023-05-01": 1}
    )
    assert sorted(collect_rows(run("monthly_customer_flow", sales))) == [
        (2023, 1, 2, 0, 0, 0),
        (2023, 2, 0, 1, 0, 1),
        (2023, 3, 0, 0, 0, 1),
        (2023, 4, 0, 0, 0, 0),
        (2023, 5, 0, 0, 1, 0),
    ]


def test_feed_audit_distinguishes_duplicates_from_conflicts(run):
    stored = [Sale(1, None, price=0.0), Sale(1, "B"), Sale(1, "B")]
    incoming = [
        Sale(None),
        Sale(1, None, price=-0.0),
        Sale(1),
        Sale(2, None),
        Sale(2, None),
        Sale(2),
    ]
    feed = [(0, NEW_YEAR, 2, None), *map(message, range(1, 7), incoming)]
    assert sorted(collect_rows(run("feed_record_audit", stored, feed=feed))) == [
        (0, 2, "unreadable", None),
        (1, None, "no_id", None),
        (2, 1, "replay", None),
        (3, 1, "stored_conflict", None),
        (4, 2, "new", 4),
        (5, 2, "resend", 4),
        (6, 2, "resend_conflict", 4),
    ]


def test_version_history_orders_by_change_timestamp(run):
    t1, t2, t3 = (NEW_YEAR + timedelta(hours=hour) for hour in (1, 2, 3))
    corrected = Sale(price=5.0)
    reinstated = Sale(price=7.0)
    changes = [
        make_change_row(9, 1, corrected),
        make_change_row(4, 2, Sale(), cancelled=True),
        make_change_row(5, 3, reinstated),
    ] * 2
    assert_same_rows(
        run("transaction_version_history", [Sale(), Sale(None)], changes=changes),
        [
            (*Sale(), None, None, t1, "correction"),
            (*corrected, 9, t1, t2, "cancellation"),
            (*reinstated, 5, t3, None, None),
            (*Sale(None), None, None, None, None),
        ],
    )


def test_schema_check_distinguishes_all_null_from_missing_columns(spark, run):
    sales = create_df(spark, [Sale(customer_id=None, product="", price=None)] * 2)
    input_df = sales.drop("date").withColumn("PRICE", col("price").cast("float"))
    results = {
        row[0]: row[1:] for row in collect_rows(check_schema(input_df, TRANSACTIONS))
    }
    assert [results[name] for name in ("customer_id", "product", "price", "date")] == [
        ("ok", False, 2, 2),
        ("ok", False, 2, 0),
        ("wrong_type", False, 2, 2),
        ("missing", False, 2, None),
    ]
    accepted = (
        run("input_schema_check", [Sale()])
        .filter("accepted")
        .groupBy("table_name")
        .count()
    )
    assert_same_rows(accepted, [(TRANSACTIONS.name, 7), (CHANGES.name, 7)])
