"""Test each plan against its SQL definition on realistic, edge-case, all-null and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_matches_sql, executed_plans
from tests.shop import Sale, write_tables
from tillroll.plans.catalogue import get_all_plans, load_sql_definitions
from tillroll.reports import baskets
from tillroll.sources.tables import TRANSACTIONS

PLANS = get_all_plans()
DEFINITIONS = load_sql_definitions()
FORBIDDEN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
FIXED_ROW_COUNTS = {"customer_partition_balance": 10, "input_schema_check": 28}


def find_forbidden_plans(plans):
    assert plans
    return [
        plan
        for plan in plans
        if any(operator in plan for operator in FORBIDDEN_OPERATORS)
    ]


def compare(spark, data_dir, name):
    assert_matches_sql(PLANS[name](spark, data_dir), DEFINITIONS[name], data_dir)


@pytest.fixture(
    scope="module", params=["small_dir", "awkward_dir", "blank_dir", "empty_dir"]
)
def comparisons(spark, request):
    """Return futures for the selected comparisons, run concurrently as query planning dominates.

    Also check all executed plans for forbidden operators, even those before a write or checkpoint.
    """
    data_dir = request.getfixturevalue(request.param)
    selected_tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    names = sorted({test.callspec.params["name"] for test in selected_tests})
    with executed_plans(spark) as plans, ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(compare, spark, data_dir, name) for name in names}
    assert find_forbidden_plans(plans) == []
    return futures


@pytest.mark.parametrize("name", [name for name in PLANS if name in DEFINITIONS])
def test_plan_matches_sql_definition(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("month", ["0001-01", "1582-10", "9999-12"])
@pytest.mark.parametrize(
    "name", ["daily_category_revenue", "customer_rfm_scores", "monthly_customer_flow"]
)
def test_plan_handles_extreme_dates_and_gregorian_cutover(spark, tmp_path, name, month):
    sales = [Sale(day, f"C{day}", date=f"{month}-{day:02d}") for day in (6, 9, 12)]
    data_dir = write_tables(tmp_path, {TRANSACTIONS.name: sales})
    assert_matches_sql(PLANS[name](spark, data_dir), DEFINITIONS[name], data_dir)


@pytest.mark.parametrize("clique_size", [2, 4, 1000])
def test_page_rank_is_independent_of_clique_size_threshold(
    spark, monkeypatch, awkward_dir, clique_size
):
    monkeypatch.setattr(baskets, "CLIQUE_SIZE", clique_size)
    ranks_df = baskets.product_page_rank(TRANSACTIONS.load(spark, awkward_dir))
    assert_matches_sql(ranks_df, DEFINITIONS["anchor_product_rank"], awkward_dir)
