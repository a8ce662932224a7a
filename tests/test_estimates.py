"""Test that approximate aggregations stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import col, when

from tests.compare import query, collect_rows
from tests.shop import Sale, append_parquet_file, create_df
from tillroll.plans import counting, customers, sales
from tillroll.reports import estimates, text
from tillroll.sources.samples import sample_transactions
from tillroll.sources.tables import TRANSACTIONS


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write a dataset with enough rows and distinct customers to exceed every sketch's capacity."""
    data_dir = str(tmp_path_factory.mktemp("crowded"))
    transactions_df = sample_transactions(spark, 600_000, 400_000, days=500)
    transactions_df.write.parquet(TRANSACTIONS.path(data_dir))
    return data_dir


@pytest.fixture(params=["awkward_dir", "medium_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_frequent_words(estimated, exact):
    total = sum(exact.values())
    estimates_by_word = {word: estimate for word, estimate, _ in estimated}
    assert {row[2] for row in estimated} == {total}
    assert {
        word for word, n in exact.items() if n * 1000 >= total
    } <= estimates_by_word.keys()
    for word, estimate in estimates_by_word.items():
        assert exact[word] * 2000 >= total
        assert abs(estimate - exact[word]) * 2000 <= total


def test_unique_customers_within_relative_error(spark, data_dir):
    exact_sql = """
        SELECT year(day) AS y, month(day) AS m, count(*), count(DISTINCT customer_id)
        FROM purchases GROUP BY ROLLUP (y, m)
    """
    exact = {row[:2]: row[2:] for row in query(data_dir, exact_sql)}
    estimated = collect_rows(customers.approx_unique_customers(spark, data_dir))
    assert len(estimated) == len(exact)
    for level, year, month, row_count, distinct_count in estimated:
        assert level == ("month" if month else "year" if year else "all")
        assert row_count == exact[year, month][0]
        assert distinct_count == pytest.approx(exact[year, month][1], rel=0.03)


def test_amount_quantiles_within_rank_error(spark, data_dir):
    exact_sql = """
        SELECT category, list(amount::DOUBLE ORDER BY amount)
        FROM sales WHERE amount IS NOT NULL GROUP BY category
    """
    exact = dict(query(data_dir, exact_sql))
    estimated = collect_rows(sales.approx_amount_quantiles(spark, data_dir))
    assert len(estimated) == len(exact)
    for category, n, *values in estimated:
        amounts = exact[category]
        assert n == len(amounts) and values == sorted(values)
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert min_rank <= max_rank
            assert (
                min_rank - (0.001 * n + 1) <= quantile * n <= max_rank + (0.001 * n + 1)
            )


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_frequent_words_within_error_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = dict(query(data_dir, "SELECT word, count(*) FROM words GROUP BY word"))
    assert_frequent_words(
        collect_rows(counting.approx_frequent_words(spark, data_dir)), exact
    )


def test_frequent_words_at_threshold_are_found_in_high_cardinality_input(spark):
    id_col = col("id")
    word_col = (
        when(id_col % 1000 == 0, "spread")
        .when(id_col < 502, "early")
        .when(id_col % 2100 == 1, "rare")
        .otherwise(id_col.cast("string"))
    )
    lines_df = spark.range(500_000).select(word_col.alias("value"))
    estimated = collect_rows(estimates.frequent_words(lines_df))
    assert {row[0] for row in estimated} == {"spread", "early"}
    assert_frequent_words(estimated, dict(collect_rows(text.word_counts(lines_df))))


def test_sampled_revenue_within_error_bounds(spark, data_dir):
    exact_sql = """
        SELECT category, count(*), coalesce(sum(amount), 0)::DOUBLE, coalesce(sum(amount ^ 2), 0)
        FROM sales GROUP BY category
    """
    exact = {row[0]: row[1:] for row in query(data_dir, exact_sql)}
    estimated = collect_rows(sales.sampled_category_revenue(spark, data_dir))
    assert len(estimated) == len(exact)
    for category, row_count, sample_rows, estimate in estimated:
        exact_count, revenue, sum_of_squares = exact[category]
        assert row_count == exact_count
        assert abs(sample_rows - exact_count / 10) <= 2 * math.sqrt(exact_count)
        assert abs(estimate - revenue) <= 18 * math.sqrt(sum_of_squares)


def test_duplicates_are_sampled_independently_and_reproducibly_across_splits(
    spark, configure, tmp_path
):
    for _ in range(4):
        append_parquet_file(tmp_path, [Sale()] * 5000)

    def get_sample_size(seed):
        transactions_df = TRANSACTIONS.read(spark, str(tmp_path))
        return (
            estimates.sampled_category_revenue(transactions_df, seed=seed)
            .first()
            .sample_rows
        )

    baseline_size = get_sample_size(1)
    assert baseline_size == pytest.approx(2000, abs=200)
    configure({"spark.sql.files.minPartitionNum": "1"})
    assert get_sample_size(1) == baseline_size != get_sample_size(2)


def test_empty_customer_id_is_counted(spark):
    sketches_df = estimates.monthly_customer_sketches(
        create_df(spark, [Sale(customer_id="")])
    )
    assert {
        row.unique_customers
        for row in estimates.unique_customers(sketches_df).collect()
    } == {1}
