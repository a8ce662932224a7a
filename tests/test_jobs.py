"""Tests for batch job outputs, failure recovery and idempotency."""

import json
import threading
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, raise_error

from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    executed_plans,
    held_rows,
    get_physical_plan,
    query,
    collect_rows,
)
from tests.shop import NEW_YEAR, Sale, append_parquet_file, create_df, message
from tillroll.jobs import cleaning, customer_reports, ingest, layouts, reporting
from tillroll.jobs.concurrency import run_concurrently
from tillroll.jobs.dashboard import run_dashboard
from tillroll.jobs.store import update_store
from tillroll.plans.catalogue import load_sql_definitions
from tillroll.sources.files import UnsafePathError
from tillroll.sources.sizing import TASK_ROWS_SETTING
from tillroll.sources.tables import (
    FEED,
    TRANSACTIONS,
    MissingTableError,
    SchemaMismatchError,
)
from tillroll.sources.workspace import cached

# Synthetic feed record with a truncated JSON payload.
MALFORMED_RECORD = (99, NEW_YEAR, 99, '{"price": 1')


def list_data_files(directory):
    return set(Path(directory).rglob("part-*"))


def read_csv_lines(directory):
    (file,) = list_data_files(directory)
    return file.read_text().splitlines()


def with_write_failure(transform):
    """Wrap a transformation so that writing its result fails."""
    return lambda *dfs: transform(*dfs).withColumn(
        "x", raise_error("stopped").cast("int")
    )


def test_dashboard_writes_expected_files(spark, tmp_path):
    sales = [
        Sale(1, "A", "Desk", price=3000.0, quantity=2, date="2023-03-01"),
        Sale(2, None, "Lamp", price=4000.0, date="2022-01-31"),
        Sale(None, "A", "Pen", price=None, date="n/a"),
    ]
    output_dir = tmp_path / "out"
    run_dashboard(
        spark, append_parquet_file(tmp_path / "earlier", [Sale()]), str(output_dir)
    )
    counts = run_dashboard(
        spark, append_parquet_file(tmp_path / "sales", sales), str(output_dir)
    )

    assert counts == {
        "transactions": 3,
        "kpis": 1,
        "top_products": 3,
        "monthly_sales": 2,
        "customer_segments": 2,
    }
    assert json.loads((output_dir / "kpis.json").read_text()) == {
        "total_revenue": 10000.0,
        "total_transactions": 3,
        "unique_customers": 2,
        "avg_order_value": 10000 / 3,
    }
    assert read_csv_lines(output_dir / "top_products") == [
        "product,revenue,units_sold",
        "Desk,6000.0,2",
        "Lamp,4000.0,1",
        "Pen,,1",
    ]
    assert read_csv_lines(output_dir / "monthly_sales") == [
        "month,revenue,transactions,prev_month_revenue,growth_rate",
        "1,4000.0,1,,",
        "3,6000.0,1,4000.0,50.0",
    ]
    assert sorted(read_csv_lines(output_dir / "customer_segments")) == [
        ",4000.0,1,4000.0,Low Value",
        "A,6000.0,1,6000.0,Medium Value",
        "customer_id,total_spend,num_purchases,avg_purchase_value,segment",
    ]


def test_schema_mismatch_reports_columns_and_leaves_dashboard_unchanged(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    invalid_path = str(tmp_path / "wrong")
    run_dashboard(
        spark, append_parquet_file(tmp_path / "sales", [Sale()]), str(output_dir)
    )
    mtimes_before = {file: file.stat().st_mtime_ns for file in output_dir.rglob("*")}
    renamed_df = create_df(spark, [Sale()]).withColumnsRenamed(
        {"price": "unit_price", "date": "DATE"}
    )
    renamed_df.withColumn("quantity", col("quantity").cast("int")).write.parquet(
        invalid_path
    )
    with pytest.raises(
        SchemaMismatchError, match=r": price \(missing\), quantity \(wrong type\)$"
    ):
        run_dashboard(spark, invalid_path, str(output_dir))
    assert {
        file: file.stat().st_mtime_ns for file in output_dir.rglob("*")
    } == mtimes_before
    with pytest.raises(SchemaMismatchError, match="record_id .*received_at .*payload"):
        FEED.stream(spark, invalid_path)


def test_load_feed_overwrites_table_and_keeps_malformed_records(spark, tmp_path):
    table_path = str(tmp_path / "table")
    feed_path = append_parquet_file(
        tmp_path / "feed",
        [message(1, Sale()), message(2, Sale()), MALFORMED_RECORD],
        FEED,
    )
    for _ in range(2):
        assert ingest.load_feed(spark, feed_path, table_path) == {
            "stored": 2,
            "rejected": 1,
        }
    assert collect_rows(ingest.read_valid_records(spark, table_path)) == [
        (1, *Sale()),
        (2, *Sale()),
    ]
    assert collect_rows(ingest.read_rejected_records(spark, table_path)) == [
        (99, MALFORMED_RECORD[-1])
    ]


def test_reporting_builds_all_reports_with_one_parse_and_three_scans(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    stored_dir = str(tmp_path / "stored")
    with executed_plans(spark) as plans:
        reporting.run_reporting(spark, FEED.path(awkward_dir), output_dir)
    plan_text = "".join(plans)
    assert list(
        map(plan_text.count, ("from_json", "FileScan", "InMemoryRelation"))
    ) == [1, 4, 0]
    stored_df = ingest.read_valid_records(
        spark, f"{output_dir}/{reporting.TABLE}"
    ).drop("record_id")
    stored_df.write.parquet(TRANSACTIONS.path(stored_dir))
    for name in reporting.REPORTS:
        assert_matches_sql(
            spark.read.parquet(f"{output_dir}/{name}"),
            load_sql_definitions()[name],
            stored_dir,
        )


def test_append_resumes_interrupted_run_and_is_idempotent(spark, tmp_path):
    sales = [Sale(1, price=99.0), Sale(2), Sale(2, quantity=5), Sale(3), Sale(None)]
    feed_path = append_parquet_file(
        tmp_path / "feed", [*map(message, range(5), sales), MALFORMED_RECORD], FEED
    )
    table_path = append_parquet_file(tmp_path / "table", [Sale(1), Sale(1)])
    rejects_path = str(tmp_path / "rejects")
    # Simulate an interrupted run that had already committed one of its files.
    append_parquet_file(table_path, [Sale(3)])

    assert collect_rows(
        ingest.append_new_transactions(spark, feed_path, table_path, rejects_path)
    ) == [Sale(2)]
    assert (
        collect_rows(
            ingest.append_new_transactions(spark, feed_path, table_path, rejects_path)
        )
        == []
    )
    assert_same_rows(
        TRANSACTIONS.read(spark, table_path), [Sale(1), Sale(1), Sale(2), Sale(3)]
    )
    assert_same_rows(
        spark.read.parquet(rejects_path).select(
            "record_id", "reason", "product", "payload"
        ),
        [
            (4, "missing_id", "Lamp", None),
            (99, "unreadable", None, MALFORMED_RECORD[-1]),
        ],
    )


def test_append_does_not_commit_orphaned_files_from_killed_run(spark, tmp_path):
    feed_path = append_parquet_file(tmp_path / "feed", [message(1, Sale(2))], FEED)
    table_path = append_parquet_file(tmp_path / "table", [Sale(1)])
    # Hadoop stages a finished task's output here until the whole job commits.
    append_parquet_file(
        f"{table_path}/_temporary/0/task_202501010000_0001_m_000000", [Sale(2)]
    )
    (orphaned_file,) = list_data_files(f"{table_path}/_temporary")
    orphaned_file.rename(orphaned_file.with_name("part-leftover.parquet"))
    ingest.append_new_transactions(
        spark, feed_path, table_path, str(tmp_path / "rejects")
    )
    assert_same_rows(TRANSACTIONS.read(spark, table_path), [Sale(1), Sale(2)])


def test_reporting_resumes_after_failure_and_recomputes_when_feed_changes(
    spark, tmp_path
):
    feed_path = append_parquet_file(
        tmp_path / "feed", [message(1, Sale(price=200.0)), MALFORMED_RECORD], FEED
    )
    output_dir = str(tmp_path / "out")
    with pytest.raises(MissingTableError):
        reporting.write_reports(spark, output_dir, ["monthly_trend"])

    report = reporting.REPORTS["top_performers"]
    failing_report = report._replace(build=with_write_failure(report.build))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped"
    ):
        patch.setitem(reporting.REPORTS, "top_performers", failing_report)
        reporting.run_reporting(spark, feed_path, output_dir)
    files_before = list_data_files(output_dir)

    outputs = ["transactions", *reporting.REPORTS]
    assert reporting.run_reporting(spark, feed_path, output_dir) == dict.fromkeys(
        outputs, 1
    )
    assert files_before and files_before < list_data_files(output_dir)
    assert_same_rows(
        reporting.summarise_outputs(spark, output_dir), [(o, 1, 200.0) for o in outputs]
    )

    append_parquet_file(feed_path, [message(2, Sale(price=300.0))], FEED)
    reporting.run_reporting(spark, feed_path, output_dir)
    assert {
        row.revenue for row in reporting.summarise_outputs(spark, output_dir).collect()
    } == {500.0}


def test_read_period_prunes_partitions(spark, tmp_path):
    days = [
        "2022-12-31",
        "2023-11-30",
        "2023-12-01",
        "2024-01-15",
        "2024-01-16",
        "2023-12-32",
    ]
    sales = [Sale(date=day) for day in (*days, None)]
    store_path = tmp_path / "store"
    layouts.store_by_month(
        spark, append_parquet_file(tmp_path / "earlier", [Sale()]), str(store_path)
    )
    assert (
        layouts.store_by_month(
            spark, append_parquet_file(tmp_path / "sales", sales), str(store_path)
        )
        == 7
    )
    assert_same_rows(
        layouts.BY_MONTH.read(spark, str(store_path)).drop("year", "month"), sales
    )
    assert len({file.parent for file in list_data_files(store_path)}) == 5

    for file in list_data_files(store_path / "year=2022"):
        file.write_text("made up for the test: reading this file would fail")
    period_df = layouts.read_period(
        spark, str(store_path), date(2023, 12, 1), date(2024, 1, 15)
    )
    assert_same_rows(period_df.select("date"), [("2023-12-01",), ("2024-01-15",)])
    assert "PartitionFilters" in get_physical_plan(period_df)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_customer_partitions_are_balanced_and_do_not_split_customers(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    store_path = str(tmp_path)
    partition_sizes = layouts.store_by_customer(
        spark, TRANSACTIONS.path(data_dir), store_path
    )
    customers_df = layouts.customer_price_totals(spark, store_path)
    expected_sql = """
        SELECT customer_id, count(*), sum(price::DECIMAL(18, 2))::DOUBLE FROM sales GROUP BY 1
    """
    assert_same_rows(customers_df.drop("group_no"), query(data_dir, expected_sql))
    group_stats = collect_rows(
        customers_df.groupBy("group_no").agg(F.sum("row_count"), count("*"))
    )
    assert partition_sizes == {
        group_no: row_count for group_no, row_count, _ in group_stats
    }
    assert sorted(partition_sizes) == list(range(10))
    assert (
        max(customer_count for *_, customer_count in group_stats)
        <= customers_df.count() / 5
    )


def test_quarantine_returns_counts_and_overwrites_both_tables(spark, tmp_path):
    valid_path = str(tmp_path / "valid")
    rejects_path = str(tmp_path / "refused")
    dirty_path = append_parquet_file(
        tmp_path / "dirty", [Sale(), Sale(price=-1.0, date=None), Sale(date="n/a")]
    )
    assert cleaning.quarantine(spark, dirty_path, valid_path, rejects_path) == {
        "processed": 3,
        "refused": 2,
    }
    reasons_df = spark.read.parquet(rejects_path).select("reason")
    assert_same_rows(reasons_df, zip(["negative_price", "bad_date"]))

    clean_path = append_parquet_file(tmp_path / "clean", [Sale(None, price=0.0)])
    assert cleaning.quarantine(spark, clean_path, valid_path, rejects_path) == {
        "processed": 1,
        "refused": 0,
    }
    assert collect_rows(spark.read.parquet(valid_path)) == [Sale(None, price=0.0)]
    assert spark.read.parquet(rejects_path).isEmpty()


def test_repair_categories_is_idempotent(spark, awkward_dir, tmp_path):
    first_output = str(tmp_path / "once")
    second_output = str(tmp_path / "twice")
    assert not cleaning.repair_categories(
        spark, TRANSACTIONS.path(awkward_dir), first_output
    ).isEmpty()
    assert cleaning.repair_categories(spark, first_output, second_output).isEmpty()
    expected = query(awkward_dir, "SELECT * EXCLUDE (category) FROM shop_transactions")
    assert_same_rows(spark.read.parquet(second_output).drop("category"), expected)


def test_standardise_normalises_spellings_and_is_idempotent(spark, tmp_path):
    sales = [
        Sale(1),
        Sale(2, "cust0001", "lamp", "Lighting ", date="15/03/2023"),
        Sale(3, " CUST0001 ", "Lamp ", "LIGHTING", date="20230315"),
        Sale(4, "", " ", None, date="30/02/2023"),
    ]
    first_output = str(tmp_path / "once")
    second_output = str(tmp_path / "twice")
    cleaning.standardise(
        spark, append_parquet_file(tmp_path / "sales", sales), first_output
    )
    expected = [Sale(1), Sale(2), Sale(3), Sale(4, None, None, None, date="30/02/2023")]
    assert_same_rows(spark.read.parquet(first_output), expected)
    assert cleaning.standardise(spark, first_output, second_output).isEmpty()


def test_standardise_scans_table_twice(spark, awkward_dir, tmp_path):
    with executed_plans(spark) as plans:
        cleaning.standardise(
            spark, TRANSACTIONS.path(awkward_dir), str(tmp_path / "out")
        ).collect()
    assert sum(plan.count("FileScan parquet") for plan in plans) == 2


def test_clean_row_counts_reconcile(spark, tmp_path):
    sales = [
        Sale(1),
        Sale(1, " cust0001", "LAMP ", date="15/03/2023"),
        Sale(1, category="Toys"),
        Sale(2, " ", None, " "),
        *[Sale(3, price=-1.0, date="20230230")] * 2,
    ]
    table_path = append_parquet_file(tmp_path / "in", sales)
    clean_path = tmp_path / "clean"
    rejects_path = tmp_path / "refused"
    for _ in range(2):
        counts = cleaning.clean(spark, table_path, str(clean_path), str(rejects_path))
    assert counts == {
        "read": 6,
        "respelled": 2,
        "moved": 1,
        "merged": 3,
        "clean": 2,
        "refused": 1,
    }
    assert_same_rows(
        TRANSACTIONS.read(spark, str(clean_path)), [Sale(1), Sale(2, "", None, "")]
    )
    assert collect_rows(spark.read.parquet(str(rejects_path))) == [
        (*sales[-1], 2, "negative_price")
    ]


def write_skewed_sales(spark, directory):
    """Write a table in which a third of the rows are identical.

    Return the table path, the unique rows and the count of the duplicated row.
    """
    sales = [Sale(n) for n in range(400 * spark.sparkContext.defaultParallelism)]
    for start in range(0, len(sales), 100):
        table_path = append_parquet_file(
            directory, sales[start : start + 100] + [Sale(0, quantity=2)] * 50
        )
    return table_path, sales, len(sales) // 2


def test_deduplicate_bounds_rows_per_task(spark, configure, tmp_path):
    table_path, sales, duplicate_count = write_skewed_sales(spark, tmp_path / "sales")
    configure({TASK_ROWS_SETTING: "150"})
    with held_rows(spark) as rows_per_task:
        deduplicated_df = cleaning.deduplicate(spark, table_path, str(tmp_path / "out"))
    assert max(rows_per_task) <= 300 + duplicate_count // 50
    expected = [(*sale, 1, sale.transaction_id == 0) for sale in sales]
    assert_same_rows(
        deduplicated_df, [*expected, (*Sale(0, quantity=2), duplicate_count, True)]
    )


def test_clean_bounds_rows_per_task(spark, configure, tmp_path):
    table_path, sales, duplicate_count = write_skewed_sales(spark, tmp_path / "sales")
    configure({TASK_ROWS_SETTING: "150"})
    with held_rows(spark) as rows_per_task:
        counts = cleaning.clean(
            spark, table_path, str(tmp_path / "clean"), str(tmp_path / "refused")
        )
    assert max(rows_per_task) <= 300 + duplicate_count // 50
    assert (counts["clean"], counts["merged"]) == (len(sales) + 1, duplicate_count - 1)


@pytest.mark.parametrize(
    "job",
    [
        cleaning.deduplicate,
        cleaning.repair_categories,
        cleaning.standardise,
        layouts.store_by_month,
        layouts.store_by_customer,
        update_store,
    ],
)
def test_job_does_not_overwrite_its_input(spark, tmp_path, job):
    table_path = append_parquet_file(tmp_path, [Sale()])
    with pytest.raises(UnsafePathError):
        job(spark, table_path, table_path)
    assert collect_rows(TRANSACTIONS.read(spark, table_path)) == [Sale()]


@pytest.mark.parametrize("store", [layouts.store_by_month, layouts.store_by_customer])
def test_skewed_partition_is_written_by_multiple_tasks(
    spark, configure, tmp_path, store
):
    configure(
        {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.files.minPartitionNum": "4",
        }
    )
    for _ in range(4):
        table_path = append_parquet_file(
            tmp_path / "sales", list(map(Sale, range(3000)))
        )
    store(spark, table_path, str(tmp_path / "store"))
    output_files = list_data_files(tmp_path / "store")
    assert len({file.parent for file in output_files}) == 1 and len(output_files) == 4


def test_concurrent_actions_finish_despite_failure_and_inherit_job_group(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def probe_local_properties(name):
        sc.setLocalProperty("own", name)
        barrier.wait()
        return sc.getLocalProperty("spark.jobGroup.id"), sc.getLocalProperty("own")

    actions = {
        "fails": lambda: 1 / 0,
        "a": lambda: probe_local_properties("a"),
        "b": lambda: probe_local_properties("b"),
    }
    results = {}
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        with pytest.raises(ZeroDivisionError):
            results.update(run_concurrently(spark, actions))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == {"a": ("nightly", "a"), "b": ("nightly", "b")}


def test_customer_reports_match_sql_definitions(spark, awkward_dir, tmp_path):
    customer_reports.run_customer_reports(
        spark, TRANSACTIONS.path(awkward_dir), str(tmp_path)
    )
    for name in customer_reports.REPORTS:
        report_df = spark.read.parquet(str(tmp_path / name))
        assert_matches_sql(report_df, load_sql_definitions()[name], awkward_dir)


def test_reports_on_cached_customer_days_do_not_reshuffle_by_customer(
    spark, awkward_dir
):
    customer_days_df = customer_reports.aggregate_customer_days(
        TRANSACTIONS.load(spark, awkward_dir)
    )
    with cached(customer_days_df, fill=True):
        for report in customer_reports.REPORTS.values():
            downstream_plan, *_ = get_physical_plan(
                report(customer_days_df), "simple"
            ).partition("InMemoryRelation")
            assert "hashpartitioning(customer_id" not in downstream_plan
