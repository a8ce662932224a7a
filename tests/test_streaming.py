"""Tests that streaming results match batch results across micro-batch boundaries and restarts."""

import random
import re
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import (
    WORD_COUNTS_SQL,
    assert_matches_sql,
    executed_plans,
    collect_rows,
)
from tests.shop import (
    NEW_YEAR,
    MALFORMED_PAYLOADS,
    Sale,
    append_parquet_file,
    make_edge_case_tables,
    make_change_row,
    create_df,
    message,
    write_tables,
)
from tillroll.plans.catalogue import get_all_plans, load_sql_definitions
from tillroll.sources.tables import (
    CHANGES,
    FEED,
    PRODUCT_COSTS,
    TRANSACTIONS,
    stream_text_files,
)
from tillroll.streaming import ingest, sales
from tillroll.streaming.runner import STATE_SETTINGS, StreamJob, await_queries
from tillroll.streaming.text import start_word_count

STREAMS = {
    name: plan for name, plan in get_all_plans().items() if name.startswith("stream_")
}


def remove_last_commit(job_dir):
    """Delete each query's latest commit log entry to simulate a crash between write and commit."""
    commit_dirs = list(Path(job_dir).glob("progress/*/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_batch_id = max(
            int(file.name) for file in commit_dir.iterdir() if file.name.isdigit()
        )
        (commit_dir / str(last_batch_id)).unlink()
        (commit_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "start", [ingest.start_ingest, sales.start_kpis, sales.start_daily_category_sales]
)
def test_duplicates_are_aggregated_before_shuffle_and_parsed_once(
    spark, tmp_path, capsys, start
):
    input_dir = append_parquet_file(
        tmp_path / "in", [message(n, Sale()) for n in range(50)], FEED
    )
    query = start(
        FEED.stream(spark, input_dir), StreamJob(spark, str(tmp_path / "job"))
    )
    await_queries(query)
    query.explain()
    plan = capsys.readouterr().out
    assert "partial_" in plan.rpartition("Exchange")[2]
    assert plan.count("FileScan") == plan.count("from_json") == 1
    assert query.lastProgress.numInputRows == 50


def test_batch_replay_is_idempotent_after_compaction(spark, awkward_dir, tmp_path):
    rows = make_edge_case_tables()[FEED.name]
    input_dir = str(tmp_path / "inbox")
    job = StreamJob(spark, str(tmp_path / "job"), merge_every=2)
    for file_indices in (range(4), [4]):
        for file_index in file_indices:
            append_parquet_file(input_dir, rows[file_index::5], FEED)
        stream_df = FEED.stream(spark, input_dir, files_per_batch=1)
        await_queries(sales.start_daily_category_sales(stream_df, job))
        remove_last_commit(job.folder)
    assert Path(job.path("result/snapshot-00000003")).exists()
    assert not Path(job.path("result/batch-00000000")).exists()
    assert_matches_sql(
        job.result(), load_sql_definitions()["stream_daily_category_sales"], awkward_dir
    )


def test_word_counts_update_as_files_arrive(spark, awkward_dir, tmp_path):
    lines = [line or "" for *_, line in make_edge_case_tables()["text_lines"]]
    input_dir = tmp_path / "inbox"
    job = StreamJob(spark, str(tmp_path / "job"))
    input_dir.mkdir()
    for file_indices in ((0, 1), (2,)):
        for file_index in file_indices:
            (input_dir / f"{file_index}.txt").write_text(
                "\n".join(lines[file_index::3]), "utf-8"
            )
        await_queries(
            start_word_count(
                stream_text_files(spark, str(input_dir), files_per_batch=1), job
            )
        )
        remove_last_commit(job.folder)
    assert_matches_sql(job.result(), WORD_COUNTS_SQL, awkward_dir)


def test_change_stream_inserts_updates_deletes_and_reinserts_rows(spark, tmp_path):
    input_dir = append_parquet_file(tmp_path / "inbox", [], CHANGES)
    job = StreamJob(spark, str(tmp_path / "job"), interval="50 milliseconds")
    query = ingest.start_change_upserts(CHANGES.stream(spark, input_dir), job)
    try:
        for change, expected_prices in (
            (make_change_row(1, 1, Sale(price=1.0)), [1.0]),
            (make_change_row(2, 1, Sale(price=2.0)), [2.0]),
            (make_change_row(3, 5, Sale(), cancelled=True), []),
            (make_change_row(4, 4, Sale(price=4.0)), []),
            (make_change_row(5, 6, Sale(price=6.0)), [6.0]),
        ):
            append_parquet_file(tmp_path / "draft", [change], CHANGES)
            (tmp_path / "draft" / "part-0.parquet").rename(
                f"{input_dir}/{change[0]}.parquet"
            )
            query.processAllAvailable()
            assert [row.price for row in job.result().collect()] == expected_prices
    finally:
        query.stop()


def test_micro_batch_writes_only_affected_customers(spark, tmp_path):
    history_dir = append_parquet_file(
        tmp_path / "stored", [Sale(n, f"CUST{n:04d}") for n in range(50)]
    )
    input_dir = str(tmp_path / "inbox")
    job = StreamJob(spark, str(tmp_path / "job"))
    for record_id in range(2):
        append_parquet_file(input_dir, [message(record_id, Sale(price=3000.0))], FEED)
        history_df = TRANSACTIONS.read(spark, history_dir)
        await_queries(
            sales.start_customer_segments(
                FEED.stream(spark, input_dir), history_df, job
            )
        )
    assert job.result().count() == 50
    last_batch_df = spark.read.parquet(job.path("result/batch-00000001"))
    assert collect_rows(last_batch_df) == [("CUST0001", 6010.0, 3, "Medium Value")]


def test_updated_costs_apply_only_to_later_sales(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job = StreamJob(spark, str(tmp_path / "job"))
    for cost in (4, 9):
        append_parquet_file(
            input_dir, [message(cost, Sale(price=10.1, quantity=2))], FEED
        )
        costs_df = create_df(spark, [("Lamp", cost)], PRODUCT_COSTS)
        await_queries(
            sales.start_product_profit(FEED.stream(spark, input_dir), costs_df, job)
        )
    assert collect_rows(job.result()) == [("Lamp", 4, 40.4, 14.4)]


def test_ingest_quarantines_malformed_records_exactly_once(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        STREAMS["stream_transaction_ingest"](spark, awkward_dir, str(tmp_path))
        remove_last_commit(tmp_path)
    rejects_df = spark.read.parquet(str(tmp_path / ingest.REJECTS_TABLE)).drop("batch")
    assert sorted(collect_rows(rejects_df)) == list(
        enumerate(MALFORMED_PAYLOADS, start=1000)
    )


def test_streams_aggregate_large_quantities_without_overflow_errors(spark, tmp_path):
    messages = [message(n, Sale(n, quantity=2**62)) for n in (1, 2)]
    messages.append(message(3, Sale(price=1e300, quantity=0)))
    data_dir = write_tables(tmp_path, {FEED.name: messages})
    for name, column in {
        "stream_dashboard_kpis": "total_revenue",
        "stream_daily_category_sales": "total_sales",
        "stream_customer_segments": "total_spend",
        "stream_product_profit": "profit",
        "stream_weekly_top_products": "revenue",
    }.items():
        assert STREAMS[name](spark, data_dir).first()[column] == 10.0 * 2**63


def test_profit_keeps_cent_precision_with_large_running_totals(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    job = StreamJob(spark, str(tmp_path / "job"))
    costs_df = create_df(spark, [("Lamp", 7)], PRODUCT_COSTS)
    for record_id, quantity in enumerate((10**17 + 1, -(10**17))):
        append_parquet_file(
            input_dir, [message(record_id, Sale(price=10.01, quantity=quantity))], FEED
        )
        await_queries(
            sales.start_product_profit(FEED.stream(spark, input_dir), costs_df, job)
        )
    assert collect_rows(job.result()) == [("Lamp", 1, 10.01, 3.01)]


def test_single_day_batch_scans_thirteen_days_of_totals(spark, configure, tmp_path):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    input_dir = str(tmp_path / "inbox")
    job = StreamJob(spark, str(tmp_path / "job"))
    for day_offsets in (range(60), [20]):
        append_parquet_file(
            input_dir,
            [message(n, Sale(), NEW_YEAR + timedelta(days=n)) for n in day_offsets],
            FEED,
        )
        with executed_plans(spark) as plans:
            await_queries(sales.start_top_products(FEED.stream(spark, input_dir), job))
    scans = re.findall("FileScan .*daily_revenue.*", "".join(plans))
    pushed_filters = (
        "GreaterThanOrEqual(day,2025-01-15), LessThanOrEqual(day,2025-01-27)"
    )
    assert scans and all(pushed_filters in scan for scan in scans)
    assert job.result().filter("revenue = 80").count() == 7


def test_ingest_deduplicates_positive_and_negative_zero_prices(spark, tmp_path):
    messages = [message(1, Sale(price=0.0)), message(2, Sale(price=-0.0))]
    job = StreamJob(spark, str(tmp_path / "job"))
    await_queries(
        ingest.start_ingest(
            FEED.stream(spark, append_parquet_file(tmp_path / "in", messages, FEED)),
            job,
        )
    )
    assert collect_rows(ingest.read_ingested(job)) == [Sale(price=0.0)]


def test_query_failure_stops_other_queries_and_restores_config(spark, tmp_path):
    def fail(*_):
        raise RuntimeError("disk full")

    feed_df = FEED.stream(
        spark, append_parquet_file(tmp_path / "in", [message(1, Sale())], FEED)
    )
    job = StreamJob(spark, str(tmp_path / "job"), interval="1 second")
    healthy_query = job.start(feed_df.writeStream.format("noop"), "healthy")
    with pytest.raises(StreamingQueryException, match="disk full"):
        await_queries(
            healthy_query, job.start(feed_df.writeStream.foreachBatch(fail), "failing")
        )
    assert not healthy_query.isActive
    assert [spark.conf.get(key, None) for key in STATE_SETTINGS] == [None] * len(
        STATE_SETTINGS
    )
