"""Tests that incremental store updates match a full rebuild and their cost scales with batch size."""

from collections import defaultdict
from pathlib import Path

import pytest

from tests.compare import assert_same_rows, held_rows, collect_rows, shuffled_rows
from tests.shop import (
    NEW_YEAR,
    Sale,
    append_parquet_file,
    make_change_row,
    create_df,
    message,
    write_tables,
)
from tillroll.jobs import ingest, store
from tillroll.jobs.store import SourceChangedError, TransactionStore, update_store
from tillroll.operators.lookups import BROADCAST_LIMIT_SETTING
from tillroll.plans import storage
from tillroll.sources.sizing import TASK_ROWS_SETTING
from tillroll.sources.tables import CHANGES, FEED, TRANSACTIONS

INITIAL_SALES = [
    Sale(1),
    Sale(1),
    Sale(2, date="2023-01-05"),
    Sale(3, date="n/a"),
    Sale(None),
    Sale(None),
]
# Each batch is (feed sales by record ID, change rows). The last batch includes a stale change.
INCREMENTAL_BATCHES = [
    (
        {1: Sale(4, "B"), 2: Sale(1, price=99.0), 3: Sale(None)},
        [
            make_change_row(1, 5, Sale(1, price=5.0, date="2023-04-01")),
            make_change_row(2, 1, Sale(6), True),
        ],
    ),
    (
        {
            4: Sale(4, quantity=7),
            5: Sale(5, date="2025-01-01"),
            6: Sale(6),
            7: Sale(-9),
        },
        [
            make_change_row(3, 2, Sale(2), cancelled=True),
            make_change_row(4, 2, Sale(7)),
        ],
    ),
    (
        {8: Sale(2), 9: Sale(2**62)},
        [
            make_change_row(5, 4, Sale(1, price=1.0)),
            make_change_row(6, 3, Sale(5, "C")),
            make_change_row(4, 2, Sale(7)),
        ],
    ),
]


def reference_snapshot(batches):
    appended, latest_changes = {}, {}
    for _, sale in sorted(
        item for feed_sales, _ in batches for item in feed_sales.items()
    ):
        if sale.transaction_id not in {
            existing.transaction_id for existing in INITIAL_SALES
        }:
            appended.setdefault(sale.transaction_id, sale)
    changes = (row for _, changes in batches for row in changes)
    for _, _, cancelled, *sale in sorted(changes, key=lambda row: (row[1], row[0])):
        latest_changes[sale[0]] = None if cancelled else Sale(*sale)
    unchanged = [
        sale
        for sale in (*INITIAL_SALES, *appended.values())
        if sale.transaction_id not in latest_changes
    ]
    return unchanged + list(filter(None, latest_changes.values()))


def reference_monthly_totals(sales):
    sales_by_month = defaultdict(list)
    for sale in sales:
        month = (
            (None, None)
            if sale.date == "n/a"
            else (int(sale.date[:4]), int(sale.date[5:7]))
        )
        sales_by_month[month].append(sale)
    for month, month_sales in sales_by_month.items():
        non_null_id_count = sum(sale.transaction_id is not None for sale in month_sales)
        revenue = sum(sale.price * sale.quantity for sale in month_sales)
        yield *month, len(month_sales), non_null_id_count, revenue, len(
            {sale.customer_id for sale in month_sales}
        )


def create_batch_dfs(spark, feed_sales, changes):
    messages = [message(*record) for record in feed_sales.items()]
    return create_df(spark, messages, FEED), create_df(spark, changes, CHANGES)


def list_data_files(directory):
    return set(Path(directory).rglob("part-*"))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_table_and_totals_match_full_rebuild_after_each_batch(spark, tmp_path, order):
    source_dir = append_parquet_file(tmp_path / "source", INITIAL_SALES)
    store_dir = str(tmp_path / "store")
    batches = []
    for batch_index in order:
        batches.append(INCREMENTAL_BATCHES[batch_index])
        txn_store = update_store(
            spark, source_dir, store_dir, *create_batch_dfs(spark, *batches[-1])
        )
        assert_same_rows(txn_store.transactions(), reference_snapshot(batches))
        assert_same_rows(
            txn_store.monthly_totals().drop("added_rows"),
            reference_monthly_totals(reference_snapshot(batches)),
        )
    files_before = list_data_files(store_dir)
    update_store(
        spark, source_dir, store_dir, *create_batch_dfs(spark, *INCREMENTAL_BATCHES[0])
    )
    assert list_data_files(store_dir) == files_before
    rejects_df = spark.read.parquet(f"{store_dir}/{store.REJECTS}")
    assert collect_rows(rejects_df.select("record_id", "reason")) == [(3, "missing_id")]


@pytest.mark.parametrize(
    "step, noted", [("write_parquet", 0), ("replace_partitions", 1)]
)
def test_interrupted_update_leaves_table_consistent_and_completes_on_retry(
    spark, tmp_path, step, noted
):
    source_dir = append_parquet_file(tmp_path / "source", INITIAL_SALES)
    store_dir = str(tmp_path / "store")
    update_store(spark, source_dir, store_dir)
    batch_dfs = create_batch_dfs(spark, *INCREMENTAL_BATCHES[0])
    original_write = getattr(store, step)

    def fail_after_partial_write(df, *args):
        original_write(df.limit(1), *args)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store, step, fail_after_partial_write)
        update_store(spark, source_dir, store_dir, *batch_dfs)
    assert_same_rows(
        TransactionStore(spark, store_dir).transactions(),
        reference_snapshot(INCREMENTAL_BATCHES[:noted]),
    )
    recovered_store = update_store(spark, source_dir, store_dir, *batch_dfs)
    expected = reference_snapshot(INCREMENTAL_BATCHES[:1])
    assert_same_rows(recovered_store.transactions(), expected)
    assert_same_rows(
        recovered_store.monthly_totals().drop("added_rows"),
        reference_monthly_totals(expected),
    )


def test_small_batch_shuffles_few_rows_and_rewrites_only_affected_partitions(
    spark, configure, tmp_path
):
    sales = [
        Sale(n, f"C{n}", date=f"2023-{1 + n // 1000:02}-10") for n in range(12_000)
    ]
    source_dir = append_parquet_file(tmp_path / "source", sales)
    store_dir = tmp_path / "store"
    txn_store = TransactionStore(spark, str(store_dir), rows_per_range=3000)
    txn_store.follow(source_dir)
    assert len(txn_store.refresh_totals()) == 12
    files_before = list_data_files(store_dir)
    for file in list_data_files(store_dir / store.TABLE / "id_range=3"):
        file.write_text("made up for the test: reading this file would fail")

    configure(
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    feed_sales = {1: Sale(20_000, date="2024-01-01"), 2: sales[5]}
    with shuffled_rows(spark) as shuffle_row_counts:
        txn_store.deliver(
            *create_batch_dfs(
                spark, feed_sales, [make_change_row(1, 0, sales[1500], cancelled=True)]
            )
        )
        feed_dir = append_parquet_file(
            tmp_path / "feed", [message(*record) for record in feed_sales.items()], FEED
        )
        ingest.append_new_transactions(
            spark, feed_dir, source_dir, str(tmp_path / "rejects")
        )
    assert 0 < max(shuffle_row_counts) < 20
    assert txn_store.refresh_totals() == [202302, 202401]
    assert {file.parent.name for file in files_before - list_data_files(store_dir)} == {
        "period=202302"
    }


def test_rows_per_task_are_bounded_when_rewriting_table(spark, configure, tmp_path):
    sales = [Sale(n) for n in range(400 * spark.sparkContext.defaultParallelism)]
    for start in range(0, len(sales), 100):
        source_dir = append_parquet_file(
            tmp_path / "source", sales[start : start + 100]
        )
    changes_df = create_df(
        spark, [make_change_row(1, 0, sales[0], cancelled=True)], CHANGES
    )
    configure({TASK_ROWS_SETTING: "100"})
    with held_rows(spark) as task_row_counts, shuffled_rows(
        spark
    ) as shuffle_row_counts:
        txn_store = TransactionStore(spark, str(tmp_path / "store"))
        txn_store.follow(source_dir)
    assert max(task_row_counts) <= 200 and max(shuffle_row_counts) < len(sales) / 10

    original_write = store.replace_partitions

    def spy_replace_partitions(*args):
        with held_rows(spark) as row_counts:
            original_write(*args)
        rewrite_row_counts.extend(row_counts)

    rewrite_row_counts = []
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(store, "replace_partitions", spy_replace_partitions)
        txn_store.deliver(changes=changes_df)
    assert max(rewrite_row_counts) <= 200
    assert_same_rows(txn_store.transactions(), sales[1:])


def test_avoids_small_files_when_each_source_file_spans_all_months(
    spark, configure, tmp_path
):
    sales = [Sale(n, date=f"{2020 + n // 12}-{1 + n % 12:02}-10") for n in range(24)]
    for _ in range(24):
        source_dir = append_parquet_file(tmp_path / "source", sales)
    configure({"spark.sql.files.minPartitionNum": "24"})
    txn_store = TransactionStore(spark, str(tmp_path / "store"))
    txn_store.follow(source_dir)
    assert len(list_data_files(tmp_path / "store" / store.TABLE)) == 24
    assert_same_rows(txn_store.transactions(), sales * 24)


def test_update_queries_share_store_and_sync_with_source(spark, tmp_path):
    tables = {
        TRANSACTIONS.name: [Sale(1)],
        FEED.name: [message(1, Sale(2)), (2, NEW_YEAR, 9, None)],
        CHANGES.name: [make_change_row(1, 5, Sale(1, price=5.0))],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    store_dir = str(tmp_path / "store")
    for _ in range(2):
        assert collect_rows(storage.feed_append_new(spark, data_dir, store_dir)) == [
            Sale(2)
        ]
    storage.transactions_upsert(spark, data_dir, store_dir)

    for sales in ([Sale(3), Sale(None)], [Sale(1), Sale(2, price=20.0), Sale(3)]):
        append_parquet_file(TRANSACTIONS.path(data_dir), sales)
        merged_df = storage.transactions_upsert(spark, data_dir, store_dir)
    expected = [Sale(1, price=5.0), Sale(2, price=20.0), Sale(3), Sale(3), Sale(None)]
    assert_same_rows(merged_df, expected)
    refreshed_df = storage.incremental_trend_refresh(spark, data_dir, store_dir)
    assert collect_rows(refreshed_df) == [(2023, 3, 55.0, 4, 1, 0)]
    with pytest.raises(SourceChangedError):
        update_store(
            spark,
            append_parquet_file(tmp_path / "other", [Sale(8), Sale(9)]),
            store_dir,
        )
