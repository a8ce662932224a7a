"""Tests for readers, writers, versioned tables and sample data."""

import csv
import json
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, isnull

from tests.compare import (
    WORD_COUNTS_SQL,
    assert_matches_sql,
    assert_same_rows,
    query,
    collect_rows,
)
from tests.shop import EDGE_CASE_NAMES, Sale, append_parquet_file, create_df
from tillroll.reports import feed, quality, text
from tillroll.sources import files, formats, samples, workspace
from tillroll.sources.tables import (
    CHANGES,
    FEED,
    TEXT_LINES,
    TRANSACTIONS,
    MissingTableError,
    read_text_files,
)
from tillroll.sources.versioned import KeyedTable


def test_reading_missing_or_partially_written_table_raises(spark, tmp_path):
    with pytest.raises(MissingTableError, match="No shop_transactions table at"):
        TRANSACTIONS.load(spark, str(tmp_path))
    (tmp_path / "stopped" / "_temporary").mkdir(parents=True)
    with pytest.raises(MissingTableError, match="has not been written"):
        TRANSACTIONS.read(spark, str(tmp_path / "stopped"))


@pytest.mark.parametrize("write", [formats.write_parquet, formats.write_csv])
@pytest.mark.parametrize("name", ["notes.txt", ".git", "_drafts"])
def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path, write, name):
    (tmp_path / name).write_text("keep me")
    for path in (tmp_path, tmp_path / name):
        with pytest.raises(files.UnsafePathError):
            write(create_df(spark, [Sale()]), str(path))
    assert (tmp_path / name).read_text() == "keep me"


def test_write_overwrites_output_of_interrupted_write(spark, tmp_path):
    for directory in (tmp_path, tmp_path / "_temporary", tmp_path / "year=2023"):
        append_parquet_file(directory, [Sale(1)])
    formats.write_parquet(create_df(spark, [Sale(2)]), str(tmp_path))
    assert collect_rows(spark.read.parquet(str(tmp_path))) == [Sale(2)]


def test_overlap_check_compares_fully_qualified_paths(spark):
    files.require_disjoint_paths(
        spark, "/shop/sales", "/shop/sales-new", "/shop/sales2/a"
    )
    for overlapping_path in (
        "/shop/sales/",
        "file:/shop/sales",
        "/shop/x/../sales/valid",
        "/shop",
        "/",
    ):
        with pytest.raises(files.UnsafePathError):
            files.require_disjoint_paths(
                spark, "/shop/sales", "/shop/sales-new", overlapping_path
            )


def test_from_rows_uses_schema_column_order(spark):
    fields = dict(sorted(Sale(2)._asdict().items()))
    assert collect_rows(TRANSACTIONS.from_rows(spark, [Sale(1), fields])) == [
        Sale(1),
        Sale(2),
    ]


def test_read_resolves_columns_by_name_and_widens_types(spark, tmp_path):
    source_df = create_df(spark, [Sale()]).withColumn(
        "quantity", col("quantity").cast("int")
    )
    source_df.select(*sorted(source_df.columns)).write.parquet(str(tmp_path / "table"))
    assert collect_rows(TRANSACTIONS.read(spark, str(tmp_path / "table"))) == [Sale()]


def test_csv_round_trips_special_characters_with_spark_and_python_readers(
    spark, tmp_path
):
    rng = random.Random(4)
    special_chars = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "a",
        "限",
        "🙂",
    ]
    texts = [None, "null", "\\N", '""', *special_chars, *EDGE_CASE_NAMES, "x" * 50_000]
    texts += [
        "".join(rng.choices(special_chars, k=rng.randint(2, 6))) for _ in range(2000)
    ]
    sales = [Sale(2**62 + n, t, t, t, 12345678.91, -n, t) for n, t in enumerate(texts)]
    sales += [Sale(*[None] * 7)] * 2

    assert formats.write_csv(
        create_df(spark, sales), str(tmp_path), rows_per_file=100
    ) == len(sales)
    assert_same_rows(formats.read_csv(spark, str(tmp_path), TRANSACTIONS.schema), sales)
    products = []
    for file in tmp_path.glob("*.csv"):
        with file.open(encoding="utf-8", newline="") as csv_file:
            products += [row["product"] for row in csv.DictReader(csv_file)]
    assert sorted(products) == sorted(sale.product or "" for sale in sales)


def test_csv_distinguishes_null_from_empty_string(spark, tmp_path):
    formats.write_csv(create_df(spark, [Sale(1, None, "", price=None)]), str(tmp_path))
    (file,) = tmp_path.glob("*.csv")
    assert file.read_text().splitlines()[1] == '1,,"",Lighting,,1,2023-03-15'


def test_write_json_object_overwrites_without_leaving_temp_files(spark, tmp_path):
    path = tmp_path / "new" / "figures.json"
    for payload in ({"a": 1, "b": "ø"}, {"a": 2}):
        formats.write_json_object(spark, payload, str(path))
        assert json.loads(path.read_text()) == payload
    assert {file.name for file in path.parent.iterdir()} <= {
        "figures.json",
        ".figures.json.crc",
    }
    assert collect_rows(formats.read_json_object(spark, str(path), "a long")) == [(2,)]


def test_counts_are_exact_after_task_retries(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    source_df = TRANSACTIONS.read(
        spark, append_parquet_file(tmp_path / "in", [Sale(), Sale(price=-1.0)] * 50)
    )
    flaky_df = source_df.mapInArrow(fail_first_attempt, source_df.schema)
    assert formats.write_parquet(flaky_df, str(tmp_path / "out")) == 100
    assert collect_rows(quality.count_invalid_prices(flaky_df)) == [(100, 50, 0)]


def test_counts_words_in_plain_text_files(spark, awkward_dir, tmp_path):
    file_contents = query(
        awkward_dir, "SELECT file_name, list(value) FROM text_lines GROUP BY 1"
    )
    for name, lines in file_contents:
        (tmp_path / name).write_text("\r\n".join(line or "" for line in lines), "utf-8")
    counts_df = text.word_counts(read_text_files(spark, str(tmp_path)))
    assert_matches_sql(counts_df, WORD_COUNTS_SQL, awkward_dir)


def test_intermediate_results_use_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Path(workspace.unique_folder_path(spark, "job")).parent == Path(
        checkpoint_dir
    )
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    workspace.checkpoint(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_keyed_table_upserts_and_deletes_match_dict_semantics(spark, tmp_path):
    def create_batch_df(rows):
        return create_df(spark, rows).select(
            "product", "price", isnull("price").alias("removed")
        )

    rng, root, expected = random.Random(6), str(tmp_path), {}
    table = KeyedTable.declare(
        spark, root, create_batch_df([]).schema, ["product"], merge_every=3
    )
    assert table.read().collect() == []
    for batch_id in range(10):
        prices = {
            key: rng.choice([None, batch_id]) for key in rng.sample([None, *"abcde"], 3)
        }
        for _ in range(1 + batch_id % 2):
            table.upsert(
                create_batch_df([Sale(product=k, price=v) for k, v in prices.items()]),
                batch_id,
            )
        expected |= prices
        expected_rows = [
            (key, price) for key, price in expected.items() if price is not None
        ]
        assert sorted(collect_rows(KeyedTable(spark, root).read()), key=str) == sorted(
            expected_rows, key=str
        )
    assert sorted(path.name for path in tmp_path.glob("*-*")) == [
        *(f"batch-{batch_id:08d}" for batch_id in (6, 7, 8, 9)),
        *(f"snapshot-{batch_id:08d}" for batch_id in (5, 8)),
    ]


def test_keyed_table_reads_previous_version(spark, tmp_path):
    table = KeyedTable.declare(
        spark, str(tmp_path), TRANSACTIONS.schema, ["product"], 2
    )
    for batch_id in range(5):
        table.upsert(create_df(spark, [Sale(batch_id)]), batch_id)
        assert collect_rows(table.read(before=batch_id)) == (
            [Sale(batch_id - 1)] if batch_id else []
        )


def test_keyed_table_ignores_uncommitted_batches_and_retains_other_writers_batches(
    spark, tmp_path
):
    sales_df = create_df(spark, [Sale()])
    KeyedTable.declare(
        spark, str(tmp_path), sales_df.schema, ["transaction_id"]
    ).upsert(sales_df, 0)
    append_parquet_file(tmp_path / "batch-00000001", [Sale(price=99.0)])
    table = KeyedTable(spark, str(tmp_path), merge_every=1)
    assert collect_rows(table.read()) == [Sale()]
    for batch_id in (1, 2, 3):
        table.upsert(sales_df, batch_id)
    assert (tmp_path / "batch-00000000").exists()
    assert not (tmp_path / "batch-00000001").exists()


def test_sample_transactions_are_valid_and_in_range(spark):
    sales_df = samples.sample_transactions(spark)
    assert sales_df.dtypes == create_df(spark, []).dtypes
    violations_df = quality.count_rule_violations(sales_df, samples.sample_costs(spark))
    assert {row.failed for row in violations_df.collect()} == {0}
    rows = [Sale(*row) for row in collect_rows(sales_df)]
    assert {(sale.product, sale.category) for sale in rows} == {
        c[:2] for c in samples.CATALOGUE
    }
    assert {sale.customer_id for sale in rows} == {
        f"CUST{n:04d}" for n in range(1, 101)
    }
    assert len({sale.date for sale in rows if sale.date.startswith("2023")}) == 365
    assert (
        50
        <= min(sale.price for sale in rows)
        < 55
        < 1995
        < max(s.price for s in rows)
        <= 2000
    )


def test_other_samples_match_schemas_and_are_consistent_with_transactions(spark):
    sales_df = samples.sample_transactions(spark, 100)
    feed_df = samples.sample_feed(spark, 30, 100)
    changes_df = samples.sample_changes(spark, 30, 100)
    lines_df = samples.sample_text(spark, 30)
    for df, table in ((feed_df, FEED), (changes_df, CHANGES), (lines_df, TEXT_LINES)):
        assert (
            df.dtypes == create_df(spark, [], table).dtypes and len(df.collect()) == 30
        )
    assert (
        feed.new_transactions(feed.parse_valid_records(feed_df), sales_df).count() == 30
    )
    assert changes_df.join(sales_df, "transaction_id", "left_anti").isEmpty()


def test_samples_depend_on_seed_but_not_parallelism(spark, configure):
    for generate in (samples.sample_transactions, samples.sample_pairs):
        configure({"spark.sql.leafNodeDefaultParallelism": "2"})
        baseline = collect_rows(generate(spark, 500, seed=1))
        configure({"spark.sql.leafNodeDefaultParallelism": "7"})
        assert (
            baseline
            == collect_rows(generate(spark, 500, seed=1))
            != collect_rows(generate(spark, 500, seed=2))
        )
