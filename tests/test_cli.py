"""End-to-end CLI tests, from sample data generation to saved reports."""

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.shop import Sale, append_parquet_file, message
from tillroll.cli import main
from tillroll.plans.catalogue import get_all_plans
from tillroll.sources.tables import FEED, TRANSACTIONS

pytestmark = pytest.mark.usefixtures("spark")


def bulk(quantity):
    return quantity >= 3


def test_list_prints_one_line_per_plan(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_plans()
    )


def test_readme_documents_every_plan():
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in get_all_plans() if f"| `{name}` |" not in readme] == []


def test_dashboard_builds_from_sample_data(tmp_path, capsys):
    data_dir = str(tmp_path / "data")
    output_dir = tmp_path / "out"
    assert main(["sample", data_dir, "--rows", "2000", "--customers", "30"]) == 0
    assert main(["dashboard", TRANSACTIONS.path(data_dir), str(output_dir)]) == 0
    assert json.loads(capsys.readouterr().out)["monthly_sales"] == 12
    kpis = json.loads((output_dir / "kpis.json").read_text())
    assert (kpis["total_transactions"], kpis["unique_customers"]) == (2000, 30)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(["sample", data_dir])


def test_reporting_builds_reports_from_feed(tmp_path, capsys):
    feed_dir = append_parquet_file(tmp_path / "feed", [message(1, Sale())], FEED)
    assert main(["reporting", feed_dir, str(tmp_path / "out")]) == 0
    assert json.loads(capsys.readouterr().out)["customer_segments"] == 1


def test_in_place_append_is_idempotent(tmp_path, capsys):
    feed_dir = append_parquet_file(
        tmp_path / "feed", [message(1, Sale(1)), message(2, Sale(2))], FEED
    )
    table_dir = append_parquet_file(tmp_path / "table", [Sale(1)])
    for expected_added in (1, 0):
        assert main(["append", feed_dir, table_dir, str(tmp_path / "rejects")]) == 0
        assert json.loads(capsys.readouterr().out) == {"added": expected_added}


def test_update_applies_feed_to_store_and_validates_schema(tmp_path, capsys):
    feed_dir = append_parquet_file(
        tmp_path / "feed", [message(1, Sale(2, price=2.5))], FEED
    )
    table_dir = append_parquet_file(tmp_path / "table", [Sale(1)])
    assert main(["update", table_dir, str(tmp_path / "store"), "--feed", feed_dir]) == 0
    assert "12.5" in capsys.readouterr().out
    assert main(["update", feed_dir, str(tmp_path / "store")]) == 1
    assert "price (missing)" in capsys.readouterr().err


def test_run_prints_explains_or_saves_results(small_dir, tmp_path, capsys):
    main(
        [
            "run",
            "custom_row_rule",
            small_dir,
            "--rule",
            f"{__name__}:bulk",
            "--rows",
            "1",
        ]
    )
    assert "bulk: boolean" in capsys.readouterr().out
    main(["run", "product_revenue_above_price", small_dir, "--explain", "extended"])
    assert "Optimized Logical Plan" in capsys.readouterr().out
    sql_args = [
        "--statement",
        "SELECT count(DISTINCT quarter) AS quarters FROM transactions",
    ]
    csv_args = ["--save", str(tmp_path), "--format", "csv"]
    main(["run", "adhoc_sql_report", small_dir, *sql_args, *csv_args])
    assert [file.read_text() for file in tmp_path.glob("*.csv")] == ["quarters\n4\n"]


@pytest.mark.parametrize("options", [[], ["--incremental"]])
def test_words_prints_word_counts(tmp_path, capsys, options):
    (tmp_path / "text").mkdir()
    (tmp_path / "text" / "a.txt").write_text("To be, or not to be.")
    assert main(["words", str(tmp_path / "text"), str(tmp_path / "out"), *options]) == 0
    assert "|be  |2    |\n|to  |2    |\n|not |1    |" in capsys.readouterr().out


def test_invalid_arguments_print_concise_errors(tmp_path, capsys):
    assert main(["run", "dashboard_kpis", str(tmp_path)]) == 1
    assert "No shop_transactions table at" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["run", "dashboard_kpis", str(tmp_path), "--output-dir", "out"])
    assert "does not take --output-dir" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["--conf", "spark.master", "list"])
    assert "expected KEY=VALUE" in capsys.readouterr().err


def test_save_refuses_to_overwrite_input_table(tmp_path, capsys):
    table_dir = append_parquet_file(TRANSACTIONS.path(str(tmp_path)), [Sale()])
    assert main(["run", "dashboard_kpis", str(tmp_path), "--save", table_dir]) == 1
    assert "must lie apart" in capsys.readouterr().err


def test_forecast_without_backtest_predicts_future_dates(small_dir, capsys):
    assert main(["run", "daily_sales_forecast", small_dir, "--no-backtest"]) == 0
    stdout = capsys.readouterr().out
    assert "2025-01-" in stdout and "actual_revenue" not in stdout
