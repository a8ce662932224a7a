"""Tests for the corpus query CLI."""

import pytest

from tests.llm.corpus import read_table_rows
from tillroll.llm.__main__ import main


def test_prints_or_saves_query_result(spark, small_dir, tmp_path, capsys):
    main(["license_labels", small_dir])
    assert "base_labels" in capsys.readouterr().out
    main(["fingerprints", small_dir, "--save", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(
        read_table_rows(small_dir)
    )


def test_rejects_table_missing_text_column(spark, tmp_path):
    spark.range(1).toDF("doc_id").write.parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(ValueError, match="lacks text"):
        main(["personal_data", str(tmp_path)])
