"""End-to-end tests for the corpus pipeline. The insults and email address are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from tests.compare import executed_plans, collect_rows
from tests.llm.corpus import (
    replace_random_words,
    create_documents_df,
    library_ids,
    make_edge_case_rows,
    generate_text,
)

QUESTION = generate_text("question", 25)
PLANTED_ROWS = [
    (20, generate_text("insulting", 200) + " You 1d10t, m0r0n, cretin!" * 3),
    (21, generate_text("insulting", 200)),
    (22, generate_text("original", 200)),
    (23, replace_random_words(generate_text("original", 200), 1, 2)),
    (24, f"{generate_text('leaky', 500)} {QUESTION}"),
    (25, "Write to someone@mail.example.com today."),
]


def write_data_dir(spark, data_dir, rows):
    tables = {
        "documents": create_documents_df(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": spark.createDataFrame(
            [(20, 1), (21, 0), (22, None)], "doc_id long, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION), (2, None)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_chains_stages_and_resumes_after_failure(spark, tmp_path, monkeypatch):
    data_dir = write_data_dir(
        spark, tmp_path / "in", make_edge_case_rows() + PLANTED_ROWS
    )
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(corpus_pipeline, "training_sequences", lambda docs: 1 / 0)
        corpus_pipeline.run(spark, data_dir, str(output_dir))
    files_before_resume = set(output_dir.rglob("part-*"))
    sequences = (
        corpus_pipeline.run(spark, data_dir, str(output_dir))
        .orderBy("sequence_id")
        .collect()
    )
    assert files_before_resume < set(output_dir.rglob("part-*"))

    source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_dfs = [
        spark.read.parquet(str(path)) for path in sorted(output_dir.glob("?-*"))[:-1]
    ]
    assert all(df.dtypes == source_df.dtypes for df in stage_dfs)
    id_dfs = [df.select("doc_id") for df in (source_df, *stage_dfs)]
    dropped_ids = [
        collect_rows(a.exceptAll(b).orderBy("doc_id"))
        for a, b in zip(id_dfs, id_dfs[1:])
    ]
    assert dropped_ids == [[(20,)], [(None,), (2,), (6,), (23,)], [(24,)], []]
    changed_df = (
        stage_dfs[3].exceptAll(stage_dfs[2]).select("doc_id", "text", "n_chars")
    )
    assert collect_rows(changed_df) == [(25, "Write to <EMAIL> today.", 23)]

    packed = np.concatenate(
        [np.frombuffer(row.ids, "<u4")[: row.n_tokens] for row in sequences]
    )
    lengths = [p.doc_tokens for row in sequences for p in row.pieces if p.start == 0]
    documents = [ids.tolist() for ids in np.split(packed, np.cumsum(lengths)[:-1])]
    assert sorted(documents) == sorted(
        library_ids(row.text) + [1] for row in stage_dfs[3].collect()
    )


def test_rerun_recomputes_only_stale_stages(spark, tmp_path, monkeypatch):
    data_dir = write_data_dir(spark, tmp_path / "in", PLANTED_ROWS)
    output_dir = tmp_path / "out"
    executed = []
    stages = [
        (name, lambda _, docs, __, name=name: executed.append(name) or docs)
        for name in "abc"
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)

    def rerun():
        executed.clear()
        return corpus_pipeline.run(spark, data_dir, str(output_dir)).count(), "".join(
            executed
        )

    assert [rerun(), rerun()] == [(6, "abc"), (6, "")]
    (output_dir / "2-b" / "_SUCCESS").unlink()
    assert rerun() == (6, "bc")
    documents_path = f"{data_dir}/documents.parquet"
    spark.read.parquet(documents_path).write.parquet(documents_path, mode="append")
    assert rerun() == (12, "abc")
    benchmark_path = f"{data_dir}/benchmark.parquet"
    spark.read.parquet(benchmark_path).write.parquet(benchmark_path, mode="append")
    assert rerun() == (12, "abc")


def test_empty_corpus_produces_no_sequences_and_plans_avoid_cross_joins(
    spark, tmp_path
):
    with executed_plans(spark) as plans:
        assert (
            corpus_pipeline.run(spark, write_data_dir(spark, tmp_path, [])).collect()
            == []
        )
    assert not [
        plan for plan in plans if "CartesianProduct" in plan or "NestedLoop" in plan
    ]
