"""Pipeline that converts raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage's output is written as Parquet and read back as the next stage's input. Given the same
output directory, an interrupted run resumes after the last completed stage. If a stage's inputs
have changed, that stage and all downstream stages are recomputed.
"""

import argparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.near_duplicates import drop_near_duplicates
from tillroll.llm.pii import mask_personal_data
from tillroll.llm.queries import fit_training_lexicon, training_sequences
from tillroll.llm.tables import REQUIRED_COLUMNS, load
from tillroll.llm.toxicity import drop_toxic
from tillroll.session import build_session
from tillroll.sources import files
from tillroll.sources.formats import read_json_fields, write_json_object, write_parquet
from tillroll.sources.workspace import unique_folder_path, releasing_shuffles


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a lexicon fitted to the labels in ``sf_dir``.

    Null or empty text is scored as having no matches, and very long text is not truncated. A score
    of exactly 0.5 counts as toxic. Duplicate rows are kept or dropped together. Null ids and extra
    columns pass through without affecting the score. Empty input produces empty output.
    """
    return drop_toxic(docs, fit_training_lexicon(docs, sf_dir))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster, and very long text is not truncated. Null ids sort last,
    and only one row is kept among duplicate rows or tied ids. Extra columns pass through
    regardless of their names. Empty input produces empty output.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``.

    Null and empty texts are kept, and very long text is not truncated. The containment threshold
    is inclusive. Duplicate rows are kept or dropped together. Null ids pass through, as do extra
    columns of any name. Empty input produces empty output, and an empty benchmark drops nothing.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with tags and adjust ``n_chars``, if present, by the change in text length.

    All rows, ids and extra columns are preserved. Null or empty text and a null ``n_chars`` are
    left unchanged, very long text is not truncated, and overlapping spans get a single tag. Empty
    input produces empty output.
    """
    if "n_chars" not in docs.columns:
        return mask_personal_data(docs)
    text_length = coalesce(length("text"), lit(0))
    masked_df = mask_personal_data(
        docs.withColumn("n_chars", col("n_chars") - text_length)
    )
    return masked_df.withColumn("n_chars", col("n_chars") + text_length)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of token ids, recording the document boundaries.

    Null or empty text becomes a single EOS token, and very long text spans multiple sequences.
    Duplicate rows and null ids are packed normally. Extra columns are dropped. Empty input
    produces no sequences.
    """
    return training_sequences(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("pii", pii),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed sequences.

    Null and empty texts pass the filters but count as duplicates, so one of them is packed as a
    single EOS token. Duplicate rows are removed, very long text is not truncated, and extra
    columns pass through until the packing stage. Empty input produces no sequences.
    """
    output_dir = output_dir or unique_folder_path(spark, "corpus")
    docs = load(spark, sf_dir)
    inputs = [
        files.fingerprint(spark, f"{sf_dir}/{table}.parquet")
        for table in REQUIRED_COLUMNS
    ]
    for stage_num, (name, stage) in enumerate(STAGES, 1):
        path = f"{output_dir}/{stage_num}-{name}"
        state_path = f"{output_dir}/progress/{name}.json"
        state = read_json_fields(spark, state_path)
        if state.get("inputs") != inputs or not files.is_write_complete(spark, path):
            result = stage(spark, docs, sf_dir)
            state = {"inputs": inputs, "version": uuid4().hex}
            # Clear the state first so a crash after the write can't leave new data with old state.
            write_json_object(spark, {}, state_path)
            with releasing_shuffles(spark):
                write_parquet(result, path)
            write_json_object(spark, state, state_path)
        inputs = [state["version"]]
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to training sequences."
    )
    parser.add_argument(
        "data_dir", help="holds the documents, labels and benchmark tables"
    )
    parser.add_argument("output_dir", help="gets a folder for each stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir)
