"""Predefined queries that each apply one operator to the full corpus in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from tillroll.llm import packing, token_store, toxicity
from tillroll.llm.decontamination import find_benchmark_items
from tillroll.llm.fingerprints import fingerprint_documents
from tillroll.llm.licenses import scan_licenses
from tillroll.llm.near_duplicates import near_duplicate_classes
from tillroll.llm.pii import find_personal_data
from tillroll.llm.repeats import remove_repeats
from tillroll.llm.tables import load
from tillroll.llm.token_counts import count_tokens
from tillroll.llm.tokenizer import tokenizer_path
from tillroll.sources.workspace import unique_folder_path

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
STORE_END_ID, PACKING_END_ID = 2, 1
CONTEXT_LIMIT = 4096
COMMON_PII_KINDS = ("email", "ip", "card", "phone")
NUM_FOLDS = 5


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, based on features that are rare in this corpus."""
    return fingerprint_documents(load(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum for the common kinds."""

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(load(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in COMMON_PII_KINDS
        ),
        sha2(format_spans(filter_spans(*COMMON_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and max containment."""
    matches = find_benchmark_items(
        load(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    return matches.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("containment"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token store, read it back and return one row per document with a checksum."""
    store_dir = output_dir or unique_folder_path(spark, "token-store")
    tokenizer_file = tokenizer_path(TRAINING_TOKENIZER)
    token_store.write_token_store(
        load(spark, data_dir), store_dir, tokenizer_file, STORE_END_ID
    )
    stored = token_store.read_token_store(spark, store_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated substrings of 200+ bytes and checksum the rest."""
    return remove_repeats(load(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def is_held_out() -> Column:
    """Check whether ``doc_id`` is in the 20% holdout set used to evaluate the lexicon."""
    return coalesce(crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0, lit(False))


def fit_training_lexicon(documents: DataFrame, data_dir: str) -> toxicity.Lexicon:
    """Fit a lexicon to the documents with the labels in ``data_dir``, excluding the holdout set."""
    labels = load(documents.sparkSession, data_dir, "labels")
    return toxicity.fit_lexicon(documents, labels.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted without the held-out labels."""
    documents = load(spark, data_dir)
    return toxicity.score_toxicity(
        documents, fit_training_lexicon(documents, data_dir)
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "n_matches",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(load(spark, data_dir))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license mentions, their positions and its detected license notices."""
    mentioned_licenses = sort_array(array_distinct("mentions.label"))
    return scan_licenses(load(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        array_join(mentioned_licenses, ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context limit."""
    counts = count_tokens(load(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_LIMIT)


def training_sequences(documents: DataFrame) -> DataFrame:
    """Pack the documents into sequences using the training tokenizer."""
    return packing.pack_sequences(
        documents, tokenizer_path(TRAINING_TOKENIZER), PACKING_END_ID
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and a checksum of its ids."""
    pieces = packing.explode_sequence_pieces(training_sequences(load(spark, data_dir)))
    checksum = crc32("ids").alias("ids_crc32")
    position_columns = "sequence_id", "offset"
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_columns
    )
