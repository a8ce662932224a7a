"""Benchmark decontamination: find documents that contain benchmark test items.

The items are indexed and broadcast, so the corpus is never shuffled. If the index would exceed the
broadcast limit, the benchmark is split into shards, with one pass over the corpus per shard.
"""

import math

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    xxhash64,
)

from tillroll.llm.expressions import document_id, document_text, unique_column_name
from tillroll.llm.kernels.arrays import to_struct_lists
from tillroll.llm.kernels.containment import ContainmentIndex
from tillroll.llm.kernels.shingles import SHINGLE_WORDS, Bags, shingles
from tillroll.llm.tasks import make_arrow_udf
from tillroll.operators.lookups import DEFAULT_BROADCAST_LIMIT
from tillroll.sources import files
from tillroll.sources.workspace import unique_folder_path, stage

MIN_CONTAINMENT = 0.8
MATCHES_TYPE = "array<struct<item_id: long, containment: double>>"
# Upper bounds on index size: per byte of text, and per item per hash function.
INDEX_BYTES_PER_BYTE = 4
INDEX_BYTES_PER_MINIMUM = 56
CHUNK_BYTES = 1024 * 1024


def _match_shard(spark: SparkSession, shard: Broadcast, shingle_words: int) -> Column:
    def find_matches(texts: pa.Array) -> pa.Array:
        item_ids, index = shard.value
        text_idx, item_idx, scores = index.search(shingles(texts, shingle_words))
        return to_struct_lists(
            text_idx, len(texts), item_id=item_ids.take(item_idx), containment=scores
        )

    return make_arrow_udf(spark, find_matches, MATCHES_TYPE, CHUNK_BYTES)(
        document_text()
    )


def _with_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    matches_col: str,
    threshold: float,
    shingle_words: int,
    shard_bytes: int,
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The containment threshold must be above 0 and at most 1")
    spark = documents.sparkSession
    items = benchmark.select(col("item_id").cast("long"), document_text()).distinct()
    minhash_bytes = INDEX_BYTES_PER_MINIMUM * ContainmentIndex.functions_for(threshold)
    item_bytes = (
        octet_length("text").cast("long") * INDEX_BYTES_PER_BYTE + minhash_bytes
    )
    num_shards = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 0) / shard_bytes)

    annotated = documents.withColumn(matches_col, array().cast(MATCHES_TYPE))
    previous_path = None
    for shard_id in range(num_shards):
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard_id
        ).toArrow()
        shingle_sets = Bags.of(
            shard_items["text"].combine_chunks(), shingle_words
        ).shingles
        index = shard_items["item_id"].combine_chunks(), ContainmentIndex(
            shingle_sets, threshold
        )
        shard = spark.sparkContext.broadcast(index)
        shard_matches = _match_shard(spark, shard, shingle_words)
        annotated = annotated.withColumn(
            matches_col, concat(matches_col, shard_matches)
        )
        if shard_id < num_shards - 1:
            # Materialise this pass so that no worker holds two shards at once.
            path = unique_folder_path(spark, "searched")
            annotated = stage(annotated, path)
            shard.destroy()
            if previous_path:
                files.remove_folder(spark, previous_path)
            previous_path = path
    return annotated


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    shard_bytes: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``matches``, an array of (``item_id``, ``containment``).

    An item matches if the text contains at least a ``threshold`` fraction of its distinct word
    shingles, ignoring case and punctuation. An item shorter than one shingle matches only a text of
    exactly those words, and an item with no words never matches. Duplicate items count once.

    Null or empty texts have no matches, and long texts are not truncated. Duplicate rows and rows
    with null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    texts = documents.select(document_id(), "text")
    annotated = _with_matches(
        texts, benchmark, "matches", threshold, shingle_words, shard_bytes
    )
    return annotated.select("doc_id", sort_array("matches").alias("matches"))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    threshold: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    shard_bytes: int = DEFAULT_BROADCAST_LIMIT,
) -> DataFrame:
    """Drop the rows in which :func:`find_benchmark_items` finds a match, keeping all columns."""
    matches_col = unique_column_name(documents, "matches")
    annotated = _with_matches(
        documents, benchmark, matches_col, threshold, shingle_words, shard_bytes
    )
    return annotated.filter(size(matches_col) == 0).drop(matches_col)
