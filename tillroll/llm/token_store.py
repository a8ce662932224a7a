"""Store token ids on disk as directly addressable codes for random access.

A store is a folder of two Parquet tables, which Spark can write safely to any file system:

``segments``  one row per run of consecutive documents, with their ids, lengths and encoded
              tokens. Files and rows are sorted by ascending ``doc_id``.
``starts``    the global token offset of each file. Written last, it marks the store as complete.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    crc32,
    explode,
    floor,
    sequence,
    spark_partition_id,
)

from tillroll.llm import token_runs
from tillroll.llm.expressions import document_id, document_text
from tillroll.llm.kernels import direct_codes
from tillroll.llm.kernels.arrays import Lists, sizes_to_offsets
from tillroll.llm.kernels.direct_codes import DirectCodes
from tillroll.llm.tasks import SINGLE_ROW_CHUNK_BYTES, Columns, map_chunks
from tillroll.operators.lookups import as_lookup
from tillroll.sources.workspace import STAGING_OPTIONS, releasing_shuffles

# Bins of about one segment's length turn the position-to-segment range join into an equi-join.
CELL_TOKENS = 1 << 20


def write_token_store(
    documents: DataFrame, folder: str, tokenizer_file: str, eos_id: int
) -> None:
    """Tokenize each document, append ``eos_id`` and write the result to a new store.

    A null or empty text is stored as just ``eos_id``, and a very long text gets its own segment.
    Null ids sort first, and rows with duplicate ids are all stored, ordered by the CRC-32 of their
    text. Other columns are ignored. Empty input produces an empty store, and an existing store is
    never overwritten.
    """
    sorted_documents = (
        documents.select(document_id(), document_text())
        # The extra keys let rows with the same id, and even identical rows, span multiple files.
        .withColumn("origin", spark_partition_id())
        .repartitionByRange("doc_id", crc32("text"), "origin")
        .sortWithinPartitions("doc_id", crc32("text"))
        .drop("origin")
    )
    segments = token_runs.encode_runs(
        sorted_documents, tokenizer_file, eos_id, _encode_record, direct_codes.SCHEMA
    )
    spark = documents.sparkSession
    with releasing_shuffles(spark):
        # Disable compression so that accessing a token does not require decompressing its page.
        segments.write.options(**STAGING_OPTIONS).parquet(
            f"{folder}/segments", compression="none"
        )
    token_runs.compute_partition_offsets(_read_runs(spark, folder)).write.parquet(
        f"{folder}/starts"
    )


def _encode_record(ids: np.ndarray) -> dict:
    return DirectCodes.encode(ids).to_record()


def _read_runs(spark: SparkSession, folder: str) -> DataFrame:
    schema = f"{token_runs.RUN_SCHEMA}, ids {direct_codes.SCHEMA}"
    return spark.read.schema(schema).parquet(f"{folder}/segments")


def _read_segments(spark: SparkSession, folder: str) -> DataFrame:
    return token_runs.with_run_offsets(
        _read_runs(spark, folder), spark.read.parquet(f"{folder}/starts")
    )


def _decode_documents(segment: pa.RecordBatch) -> Columns:
    doc_ids, lengths = segment["documents"].flatten().flatten()
    ids = DirectCodes.from_record(segment["ids"][0].as_py()).decode()
    offsets = sizes_to_offsets(lengths.to_numpy())
    return {
        "doc_id": doc_ids,
        "start": segment["run_start"][0].as_py() + offsets[:-1],
        "n_tokens": lengths,
        "ids": Lists(ids, offsets).to_binary(),
    }


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored document's ``doc_id``, ``start`` offset, ``n_tokens`` and ``ids``.

    ``ids`` is a binary column of packed little-endian uint32 values.
    """
    segments = _read_segments(spark, folder).select("run_start", "documents", "ids")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_chunks(segments, _decode_documents, schema, SINGLE_ROW_CHUNK_BYTES)


def _decode_tokens(segment: pa.RecordBatch) -> Columns:
    positions = segment["positions"].flatten().to_numpy()
    codes = DirectCodes.from_record(segment["ids"][0].as_py())
    local_offsets = positions - segment["run_start"][0].as_py()
    return {"position": positions, "token_id": codes.at(local_offsets)}


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the ``token_id`` at each distinct zero-based ``position`` in the store.

    Null and out-of-range positions are dropped. Only files containing a requested position are
    read, and only the requested tokens are decoded.
    """
    segments = _read_segments(positions.sparkSession, folder)
    first_position = col("run_start")
    last_position = col("run_start") + col("run_tokens") - 1
    bins = sequence(
        floor(first_position / CELL_TOKENS), floor(last_position / CELL_TOKENS)
    )
    segment_ranges = segments.select(
        "part", "run_start", "run_tokens", explode(bins).alias("cell")
    )
    positions_by_segment = as_lookup(
        positions.select(col("position").cast("long"))
        .distinct()
        .withColumn("cell", floor(col("position") / CELL_TOKENS))
        .join(segment_ranges, "cell")
        .filter(col("position").between(first_position, last_position))
        .groupBy("part", "run_start")
        .agg(collect_list("position").alias("positions"))
    )
    partition_ids = positions_by_segment.agg(collect_set("part")).first()[0]
    matched_segments = segments.filter(col("part").isin(partition_ids)).join(
        positions_by_segment, ["part", "run_start"]
    )
    matched_segments = matched_segments.select("run_start", "positions", "ids")
    return map_chunks(
        matched_segments,
        _decode_tokens,
        "position long, token_id long",
        SINGLE_ROW_CHUNK_BYTES,
    )
