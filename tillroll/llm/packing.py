"""Pack documents into training sequences by concatenating token ids and splitting at a fixed length.

The first pass tokenizes the documents within their partitions and writes the token ids. Prefix sums
over the partition totals give each run its global offset, and the second pass splits the runs. Only
the partial fragments at run boundaries, which share a sequence with adjacent runs, are shuffled.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)

from tillroll.llm import token_runs
from tillroll.llm.expressions import slice_bytes, document_id, document_text
from tillroll.llm.kernels.arrays import Lists, sizes_to_offsets, to_struct_lists
from tillroll.llm.kernels.direct_codes import ID_TYPE
from tillroll.llm.tasks import SINGLE_ROW_CHUNK_BYTES, Columns, map_chunks
from tillroll.sources.workspace import unique_folder_path, stage

SEQUENCE_LENGTH = 2048
FRAGMENT_SCHEMA = """
    sequence_id long, offset long, n_tokens long, ids binary,
    pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>
"""


def _downcast_ids(ids: np.ndarray) -> bytes:
    """Serialize the ids using the smallest integer type that fits the largest one."""
    return ids.astype(np.min_scalar_type(ids.max()).newbyteorder("<")).tobytes()


def _split_run(run: pa.RecordBatch, length: int, whole: bool) -> Columns:
    """Return a run's full-sequence fragments if ``whole`` is true, otherwise its partial ones."""
    run_start = run["run_start"][0].as_py()
    bytes_per_id = len(run["ids"][0].as_buffer()) // run["run_tokens"][0].as_py()
    ids = Lists.from_binary(run["ids"], f"<u{bytes_per_id}").values.astype(ID_TYPE)
    doc_ids, doc_tokens = run["documents"].flatten().flatten()
    documents = Lists(ids, sizes_to_offsets(doc_tokens.to_numpy()))
    fragments = Lists(
        ids, np.union1d([0, len(ids)], np.arange(-run_start % length, len(ids), length))
    )

    bounds = np.union1d(documents.offsets, fragments.offsets)
    starts = bounds[:-1]
    doc_indices = documents.owner_at(bounds[:-1])
    pieces = to_struct_lists(
        fragments.owner_at(starts),
        len(fragments.sizes),
        doc_id=doc_ids.take(doc_indices),
        start=starts - documents.offsets[doc_indices],
        length=np.diff(bounds),
        doc_tokens=doc_tokens.take(doc_indices),
        offset=(run_start + starts) % length,
    )
    selected = np.flatnonzero((fragments.sizes == length) == whole)
    sequence_id, offset = np.divmod(run_start + fragments.offsets[selected], length)
    return {
        "sequence_id": sequence_id,
        "offset": offset,
        "n_tokens": fragments.sizes[selected],
        "ids": fragments.to_binary().take(selected),
        "pieces": pieces.take(selected),
    }


def _assemble_sequences(fragments: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Concatenate the fragments of each sequence, which total at most ``length`` token ids."""
    parts = col("parts")
    n_tokens = col("n_tokens")
    ids = aggregate(parts["ids"], lit(b""), lambda acc, part: concat(acc, part))
    padded = rpad(
        ids, length * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return (
        fragments.groupBy("sequence_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            sort_array(collect_list(struct("offset", "ids", "pieces"))).alias("parts"),
        )
        .select(
            "sequence_id",
            n_tokens,
            when(bit_count(n_tokens) == 1, ids).otherwise(padded).alias("ids"),
            flatten(parts["pieces"]).alias("pieces"),
        )
    )


def pack_sequences(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    length: int = SEQUENCE_LENGTH,
    pad_id: int = 0,
) -> DataFrame:
    """Return one row per sequence: zero-based ``sequence_id``, ``n_tokens``, ``ids``, ``pieces``.

    ``ids`` are little-endian unsigned 32-bit integers. Only the last sequence can be short; it is
    padded unless its length is a power of two. ``pieces`` records the document boundaries: each
    piece covers ``length`` tokens from position ``start`` of ``doc_id``, which has ``doc_tokens``
    tokens in total, and begins at ``offset`` in the sequence.

    Documents are concatenated in read order, each terminated by ``end_id``. A null or empty text
    yields only that id, and a long text spans multiple sequences. Duplicate rows and rows with null
    ids are packed like any other. Other columns are ignored, and empty input returns no sequences.
    """
    if length < 1:
        raise ValueError("A sequence must have room for at least one id")
    texts = documents.select(document_id(), document_text())
    runs = token_runs.encode_runs(
        texts, tokenizer_file, end_id, _downcast_ids, "binary"
    )
    runs = stage(runs, unique_folder_path(documents.sparkSession, "token-runs"))
    runs = token_runs.with_run_offsets(runs, token_runs.compute_partition_offsets(runs))
    runs = runs.select("run_start", "run_tokens", "documents", "ids")
    full_sequences, partial_fragments = (
        map_chunks(
            runs,
            partial(_split_run, length=length, whole=whole),
            FRAGMENT_SCHEMA,
            SINGLE_ROW_CHUNK_BYTES,
        )
        for whole in (True, False)
    )
    return full_sequences.drop("offset").union(
        _assemble_sequences(partial_fragments, length, pad_id)
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per document piece, with its ``sequence_id`` and its slice of ``ids``."""
    start = col("offset")
    end = col("offset") + col("length")
    piece_ids = slice_bytes(
        col("ids"), start * ID_TYPE.itemsize, end * ID_TYPE.itemsize
    )
    return sequences.select("sequence_id", inline("pieces"), "ids").withColumn(
        "ids", piece_ids
    )
