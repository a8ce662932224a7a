"""Compute exact token counts with a two-tier map-side lookup.

A text's token count is the sum of its pre-tokens' token counts. The first tier is a broadcast hash
table of frequent pre-tokens and the second is a per-worker cache. Only pre-tokens that miss both
are encoded. Counting needs no shuffle; fitting the table shuffles one fixed-size summary per task.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from tillroll.llm.expressions import document_id, document_text
from tillroll.llm.kernels.arrays import Lists, hash_strings, to_struct_lists
from tillroll.llm.tasks import Columns, make_arrow_udf, map_partitions
from tillroll.llm.tokenizer import Tokenizer

TABLE_ENTRIES = 1 << 16
SLOTS_PER_ENTRY, LONGEST_KEY = 4, 32
# Number of summaries merged at each node of the tree aggregation.
FAN_IN = 8
SUMMARY_SCHEMA = "summary array<struct<pretoken: string, count: long>>"


class LengthTable(NamedTuple):
    """A direct-mapped hash table from pre-token to token count.

    Unused slots hold the empty string, which is never a pre-token. An entry takes at most 100 bytes.
    """

    keys: pa.Array
    lengths: np.ndarray

    @classmethod
    def of(cls, pretokens: pa.Array, lengths: np.ndarray) -> "LengthTable":
        """Build the table, keeping the first pre-token on a hash collision."""
        num_slots = SLOTS_PER_ENTRY * len(pretokens) + 1
        slots, first_indices = np.unique(
            hash_strings(pretokens) % num_slots, return_index=True
        )
        entries = np.full(num_slots, len(pretokens))
        entries[slots] = first_indices
        keys = pa.concat_arrays([pretokens, pa.array([""], pretokens.type)])
        return cls(keys.take(entries), np.append(lengths, 0).astype(np.uint16)[entries])

    def look_up(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or -1 if it is not in the table."""
        slots = hash_strings(pretokens) % len(self.lengths)
        is_hit = pc.equal(self.keys.take(slots), pretokens).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_hit, self.lengths[slots].astype(np.int64), -1)


def _summarise_counts(
    partial_counts: Iterable[pa.Table], entries: int
) -> Iterator[Columns]:
    """Yield one row with the most frequent pre-tokens, pruning rare ones to bound memory use."""

    def merge_top_k(tables: list[pa.Table]) -> pa.Table:
        grouped = pa.concat_tables(tables).group_by("pretoken", use_threads=False)
        totals = grouped.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        )
        return totals.take(
            np.argsort(-totals["count"].to_numpy(), kind="stable")[:entries]
        )

    buffer = []
    for counts in partial_counts:
        buffer.append(counts)
        if sum(table.num_rows for table in buffer) > 8 * entries:
            buffer = [merge_top_k(buffer)]
    if buffer:
        summary = merge_top_k(buffer)
        fields = {name: summary[name].combine_chunks() for name in summary.column_names}
        yield {"summary": to_struct_lists(np.zeros(summary.num_rows), 1, **fields)}


def fit_length_table(
    documents: DataFrame, tokenizer_file: str, entries: int = TABLE_ENTRIES
) -> LengthTable:
    """Fit the first-tier lookup table. It only affects speed, so other corpora can reuse it."""
    spark = documents.sparkSession
    tokenizer = Tokenizer.broadcast(spark, tokenizer_file)

    def count_pretokens(chunk: pa.RecordBatch) -> pa.Table:
        distinct, codes = tokenizer.value.pretokens(chunk["text"])
        counts = pa.table({"pretoken": distinct, "count": np.bincount(codes.values)})
        return counts.filter(pc.less_equal(pc.binary_length(distinct), LONGEST_KEY))

    def unpack_summaries(chunk: pa.RecordBatch) -> pa.Table:
        return pa.Table.from_struct_array(chunk["summary"].flatten())

    def summarise_partitions(df: DataFrame, get_counts) -> DataFrame:
        return map_partitions(
            df,
            lambda chunks: _summarise_counts(map(get_counts, chunks), entries),
            SUMMARY_SCHEMA,
        )

    summaries = summarise_partitions(documents.select(document_text()), count_pretokens)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for level in range(1, math.ceil(math.log(num_partitions + 1, FAN_IN)) + 1):
        summaries = summarise_partitions(
            summaries.repartition(math.ceil(num_partitions / FAN_IN**level)),
            unpack_summaries,
        )
    top_pretokens = (
        summaries.toArrow()["summary"].combine_chunks().flatten().field("pretoken")
    )
    lengths = tokenizer.value.encode_pretokens(top_pretokens).sizes
    tokenizer.destroy()
    return LengthTable.of(top_pretokens, lengths)


def count_tokens(
    documents: DataFrame, tokenizer_file: str, table: LengthTable | None = None
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row, excluding BOS and EOS tokens.

    ``table`` must be built with the same tokenizer. If omitted, it is fitted to ``documents``.
    Null or empty texts have zero tokens, and long texts are not truncated. Duplicate rows and null
    ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    spark = documents.sparkSession
    broadcast_table = spark.sparkContext.broadcast(
        table or fit_length_table(documents, tokenizer_file)
    )
    tokenizer = Tokenizer.broadcast(spark, tokenizer_file)

    def count_chunk_tokens(texts: pa.Array) -> np.ndarray:
        distinct, codes = tokenizer.value.pretokens(texts)
        lengths = broadcast_table.value.look_up(distinct)
        miss_indices = np.flatnonzero(lengths < 0)
        lengths[miss_indices] = tokenizer.value.look_up(
            distinct.take(miss_indices)
        ).sizes
        return Lists(lengths[codes.values], codes.offsets).sums()

    return documents.select(document_id(), document_text()).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        make_arrow_udf(spark, count_chunk_tokens, "long")("text").alias("n_tokens"),
    )
