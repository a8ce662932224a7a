"""Encode a corpus as a single token id sequence, split into runs of consecutive documents.

A task only knows a run's offset within its own partition. After the runs are written, a prefix
sum over the per-partition token counts gives each run's global offset.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillroll.llm.kernels.arrays import to_struct_lists
from tillroll.llm.tasks import Columns, map_partitions
from tillroll.llm.tokenizer import Tokenizer
from tillroll.operators.lookups import as_lookup

RUN_SCHEMA = """
    part int, part_offset long, run_tokens long,
    documents array<struct<doc_id: long, n_tokens: long>>
"""


def encode_runs(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    pack_ids: Callable[[np.ndarray], object],
    packed_type: str,
) -> DataFrame:
    """Return one row per run, with the ``RUN_SCHEMA`` columns and ``ids`` packed by ``pack_ids``.

    ``documents`` must contain only a ``doc_id`` of type long and a non-null ``text``.
    """
    tokenizer = Tokenizer.broadcast(documents.sparkSession, tokenizer_file)

    def encode_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        offset = 0
        for chunk in chunks:
            ids = tokenizer.value.encode(chunk["text"], eos_id)
            run_indices = np.zeros(chunk.num_rows)
            yield {
                "part": [TaskContext.get().partitionId()],
                "part_offset": [offset],
                "run_tokens": [len(ids.values)],
                "documents": to_struct_lists(
                    run_indices, 1, doc_id=chunk["doc_id"], n_tokens=ids.sizes
                ),
                "ids": [pack_ids(ids.values)],
            }
            offset += len(ids.values)

    return map_partitions(
        documents, encode_partition, f"{RUN_SCHEMA}, ids {packed_type}"
    )


def compute_partition_offsets(runs: DataFrame) -> DataFrame:
    """Return each partition's global token offset as ``part_start``.

    The unpartitioned window only processes one row per ``part``.
    """
    totals = runs.groupBy("part").agg(F.sum("run_tokens").alias("tokens"))
    part_start = F.sum("tokens").over(Window.orderBy("part")) - col("tokens")
    return totals.select("part", part_start.alias("part_start"))


def with_run_offsets(runs: DataFrame, partition_offsets: DataFrame) -> DataFrame:
    """Add ``run_start``, the global token offset, to each written run."""
    run_start = col("part_start") + col("part_offset")
    return runs.join(as_lookup(partition_offsets), "part").withColumn(
        "run_start", run_start
    )
