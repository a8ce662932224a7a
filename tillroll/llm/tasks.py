"""Run vectorised functions on size-bounded Arrow chunks in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tillroll.llm.kernels.arrays import iter_bounded_slices
from tillroll.shipping import ship_library

CHUNK_BYTES = 2 * 1024 * 1024
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * 1024 * 1024
# Fixed per-row overhead, since even an empty row needs memory for its output.
BYTES_PER_ROW = 512
SINGLE_ROW_CHUNK_BYTES = BYTES_PER_ROW
_VARIABLE_WIDTH_TYPES = pa.string(), pa.binary(), pa.large_string(), pa.large_binary()

Columns = Mapping[str, pa.Array | np.ndarray | list]


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    By default a batch can reach 64 MB, and each running task holds several copies off-heap.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield rows in order, in chunks of up to ``max_bytes``. Oversized rows get their own chunk."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, BYTES_PER_ROW)
        for column in batch.columns:
            if column.type in _VARIABLE_WIDTH_TYPES:
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for row_slice in iter_bounded_slices(row_sizes, max_bytes):
            yield batch[row_slice]


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each partition's chunks to any number of rows. ``func`` yields columns keyed by name."""
    _limit_arrow_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(chunks(batches, chunk_bytes)):
            yield pa.record_batch(
                [columns[name] for name in arrow_schema.names], schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk independently to any number of rows."""
    return map_partitions(
        df, lambda chunk_iter: map(func, chunk_iter), schema, chunk_bytes
    )


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array | np.ndarray],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes arrays and returns one value per row."""
    _limit_arrow_batch_size(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def run(*columns: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        results = (func(*chunk.columns) for chunk in chunks([batch], chunk_bytes))
        return pa.chunked_array(
            [pa.array(result, arrow_type) for result in results], arrow_type
        ).combine_chunks()

    return arrow_udf(run, return_type)
