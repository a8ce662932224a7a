"""Joins between a large table and a lookup table whose size is only known at runtime."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    octet_length,
    pmod,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, DataType, StringType, StructType

from tillroll.sources.workspace import checkpoint_and_measure

BROADCAST_LIMIT_SETTING = "spark.tillroll.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
# A value's fixed-width slot in a row plus its share of the hash table overhead.
BYTES_PER_VALUE = 24
# Caps the Bloom filter of a lookup too large to broadcast at 16 MB, including word indices.
BLOOM_FILTER_WORDS = 1 << 20


def _estimate_value_bytes(value: Column, dtype: DataType) -> Column:
    if isinstance(dtype, StructType):
        data_size = sum(
            _estimate_value_bytes(value[field.name], field.dataType) for field in dtype
        )
    elif isinstance(dtype, (StringType, BinaryType)):
        data_size = octet_length(value)
    elif isinstance(dtype, AtomicType):
        return lit(BYTES_PER_VALUE)
    else:
        data_size = octet_length(to_json(value))
    return coalesce(data_size, lit(0)) + BYTES_PER_VALUE


def _materialise_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    row_bytes = sum(
        _estimate_value_bytes(col(field.name), field.dataType) for field in df.schema
    )
    checkpointed, metrics = checkpoint_and_measure(df, size=F.sum(row_bytes))
    return checkpointed, metrics["size"] or 0


def can_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether ``size_bytes`` is within the session's broadcast limit."""
    return size_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``df`` fits the broadcast limit, otherwise a sort-merge join."""
    return df.hint(
        "broadcast" if can_broadcast(df.sparkSession, size_bytes) else "merge"
    )


def as_lookup(df: DataFrame) -> DataFrame:
    """Materialise and measure ``df`` for use as the right side of a join with a large table.

    Spark's size estimate for an aggregate grows with its input, so without a hint it would
    shuffle the large table even to join a few rows. A small lookup is broadcast instead. A larger
    one uses a sort-merge join, and because it is read from a checkpoint, adaptive query execution
    can split the large table's skewed partitions.
    """
    return broadcast_if_small(*_materialise_with_size(df))


class SparseLookup:
    """A lookup that matches few rows of the large table, such as the ids in one incoming batch.

    If it is too large to broadcast, a Bloom filter of its join keys is broadcast instead. Rows
    the filter rules out, including those with null keys, bypass the join and are never shuffled.
    """

    def __init__(self, df: DataFrame, key: str):
        (self.rows, self._size), self._key = _materialise_with_size(df), key

    def join(self, large_df: DataFrame, how: str) -> DataFrame:
        """Join ``large_df`` to this lookup: ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        key = self._key
        lookup = broadcast_if_small(self.rows, self._size)
        if can_broadcast(large_df.sparkSession, self._size):
            return large_df.join(lookup, key, how)

        word_index = when(isnotnull(key), pmod(xxhash64(key), lit(BLOOM_FILTER_WORDS)))
        bits = (
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {n}) & 63))"
            for n in (32, 40, 48)
        )
        mask = expr(" | ".join(bits))
        bloom_filter = self.rows.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        probed = large_df.join(
            broadcast(bloom_filter), word_index == col("_word"), "left"
        )
        may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        joined = (
            probed.filter(may_match).drop(*bloom_filter.columns).join(lookup, key, how)
        )
        if how in ("inner", "left_semi"):
            return joined
        unmatched = probed.filter(~may_match).drop(*bloom_filter.columns)
        return joined.unionByName(unmatched, allowMissingColumns=True)
