"""Ranks and running totals over groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lead,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillroll.operators.lookups import as_lookup
from tillroll.sources.workspace import checkpoint

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
NUM_SALT_BUCKETS = 256


def top_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``position``.

    For small ``k``, Spark pushes the row number limit below the shuffle, so a large group never
    lands in a single task. Above that threshold, groups are salted and limited per bucket first.
    """

    def take_top_k(input_df: DataFrame, *keys: Column | str) -> DataFrame:
        position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
        return input_df.withColumn("position", position).filter(col("position") <= k)

    if k > int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        df = take_top_k(df, *group, pmod(xxhash64(*df.columns), lit(NUM_SALT_BUCKETS)))
    return take_top_k(df, *group)


def with_running_totals(
    df: DataFrame,
    order: Sequence[Column],
    terms: Mapping[str, Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<name>`` and ``overall_<name>`` for each non-null expression in ``terms``.

    The running total includes the current row; the overall total covers the whole group.
    ``order`` must not have ties within a group.

    A plain window would sort each group in a single task. Instead, rows are range-partitioned,
    and each partition's cumulative sum is offset by the total of the preceding partitions. Range
    boundaries are sampled, so a checkpoint keeps them stable.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*group, *order).withColumn("_slice", spark_partition_id())
    ).withColumn("_part", struct(*group, "_slice"))

    subtotals = partitioned.groupBy("_part").agg(
        *(F.sum(t).alias(n) for n, t in terms.items())
    )
    group_window = Window.partitionBy(*(col("_part")[name] for name in group))
    offset_window = group_window.orderBy("_part._slice")
    offsets = subtotals.select(
        "_part",
        *((F.sum(n).over(offset_window) - col(n)).alias(f"running_{n}") for n in terms),
        *(F.sum(n).over(group_window).alias(f"overall_{n}") for n in terms),
    )

    running_window = (
        Window.partitionBy("_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": col(f"running_{name}") + F.sum(term).over(running_window)
        for name, term in terms.items()
    }
    return (
        partitioned.join(offsets, "_part")
        .withColumns(running_totals)
        .drop("_part", "_slice")
    )


def with_next_value(df: DataFrame, group: str, value_col: str) -> DataFrame:
    """Add ``successor``, the next greater value of ``value_col`` in the row's group.

    Values must be unique within a group. As with running totals, rows are range-partitioned so no
    group has to fit in one task. The last row of a partition takes its successor from the first
    row of the next partition.
    """
    partitioned = df.repartitionByRange(group, value_col).withColumn(
        "_slice", spark_partition_id()
    )
    partitioned = checkpoint(partitioned)
    head = col("_head")
    heads = partitioned.groupBy("_slice").agg(
        F.min(struct(group, value_col)).alias("_head")
    )
    next_heads = heads.withColumn("_head", lead(head).over(Window.orderBy("_slice")))
    local_successor = lead(value_col).over(
        Window.partitionBy("_slice", group).orderBy(value_col)
    )
    successor = coalesce(
        local_successor, when(head[group] == col(group), head[value_col])
    )
    joined = partitioned.join(as_lookup(next_heads), "_slice")
    return joined.select(*df.columns, successor.alias("successor"))


def rank_distinct_values(
    df: DataFrame, group: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct values with their exact rank ranges.

    ``rows_below`` counts rows with a smaller value, ``rows_through`` also includes rows with an
    equal value, and ``group_rows`` is the group size. Equal values are aggregated before sorting.
    """
    counts = df.groupBy(*group, value_col).agg(count("*").alias("rows"))
    ranked = with_running_totals(counts, [col(value_col)], {"rows": col("rows")}, group)
    return ranked.select(
        *group,
        value_col,
        (col("running_rows") - col("rows")).alias("rows_below"),
        col("running_rows").alias("rows_through"),
        col("overall_rows").alias("group_rows"),
    )


def median_bounds(df: DataFrame, group: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``lower_middle`` and ``upper_middle``, whose mean is the exact median."""
    spans_median = col("group_rows").between(
        2 * col("rows_below"), 2 * col("rows_through")
    )
    return (
        rank_distinct_values(df, group, value_col)
        .filter(spans_median)
        .groupBy(*group)
        .agg(
            F.min(value_col).alias("lower_middle"),
            F.max(value_col).alias("upper_middle"),
        )
    )
