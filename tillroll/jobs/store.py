"""Incrementally maintain a transactions table and its monthly totals from records and changes.

Every row tracks its origin, and cancellations are kept as hidden rows (tombstones). For each id,
the rows with the highest precedence are kept: changes override source table rows, which override
feed records. Merging batches is therefore order-independent and idempotent.

The table is partitioned by id range and month. A merge scans only the ranges containing its ids and
rewrites only the partitions it modifies. Totals are recomputed only for the months that changed.
"""

import logging
import math
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from uuid import uuid4

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    flatten,
    isnotnull,
    isnull,
    lit,
    max_by,
    month,
    nullif,
    spark_partition_id,
    struct,
    when,
    year,
)
from pyspark.sql.types import StructType

from tillroll.functions.dates import parse_date
from tillroll.functions.money import amount_cents, sum_if, to_currency
from tillroll.jobs.ingest import sorted_out
from tillroll.operators.lookups import SparseLookup, as_lookup
from tillroll.sources import files
from tillroll.sources.formats import (
    append_parquet,
    read_json_fields,
    replace_partitions,
    write_json_object,
    write_parquet,
)
from tillroll.sources.sizing import rows_per_task, sized_tasks
from tillroll.sources.tables import TRANSACTIONS, empty_dataframe, schema_of
from tillroll.sources.workspace import checkpoint_and_measure

log = logging.getLogger(__name__)

ROWS_PER_RANGE = 100_000_000
# The initial load is shuffled only if that reduces the file count by more than this factor.
WRITE_FANOUT_LIMIT = 8
# Totals hold a few numbers per customer rather than whole rows, so their tasks can be larger.
TOTALS_TASK_FACTOR = 4
TABLE = "transactions"
TOTALS = "monthly_totals"
REJECTS = "unusable_records"
SOURCE_FILES = "source_files"
PROGRESS_FILE = "progress.json"
# ``period`` is yyyyMM, or 0 if the date is missing or invalid. Rows with a null id are in range -1.
PARTITION_COLUMNS = ("id_range", "period")
PARTITION_KEY_MULTIPLIER = 1_000_000
_PARTITION_KEY_SQL = f"id_range * {PARTITION_KEY_MULTIPLIER} + period"
METADATA_SCHEMA = schema_of(
    record_id="long", changed_at="timestamp_ntz", change_id="long", hidden="boolean"
)
ROW_SCHEMA = StructType([*TRANSACTIONS.schema, *METADATA_SCHEMA])
TABLE_SCHEMA = StructType([*ROW_SCHEMA, *schema_of(id_range="long", period="integer")])
TOTALS_SCHEMA = schema_of(
    row_count="long",
    transactions="long",
    revenue="double",
    unique_customers="long",
    added_rows="long",
    period="integer",
)


class SourceChangedError(ValueError):
    """Raised when previously ingested source files have been replaced or removed."""


@dataclass(frozen=True)
class Checkpoint:
    """State persisted between runs. ``cuts`` are the lower bounds of the id ranges."""

    source: str = ""
    loads: int = 0
    cuts: list[float] = field(default_factory=list)
    highest_id: float = -(2.0**64)
    pending_folder: str = ""
    pending_partitions: list[int] = field(default_factory=list)
    stale_periods: list[int] = field(default_factory=list)


def _is_in(value: str, numbers: Iterable[int]) -> Column:
    return expr(f"{value} IN ({', '.join(map(str, numbers)) or 'NULL'})")


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _precedence() -> Column:
    origin_rank = (
        when(isnotnull("change_id"), 2).when(isnull("record_id"), 1).otherwise(0)
    )
    return struct(
        origin_rank.alias("kind"), "changed_at", "change_id", bitwise_not("record_id")
    )


def _affected_partition_aggs() -> dict[str, Column]:
    visible_period = when(~col("hidden"), col("period"))
    partitions = collect_set(expr(_PARTITION_KEY_SQL))
    return {"partitions": partitions, "periods": collect_set(visible_period)}


def _repartition_for_write(rows: DataFrame) -> DataFrame:
    """Rebalance by the partition columns if writing as is would create many small files."""
    output_files = rows.select(
        spark_partition_id().alias("task"), *PARTITION_COLUMNS
    ).distinct()
    baseline_files = count_distinct("task") + count_distinct(*PARTITION_COLUMNS)
    needs_shuffle = output_files.agg(
        count("*") > WRITE_FANOUT_LIMIT * baseline_files
    ).first()[0]
    return rows.hint("rebalance", *PARTITION_COLUMNS) if needs_shuffle else rows


class TransactionStore:
    """A folder-backed transaction store. Assumes a single writer; every step is safe to retry."""

    def __init__(
        self, spark: SparkSession, folder: str, rows_per_range: int = ROWS_PER_RANGE
    ):
        self._spark = spark
        self._folder = folder
        self._rows_per_range = rows_per_range
        self._progress = Checkpoint(
            **read_json_fields(spark, self._path(PROGRESS_FILE))
        )

    def transactions(self) -> DataFrame:
        """Return the visible transactions as of the last committed batch."""
        return self._rows().filter("NOT hidden").select(*TRANSACTIONS.columns)

    def appended(self) -> DataFrame:
        """Return the transactions added from the feed across all runs."""
        return self._rows().filter(isnotnull("record_id")).select(*TRANSACTIONS.columns)

    def monthly_totals(self) -> DataFrame:
        """Return the saved totals by ``year`` and ``month``; both are null for undated rows."""
        period = nullif("period", lit(0))
        year_month = (period / 100).cast("int").alias("year"), (period % 100).alias(
            "month"
        )
        totals = self._read(TOTALS, TOTALS_SCHEMA).filter("row_count > 0")
        return totals.select(*year_month, "*").drop("period")

    def follow(self, source_path: str) -> None:
        """Ingest the source table's new files. The first call loads all of them."""
        files.require_disjoint_paths(self._spark, source_path, self._folder)
        source = TRANSACTIONS.read(self._spark, source_path)
        fingerprint = files.fingerprint(self._spark, source_path)
        load_count = self._progress.loads
        if fingerprint == self._progress.source:
            return
        file_attrs = ("file_name", "file_size", "file_modification_time")
        rows = source.withColumn(
            "file", concat_ws(" ", *(f"_metadata.{a}" for a in file_attrs))
        )
        current_files = as_lookup(rows.select("file").distinct())
        if load_count:
            loaded_files = self._read(
                f"{SOURCE_FILES}/{(load_count - 1) % 2}", current_files.schema
            )
            if not loaded_files.subtract(current_files).isEmpty():
                raise SourceChangedError(
                    f"{source_path} was rewritten; start a new store from it"
                )
            rows = rows.join(as_lookup(loaded_files), "file", "left_anti")
        write_parquet(current_files, self._path(f"{SOURCE_FILES}/{load_count % 2}"))
        incoming = rows.withColumn("hidden", lit(False)).to(ROW_SCHEMA)
        self._offer(incoming, source=fingerprint, loads=load_count + 1)

    def deliver(
        self, messages: DataFrame | None = None, changes: DataFrame | None = None
    ) -> None:
        """Append new feed records and merge changes. Invalid records are quarantined."""
        incoming = empty_dataframe(self._spark, ROW_SCHEMA)
        if changes is not None:
            incoming = changes.withColumnRenamed("cancelled", "hidden").to(ROW_SCHEMA)
        if messages is None:
            return self._offer_best(incoming)
        with sorted_out(messages) as (records, rejects):
            existing_rejects = self._read(REJECTS, rejects.schema)
            if not (
                rejects := rejects.join(existing_rejects, "record_id", "left_anti")
            ).isEmpty():
                append_parquet(rejects, self._path(REJECTS))
            records = records.withColumn("hidden", lit(False)).to(ROW_SCHEMA)
            self._offer_best(incoming.union(records))

    def refresh_totals(self) -> list[int]:
        """Recompute the totals of stale months and return those months as yyyyMM.

        Distinct customer counts are not additive, so each stale month is recomputed in full.
        """
        self._finish_pending()
        periods = self._progress.stale_periods
        visible = ~col("hidden")
        if periods:
            rows = self._rows().filter(_is_in("period", periods))
            totals = rows.groupBy("period").agg(
                count_if(visible).alias("row_count"),
                count_if(visible & isnotnull("transaction_id")).alias("transactions"),
                to_currency(sum_if(visible, amount_cents())).alias("revenue"),
                count_distinct(when(visible, col("customer_id"))).alias(
                    "unique_customers"
                ),
                count("record_id").alias("added_rows"),
            )
            with sized_tasks(self._spark, rows.count() // TOTALS_TASK_FACTOR):
                replace_partitions(totals, self._path(TOTALS), ["period"])
            self._note(stale_periods=[])
        log.info("Refreshed %d months in %s", len(periods), self._path(TOTALS))
        return periods

    def _path(self, name: str) -> str:
        return f"{self._folder}/{name}"

    def _file_options(self) -> dict:
        """Return write options that cap file size so a task can sort a file without spilling."""
        return {"compression": "zstd", "maxRecordsPerFile": rows_per_task(self._spark)}

    def _read(self, name: str, schema: StructType) -> DataFrame:
        if not files.exists(self._spark, self._path(name)):
            return empty_dataframe(self._spark, schema)
        return self._spark.read.schema(schema).parquet(self._path(name))

    def _rows(self) -> DataFrame:
        if self._progress == Checkpoint():
            return empty_dataframe(self._spark, TABLE_SCHEMA)
        rows = self._read(TABLE, TABLE_SCHEMA)
        pending = self._progress.pending_partitions
        if pending:
            rows = rows.filter(~_is_in(_PARTITION_KEY_SQL, pending)).union(
                self._pending_rows()
            )
        return rows

    def _pending_rows(self) -> DataFrame:
        staging_path = self._path(self._progress.pending_folder)
        return self._spark.read.schema(TABLE_SCHEMA).parquet(staging_path)

    def _note(self, **progress) -> None:
        updated = replace(self._progress, **progress)
        write_json_object(self._spark, asdict(updated), self._path(PROGRESS_FILE))
        self._progress = updated

    def _offer_best(self, incoming: DataFrame) -> None:
        top_row = max_by(struct(*incoming.columns), _precedence())
        deduped = incoming.groupBy("transaction_id").agg(top_row.alias("row"))
        deduped, new_id_stats = checkpoint_and_measure(
            deduped.select("row.*"), **self._beyond()
        )
        self._offer(deduped, new_id_stats)

    def _beyond(self) -> dict[str, Column]:
        """Return count, min and max aggregates for the ids above the high-water mark."""
        id_value = col("transaction_id").cast("double")
        new_id = when(id_value > self._progress.highest_id, id_value)
        return {
            "rows": count(new_id),
            "lowest": F.min(new_id),
            "highest": F.max(new_id),
        }

    def _partitioned(self, incoming: DataFrame, beyond: dict) -> tuple[DataFrame, dict]:
        """Add the partition columns. Only ids above the high-water mark create new ranges."""
        bounds = self._progress.cuts
        max_id = self._progress.highest_id
        incoming = incoming.withColumn("place", col("transaction_id").cast("double"))
        if num_ranges := math.ceil(beyond["rows"] / self._rows_per_range):
            new_rows = incoming.filter(col("place") > max_id)
            probs = [i / num_ranges for i in range(1, num_ranges)]
            quantiles = (
                new_rows.approxQuantile("place", probs, 0.1 / num_ranges)
                if probs
                else []
            )
            bounds = sorted({*bounds, beyond["lowest"], *quantiles})
            max_id = beyond["highest"]
        splits = [-math.inf, *bounds, 2.0**64, math.inf]
        bucketed = Bucketizer(
            splits=splits, inputCol="place", outputCol="id_range"
        ).transform(incoming)
        period = year(parse_date()) * 100 + month(parse_date())
        rows = bucketed.withColumn("period", period).fillna(
            {"id_range": -1, "period": 0}
        )
        return rows.to(TABLE_SCHEMA), {"cuts": bounds, "highest_id": max_id}

    def _offer(
        self, incoming: DataFrame, beyond: dict | None = None, **progress
    ) -> None:
        """Upsert the incoming rows by id, replacing stored rows of lower precedence."""
        self._finish_pending()
        if beyond is None:
            beyond = incoming.agg(*_alias_columns(self._beyond())).first()
        incoming, range_state = self._partitioned(incoming, beyond)
        if self._progress == Checkpoint():
            observation = Observation()
            with sized_tasks(self._spark, incoming.count()):
                rows = _repartition_for_write(incoming).observe(
                    observation, *_alias_columns(_affected_partition_aggs())
                )
                write_parquet(
                    rows, self._path(TABLE), PARTITION_COLUMNS, self._file_options()
                )
            return self._note(
                stale_periods=sorted(observation.get["periods"]),
                **range_state,
                **progress,
            )

        staging_folder = f"pending-{uuid4().hex}"
        partitions, periods = self._stage_partitions(
            incoming, self._path(staging_folder)
        )
        progress |= {"pending_folder": staging_folder, "pending_partitions": partitions}
        stale_periods = sorted({*self._progress.stale_periods, *periods})
        self._note(stale_periods=stale_periods, **range_state, **progress)
        if partitions:
            self._finish_pending()
            files.remove_folder(self._spark, self._path(staging_folder))

    def _stage_partitions(
        self, incoming: DataFrame, path: str
    ) -> tuple[list[int], list[int]]:
        """Stage the merged rows of the affected partitions; return their keys and periods."""
        stored = self._rows()
        precedence = _precedence()
        stored_precedence = col("held")
        ids = SparseLookup(
            incoming.select("transaction_id", "id_range").distinct(), "transaction_id"
        )
        id_ranges = ids.rows.agg(collect_set("id_range")).first()[0]
        matched = (
            ids.join(stored.filter(_is_in("id_range", id_ranges)), "left_semi")
            .groupBy("transaction_id")
            .agg(
                F.max(precedence).alias("held"),
                *_alias_columns(_affected_partition_aggs()),
            )
        )
        # Source table rows that share an id are all kept rather than replacing each other.
        should_upsert = (
            stored_precedence.isNull()
            | (precedence > stored_precedence)
            | ((precedence == stored_precedence) & (precedence["kind"] == 1))
        )
        upserts, affected = checkpoint_and_measure(
            SparseLookup(matched, "transaction_id")
            .join(incoming, "left")
            .filter(should_upsert),
            **_affected_partition_aggs(),
            **{
                f"old_{name}": flatten(collect_set(name))
                for name in _affected_partition_aggs()
            },
        )
        partitions = sorted({*affected["partitions"], *affected["old_partitions"]})
        if partitions:
            is_placeholder = col("hidden") & isnull("transaction_id")
            superseded_ids = upserts.filter(precedence > stored_precedence).select(
                "transaction_id"
            )
            existing = stored.filter(
                _is_in(_PARTITION_KEY_SQL, partitions) & ~is_placeholder
            )
            unchanged = SparseLookup(superseded_ids, "transaction_id").join(
                existing, "left_anti"
            )
            # Dynamic overwrite skips partitions with no rows, so add a hidden placeholder to each.
            placeholders = [
                (True, *divmod(partition, PARTITION_KEY_MULTIPLIER))
                for partition in partitions
            ]
            placeholders = self._spark.createDataFrame(
                placeholders, ["hidden", *PARTITION_COLUMNS]
            )
            new_rows = upserts.to(TABLE_SCHEMA).union(placeholders.to(TABLE_SCHEMA))
            merged = unchanged.union(new_rows.hint("rebalance", *PARTITION_COLUMNS))
            write_parquet(merged, path, (), self._file_options())
        return partitions, [*affected["periods"], *affected["old_periods"]]

    def _finish_pending(self) -> None:
        """Publish staged partitions. Readers use the staged copy until progress is saved."""
        if self._progress.pending_partitions:
            rows = self._pending_rows()
            with sized_tasks(self._spark, rows.count()):
                replace_partitions(
                    rows, self._path(TABLE), PARTITION_COLUMNS, self._file_options()
                )
            self._note(pending_partitions=[])


def update_store(
    spark: SparkSession,
    source_path: str,
    folder: str,
    messages: DataFrame | None = None,
    changes: DataFrame | None = None,
) -> TransactionStore:
    """Apply one batch, resuming from the saved checkpoint, and refresh the monthly totals."""
    store = TransactionStore(spark, folder)
    store.follow(source_path)
    store.refresh_totals()
    store.deliver(messages, changes)
    store.refresh_totals()
    return store
