"""Versioned Parquet tables that stay readable during updates.

An in-place overwrite leaves nothing to read if the job fails midway. Instead, every write goes
to a new numbered directory, and readers only see committed versions.
Each table supports one writer at a time.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from tillroll.sources import files
from tillroll.sources.formats import read_json_fields, write_json_object, write_parquet
from tillroll.sources.tables import MissingTableError, empty_dataframe

METADATA_FILE = "table.json"
COMPACTION_INTERVAL = 20
REMOVED, CARRIED = "removed", "carried"


class VersionFolders:
    """Version directories named ``<root>/<kind>-<version>``."""

    def __init__(self, spark: SparkSession, root: str, kind: str = "version"):
        self._spark = spark
        self._root = root
        self._kind = kind

    def path(self, version: int) -> str:
        """Return the directory path for a version."""
        return f"{self._root}/{self._kind}-{version:08d}"

    def finished(self, after: int = -1, before: float = math.inf) -> Iterator[int]:
        """Yield committed versions strictly between ``after`` and ``before``, latest first."""
        name_parts = (
            name.rpartition("-") for name in files.list_folder(self._spark, self._root)
        )
        versions = (int(suffix) for kind, _, suffix in name_parts if kind == self._kind)
        for version in sorted(versions, reverse=True):
            if after < version < before and files.is_write_complete(
                self._spark, self.path(version)
            ):
                yield version

    def latest(self, before: float = math.inf) -> int:
        """Return the latest committed version below ``before``, or -1 if there is none."""
        return next(self.finished(before=before), -1)


class KeyedTable:
    """A merge-on-read table that is upserted by key in numbered batches.

    Each batch writes only its own rows, so its cost is independent of table size, and rewriting a
    batch is idempotent. Reads return each key's row from the latest batch that contains it.
    Every ``merge_every`` batches are compacted into a snapshot to keep reads cheap. An optional
    boolean ``removed`` column acts as a tombstone: a true value deletes the key. An optional
    ``carried`` column holds state that is visible to later batches but hidden from readers.
    """

    def __init__(
        self, spark: SparkSession, root: str, merge_every: int = COMPACTION_INTERVAL
    ):
        metadata = read_json_fields(spark, f"{root}/{METADATA_FILE}")
        if not metadata:
            raise MissingTableError(f"No keyed table at {root}")
        self._spark = spark
        self._merge_every = merge_every
        self._schema = StructType.fromJson(metadata["schema"])
        self._key = metadata["key"]
        self._batches = VersionFolders(spark, root, "batch")
        self._snapshots = VersionFolders(spark, root, "snapshot")
        self._own_folders: dict[str, int] = {}

    @classmethod
    def declare(
        cls,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str],
        merge_every: int = COMPACTION_INTERVAL,
    ) -> "KeyedTable":
        """Write the schema and key metadata and return the table. Existing rows are preserved."""
        metadata = {"key": list(key), "schema": schema.toNullable().jsonValue()}
        write_json_object(spark, metadata, f"{root}/{METADATA_FILE}")
        return cls(spark, root, merge_every)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must contain at most one row per key."""
        self._write(df, self._batches.path(batch_id), superseded_by=batch_id)
        snapshot_id = self._snapshots.latest()
        if len(list(self._batches.finished(after=snapshot_id))) >= self._merge_every:
            self._write(
                self._current(),
                self._snapshots.path(batch_id),
                superseded_by=batch_id + 1,
            )
            # Retain the previous snapshot for in-flight readers and batch replays.
            self._discard_superseded(snapshot_id)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read the table as of the latest committed batch with an ID below ``before``."""
        return self._current(before).drop(REMOVED, CARRIED)

    def with_earlier(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Add an ``earlier`` struct with each key's row before this batch, or null if absent.

        Updates derived from these values are idempotent when the batch is replayed.
        """
        # Join on a struct so that keys containing nulls still match.
        join_key = struct(*self._key).alias("_key")
        previous_df = self._current(before=batch_id).select(
            join_key, struct("*").alias("earlier")
        )
        return df.select("*", join_key).join(previous_df, "_key", "left").drop("_key")

    def _current(self, before: float = math.inf) -> DataFrame:
        snapshot_id = self._snapshots.latest(before)
        batch_ids = list(self._batches.finished(snapshot_id, before))
        df = self._newest_rows(batch_ids)
        if snapshot_id >= 0:
            snapshot_df = self._scan(self._snapshots.path(snapshot_id))
            updated_keys = self._scan(*map(self._batches.path, batch_ids)).select(
                *self._key
            )
            join_cond = [
                snapshot_df[name].eqNullSafe(updated_keys[name]) for name in self._key
            ]
            df = snapshot_df.join(updated_keys, join_cond, "left_anti").unionByName(df)
        return df.filter(~col(REMOVED)) if REMOVED in df.columns else df

    def _newest_rows(self, batch_ids: list[int]) -> DataFrame:
        if len(batch_ids) <= 1:
            return self._scan(*map(self._batches.path, batch_ids))
        batch_dfs = (
            self._scan(self._batches.path(batch_id)).withColumn("_batch", lit(batch_id))
            for batch_id in batch_ids
        )
        value_cols = [
            name for name in self._schema.fieldNames() if name not in self._key
        ]
        latest_row = max_by(struct(*value_cols), "_batch").alias("_row")
        latest_df = (
            reduce(DataFrame.union, batch_dfs).groupBy(*self._key).agg(latest_row)
        )
        return latest_df.select(*self._key, "_row.*").select(*self._schema.fieldNames())

    def _scan(self, *paths: str) -> DataFrame:
        if not paths:
            return empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame, path: str, superseded_by: int) -> None:
        write_parquet(df, path)
        self._own_folders[path] = superseded_by

    def _discard_superseded(self, snapshot_id: int) -> None:
        """Delete directories written by this instance that the given snapshot supersedes."""
        for path, superseded_by in list(self._own_folders.items()):
            if superseded_by <= snapshot_id:
                files.remove_folder(self._spark, path)
                del self._own_folders[path]
