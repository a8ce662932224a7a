"""Shared streaming job infrastructure: output paths, triggers and exactly-once writes.

Running aggregates are kept in Spark's checkpointed state, and each micro-batch writes the new
*totals* for the keys it updated. A batch replayed after a restart therefore writes the same rows,
with no double counting. No job sets a watermark, because late records are always accepted.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillroll.sources.versioned import COMPACTION_INTERVAL, KeyedTable

# State is never evicted and would outgrow the heap, so use RocksDB unless configured otherwise.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
RESULT_TABLE = "result"
_start_lock = threading.Lock()


@contextmanager
def _temporary_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults where unset; a query copies them when it starts."""
    with _start_lock:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


@dataclass(frozen=True)
class StreamJob:
    """Checkpoint, output and trigger configuration for a streaming job.

    Restarting with the same ``folder`` resumes from the checkpoint. With an ``interval`` such as
    '1 minute' the job runs indefinitely; without one it processes the available input and stops.
    Keyed tables are compacted every ``merge_every`` batches: lower values make reads cheaper and
    writes more expensive.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    merge_every: int = COMPACTION_INTERVAL

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.folder}/{name}"

    def start(
        self, writer: DataStreamWriter, name: str = RESULT_TABLE
    ) -> StreamingQuery:
        """Start the streaming query for the named output."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", self.path(f"progress/{name}")
        )
        with _temporary_state_settings(self.spark):
            return writer.start()

    def on_update(
        self, agg_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that calls ``write_batch`` with the rows updated in each micro-batch."""
        return self.start(
            agg_df.writeStream.outputMode("update").foreachBatch(write_batch)
        )

    def table(
        self, schema: StructType, key: Sequence[str], name: str = RESULT_TABLE
    ) -> KeyedTable:
        """Declare a keyed output table for this job."""
        return KeyedTable.declare(
            self.spark, self.path(name), schema, key, self.merge_every
        )

    def keep_current(self, agg_df: DataFrame, key: Sequence[str]) -> StreamingQuery:
        """Start a query that upserts a streaming aggregate into the job's result table."""
        return self.on_update(agg_df, self.table(agg_df.schema, key).upsert)

    def result(self) -> DataFrame:
        """Read the job's result table as of its latest committed batch."""
        return KeyedTable(self.spark, self.path(RESULT_TABLE)).read()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
