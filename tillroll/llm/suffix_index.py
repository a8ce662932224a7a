"""An incremental suffix index over a corpus, stored as LSM-style levels of suffix arrays.

The arrays are sparse. Each window of ``min_length`` bytes samples one position, its minimizer
(Grabowski and Raniszewski, 2015), so equal windows sample suffixes with the same prefix. Suffixes
are sorted by their first ``depth`` bytes within buckets that distribute each array over the cluster.

Each new batch gets its own array, which is merge-scanned against every level. Levels with equal
batch counts are then compacted, as in a binary counter, so ``n`` batches produce at most
``log2(n) + 1`` levels and a suffix is rewritten at most ``log2(n)`` times. Levels are bucketed,
sorted tables, so neither scans nor merges shuffle them.

The index folder contains ``texts``, the ``matches`` found by each batch, ``levels``, and
``index.json``, a manifest of the committed data that is replaced last.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial, reduce
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillroll.llm.expressions import document_id, document_text
from tillroll.llm.kernels import arrays
from tillroll.llm.kernels.landmarks import find_minimizers
from tillroll.llm.tasks import Columns, map_partitions
from tillroll.sources import files
from tillroll.sources.formats import read_json_fields, write_json_object
from tillroll.sources.workspace import STAGING_OPTIONS, releasing_shuffles, stage

MIN_LENGTH = 200
SHORTEST, LONGEST = 8, 10_000
TEXT_SCHEMA = "doc_key long, doc_id long, content binary"
# A suffix represents the ``windows`` consecutive windows that sampled it, beginning at ``start``.
LOCATION_COLUMNS = ("doc_key", "start", "windows")
MATCH_SCHEMA = "group long, doc_key long, start int, windows int"
SUFFIX_SCHEMA = (
    "prefix binary, salt long, doc_key long, start int, windows int, shared boolean"
)
SUFFIX_ARRAY_SCHEMA = f"{SUFFIX_SCHEMA}, leading boolean"
KEY_COLUMNS = ["prefix", "salt"]
# A document key packs the delivery number, partition id and row index, from high to low bits.
PARTITION_BITS, ROW_BITS = 22, 28

_BYTE_HASHES = arrays.mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def _hash_prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    """Hash the ``depth`` bytes at each position to 16 bits. ``depth`` must be a power of two."""
    hashes = _BYTE_HASHES.take(data)
    for step in range(depth.bit_length() - 1):
        hashes = hashes[: -(1 << step)] * (_BYTE_HASHES[step] | 1) + hashes[1 << step :]
    return hashes >> 16


def _sample_suffixes(
    chunks: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[Columns]:
    """Sample suffixes at minimizers, salting those whose prefix appeared earlier in the chunk.

    Salted suffixes are already known to be matches, so they can go to any bucket. This avoids skew
    when a large part of the corpus shares a passage.
    """
    depth = 1 << ((min_length // 3).bit_length() - 1)
    for chunk in chunks:
        texts = arrays.Lists.from_binary(chunk["content"])
        samples = []
        for tile in find_minimizers(
            texts, partial(_hash_prefixes, depth=depth), depth, min_length
        ):
            prefixes = arrays.gather_windows(texts.values, tile.place, depth)
            # In periodic text, adjacent samples share a prefix. Collapse each run into one match.
            run_starts = arrays.find_run_starts(
                tile.text, prefixes.view(f"S{depth}").ravel()
            )
            windows = np.add.reduceat(tile.stop - tile.first, run_starts)
            is_periodic = np.diff(run_starts, append=len(prefixes)) > 1
            samples.append(
                (
                    prefixes[run_starts],
                    tile.text[run_starts],
                    tile.first[run_starts],
                    windows,
                    is_periodic,
                )
            )
        if samples:
            prefixes, text_indices, starts, windows, is_periodic = map(
                np.concatenate, zip(*samples)
            )
            prefixes = arrays.to_binary_array(prefixes)
            doc_keys = chunk["doc_key"].to_numpy()[text_indices]
            is_first, is_shared = arrays.flag_occurrences(prefixes)
            yield {
                "prefix": prefixes,
                "salt": np.where(is_first, 0, doc_keys + 1),
                "doc_key": doc_keys,
                "start": starts - texts.offsets[text_indices],
                "windows": windows,
                "shared": is_shared | is_periodic,
            }


def _to_matches(suffixes: DataFrame) -> DataFrame:
    return suffixes.select(xxhash64("prefix").alias("group"), *LOCATION_COLUMNS)


def _get_prefix_representatives(array: DataFrame, name: str) -> DataFrame:
    """Return one suffix per distinct prefix, with its location in the struct column ``name``."""
    return (
        array.filter("leading")
        .select(*KEY_COLUMNS, struct(*LOCATION_COLUMNS).alias(name))
        .hint("merge")
    )


def merge_scan(array: DataFrame, level: DataFrame) -> DataFrame:
    """Return each side's representative suffix for every prefix found in both arrays."""
    joined = _get_prefix_representatives(array, "new").join(
        _get_prefix_representatives(level, "old"), KEY_COLUMNS
    )
    return _to_matches(joined.select("prefix", inline(F.array("new", "old"))))


def merge(array: DataFrame, level: DataFrame) -> DataFrame:
    """Merge two arrays, keeping one suffix per prefix. The rest are already recorded as matches."""
    merged = _get_prefix_representatives(array, "new").join(
        _get_prefix_representatives(level, "old"), KEY_COLUMNS, "full"
    )
    flags = lit(False).alias("shared"), lit(True).alias("leading")
    return merged.withColumn("place", coalesce("old", "new")).select(
        *KEY_COLUMNS, "place.*", *flags
    )


class SuffixIndex:
    """A suffix index stored in a folder. Concurrent writers are not supported.

    ``min_length`` and ``buckets`` (default: the number of shuffle partitions) are fixed when the
    first documents are added. An interrupted ``add`` leaves the index unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_length: int = MIN_LENGTH,
        buckets: int = 0,
    ):
        if not SHORTEST <= min_length <= LONGEST:
            raise ValueError(
                f"A repeat must be from {SHORTEST} to {LONGEST} bytes long"
            )
        self.spark = spark
        self.folder = folder
        self._written = set()
        manifest = read_json_fields(spark, f"{folder}/index.json")
        if manifest.get("min_length", min_length) != min_length:
            raise ValueError(
                f"The index in {folder} is for repeats of {manifest['min_length']} bytes"
            )
        self.min_length = min_length
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.buckets = manifest.get("buckets", buckets or num_partitions)
        self.deliveries = manifest.get("deliveries", [])
        self.levels = manifest.get("levels", [])

    def _new_name(self, kind: str) -> str:
        name = f"{kind}/{uuid4().hex}"
        self._written.add(name)
        return name

    def _read(self, names: Sequence[str], columns: str) -> DataFrame:
        paths = [f"{self.folder}/{name}" for name in names]
        if not paths:
            return self.spark.createDataFrame([], columns)
        return self.spark.read.schema(columns).parquet(*paths, recursiveFileLookup=True)

    @contextmanager
    def _table(self, name: str) -> Iterator[str]:
        """Temporarily register an array as an external bucketed table. Its files remain on exit."""
        table_name = f"suffix_array_{uuid4().hex}"
        location = files.qualify_path(self.spark, f"{self.folder}/{name}").replace(
            "'", r"\'"
        )
        options = ", ".join(
            f"'{key}' = '{value}'" for key, value in STAGING_OPTIONS.items()
        )
        self.spark.sql(f"""
            CREATE TABLE {table_name} ({SUFFIX_ARRAY_SCHEMA}) USING parquet OPTIONS ({options})
            CLUSTERED BY (prefix, salt) SORTED BY (prefix, salt) INTO {self.buckets} BUCKETS
            LOCATION '{location}'
        """)
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")

    def _suffix_array(self, texts: DataFrame) -> DataFrame:
        sample_fn = partial(_sample_suffixes, min_length=self.min_length)
        key_window = Window.partitionBy(*KEY_COLUMNS).orderBy("doc_key", "start")
        has_previous = row_number().over(key_window) > 1
        has_next = lead("start").over(key_window).isNotNull()
        flags = {
            "shared": col("shared") | has_previous | has_next,
            "leading": (col("salt") == 0) & ~has_previous,
        }
        suffixes = map_partitions(
            texts.select("doc_key", "content"), sample_fn, SUFFIX_SCHEMA
        )
        return suffixes.repartition(self.buckets, *KEY_COLUMNS).withColumns(flags)

    def _add_batch(self, texts: DataFrame, levels: list[dict]) -> str:
        """Index a batch, update ``levels`` in place and return the relative path of its matches."""
        new_level = {"name": self._new_name("levels"), "batches": 1}
        matches_name = self._new_name("matches")
        with ExitStack() as stack:
            stack.enter_context(releasing_shuffles(self.spark))

            def register_table(name: str) -> str:
                return stack.enter_context(self._table(name))

            target_table = register_table(new_level["name"])
            self._suffix_array(texts).write.insertInto(target_table)
            array = self.spark.table(target_table)
            existing_arrays = [
                self.spark.table(register_table(level["name"])) for level in levels
            ]
            level_matches = (merge_scan(array, level) for level in existing_arrays)
            matches = reduce(
                DataFrame.union, level_matches, _to_matches(array.filter("shared"))
            )
            stage(matches, f"{self.folder}/{matches_name}")

            compacted_names = []
            while levels and levels[-1]["batches"] == new_level["batches"]:
                array, new_level["batches"] = (
                    merge(array, existing_arrays.pop()),
                    2 * new_level["batches"],
                )
                compacted_names += [new_level["name"], levels.pop()["name"]]
                new_level["name"] = self._new_name("levels")
                target_table = register_table(new_level["name"])
                array.write.insertInto(target_table)
                array = self.spark.table(target_table)
                self._discard(compacted_names)
        levels.append(new_level)
        return matches_name

    def _discard(self, names: Sequence[str]) -> None:
        """Delete the given levels if this instance wrote them and they are not in the manifest."""
        for name in self._written.intersection(names) - {
            level["name"] for level in self.levels
        }:
            files.remove_folder(self.spark, f"{self.folder}/{name}")
            self._written.remove(name)

    def add(self, documents: DataFrame, batches: int = 1) -> None:
        """Store a delivery of documents and index it in ``batches`` sequential batches."""
        row_index = monotonically_increasing_id() % (1 << 33)
        key_prefix = spark_partition_id().cast("long") + (
            len(self.deliveries) << PARTITION_BITS
        )
        overflow_error = raise_error(
            lit(f"A partition may hold at most {1 << ROW_BITS} documents")
        )
        doc_key = when(
            row_index < (1 << ROW_BITS), key_prefix * (1 << ROW_BITS) + row_index
        ).otherwise(overflow_error)
        content = document_text().cast("binary").alias("content")
        texts = documents.select(doc_key.alias("doc_key"), document_id(), content)
        name = self._new_name("texts")
        batched = texts.withColumn("batch", pmod(xxhash64("doc_key"), lit(batches)))
        batched.write.options(**STAGING_OPTIONS).partitionBy("batch").parquet(
            f"{self.folder}/{name}"
        )

        levels, match_names = list(self.levels), []
        for batch_dir in sorted(files.list_folder(self.spark, f"{self.folder}/{name}")):
            if batch_dir.startswith("batch="):
                batch_texts = self._read([f"{name}/{batch_dir}"], TEXT_SCHEMA)
                match_names.append(self._add_batch(batch_texts, levels))
        deliveries = [*self.deliveries, {"texts": name, "matches": match_names}]
        manifest = {"min_length": self.min_length, "buckets": self.buckets}
        manifest |= {"deliveries": deliveries, "levels": levels}
        write_json_object(self.spark, manifest, f"{self.folder}/index.json")
        previous_levels, self.deliveries, self.levels = self.levels, deliveries, levels
        self._discard([level["name"] for level in previous_levels])

    def texts(self, since: int = 0) -> DataFrame:
        """Return ``doc_key``, ``doc_id`` and ``content`` from delivery number ``since`` onward."""
        return self._read(
            [delivery["texts"] for delivery in self.deliveries[since:]], TEXT_SCHEMA
        )

    def matches(self, since: int = 0) -> DataFrame:
        """Return the suffixes found to share a prefix while indexing delivery ``since`` onward.

        Suffixes with the same prefix have the same ``group``. A suffix may appear more than once.
        """
        names = [
            name for delivery in self.deliveries[since:] for name in delivery["matches"]
        ]
        return self._read(names, MATCH_SCHEMA)
