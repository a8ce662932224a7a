"""The shop's tables and their declared schemas."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillroll.sources import files

# Cap the micro-batch size so that little work is lost if a stream stops while clearing a backlog.
BYTES_PER_BATCH = 256 * 1024**3


class MissingTableError(FileNotFoundError):
    """Raised when an input table does not exist or its write never completed."""


class SchemaMismatchError(ValueError):
    """Raised when declared columns are missing from an input or have the wrong type."""


def schema_of(**column_types: str) -> StructType:
    """Build a schema from column and type names. Unlike DDL parsing, this needs no session."""
    schema = StructType()
    for name, type_name in column_types.items():
        schema.add(name, type_name)
    return schema


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins and unions with it are pruned."""
    return spark.range(0).select().to(schema.toNullable()).filter(lit(False))


def _stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    if files_per_batch:
        return spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)


@dataclass(frozen=True)
class Table:
    """A Parquet table, stored as a single file or a directory."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        """The column names in schema order."""
        return self.schema.fieldNames()

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{data_dir}/{self.name}.parquet"

    def in_folders(self, *partition_cols: str) -> "Table":
        """Return a copy of this table definition with integer partition columns appended."""
        partition_schema = schema_of(**dict.fromkeys(partition_cols, "integer"))
        return Table(self.name, StructType([*self.schema, *partition_schema]))

    def from_rows(self, spark: SparkSession, rows: Iterable[tuple | dict]) -> DataFrame:
        """Create a small DataFrame from tuples in column order or from dictionaries."""
        return spark.createDataFrame(rows, self.schema)

    def require(self, spark: SparkSession, path: str) -> None:
        """Raise :class:`MissingTableError` if ``path`` does not exist."""
        if not files.exists(spark, path):
            raise MissingTableError(f"No {self.name} table at {path}")

    def column_status(self, actual_schema: StructType) -> dict[str, str]:
        """Classify each declared column as 'ok', 'missing' or 'wrong_type' in ``actual_schema``."""
        actual = {
            field.name.lower(): field.dataType.typeName() for field in actual_schema
        }
        expected = {field.name: field.dataType.typeName() for field in self.schema}
        return {
            name: (
                "missing"
                if name not in actual
                else "ok" if actual[name] == dtype else "wrong_type"
            )
            for name, dtype in expected.items()
        }

    def require_columns(
        self, spark: SparkSession, path: str, exact_types: bool = False
    ) -> None:
        """Raise if the stored table is missing a declared column, which Spark would read as null.

        Spark widens types where it is safe and fails otherwise; ``exact_types`` rejects any type
        mismatch.
        """
        try:
            actual_schema = spark.read.parquet(path).schema
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return
            raise
        mismatches = [
            f"{name} ({status.replace('_', ' ')})"
            for name, status in self.column_status(actual_schema).items()
            if status == "missing" or (exact_types and status != "ok")
        ]
        if mismatches:
            raise SchemaMismatchError(
                f"{path} is no {self.name} table: {', '.join(mismatches)}"
            )

    def scan(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the table without validating its schema, so no file is opened up front."""
        self.require(spark, path)
        if files.is_folder_without_output(spark, path):
            raise MissingTableError(
                f"The {self.name} table at {path} has not been written"
            )
        return spark.read.schema(self.schema).parquet(path)

    def read(
        self, spark: SparkSession, path: str, exact_types: bool = False
    ) -> DataFrame:
        """Read the table from a file or directory and validate its columns."""
        df = self.scan(spark, path)
        self.require_columns(spark, path, exact_types)
        return df

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from its default path under ``data_dir``."""
        return self.read(spark, self.path(data_dir))

    def stream(
        self, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read existing and newly arriving files at ``path`` as a stream."""
        self.require(spark, path)
        self.require_columns(spark, path)
        if not files.is_folder(spark, path):
            # File streams need a directory or a glob, so use a glob that matches only this file.
            path = f"{path[:-1]}[{path[-1]}]"
        return _stream_reader(spark, files_per_batch).schema(self.schema).parquet(path)


_PURCHASE_FIELDS = {
    "customer_id": "string",
    "product": "string",
    "category": "string",
    "price": "double",
    "quantity": "long",
    "date": "string",
}
PAYLOAD_SCHEMA = schema_of(**_PURCHASE_FIELDS)

TRANSACTIONS = Table(
    "shop_transactions", schema_of(transaction_id="long", **_PURCHASE_FIELDS)
)
PRODUCT_COSTS = Table("product_costs", schema_of(product="string", cost="integer"))
FEED = Table(
    "transaction_feed",
    schema_of(
        record_id="long",
        received_at="timestamp_ntz",
        transaction_id="long",
        payload="string",
    ),
)
STORED_RECORDS = Table(
    "stored_records",
    schema_of(record_id="long", transaction_id="long", **_PURCHASE_FIELDS),
)
LOADED_FEED = Table(
    "loaded_feed",
    StructType(
        [*STORED_RECORDS.schema, *schema_of(payload="string", readable="boolean")]
    ),
)
CHANGES = Table(
    "transaction_changes",
    schema_of(
        change_id="long",
        changed_at="timestamp_ntz",
        cancelled="boolean",
        transaction_id="long",
        **_PURCHASE_FIELDS,
    ),
)
TEXT_LINES = Table(
    "text_lines", schema_of(line_id="long", file_name="string", value="string")
)
KEYED_VALUES = Table("keyed_values", schema_of(key="string", value="long"))
SHOP_TABLES = (TRANSACTIONS, PRODUCT_COSTS, FEED, CHANGES, TEXT_LINES, KEYED_VALUES)


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text files as one row per line, with columns ``file_name`` and ``value``."""
    return spark.read.text(path).select(
        col("_metadata.file_path").alias("file_name"), "value"
    )


def stream_text_files(
    spark: SparkSession, input_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from text files arriving in ``input_dir``, as a ``value`` column."""
    return _stream_reader(spark, files_per_batch).text(input_dir)
