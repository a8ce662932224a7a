"""Load and validate corpus tables."""

from pyspark.sql import DataFrame, SparkSession

REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
}


def load(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read all columns of a table in ``data_dir``, raising if a required column is missing."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    missing_columns = [
        column for column in REQUIRED_COLUMNS[name] if column not in df.columns
    ]
    if missing_columns:
        raise ValueError(
            f"The {name} table in {data_dir} lacks {', '.join(missing_columns)}"
        )
    return df
