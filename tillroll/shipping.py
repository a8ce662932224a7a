"""Distribute the library so that Python workers on the executors can import it."""

from io import BytesIO
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

from tillroll.sources import files
from tillroll.sources.workspace import unique_folder_path

_PACKAGE_DIR = Path(__file__).parent
_supplied, _lock = WeakSet(), Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's modules and distribute them to the executors, once per application.

    Skipped if the library was loaded from an archive, since ``--py-files`` already distributed it.
    """
    with _lock:
        if spark.sparkContext in _supplied or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = BytesIO()
        with ZipFile(zip_buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        path = f"{unique_folder_path(spark, _PACKAGE_DIR.name)}.zip"
        files.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(files.qualify_path(spark, path))
        _supplied.add(spark.sparkContext)
