"""Distribute this package to executors that do not have it installed."""

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark.sql import SparkSession

from tideline.sources.filesystem import FileSystem, new_scratch_path

_PACKAGE_DIR = Path(__file__).resolve().parent.parent
_shipped_contexts = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to the executors, once per application.

    A package imported from an archive was supplied through `--py-files`, so Spark has already distributed it.
    """
    sc = spark.sparkContext
    if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source_file in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source_file.relative_to(_PACKAGE_DIR.parent).as_posix(),
                source_file.read_bytes(),
            )
    path = f"{new_scratch_path(spark, 'code')}.zip"
    fs = FileSystem(spark, path)
    fs.write(path, zip_buffer.getvalue())
    fs.remove_on_exit(path)
    sc.addPyFile(path)
    _shipped_contexts.add(sc)
