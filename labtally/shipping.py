"""Distribute this package to the executors, for operators that run Python inside tasks."""

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from labtally.scratch import get_checkpoint_dir

_shipped_to: set[str] = set()
_shipping_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _shipping_lock:
        if sc.applicationId in _shipped_to or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for path in package_dir.rglob("*.py"):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        zip_file = (
            get_checkpoint_dir(spark).new_temporary_folder(package_dir.name)
            / f"{package_dir.name}.zip"
        )
        zip_file.create_bytes(zip_buffer.getvalue())
        sc.addPyFile(zip_file.qualified().path)
        _shipped_to.add(sc.applicationId)
