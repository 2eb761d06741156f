"""Distribute this package to Python workers and qualify file paths for them."""

from __future__ import annotations

import contextvars
import io
import threading
import zipfile
from contextlib import closing
from pathlib import Path

from pyspark.sql import SparkSession

from clickrank.sources.files import hadoop_path
from clickrank.sources.scratch import scratch_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it need not be installed there.

    Does nothing if the package was submitted as an archive, since the executors already have it.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.writestr(
                    str(source_file.relative_to(_PACKAGE_DIR.parent)),
                    source_file.read_bytes(),
                )
        # Use an empty context so no scratch scope deletes the archive: later executors need it too.
        path = f"{contextvars.Context().run(scratch_folder, spark, 'code')}/clickrank-code.zip"
        fs, jvm_path = hadoop_path(spark, path)
        with closing(fs.create(jvm_path, False)) as stream:
            stream.write(bytearray(zip_buffer.getvalue()))
        sc.addPyFile(qualify_path(spark, path))
        _shipped_app_ids.add(sc.applicationId)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Resolve `path` against the session's default file system to the full URI PyArrow requires."""
    fs, jvm_path = hadoop_path(spark, path)
    return fs.makeQualified(jvm_path).toUri().toASCIIString()
