"""Configure a Spark session to run this package's Arrow functions on its executors."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tillbook.storage import files
from tillbook.storage.scratch import create_scratch_folder

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"

_prepared_applications: set[str] = set()
_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors once per application, and cap the Arrow batch size if no limit is set."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId not in _prepared_applications:
            zip_path = f"{create_scratch_folder(spark, 'code')}/tillbook-{uuid.uuid4().hex}.zip"
            files.create(spark, zip_path, _zip_library())
            sc.addPyFile(files.qualify_path(spark, zip_path))
            _prepared_applications.add(sc.applicationId)


def _zip_library() -> bytes:
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
