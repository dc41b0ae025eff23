"""Session setup for running this library's Python code on executors."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tickmark.storage import ScratchFolder

BATCH_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parents[1]
_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it.

    Also limits Arrow batches to a few megabytes unless the session already sets a size, because
    each batch is copied several times off-heap during transfer to Python.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))
    with _prepare_lock:
        if spark.sparkContext not in _prepared_contexts and _PACKAGE_DIR.is_dir():
            spark.sparkContext.addPyFile(
                ScratchFolder(spark).write("tickmark.zip", _build_package_archive())
            )
            _prepared_contexts.add(spark.sparkContext)


def _build_package_archive() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                path.relative_to(_PACKAGE_DIR.parent).as_posix(), path.read_bytes()
            )
    return buffer.getvalue()
