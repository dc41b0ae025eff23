"""Storage utilities for any Hadoop-compatible file system the session is configured to use."""

import re
import tempfile
import uuid
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a Spark write to the folder completed, based on its `_SUCCESS` marker."""
    fs, marker = _locate(spark, f"{folder}/_SUCCESS")
    return fs.exists(marker)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def find_last_glob_match(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the name of the last entry, in sort order, that matches a glob, or None."""
    fs, glob_path = _locate(spark, f"{escape_glob(folder)}/{pattern}")
    matches = fs.globStatus(glob_path)
    return matches[-1].getPath().getName() if matches else None


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Hash the path, size and modification time of the files under `paths` without reading them."""
    files_df = spark.read.format("binaryFile").load(paths)
    file_hash = F.xxhash64("path", "length", "modificationTime")
    return "{}:{}".format(*files_df.agg(F.count("*"), F.bit_xor(file_hash)).first())


def require_writable(spark: SparkSession, folder: str) -> None:
    """Fail fast if `folder` is not writable, rather than after hours of analysis."""
    try:
        fs, marker = _locate(spark, f"{folder}/_STARTED")
        fs.create(marker, True).close()
    except Exception as error:
        raise OSError(f"cannot write to {folder}") from error


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate data that all executors can access.

    On a cluster, it must be configured with `spark.checkpoint.dir`. Only a local session, whose
    tasks all run on one machine, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickmark-"))
    return sc.getCheckpointDir()


def new_shared_subfolder(spark: SparkSession, label: str) -> str:
    """Return a unique subfolder path under the shared folder."""
    return f"{get_shared_folder(spark)}/tickmark-{label}-{uuid.uuid4().hex}"


class ScratchFolder:
    """A temporary folder, created on construction and deleted by `remove` or when Spark exits."""

    def __init__(self, spark: SparkSession):
        self.path = new_shared_subfolder(spark, "scratch")
        self._files, self._location = _locate(spark, self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def full_path(self, name: str) -> str:
        """Return the fully qualified path of an entry, including the file system scheme."""
        return self._files.makeQualified(self._location.suffix(f"/{name}")).toString()

    def write(self, name: str, content: bytes) -> str:
        """Write a small file to the folder and return its URI."""
        file_path = self._files.makeQualified(self._location.suffix(f"/{name}"))
        with closing(self._files.create(file_path, False)) as stream:
            stream.write(content)
        return file_path.toUri().toString()

    def discard(self, name: str) -> None:
        """Delete one table from the folder."""
        self._files.delete(self._location.suffix(f"/{name}"), True)

    def remove(self) -> None:
        """Delete the folder and all of its contents."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)
