"""Small-file utilities for any file system supported by the cluster's Hadoop configuration."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its scheme, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def from_uri(uri: str) -> str:
    """Convert a file URI reported by Spark to the format returned by ``qualify_path``."""
    return unquote(uri).replace(":///", ":/", 1)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a string that changes when the file or folder at ``path`` is replaced or appended to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return f"{summary.getFileCount()}:{summary.getLength()}:{fs.getFileStatus(hadoop_path).getModificationTime()}"


def escaped(name: str) -> str:
    """Escape glob metacharacters so that the resulting pattern matches only ``name``."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", name)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching ``pattern`` in sorted order."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def find_last_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path matching ``pattern`` in sorted order, without fetching the others from the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().toString() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    write_new_bytes(spark, path, text.encode())


def write_new_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically, so readers never see a partial write. An existing file is never overwritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        fs.delete(temp_path, False)
        raise (
            FileExistsError(path)
            if fs.exists(hadoop_path)
            else OSError(f"cannot create {path}")
        )


def copy_folder(spark: SparkSession, source: str, destination: str) -> str:
    """Copy a small folder to a new ``destination``, possibly on another file system, and return ``destination``."""
    copy_args = *_get_fs_and_path(spark, source), *_get_fs_and_path(spark, destination)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        *copy_args, False, False, spark._jsc.hadoopConfiguration()
    )
    return destination


class ManagedFolder:
    """A new, uniquely named folder under ``parent``. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        fs, hadoop_path = _get_fs_and_path(self._spark, self.path)
        fs.delete(hadoop_path, True)
