"""Hadoop FileSystem helpers for small files on local disk, HDFS or an object store."""

from __future__ import annotations

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(folder: str, *names: str) -> str:
    """Join path components onto a folder path."""
    return "/".join([str(folder).rstrip("/"), *names])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def has_uncommitted_write(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder containing an uncommitted Spark write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    is_folder = fs.getFileStatus(hadoop_path).isDirectory()
    return is_folder and exists(spark, join_path(path, "_temporary"))


def get_path_version(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return the modification time and size of a file or folder, or None if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    return status.getModificationTime(), status.getLen()


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's entries, or an empty list if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_bytes(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    """Read up to ``n_bytes`` from the start of a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(n_bytes))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small binary file, overwriting any existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file, raising if it already exists."""
    temp_path = join_path(path.rpartition("/")[0], f".{uuid4().hex}.draft")
    write_text(spark, temp_path, text)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_hadoop_path = _resolve_hadoop_path(spark, temp_path)
    if fs.exists(hadoop_path) or not fs.rename(temp_hadoop_path, hadoop_path):
        fs.delete(temp_hadoop_path, False)
        raise FileExistsError(f"Could not create {path}: another writer was first")


def validate_output_path(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the output folder is the input folder or one of its ancestors."""
    source_uri, target_uri = (_qualify_path(spark, path) for path in (source, target))
    if source_uri.startswith(target_uri):
        raise ValueError(
            f"The output folder {target} would overwrite the input in {source}"
        )


class TempFolder:
    """A uniquely named temporary folder, the only kind of path this library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = join_path(parent, self.name)
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)

    def discard(self) -> None:
        """Recursively delete the folder."""
        self._system.delete(self._location, True)

    def discard_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._location)


def _qualify_path(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return join_path(fs.makeQualified(hadoop_path).toString(), "")


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
