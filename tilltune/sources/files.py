"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from posixpath import dirname
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write UTF-8 text using `write_bytes_atomically`."""
    write_bytes_atomically(spark, path, text.encode())


def write_bytes_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by renaming a temporary file. The destination must not exist."""
    temp_path = f"{dirname(path)}/_draft-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_path, path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file, raising `FileExistsError` if the destination exists or the rename fails."""
    fs, source = _resolve_hadoop_path(spark, path)
    _, target = _resolve_hadoop_path(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise FileExistsError(f"{new_path} was written by another job")


class ManagedFolder:
    """A randomly named folder created by this run. The library deletes only these folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"
        self._system, self._target = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._target)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._target, True)

    def discard_on_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._system.deleteOnExit(self._target)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
