"""File utilities for any Hadoop-compatible file system available to Spark."""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def build_glob(folder: str, pattern: str) -> str:
    """Build a glob for ``pattern`` under ``folder``, escaping glob characters in the folder."""
    escaped_folder = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder.rstrip("/"))
    return f"{escaped_folder}/{pattern}"


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any path under a folder matches a glob pattern."""
    file_system, hadoop_path = _get_fs_and_path(spark, build_glob(folder, pattern))
    return bool(file_system.globStatus(hadoop_path))


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a small folder, or an empty list if it does not exist.

    Dot-prefixed names, which are used for in-progress writes, are skipped.
    """
    file_system, hadoop_path = _get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in file_system.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    file_system, target_path = _get_fs_and_path(spark, target)
    file_system.mkdirs(target_path.getParent())
    if file_system.exists(target_path) or not file_system.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def create_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file atomically."""
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    folder, _, _ = path.rpartition("/")
    file_system, temp_path = _get_fs_and_path(spark, f"{folder}/.{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not file_system.rename(temp_path, _get_fs_and_path(spark, path)[1]):
        raise OSError(f"could not create {path}")


class ManagedFolder:
    """A uniquely named folder. This is the only kind of path the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"

    def remove(self, first_file: str | None = None) -> None:
        """Delete the folder recursively, starting with ``first_file`` if deletion order matters."""
        for path in ([f"{self.path}/{first_file}"] if first_file else []) + [self.path]:
            file_system, hadoop_path = _get_fs_and_path(self._spark, path)
            file_system.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the Spark application exits."""
        file_system, hadoop_path = _get_fs_and_path(self._spark, self.path)
        file_system.deleteOnExit(hadoop_path)
