"""Utilities for small files on any Hadoop file system configured in Spark."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

# The partition value that Spark writes for an empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _get_java_class(spark: SparkSession, name: str):
    return getattr(spark.sparkContext._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def list_partitions(
    spark: SparkSession, path: str, partition_col: str
) -> dict[str, str]:
    """Map each partition value under `path` to its `<column>=<value>` directory name."""
    prefix = f"{partition_col}="
    names = (name for name in list_dir(spark, path) if name.startswith(prefix))
    return {
        unquote(name.removeprefix(prefix).removeprefix(_HIVE_DEFAULT_PARTITION)): name
        for name in names
    }


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Read the first line of a UTF-8 file, without the line terminator."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        reader = _get_java_class(spark, "java.io.InputStreamReader")(stream, "UTF-8")
        return _get_java_class(spark, "java.io.BufferedReader")(reader).readLine()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Raise `FileExistsError` if the target already exists."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        error_class = FileExistsError if fs.exists(target_path) else OSError
        raise error_class(f"Could not move {source} to {target}.")


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under `parent` and delete it on exit."""
    path = f"{parent}/_work-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def write_line_atomically(spark: SparkSession, path: str, line: str) -> None:
    """Create a one-line file atomically, so readers never see a partial write."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(f"{line}\n".encode())
    move(spark, temp_path, path)
