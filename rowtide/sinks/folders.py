"""File system helpers for any Hadoop-compatible storage."""

from __future__ import annotations

import json

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COMPLETE = "_COMPLETE"


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves identically in every process."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = get_fs_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = get_fs_and_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    # Keep references in a list, since Py4J may release an unreferenced object mid-call.
    paths = [status.getPath() for status in file_system.listStatus(hadoop_path)]
    return sorted(path.getName() for path in paths)


def create(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = get_fs_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    file_system.createNewFile(hadoop_path)


def write_json(spark: SparkSession, path: str, value: object) -> None:
    file_system, hadoop_path = get_fs_and_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> object:
    """Parse a small JSON file, returning None if it is empty (still being written)."""
    file_system, hadoop_path = get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()) or "null")
    finally:
        stream.close()


def get_numbered_path(folder: str, number: int) -> str:
    return f"{folder}/{number:08d}"


def list_folder_numbers(spark: SparkSession, folder: str) -> list[int]:
    """Return the numeric subfolder names as integers, in ascending order."""
    return sorted(int(name) for name in list_folder(spark, folder) if name.isdigit())


def mark_complete(spark: SparkSession, folder: str) -> None:
    touch(spark, f"{folder}/{_COMPLETE}")


def find_latest_complete(spark: SparkSession, folder: str) -> int | None:
    """Return the highest subfolder number with a completion marker, or None if there is none."""
    for number in reversed(list_folder_numbers(spark, folder)):
        if exists(spark, f"{get_numbered_path(folder, number)}/{_COMPLETE}"):
            return number
    return None
