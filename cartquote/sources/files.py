"""File utilities for any Hadoop-compatible file system available to the Spark session.

These helpers never overwrite files. The only deletion is a temporary folder removing itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return a DataFrame that reads it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_max_numeric_name(spark: SparkSession, folder: str) -> int:
    """Return the largest numeric entry name in a folder, or -1 if there is none."""
    return max(
        (int(name) for name in list_directory(spark, folder) if name.isdigit()),
        default=-1,
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory as bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 text file into memory."""
    return read_bytes(spark, path).decode()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, so readers never see a partial write."""
    fs, target_path = _get_fs_and_path(spark, path)
    _, staging_path = _get_fs_and_path(spark, f"{path}.{uuid.uuid4().hex}.draft")
    stream = fs.create(staging_path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(staging_path, target_path):
        raise FileExistsError(f"{path} was published by another writer")


def publish_table(df: DataFrame, parent: str, name: str | int) -> None:
    """Write ``df`` as Parquet to a staging folder, then move it into ``parent`` once complete."""
    staging_dir = f"{parent}-drafts/{uuid.uuid4().hex}"
    df.write.parquet(staging_dir)
    fs, target_path = _get_fs_and_path(df.sparkSession, f"{parent}/{name}")
    fs.mkdirs(target_path.getParent())
    _, staging_path = _get_fs_and_path(df.sparkSession, staging_dir)
    if fs.exists(target_path) or not fs.rename(staging_path, target_path):
        raise FileExistsError(f"{parent}/{name} was published by another writer")


class TemporaryFolder:
    """A new folder under ``parent`` that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/cartquote-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_fs_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
