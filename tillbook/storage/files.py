"""Hadoop file system operations that Spark's readers and writers don't provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def resolve_filesystem(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location, with its scheme and absolute path."""
    fs, path = resolve_filesystem(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    fs, path = resolve_filesystem(spark, location)
    return fs.exists(path)


def parquet_size(spark: SparkSession, location: str) -> tuple[int, int]:
    """Return a Parquet file's row count, read from its footer, and its size in bytes."""
    fs, path = resolve_filesystem(spark, location)
    input_file = getattr(
        spark._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(path, fs.getConf())
    options = (
        getattr(spark._jvm, "org.apache.parquet.HadoopReadOptions")
        .builder(fs.getConf())
        .build()
    )
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file, options
    )
    try:
        return reader.getRecordCount(), input_file.getLength()
    finally:
        reader.close()


def list_subfolders(spark: SparkSession, location: str) -> list[str]:
    """Return the sorted names of a folder's immediate subfolders."""
    fs, path = resolve_filesystem(spark, location)
    return sorted(
        status.getPath().getName()
        for status in fs.listStatus(path)
        if status.isDirectory()
    )


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, path = resolve_filesystem(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file atomically. Raises ``FileExistsError`` if it already exists."""
    temp_location = f"{location}.{uuid.uuid4().hex}.tmp"
    fs, path = resolve_filesystem(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    rename(spark, temp_location, location)


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file or folder. The destination must not exist."""
    fs, path = resolve_filesystem(spark, location)
    _, new_path = resolve_filesystem(spark, new_location)
    if fs.exists(new_path) or not fs.rename(path, new_path):
        raise FileExistsError(new_location)


def create_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder under ``parent``. Only this folder is deleted on application exit."""
    location = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, path = resolve_filesystem(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location
