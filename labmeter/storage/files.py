"""File utilities for table storage on any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names from a single listing, or an empty list if it does not exist."""
    fs, path = _resolve_hadoop_path(spark, directory)
    return (
        sorted(status.getPath().getName() for status in fs.listStatus(path))
        if fs.exists(path)
        else []
    )


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains Spark's ``_SUCCESS`` marker."""
    fs, marker = _resolve_hadoop_path(spark, f"{directory}/_SUCCESS")
    return fs.exists(marker)


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return a path's fully qualified URI, for tools unaware of Spark's default file system."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toString()


def write_text(spark: SparkSession, file_path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, path = _resolve_hadoop_path(spark, file_path)
    with closing(fs.create(path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, file_path: str) -> str:
    fs, path = _resolve_hadoop_path(spark, file_path)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
