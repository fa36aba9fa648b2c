"""File operations on any Spark-supported file system, using the session's Hadoop configuration."""

from pyarrow import fs
from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return `location` fully qualified with the scheme and host that Spark would use."""
    hadoop_fs, path = _resolve_hadoop_path(spark, location)
    return hadoop_fs.makeQualified(path).toString()


def resolve_arrow_path(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a URI from `qualify_path`.

    Local and mounted files are memory-mapped.
    """
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else uri)


def exists(spark: SparkSession, location: str) -> bool:
    hadoop_fs, path = _resolve_hadoop_path(spark, location)
    return hadoop_fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    hadoop_fs, path = _resolve_hadoop_path(spark, location)
    return hadoop_fs.exists(path) and hadoop_fs.getFileStatus(path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names directly under `folder`, or return an empty list if it is missing."""
    hadoop_fs, path = _resolve_hadoop_path(spark, folder)
    if not hadoop_fs.exists(path):
        return []
    return [entry.getPath().getName() for entry in hadoop_fs.listStatus(path)]


def rename(spark: SparkSession, origin: str, target: str) -> None:
    hadoop_fs, path = _resolve_hadoop_path(spark, origin)
    if not hadoop_fs.rename(path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {origin} to {target}")


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on directories the caller created in this run."""
    hadoop_fs, path = _resolve_hadoop_path(spark, folder)
    hadoop_fs.delete(path, True)
