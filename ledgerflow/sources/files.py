"""Listing files and folders through Spark's Hadoop file system client.

The listing names files only (no contents) and works the same on a local
disk, HDFS or an object store.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, folder: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Full paths of the top-level files of ``folder`` ending in ``suffix``, sorted."""
    fs, path = _fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    names = [
        st.getPath().toString()
        for st in fs.listStatus(path)
        if st.isFile() and st.getPath().getName().endswith(suffix)
    ]
    return sorted(names)


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the top-level sub-folders of ``folder``, sorted."""
    fs, path = _fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory())


def create_file(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it exists."""
    fs, p = _fs_and_path(spark, path)
    fs.create(p, False).close()
