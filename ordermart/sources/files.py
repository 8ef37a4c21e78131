"""File-system helpers over Hadoop's FileSystem, so any cluster store works."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, folder: str) -> list[str] | None:
    """Names of the plain files directly in ``folder``; None when it does not exist."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return None
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile()]


def content_stamp(spark: SparkSession, path: str) -> tuple[int, int, int] | None:
    """Bytes, files and time of change of a table's folder or file; None when it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    content = fs.getContentSummary(hpath)
    return content.getLength(), content.getFileCount(), fs.getFileStatus(hpath).getModificationTime()
