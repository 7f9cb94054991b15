"""Finding stored results again: what state a table is in, and folders that hold a finished result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from tidewater.sources.tables import table_path


def _file_system(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def exists(spark: SparkSession, path: str) -> bool:
    files, place = _file_system(spark, path)
    return files.exists(place)


def tables_version(spark: SparkSession, data_dir: str, names: list[str]) -> str:
    """A short name for the state of the tables, which changes when they are written anew or files are added."""
    state = []
    for name in names:
        files, place = _file_system(spark, table_path(data_dir, name))
        content = files.getContentSummary(place)
        state.append((name, files.getFileStatus(place).getModificationTime(), content.getLength(), content.getFileCount()))
    return hashlib.sha256(repr(state).encode()).hexdigest()[:16]


def newest_finished(spark: SparkSession, folder: str, last_part: str) -> str | None:
    """The newest folder within ``folder`` whose ``last_part``, written last, is complete."""
    files, place = _file_system(spark, folder)
    if not files.exists(place):
        return None
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    done = []
    for entry in files.listStatus(place):
        mark = path(entry.getPath(), os.path.join(last_part, "_SUCCESS"))
        if files.exists(mark):
            done.append((files.getFileStatus(mark).getModificationTime(), entry.getPath().toString()))
    return max(done)[1] if done else None
