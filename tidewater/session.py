"""Spark session construction and shared storage locations."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tidewater",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` to the data (roughly input bytes / 128 MB) and let
    AQE coalesce small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses ``spark.checkpoint.dir`` when the cluster names one. When it is unset,
    a fresh local folder is created and registered on a single machine. On a
    cluster that is an error, as other executors couldn't read such a folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors can read")
        root = tempfile.mkdtemp(prefix="tidewater-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one job's outputs."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")


class Store:
    """A new folder for rows that one job reads several times.

    Files by column hold them in a fraction of a checkpoint's room, as most columns have few different values.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.path = scratch_path(spark, name)

    def keep(self, rows: DataFrame) -> DataFrame:
        """``rows`` written to the folder, and read from there from now on."""
        path = os.path.join(self.path, uuid.uuid4().hex[:12])
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def store(spark: SparkSession, name: str) -> Iterator[Store]:
    """A :class:`Store` whose folder is deleted when the block ends."""
    made = Store(spark, name)
    try:
        yield made
    finally:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(made.path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


_SHIPPED: set[str] = set()
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make ``tidewater`` importable in Python workers (once per application).

    Operators that run Python inside tasks call this, so they also work when
    the package is only on the driver's path; Spark distributes the archive
    to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    with _SHIP_LOCK:
        if app in _SHIPPED:
            return
        _ship(sc)
        _SHIPPED.add(app)


def _ship(sc) -> None:
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="tidewater-pkg-")
    archive = os.path.join(out_dir, "tidewater.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
