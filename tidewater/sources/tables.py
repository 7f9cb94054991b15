"""Stored tables: paths, sanitised reads and the common shipment scopes."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.numbers import finite_or_null

SHIPMENT_VOLUMES = ("volume_booked", "confirmed_volume", "charged_volume")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def sanitize_doubles(df: DataFrame, columns=SHIPMENT_VOLUMES) -> DataFrame:
    """NaN and +-infinity become null once, at ingestion."""
    return df.withColumns({c: finite_or_null(F.col(c)) for c in columns if c in df.columns})


def read_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shipment table with non-finite volumes as null."""
    return sanitize_doubles(read_table(spark, data_dir, "shipments"))


def is_cancelled(status: Column | str = "shipment_status") -> Column:
    """Cancelled as the KPI and model code read it: trimmed, any case."""
    c = F.col(status) if isinstance(status, str) else status
    return F.coalesce(F.lower(F.trim(c)) == F.lit("cancelled"), F.lit(False))


def live(df: DataFrame) -> DataFrame:
    """Rows not soft-deleted."""
    return df.filter(F.col("deleted_at").isNull())


def with_vessel(df: DataFrame, vessels: DataFrame, how: str = "inner") -> DataFrame:
    """Attach the registry carrier and vessel name through ``vessel_id``.

    The registry is a dimension table; the planner broadcasts it when its
    size estimate is under the broadcast threshold and AQE re-checks the
    real size at run time, falling back to a shuffle join otherwise.
    """
    v = vessels.select(
        F.col("id").alias("vessel_id"),
        F.col("carrier"),
        F.col("nom").alias("vessel"),
    )
    return df.join(v, "vessel_id", how)


def live_shipments_with_carrier(spark: SparkSession, data_dir: str, how: str = "inner") -> DataFrame:
    """Live shipments joined to the registry: the KPI base rows."""
    ships = live(read_shipments(spark, data_dir))
    return with_vessel(ships, read_table(spark, data_dir, "vessel_registry"), how)


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
                    num_partitions: int, properties: dict | None = None) -> DataFrame:
    """A table of a SQL database read in ``num_partitions`` parallel ranges of ``partition_column``.

    Filters and column selections on the result are pushed into the database
    queries by Spark's JDBC source.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(num_partitions))
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
