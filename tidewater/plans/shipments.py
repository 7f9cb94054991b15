"""Shipment listings, guards, exports, validation and derived-column recalculation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import shipments as ops
from tidewater.sources.tables import read_shipments, read_table

DEFAULT_SEARCH_TERM = "port"


def shipment_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.scopes(read_table(spark, data_dir, "shipments"))


def shipment_status_tabs(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.status_tabs(read_table(spark, data_dir, "shipments"))


def shipments_by_creator(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.by_creator(read_table(spark, data_dir, "shipments"))


def delete_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.delete_guard(read_table(spark, data_dir, "shipments"), read_table(spark, data_dir, "messages"))


def shipment_detail_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.detail_view(
        read_table(spark, data_dir, "shipments"),
        read_table(spark, data_dir, "vessel_registry"),
        read_table(spark, data_dir, "app_users"),
    )


def shipment_search(spark: SparkSession, data_dir: str, term: str = DEFAULT_SEARCH_TERM) -> DataFrame:
    return ops.search(
        read_table(spark, data_dir, "shipments"),
        read_table(spark, data_dir, "vessel_registry"),
        read_table(spark, data_dir, "app_users"),
        term,
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.filter_options(read_table(spark, data_dir, "shipments"), read_table(spark, data_dir, "vessel_registry"))


def export_shipments_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live shipments with their export bucket; write them with :func:`write_export`."""
    return ops.export_rows(read_table(spark, data_dir, "shipments"), read_table(spark, data_dir, "vessel_registry"))


def write_export(spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write one folder per bucket and return the per-bucket counts (``other`` included)."""
    return ops.write_export(export_shipments_by_status(spark, data_dir), out_dir, fmt)


def validate_shipment_records(spark: SparkSession, data_dir: str) -> DataFrame:
    checked = ops.violations(read_table(spark, data_dir, "shipments"), read_table(spark, data_dir, "vessel_registry"))
    return checked.select("id", "violations", "valid")


def write_quarantine(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    """Write invalid shipment rows with their violations; return how many were written."""
    checked = ops.violations(read_table(spark, data_dir, "shipments"), read_table(spark, data_dir, "vessel_registry"))
    bad = checked.filter(~F.col("valid")).drop("_known", "valid")
    bad.write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir).count()


def recalculate_derived_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.derived_columns(read_table(spark, data_dir, "shipments"))


def write_recalculated(spark: SparkSession, data_dir: str, out_dir: str) -> int:
    """Write the shipment table with its derived columns recomputed; return rows updated."""
    ships = read_table(spark, data_dir, "shipments")
    derived = ops.derived_columns(ships)
    base = ships.drop(*[c for c in derived.columns if c != "id"])
    base.join(derived, "id", "inner").write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir).count()
