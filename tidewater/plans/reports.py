"""Quality, missing-value, profiling and approximate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import reports as ops
from tidewater.sources.tables import is_cancelled, live_shipments_with_carrier, read_table


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.quality_report(read_table(spark, data_dir, "shipments"))


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.missing_value_report(read_table(spark, data_dir, "shipment_file"))


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dataset_profile(read_table(spark, data_dir, "shipments"))


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and fully repeated rows of the shipment table."""
    return ops.profile_shape(read_table(spark, data_dir, "shipments"))


def top_values_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_values(read_table(spark, data_dir, "shipments"))


def approx_route_transit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.route_transit_quantiles(read_table(spark, data_dir, "shipments"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_distinct(read_table(spark, data_dir, "shipment_file"))


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that break the keys, references and allowed values that plain files don't enforce."""
    names = ("shipments", "messages", "app_users", "user_roles", "vessel_registry")
    return ops.constraint_violations({name: read_table(spark, data_dir, name) for name in names})


def daily_shipments_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments and confirmed volume at sea on every day, per carrier."""
    ships = live_shipments_with_carrier(spark, data_dir)
    return ops.shipments_under_way(ships.filter(~is_cancelled()))
