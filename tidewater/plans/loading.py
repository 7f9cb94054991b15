"""Loading the cleaned file into the shipment table, and the end-to-end file-to-dashboard run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import kpi, loading
from tidewater.plans.cleaning import clean_shipment_file
from tidewater.sources.tables import read_table
from tidewater.sources.versions import exists


def vessels_to_create(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.vessels_to_create(read_table(spark, data_dir, "shipment_file"), read_table(spark, data_dir, "vessel_registry"))


def new_registry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry rows to add for :func:`vessels_to_create`, with new unique ids."""
    registry = read_table(spark, data_dir, "vessel_registry")
    return loading.new_vessel_rows(vessels_to_create(spark, data_dir), registry)


def operator_user_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return loading.operator_user_mapping(
        read_table(spark, data_dir, "shipment_file"),
        read_table(spark, data_dir, "app_users"),
        read_table(spark, data_dir, "user_roles"),
    )


def _load(spark: SparkSession, data_dir: str, onto_existing: bool):
    cleaned = clean_shipment_file(spark, data_dir)
    registry = read_table(spark, data_dir, "vessel_registry")
    if onto_existing:
        first = read_table(spark, data_dir, "shipments").agg(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0]
    else:
        first = 1
    return loading.load_cleaned(
        cleaned, registry, read_table(spark, data_dir, "app_users"), read_table(spark, data_dir, "user_roles"), first_id=first
    )


def load_cleaned_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipment rows built from the cleaned file, ids continuing after the stored table's."""
    rows, _, _ = _load(spark, data_dir, onto_existing=True)
    return rows


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, inserted and rejected by a load, and vessels created."""
    raw = read_table(spark, data_dir, "shipment_file")
    created = vessels_to_create(spark, data_dir).agg(F.count(F.lit(1)).alias("vessels_created"))
    return loading.line_counts(raw).crossJoin(created)  # one row each


def write_load(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Load the cleaned lines into the empty shipment table under ``out_dir``; return the counts.

    A shipment table that already holds rows is left as it is, and the load
    fails: loading twice would double every shipment. Rejected lines are
    written with their reason.
    """
    target = f"{out_dir}/shipments"
    if exists(spark, target) and spark.read.parquet(target).limit(1).count():
        raise ValueError(f"{target} already holds shipments")
    rows, rejected, added = _load(spark, data_dir, onto_existing=False)
    read_table(spark, data_dir, "vessel_registry").unionByName(added).write.mode("overwrite").parquet(f"{out_dir}/vessel_registry")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected")
    rows.select(*read_table(spark, data_dir, "shipments").columns).write.mode("overwrite").parquet(target)
    return load_counts(spark, data_dir)


def file_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw files cleaned, loaded into an empty shipment table, summarised as the five-KPI dashboard."""
    rows, _, added = _load(spark, data_dir, onto_existing=False)
    vessels = read_table(spark, data_dir, "vessel_registry").select("id", "nom", "carrier").unionByName(added)
    live = rows.filter(F.col("deleted_at").isNull()).join(
        vessels.select(F.col("id").alias("vessel_id"), "carrier"), "vessel_id", "inner"
    )
    return kpi.dashboard(live)
