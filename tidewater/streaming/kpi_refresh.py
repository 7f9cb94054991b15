"""Per-month KPIs kept current while the change feed is applied.

Each micro-batch of changes is merged (see ``shipment_changes``); the ETD
months of the shipments it touches — before and after the change, since an
ETD may move — are the only months whose five dashboard KPIs are
recomputed, and only their partitions of the KPI table are overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import kpi
from tidewater.streaming import shipment_changes as sc
from tidewater.streaming.common import N_BUCKETS, exists, read_or_empty, run_to_end, stream_source, sub

PERIOD = "period"


def _period(col: str = "etd"):
    return F.date_format(F.col(col), "yyyy-MM")


def _live_with_carrier(spark: SparkSession, table: DataFrame, registry: DataFrame, state_dir: str) -> DataFrame:
    extra = read_or_empty(spark, sub(state_dir, "vessels"), "id long, nom string, carrier string")
    vessels = registry.select("id", "nom", "carrier").unionByName(extra)
    rows = table.filter(F.col("deleted_at").isNull()).join(
        vessels.select(F.col("id").alias("vessel_id"), "carrier"), "vessel_id", "inner"
    )
    return sc_sanitize(rows)


def sc_sanitize(rows: DataFrame) -> DataFrame:
    from tidewater.sources.tables import sanitize_doubles

    return sanitize_doubles(rows)


def refresh_periods(spark: SparkSession, table: DataFrame, registry: DataFrame, state_dir: str, periods: list[str]) -> None:
    rows = _live_with_carrier(spark, table, registry, state_dir).withColumn(PERIOD, _period())
    rows = rows.filter(F.col(PERIOD).isin(periods))
    out = kpi.dashboard_by(rows, PERIOD)
    # a touched month left without rows gets n = 0 so its old figures are replaced
    touched = spark.createDataFrame([(p, k) for p in periods for k in kpi.KPI_IDS], f"{PERIOD} string, kpi_id string")
    out = touched.join(out, [PERIOD, "kpi_id"], "left").select(PERIOD, "kpi_id", "value", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "level")
    out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PERIOD).parquet(sub(state_dir, "kpis"))


def run(spark: SparkSession, source_dir: str, base: DataFrame, registry: DataFrame, messages: DataFrame, state_dir: str,
        max_files_per_trigger: int = 1, n_buckets: int = N_BUCKETS) -> DataFrame:
    """Consume the change files and return the per-month KPI table (period, kpi_id, value, n, level)."""
    schema = spark.read.parquet(source_dir).schema
    if not exists(spark, sub(state_dir, "kpis")):
        start = _live_with_carrier(spark, base, registry, state_dir).withColumn(PERIOD, _period())
        kpi.dashboard_by(start.filter(F.col(PERIOD).isNotNull()), PERIOD).write.mode("overwrite").partitionBy(PERIOD).parquet(
            sub(state_dir, "kpis")
        )

    def handle(batch: DataFrame, batch_id: int) -> None:
        ids = batch.select(F.col("shipment_id").alias("id")).distinct().cache()
        sc.apply_batch(spark, batch, base, registry, messages, state_dir, n_buckets)
        # An ETD comes from the stored row or a change, so these name every month that the shipments were ever in. All
        # of them count as touched, as the table may be ahead of the KPIs after a stop.
        log = spark.read.parquet(sub(state_dir, "log")).select(F.col("shipment_id").alias("id"), "etd")
        etds = base.select("id", "etd").unionByName(log).join(ids, "id", "left_semi")
        periods = sorted(r[PERIOD] for r in etds.select(_period().alias(PERIOD)).distinct().collect() if r[PERIOD] is not None)
        if periods:
            refresh_periods(spark, sc.current_table(spark, base, state_dir), registry, state_dir, periods)
        ids.unpersist()

    q = (
        stream_source(spark, source_dir, schema, max_files_per_trigger)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", sub(state_dir, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    return kpi_table(spark, state_dir)


def kpi_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Current KPIs per ETD month; months without rows are left out."""
    t = spark.read.parquet(sub(state_dir, "kpis")).select(PERIOD, "kpi_id", "value", "n", "level")
    present = t.filter((F.col("kpi_id") == "KPI4") & (F.col("n") > 0)).select(PERIOD)
    return t.join(present, PERIOD, "left_semi")
