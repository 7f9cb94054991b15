"""Cleaning jobs over the raw shipment lines (``shipment_file``).

Each job returns one row per input line, repeats kept, with ``source_file``
and ``line_no``, computed by the cleaning step of the same name and the steps
it depends on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import etl, reports
from tidewater.session import checkpoint_root
from tidewater.sources.raw_files import distinct_lines
from tidewater.sources.tables import read_table

LINEAGE = list(etl.LINEAGE)
#: Columns that the delay measures are made from.
MEASURED = (*LINEAGE, "carrier", "port_of_loading", "port_of_discharge", "transit_time", *etl.DATE_COLUMNS, *etl.VOLUME_COLUMNS)


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shipment_file")


def _materialized(df: DataFrame) -> DataFrame:
    """Write a frame that feeds both an aggregate and its own rows once, cutting lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def ingest_shipment_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines as text, one copy of files delivered twice."""
    return distinct_lines(_raw(spark, data_dir))


def normalize_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    out = etl.normalize_text(_raw(spark, data_dir))
    return out.select(*LINEAGE, "carrier", "vessel", "port_of_loading", "port_of_discharge", "port_of_discharge_country",
                      "incoterm", "frequency", "operateur")


def detect_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.detect_cancellations(_raw(spark, data_dir)).select(*LINEAGE, "shipment_status")


def parse_raw_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.parse_dates(_raw(spark, data_dir)).select(*LINEAGE, *etl.DATE_COLUMNS)


def parse_raw_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.parse_volumes(_raw(spark, data_dir)).select(*LINEAGE, *etl.VOLUME_COLUMNS)


def _with_transit(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("*",)) -> DataFrame:
    """Lines with their transit time filled; only ``columns`` are cleaned and stored."""
    lines = etl.parse_transit(etl.normalize_text(_raw(spark, data_dir)))
    return etl.impute_transit_time(_materialized(lines.select(*columns)))


def impute_transit_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return _with_transit(spark, data_dir).select(*LINEAGE, "port_of_loading", "port_of_discharge", "transit_time")


def repair_wrong_years(spark: SparkSession, data_dir: str) -> DataFrame:
    repaired, _, _ = etl.repair_years_with_log(etl.parse_dates(_raw(spark, data_dir)))
    return repaired.select(*LINEAGE, *etl.DATE_COLUMNS)


def year_repair_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per date cell that a year rule changed."""
    _, log, _ = etl.repair_years_with_log(etl.parse_dates(_raw(spark, data_dir)))
    return log


def year_repairs_per_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of changed date cells for each year rule, also where it is 0."""
    log = year_repair_log(spark, data_dir)
    counts = log.agg(*[F.count_if(F.col("rule") == rule).alias(str(rule)) for rule, _, _ in etl.YEAR_RULES])
    return counts.unpivot([], counts.columns, "rule", "n_cells").withColumn("rule", F.col("rule").cast("int"))


def _repaired(spark: SparkSession, data_dir: str, columns: tuple[str, ...] = ("*",)) -> DataFrame:
    df = etl.parse_dates(_with_transit(spark, data_dir, columns))
    df, _, _ = etl.repair_years_with_log(df)
    return etl.repair_swaps(df)


def _swapped(spark: SparkSession, data_dir: str) -> DataFrame:
    return _materialized(_repaired(spark, data_dir))


def repair_swapped_day_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return _swapped(spark, data_dir).select(*LINEAGE, *etl.DATE_COLUMNS)


def swap_repair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of actual and estimated departure dates mended by exchanging day and month."""
    counts = _swapped(spark, data_dir).agg(F.count_if("_atd_swapped").alias("atd"), F.count_if("_etd_swapped").alias("etd"))
    return counts.unpivot([], ["atd", "etd"], "column", "n")


def _volumes_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir)
    df = etl.parse_volumes(raw.withColumn("carrier", etl.clean_upper(F.col("carrier"))))
    df = _materialized(df.withColumn("flag_before", etl.audit_flag(F.col("charged_volume"), F.col("confirmed_volume"))))
    df = etl.impute_volumes(df)
    return df.withColumn("flag_after", etl.audit_flag(F.col("charged_volume"), F.col("confirmed_volume")))


def impute_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _volumes_imputed(spark, data_dir).select(*LINEAGE, "carrier", *etl.VOLUME_COLUMNS)


def volume_audit_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return _volumes_imputed(spark, data_dir).select(*LINEAGE, "flag_before", "flag_after")


def volume_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged line counts before and after volume imputation."""
    return volume_audit_flag(spark, data_dir).agg(
        F.count_if("flag_before").alias("flagged_before"), F.count_if("flag_after").alias("flagged_after")
    )


def cleaning_run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a cleaning run found and mended: one row per counter."""
    df = etl.parse_dates(etl.detect_cancellations(_with_transit(spark, data_dir)))
    df = df.withColumns({f"_no_{c}": F.col(c).isNull() for c in etl.DATE_COLUMNS})
    df = etl.repair_swaps(etl.repair_years(df))
    repaired = [F.count(f"_year_rule_{c}") for c in etl.DATE_COLUMNS]
    dates = df.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("shipment_status") == "Cancelled").alias("cancelled"),
        *[F.count_if(f"_no_{c}").alias(f"null_{c}") for c in etl.DATE_COLUMNS],
        F.count_if(F.col("transit_time").isNull()).alias("null_transit_time"),
        sum(repaired[1:], repaired[0]).alias("year_repairs"),
        F.count_if("_atd_swapped").alias("atd_swaps"),
        F.count_if("_etd_swapped").alias("etd_swaps"),
    )
    volumes = volume_audit_counts(spark, data_dir).toDF("volume_flags_before", "volume_flags_after")
    counters = dates.crossJoin(volumes)  # one row each
    return counters.unpivot([], counters.columns, "counter", "n")


def transit_outlier_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    df = etl.outlier_flag(etl.transit_time_reel(_swapped(spark, data_dir)))
    return df.select(*LINEAGE, "transit_time_reel", "alerte_outlier")


def derive_period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return etl.period_labels(_raw(spark, data_dir)).select(*LINEAGE, "month", "year")


def derive_delay_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    df = etl.parse_volumes(_repaired(spark, data_dir, MEASURED))
    df = _materialized(df.drop("port_of_loading", "port_of_discharge", "_atd_swapped", "_etd_swapped"))
    df = etl.impute_volumes(df)
    df = etl.derive_delay_measures(df)
    return df.select(*LINEAGE, "eta_deviation", "etd_deviation", "is_delayed", "volume_ratio_loaded",
                     "volume_ratio_allocated", "niveau_retard")


def clean_shipment_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole cleaning run: ingested lines to the cleaned, repaired, imputed and flagged dataset."""
    return etl.clean_lines(ingest_shipment_file(spark, data_dir), materialize=_materialized)


def cleaned_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing cells of each column after a cleaning run over all lines, for the file's own columns and the new ones."""
    return reports.missing_after_cleaning(etl.clean_lines(_raw(spark, data_dir), materialize=_materialized))


def cleaning_reports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The reports of a cleaning run: missing values of the raw lines and a quality summary."""
    cleaned = clean_shipment_file(spark, data_dir)
    quality = cleaned.agg(
        F.count(F.lit(1)).alias("total_lignes"),
        F.count_if(F.col("shipment_status") == "Cancelled").alias("cancelled"),
        F.count_if(F.col("is_delayed") == 1).alias("is_delayed_1"),
        F.count_if(F.col("is_delayed") == 0).alias("is_delayed_0"),
        F.count_if(F.col("is_delayed").isNull()).alias("is_delayed_unknown"),
        *[F.count_if(F.col("niveau_retard") == lvl).alias(name) for lvl, name in (
            ("Retard critique", "retard_critique"), ("Retard important", "retard_important"),
            ("Retard leger", "retard_leger"), ("A temps", "a_temps"))],
        F.count_if("erreur_charged_trop_superieur").alias("erreur_charged_trop_superieur"),
        F.count_if("alerte_outlier").alias("outliers_transit"),
        F.round(F.median("transit_time_reel"), 1).alias("transit_reel_median"),
        F.round(F.median("eta_deviation"), 1).alias("eta_deviation_median"),
    )
    return {"missing_values": reports.missing_value_report(ingest_shipment_file(spark, data_dir)), "quality": quality}


def write_cleaned(spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "parquet") -> int:
    """Write the cleaned dataset partitioned by year; return the number of rows written."""
    clean_shipment_file(spark, data_dir).write.mode("overwrite").partitionBy("year").format(fmt).save(out_dir)
    return spark.read.format(fmt).load(out_dir).count()
