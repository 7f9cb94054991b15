"""KPI dashboard, grouped KPIs, carrier scorecards and KPI3/4/5 details."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import kpi
from tidewater.plans import changes
from tidewater.sources.tables import live, live_shipments_with_carrier, read_shipments, read_table, sanitize_doubles, with_vessel

#: A KPI beside the built-in ones; callers define theirs in the same way.
CHARGED_OF_BOOKED = kpi.RatioKpi("KPI6", "% Volume charge / Volume reserve", "charged_volume", "volume_booked", 85.0)


def kpi_dashboard(spark: SparkSession, data_dir: str, year=None, month=None, carrier=None, port=None) -> DataFrame:
    """The five KPIs with value, count and level, optionally filtered (port matches either side)."""
    return kpi.dashboard(live_shipments_with_carrier(spark, data_dir), year, month, carrier, port)


def kpi_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI1, KPI2, KPI4 and KPI5 per carrier, ETD month, load port and discharge port."""
    return kpi.by_group(live_shipments_with_carrier(spark, data_dir))


def registered_kpi(spark: SparkSession, data_dir: str, definition: kpi.RatioKpi = CHARGED_OF_BOOKED) -> DataFrame:
    """A KPI that the caller defines, overall and per carrier, ETD month, load port and discharge port."""
    return kpi.ratio_kpi(live_shipments_with_carrier(spark, data_dir), definition)


def kpi_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five KPIs per ETD year and month, of the shipment table with the whole change feed merged."""
    merged, vessels = changes.merged_tables(spark, data_dir)
    rows = with_vessel(sanitize_doubles(live(merged)), vessels).filter("etd is not null")
    rows = rows.withColumns({"year": F.year("etd"), "month_num": F.month("etd")})
    return kpi.dashboard_by(rows, "year", "month_num")


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier scorecard over non-cancelled live shipments."""
    return kpi.carrier_scorecard(live_shipments_with_carrier(spark, data_dir))


def carrier_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.carrier_radar(carrier_scorecard(spark, data_dir))


def scorecard_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.scorecard_level_counts(carrier_scorecard(spark, data_dir))


def carrier_monthly_score(spark: SparkSession, data_dir: str, year=None, carrier=None) -> DataFrame:
    return kpi.carrier_monthly_score(live_shipments_with_carrier(spark, data_dir), year, carrier)


def kpi4_monthly_pivot(spark: SparkSession, data_dir: str, year=None, carrier=None) -> DataFrame:
    return kpi.kpi4_monthly_pivot(live_shipments_with_carrier(spark, data_dir), year, carrier)


def kpi4_detail(spark: SparkSession, data_dir: str, year=None, month=None, carrier=None) -> DataFrame:
    return kpi.kpi4_detail(live_shipments_with_carrier(spark, data_dir), year, month, carrier)


def kpi5_detail(spark: SparkSession, data_dir: str, year=None, month=None, carrier=None) -> DataFrame:
    return kpi.kpi5_detail(live_shipments_with_carrier(spark, data_dir), year, month, carrier)


def kpi3_per_shipment(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi3_per_shipment(live(read_shipments(spark, data_dir)))


def kpi3_level_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments per pair of departure and arrival delay level: overall, by carrier, month and port."""
    return kpi.kpi3_level_pairs(with_vessel(live(read_shipments(spark, data_dir)), read_table(spark, data_dir, "vessel_registry"), "left"))


def kpi3_category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi3_category_breakdown(kpi3_per_shipment(spark, data_dir))


def kpi3_critical_shipments(spark: SparkSession, data_dir: str, seuil: str = "Critical") -> DataFrame:
    ships = with_vessel(live(read_shipments(spark, data_dir)), read_table(spark, data_dir, "vessel_registry"), "left")
    return kpi.kpi3_critical(kpi.kpi3_per_shipment(ships), seuil)


def kpi_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return kpi.kpi_distributions(live(read_shipments(spark, data_dir)))


def write_scorecard(spark: SparkSession, data_dir: str, out_dir: str, fmt: str = "csv") -> int:
    """Export the carrier scorecard as one file (with a header for CSV); return its row count."""
    card = carrier_scorecard(spark, data_dir).orderBy("carrier")
    writer = card.coalesce(1).write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    writer.save(out_dir)
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true")
    return reader.load(out_dir).count()


def kpi3_drilldown(spark: SparkSession, data_dir: str, category: str | None = None) -> DataFrame:
    """The shipments behind one KPI3 delay category, or behind all of them."""
    ships = live(read_shipments(spark, data_dir))
    found = kpi.kpi3_per_shipment(ships)
    if category is not None:
        found = found.filter(F.col("categorie_metier") == category)
    shown = with_vessel(ships.select("id", "vessel_id", "month", "port_chargement", "port_dechargement"), read_table(spark, data_dir, "vessel_registry"), "left")
    return found.join(shown, "id").select(
        "id", "carrier", F.col("vessel").alias("vessel_nom"), "month", "port_chargement", "port_dechargement", "etd_deviation", "eta_deviation",
        "niveau_etd_deviation", "niveau_delay_days", "categorie_metier", "niveau_global",
    )
