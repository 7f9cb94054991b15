"""Shipment listings, scopes, searches, guards, exports, validation and derived columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.calendar import french_month_name
from tidewater.functions.dates import days_between
from tidewater.functions.ranking import positions
from tidewater.functions.text import is_blank
from tidewater.sources.tables import is_cancelled

INCOTERMS = ("CIF", "FOB", "CFR", "DAP", "FCA")
STATUSES = ("Normal", "Cancelled")

# Lateness level bounds in days above the contractual transit time.
LATENESS_LEVELS = ((60, "Retard critique"), (30, "Retard important"), (5, "Retard leger"))


def scopes(ships: DataFrame) -> DataFrame:
    """Scope the application scans: deleted, cancelled (exact 'Cancelled') or active."""
    scope = (
        F.when(F.col("deleted_at").isNotNull(), "deleted")
        .when(F.col("shipment_status") == "Cancelled", "cancelled")
        .otherwise("active")
    )
    return ships.select("id", scope.alias("scope"))


def status_tabs(ships: DataFrame) -> DataFrame:
    """Counts behind the list tabs: all, in progress, finished, cancelled, deleted."""
    live = F.col("deleted_at").isNull()
    normal = F.col("shipment_status") == "Normal"
    agg = ships.agg(
        F.count_if(live).alias("all"),
        F.count_if(live & normal & F.col("ata").isNull()).alias("in_progress"),
        F.count_if(live & normal & F.col("ata").isNotNull()).alias("finished"),
        F.count_if(live & (F.col("shipment_status") == "Cancelled")).alias("cancelled"),
        F.count_if(~live).alias("deleted"),
    )
    tabs = ("all", "in_progress", "finished", "cancelled", "deleted")
    return agg.select(
        F.inline(F.array(*[F.struct(F.lit(t).alias("tab"), F.col(t).cast("long").alias("n")) for t in tabs]))
    )


def by_creator(ships: DataFrame) -> DataFrame:
    """Each creator's shipments, newest ETD first (nulls last, then id), numbered 1..n."""
    base = ships.select("createur_id", "id", "etd")
    ranked = positions(base, ["createur_id"], [F.col("etd").desc_nulls_last(), F.col("id").asc()])
    return ranked.select("createur_id", "id", "etd", F.col("position").cast("int"))


def delete_guard(ships: DataFrame, messages: DataFrame) -> DataFrame:
    """Live shipments with the number of messages referring to them; deletable when none."""
    refs = messages.filter(F.col("shipment_id").isNotNull()).groupBy(F.col("shipment_id").alias("id")).agg(
        F.count(F.lit(1)).alias("n_messages")
    )
    live = ships.filter(F.col("deleted_at").isNull()).select("id")
    out = live.join(refs, "id", "left").withColumn("n_messages", F.coalesce(F.col("n_messages"), F.lit(0)).cast("long"))
    return out.withColumn("deletable", F.col("n_messages") == 0)


def _user_names(users: DataFrame, id_col: str, name_col: str) -> DataFrame:
    return users.select(F.col("id").alias(id_col), F.concat_ws(" ", "prenom", "nom").alias(name_col))


def detail_view(ships: DataFrame, vessels: DataFrame, users: DataFrame) -> DataFrame:
    """Shipments with known vessels, their carrier and the creator/modifier/deleter names."""
    v = vessels.select(F.col("id").alias("vessel_id"), "carrier", F.col("nom").alias("vessel"))
    out = ships.join(v, "vessel_id", "inner")
    for id_col, name in (("createur_id", "createur"), ("updated_by_id", "modificateur"), ("deleted_by_id", "suppresseur")):
        out = out.join(_user_names(users, id_col, name), id_col, "left")
    return out.select(
        "id", "carrier", "vessel", "etd", "eta", "shipment_status", "deleted_at", "createur", "modificateur", "suppresseur"
    )


def search(ships: DataFrame, vessels: DataFrame, users: DataFrame, term: str) -> DataFrame:
    """Live shipments whose carrier, vessel, ports or creator name contain ``term``, any case."""
    if not term:
        raise ValueError("search term must hold at least one character")
    needle = F.lit(term.lower())
    v = vessels.select(F.col("id").alias("vessel_id"), "carrier", F.col("nom").alias("vessel"))
    u = users.select(F.col("id").alias("createur_id"), "prenom", "nom")
    base = ships.filter(F.col("deleted_at").isNull()).join(v, "vessel_id", "left").join(u, "createur_id", "left")
    fields = [
        F.col("carrier"), F.col("vessel"), F.col("port_chargement"), F.col("port_dechargement"),
        F.col("prenom"), F.col("nom"), F.concat(F.col("prenom"), F.lit(" "), F.col("nom")),
    ]
    hit = F.lit(False)
    for f in fields:
        hit = hit | F.coalesce(F.lower(f).contains(needle), F.lit(False))
    return base.filter(hit).select("id")


def filter_options(ships: DataFrame, vessels: DataFrame) -> DataFrame:
    """Carriers, ports and ETD periods offered in the dashboard filters, numbered in order.

    Each kind's values are distinct dimension values (carriers, ports,
    months), so the numbering window per kind is small.
    """
    v = vessels.select(F.col("id").alias("vessel_id"), "carrier")
    carriers = ships.join(v, "vessel_id", "inner").select(F.lit("carrier").alias("kind"), F.col("carrier").alias("value"), F.col("carrier").alias("_sort"))
    ports = ships.select(F.explode(F.array("port_chargement", "port_dechargement")).alias("value")).filter(~is_blank(F.col("value")))
    ports = ports.select(F.lit("port").alias("kind"), "value", F.col("value").alias("_sort"))
    periods = ships.filter(F.col("etd").isNotNull()).select(
        F.lit("period").alias("kind"), F.date_format("etd", "yyyy-MM").alias("value"), F.date_format("etd", "yyyy-MM").alias("_sort")
    )
    allv = carriers.unionByName(ports).unionByName(periods).filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("kind").orderBy("_sort")
    return allv.select("kind", "value", F.row_number().over(w).cast("int").alias("sort_order"))


def status_bucket(status: Column, atd: Column, ata: Column) -> Column:
    """Export bucket: cancelled, in progress (no ATD/ATA), normal (both), other."""
    s = F.lower(F.trim(F.coalesce(status, F.lit(""))))
    return (
        F.when(s == "cancelled", "cancelled")
        .when(atd.isNull() & ata.isNull(), "in_progress")
        .when(atd.isNotNull() & ata.isNotNull(), "normal")
        .otherwise("other")
    )


def export_rows(ships: DataFrame, vessels: DataFrame) -> DataFrame:
    v = vessels.select(F.col("id").alias("vessel_id"), "carrier", F.col("nom").alias("vessel"))
    live = ships.filter(F.col("deleted_at").isNull()).join(v, "vessel_id", "left")
    return live.select(
        "id", status_bucket(F.col("shipment_status"), F.col("atd"), F.col("ata")).alias("bucket"),
        "carrier", "vessel", "etd", "atd", "eta", "ata",
    )


def write_export(rows: DataFrame, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write one folder per bucket (``bucket=<name>``) and return the row count per bucket."""
    rows.write.mode("overwrite").partitionBy("bucket").format(fmt).save(out_dir)
    written = rows.sparkSession.read.format(fmt).load(out_dir)
    return written.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))


def violations(ships: DataFrame, vessels: DataFrame) -> DataFrame:
    """Business validation of stored shipments: violated rule codes per row, in a fixed order."""
    known = vessels.select(F.col("id").alias("vessel_id"), F.lit(True).alias("_known"))
    s = ships.join(known, "vessel_id", "left")

    def missing_num(c: str) -> Column:
        return F.col(c).isNull() | F.isnan(F.col(c))

    normal = F.coalesce(F.col("shipment_status") == "Normal", F.lit(False))
    freq = F.lower(F.trim(F.col("frequency")))

    def vol_bad(c: str) -> Column:
        return missing_num(c) | (F.col(c) <= 0)

    checks = [
        ("port_chargement_missing", is_blank(F.col("port_chargement"))),
        ("port_dechargement_missing", is_blank(F.col("port_dechargement"))),
        ("pays_destination_missing", is_blank(F.col("pays_destination"))),
        ("ports_equal", F.lower(F.trim(F.col("port_chargement"))) == F.lower(F.trim(F.col("port_dechargement")))),
        ("frequency_format", F.col("frequency").isNotNull() & ~freq.rlike(r"^\d+j$")),
        ("incoterm_invalid", F.col("incoterm").isNotNull() & ~F.col("incoterm").isin(*INCOTERMS)),
        ("status_invalid", ~F.coalesce(F.col("shipment_status").isin(*STATUSES), F.lit(False))),
        ("vessel_unknown", F.col("_known").isNull()),
        ("etd_missing", normal & F.col("etd").isNull()),
        ("eta_missing", normal & F.col("eta").isNull()),
        ("transit_time_invalid", normal & (F.col("transit_time").isNull() | (F.col("transit_time") <= 0))),
        ("incoterm_missing", normal & F.col("incoterm").isNull()),
        ("volume_booked_invalid", normal & vol_bad("volume_booked")),
        ("confirmed_volume_invalid", normal & vol_bad("confirmed_volume")),
        ("etd_not_before_eta", normal & (F.col("etd") >= F.col("eta"))),
        ("atd_not_before_ata", normal & (F.col("atd") >= F.col("ata"))),
        ("charged_volume_invalid", normal & ~missing_num("charged_volume") & (F.col("charged_volume") <= 0)),
    ]
    codes = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks]),
        lambda x: x.isNotNull(),
    )
    out = s.withColumn("violations", codes).withColumn("valid", F.size("violations") == 0)
    return out


def lateness_level(transit_reel: Column, transit_contract: Column) -> Column:
    r, t = transit_reel, transit_contract
    expr = None
    for bound, label in LATENESS_LEVELS:
        expr = F.when(r > t + bound, label) if expr is None else expr.when(r > t + bound, label)
    return F.when(r.isNull() | t.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise("A temps"))


def derived_columns(ships: DataFrame) -> DataFrame:
    """Stored derived columns recomputed from the base columns of every row."""
    from tidewater.functions.numbers import finite_or_null

    cancelled = is_cancelled(F.col("shipment_status"))
    charged, confirmed, booked = (finite_or_null(F.col(c)) for c in ("charged_volume", "confirmed_volume", "volume_booked"))

    def ratio(num: Column, den: Column) -> Column:
        ok = num.isNotNull() & den.isNotNull() & (num != 0) & (den > 0)
        return F.when(ok, F.round(num / den, 4))

    r = days_between(F.col("ata"), F.col("atd"))
    eta_dev = days_between(F.col("ata"), F.col("eta"))

    def unless_cancelled(c: Column) -> Column:
        return F.when(~cancelled, c)

    return ships.select(
        "id",
        french_month_name(F.month("etd")).alias("month"),
        F.year("etd").cast("int").alias("year"),
        unless_cancelled(r).cast("int").alias("transit_time_reel"),
        unless_cancelled(eta_dev).cast("int").alias("eta_deviation"),
        unless_cancelled(days_between(F.col("atd"), F.col("etd"))).cast("int").alias("etd_deviation"),
        unless_cancelled(F.when(eta_dev >= 4, 1).when(eta_dev < 4, 0)).cast("int").alias("is_delayed"),
        unless_cancelled(ratio(charged, confirmed)).alias("volume_ratio_loaded"),
        unless_cancelled(ratio(confirmed, booked)).alias("volume_ratio_allocated_booked"),
        unless_cancelled(lateness_level(r, F.col("transit_time"))).alias("niveau_retard"),
    )
