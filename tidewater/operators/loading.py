"""Loading cleaned file lines into the shipment table.

Vessels are matched on the exact (name, carrier) pair and missing pairs get
new ids after the registry's largest; operator names map to control-team
users with the admin account as fallback; lines without a vessel are
rejected into their own DataFrame so counts of inserted and rejected rows
come from the data, not from a row loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.calendar import french_month_name
from tidewater.functions.ranking import positions
from tidewater.functions.text import clean_title, clean_upper
from tidewater.sources.raw_files import parts_of

CONTROL_ROLE = "tour de contrôle"
ADMIN_LOGIN = "admin"


def missing_vessel(name: Column) -> Column:
    """Null, blank or the text 'nan' in any case."""
    t = F.lower(F.trim(name))
    return name.isNull() | (t == "") | (t == "nan")


def vessel_pairs(raw: DataFrame) -> DataFrame:
    """Normalised (nom, carrier) per raw line, lines without either dropped."""
    pairs = raw.select(clean_title(F.col("vessel")).alias("nom"), clean_upper(F.col("carrier")).alias("carrier"))
    return pairs.filter(~missing_vessel(F.col("nom")) & ~missing_vessel(F.col("carrier")))


def vessels_to_create(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct (nom, carrier) pairs of the raw lines absent from the registry, with line counts."""
    counts = vessel_pairs(raw).groupBy("nom", "carrier").agg(F.count(F.lit(1)).alias("n_lines"))
    return counts.join(registry.select("nom", "carrier"), ["nom", "carrier"], "left_anti")


def _rejection(vessel: Column, carrier: Column) -> Column:
    """Why a line can't be loaded: a shipment needs a vessel, and the registry knows vessels by name and carrier."""
    return F.when(missing_vessel(vessel), "no_vessel").when(missing_vessel(carrier), "no_carrier")


def line_counts(raw: DataFrame) -> DataFrame:
    """Lines of a raw file in all, by reason of rejection, and those that can be loaded."""
    reason = raw.select(_rejection(clean_title(F.col("vessel")), clean_upper(F.col("carrier"))).alias("reason"))
    return reason.agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(F.col("reason").isNull()).alias("inserted"),
        F.count_if(F.col("reason") == "no_vessel").alias("rejected_no_vessel"), F.count_if(F.col("reason") == "no_carrier").alias("rejected_no_carrier"),
    )


def new_vessel_rows(to_create: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry rows for new pairs: ids continue after the largest existing id, in (nom, carrier) order."""
    top = registry.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    numbered = positions(to_create.select("nom", "carrier"), [], [F.col("nom").asc(), F.col("carrier").asc()], "_pos")
    return numbered.crossJoin(F.broadcast(top)).select(
        (F.col("_top") + F.col("_pos")).cast("long").alias("id"), "nom", "carrier"
    )


def operator_user_mapping(raw: DataFrame, users: DataFrame, roles: DataFrame) -> DataFrame:
    """Normalised operator names to user ids; unmatched names fall back to the admin account."""
    ops = raw.select(clean_title(F.col("operateur")).alias("operateur")).filter(
        F.col("operateur").isNotNull() & (F.col("operateur") != "")
    )
    counts = ops.groupBy("operateur").agg(F.count(F.lit(1)).alias("n_lines"))
    control = users.join(roles.filter(F.col("nom_role") == CONTROL_ROLE).select(F.col("id").alias("role_id")), "role_id")
    keys = control.groupBy(F.concat_ws(" ", "prenom", "nom").alias("operateur")).agg(F.min("id").alias("_uid"))
    admin = users.filter(F.col("login") == ADMIN_LOGIN).agg(F.min("id").alias("_admin"))
    out = counts.join(keys, "operateur", "left").crossJoin(F.broadcast(admin))
    return out.select(
        "operateur",
        F.coalesce(F.col("_uid"), F.col("_admin")).cast("long").alias("user_id"),
        F.col("_uid").isNotNull().alias("matched"),
        F.col("n_lines").cast("long"),
    )


SHIPMENT_COLUMNS = (
    "id", "port_chargement", "port_dechargement", "pays_destination", "etd", "atd", "eta", "ata", "incoterm",
    "volume_booked", "confirmed_volume", "charged_volume", "transit_time", "frequency", "month", "year",
    "shipment_status", "vessel_id", "createur_id", "created_at", "updated_at", "updated_by_id", "deleted_at",
    "deleted_by_id",
)


def load_cleaned(cleaned: DataFrame, registry: DataFrame, users: DataFrame, roles: DataFrame,
                 first_id: Column | int = 1, loaded_at: Column | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(shipment rows to insert, rejected lines, registry rows to add).

    ``cleaned`` are lines from the cleaning run (normalised names, parsed
    values). Lines without a vessel or carrier are rejected, with a ``reason``. Month and year
    come from ETD when the line has none.
    """
    judged = cleaned.withColumn("reason", _rejection(F.col("vessel"), F.col("carrier")))
    rejected, kept = judged.filter("reason is not null"), judged.filter("reason is null").drop("reason")
    to_create = kept.groupBy(F.col("vessel").alias("nom"), "carrier").agg(F.count(F.lit(1)).alias("n_lines")).join(
        registry.select("nom", "carrier"), ["nom", "carrier"], "left_anti"
    )
    added = new_vessel_rows(to_create, registry)
    all_vessels = registry.select("id", "nom", "carrier").unionByName(added)
    vid = all_vessels.select(F.col("id").alias("vessel_id"), F.col("nom").alias("vessel"), "carrier")
    op_keys = operator_user_mapping(
        cleaned.select("operateur"), users, roles
    ).select("operateur", F.col("user_id").alias("createur_id"))
    admin = users.filter(F.col("login") == ADMIN_LOGIN).agg(F.min("id").alias("_admin"))
    # both are small beside the lines, and a few operators have most lines
    rows = kept.join(F.broadcast(vid), ["vessel", "carrier"], "left").join(F.broadcast(op_keys), "operateur", "left").crossJoin(F.broadcast(admin))
    in_order = [F.col("source_file").asc(), F.col("line_no").asc(), F.xxhash64(*rows.columns).asc()]
    numbered = positions(rows, [], in_order, "_pos", num_partitions=parts_of(cleaned))
    start = first_id if isinstance(first_id, Column) else F.lit(first_id)
    now = loaded_at if loaded_at is not None else F.current_timestamp()
    month = F.coalesce(F.col("month"), french_month_name(F.month("etd")))
    year = F.coalesce(F.col("year"), F.year("etd"))
    out = numbered.select(
        (start + F.col("_pos") - 1).cast("long").alias("id"),
        F.col("port_of_loading").alias("port_chargement"),
        F.col("port_of_discharge").alias("port_dechargement"),
        F.col("port_of_discharge_country").alias("pays_destination"),
        "etd", "atd", "eta", "ata", "incoterm", "volume_booked", "confirmed_volume", "charged_volume",
        F.col("transit_time").cast("int").alias("transit_time"), "frequency", month.alias("month"),
        year.cast("int").alias("year"), "shipment_status", F.col("vessel_id").cast("long"),
        F.coalesce(F.col("createur_id"), F.col("_admin")).cast("long").alias("createur_id"),
        now.alias("created_at"), F.lit(None).cast("timestamp").alias("updated_at"),
        F.lit(None).cast("long").alias("updated_by_id"), F.lit(None).cast("timestamp").alias("deleted_at"),
        F.lit(None).cast("long").alias("deleted_by_id"),
        "transit_time_reel", "eta_deviation", "etd_deviation", "is_delayed", "volume_ratio_loaded",
        F.col("volume_ratio_allocated").alias("volume_ratio_allocated_booked"), "niveau_retard",
    )
    return out, rejected, added
