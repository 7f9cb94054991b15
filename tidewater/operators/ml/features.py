"""Feature rows of the delay model: label, seven numeric and four categorical features."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import days_between
from tidewater.functions.numbers import finite_or_null, positive_or_null
from tidewater.functions.text import first_number, is_blank
from tidewater.sources.tables import is_cancelled

DELAY_DAYS = 4
NUMERIC = ("transit_time", "frequency_num", "volume_booked", "confirmed_volume", "volume_ratio", "month_sin", "month_cos")
CATEGORICAL = ("carrier", "port_chargement", "port_dechargement", "pays_destination")
LABEL = "is_delayed"


def _month_angle(etd: Column) -> Column:
    return F.lit(2 * math.pi) * F.month(etd) / 12


def feature_columns(df: DataFrame) -> DataFrame:
    """Add the model features to shipment rows that carry ``carrier``."""
    booked, confirmed = positive_or_null(F.col("volume_booked")), positive_or_null(F.col("confirmed_volume"))
    return df.withColumns(
        {
            "transit_time": finite_or_null(F.col("transit_time").cast("double")),
            "frequency_num": first_number(F.col("frequency")),
            "volume_booked": booked,
            "confirmed_volume": confirmed,
            "volume_ratio": confirmed / booked,
            "month_sin": F.sin(_month_angle(F.col("etd"))),
            "month_cos": F.cos(_month_angle(F.col("etd"))),
        }
    )


def labelled(ships: DataFrame) -> DataFrame:
    """Live, non-cancelled shipments with both ETA and ATA, labelled delayed when ATA-ETA >= 4 days."""
    rows = ships.filter(
        F.col("deleted_at").isNull() & ~is_cancelled(F.col("shipment_status")) & F.col("eta").isNotNull() & F.col("ata").isNotNull()
    )
    return rows.withColumn(LABEL, (days_between(F.col("ata"), F.col("eta")) >= DELAY_DAYS).cast("int"))


def with_carrier(ships: DataFrame, vessels: DataFrame) -> DataFrame:
    return ships.join(vessels.select(F.col("id").alias("vessel_id"), "carrier"), "vessel_id", "left")


def feature_frame(ships: DataFrame, vessels: DataFrame) -> DataFrame:
    rows = feature_columns(with_carrier(labelled(ships), vessels))
    return rows.select("id", "etd", F.col(LABEL).cast("int"), *NUMERIC, *CATEGORICAL)


ELIGIBILITY_FIELDS = (
    "transit_time", "volume_booked", "confirmed_volume", "port_chargement", "port_dechargement", "pays_destination",
    "etd", "frequency", "carrier",
)


def open_shipments(ships: DataFrame, vessels: DataFrame) -> DataFrame:
    """Live, non-cancelled shipments without ATA, with carrier."""
    rows = ships.filter(F.col("deleted_at").isNull() & ~is_cancelled(F.col("shipment_status")) & F.col("ata").isNull())
    return with_carrier(rows, vessels)


def missing_features(df: DataFrame) -> Column:
    """Names of the scoring inputs that are null, zero, NaN, infinite or blank, in a fixed order."""
    checks = []
    for name in ELIGIBILITY_FIELDS:
        c = F.col(name)
        dtype = dict(df.dtypes)[name]
        if dtype in ("double", "float"):
            bad = positive_or_null(c).isNull()
        elif dtype in ("int", "bigint", "smallint"):
            bad = c.isNull() | (c == 0)
        elif dtype == "string":
            bad = is_blank(c)
        else:
            bad = c.isNull()
        checks.append(F.when(bad, F.lit(name)))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def eligibility(ships: DataFrame, vessels: DataFrame) -> DataFrame:
    rows = open_shipments(ships, vessels)
    m = missing_features(rows)
    return rows.select("id", (F.size(m) == 0).alias("eligible"), m.alias("missing"))
