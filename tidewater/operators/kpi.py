"""The five logistics KPIs as fused conditional aggregations.

Every KPI is a ratio of conditional counts or sums over the same rows, so one
``agg`` pass computes all of them (partial aggregation on the map side, one
small shuffle), whatever the grouping.

KPI1  100 * sum(charged) / sum(confirmed), non-cancelled rows with both volumes, confirmed > 0
KPI2  100 * sum(confirmed) / sum(booked), non-cancelled rows with both volumes, booked > 0
KPI3  % of non-cancelled rows with both deviations whose both deviations are <= 4 days
KPI4  % of all rows that are cancelled or departed >= 4 days late (missing ATD counts as on time)
KPI5  % of non-cancelled rows with an arrival deviation that arrived >= 4 days late
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.dates import days_between
from tidewater.functions.levels import KPI3_DAY_BOUNDS, deviation_level, kpi_level, kpi_level_by_id, level_goal
from tidewater.sources.tables import is_cancelled

DELAY_DAYS = 4
KPI_IDS = ("KPI1", "KPI2", "KPI3", "KPI4", "KPI5")
GROUP_KPIS = ("KPI1", "KPI2", "KPI4", "KPI5")
GROUPINGS = ("carrier", "month", "port_chargement", "port_dechargement")


def with_kpi_inputs(df: DataFrame) -> DataFrame:
    """Add ``cancelled``, ``etd_dev`` (atd-etd) and ``eta_dev`` (ata-eta) in days."""
    return df.withColumns(
        {
            "cancelled": is_cancelled(F.col("shipment_status")),
            "etd_dev": days_between(F.col("atd"), F.col("etd")),
            "eta_dev": days_between(F.col("ata"), F.col("eta")),
        }
    )


def _ratio(num: Column, den: Column, n: Column) -> Column:
    return F.when(n > 0, F.round(F.lit(100.0) * num / den, 2))


def kpi_measures(delay_days: int = DELAY_DAYS) -> dict[str, Column]:
    """Aggregate expressions ``{KPIi_value, KPIi_n}`` over rows from :func:`with_kpi_inputs`."""
    cancelled = F.col("cancelled")
    charged, confirmed, booked = F.col("charged_volume"), F.col("confirmed_volume"), F.col("volume_booked")
    etd_dev, eta_dev = F.col("etd_dev"), F.col("eta_dev")

    k1 = ~cancelled & charged.isNotNull() & confirmed.isNotNull() & (confirmed > 0)
    k2 = ~cancelled & confirmed.isNotNull() & booked.isNotNull() & (booked > 0)
    k3 = ~cancelled & etd_dev.isNotNull() & eta_dev.isNotNull()
    k3_good = k3 & (etd_dev <= KPI3_DAY_BOUNDS[0]) & (eta_dev <= KPI3_DAY_BOUNDS[0])
    k4_bad = cancelled | (F.coalesce(etd_dev, F.lit(0)) >= delay_days)
    k5 = ~cancelled & eta_dev.isNotNull()
    k5_late = k5 & (eta_dev >= delay_days)

    n1, n2, n3, n4, n5 = F.count_if(k1), F.count_if(k2), F.count_if(k3), F.count(F.lit(1)), F.count_if(k5)
    return {
        "KPI1_value": _ratio(F.sum(F.when(k1, charged)), F.sum(F.when(k1, confirmed)), n1),
        "KPI1_n": n1,
        "KPI2_value": _ratio(F.sum(F.when(k2, confirmed)), F.sum(F.when(k2, booked)), n2),
        "KPI2_n": n2,
        "KPI3_value": _ratio(F.count_if(k3_good), n3, n3),
        "KPI3_n": n3,
        "KPI4_value": _ratio(F.count_if(k4_bad), n4, n4),
        "KPI4_n": n4,
        "KPI5_value": _ratio(F.count_if(k5_late), n5, n5),
        "KPI5_n": n5,
    }


def _kpi_struct(kpi_id: str) -> Column:
    return F.struct(
        F.lit(kpi_id).alias("kpi_id"),
        F.col(f"{kpi_id}_value").cast("double").alias("value"),
        F.col(f"{kpi_id}_n").cast("long").alias("n"),
    )


def filter_period(df: DataFrame, year=None, month=None, carrier=None, port=None) -> DataFrame:
    """Keep rows whose ETD year/month, carrier and (either) port equal the given ones.

    A year or month that is not a number is ignored, as the dashboard does.
    """
    if port is not None:
        df = df.filter((F.col("port_chargement") == port) | (F.col("port_dechargement") == port))
    if year is not None and str(year).strip().lstrip("-").isdigit():
        df = df.filter(F.year("etd") == int(str(year).strip()))
    if month is not None and str(month).strip().isdigit():
        df = df.filter(F.month("etd") == int(str(month).strip()))
    if carrier is not None:
        df = df.filter(F.col("carrier") == carrier)
    return df


def dashboard(rows: DataFrame, year=None, month=None, carrier=None, port=None) -> DataFrame:
    """Five rows (kpi_id, value, n, level) over live rows joined to their carrier."""
    base = with_kpi_inputs(filter_period(rows, year, month, carrier, port))
    measures = kpi_measures()
    one_row = base.agg(*[e.alias(k) for k, e in measures.items()])
    long = one_row.select(F.inline(F.array(*[_kpi_struct(k) for k in KPI_IDS])))
    return long.withColumn("level", kpi_level_by_id(F.col("kpi_id"), F.col("value")))


def by_group(rows: DataFrame, groupings=GROUPINGS, kpis=GROUP_KPIS) -> DataFrame:
    """KPIs per carrier, ETD month, load port and discharge port in one pass.

    The groupings are grouping sets: Spark expands each input row once per
    set before the partial aggregation, so the table is scanned once and
    only (set, value) partial sums cross the shuffle.
    """
    unknown = set(groupings) - set(GROUPINGS)
    if unknown:
        raise ValueError(f"unsupported grouping(s): {sorted(unknown)}")
    base = with_kpi_inputs(rows).withColumn("month", F.month("etd").cast("string"))
    gcols = [F.col(g).cast("string").alias(g) for g in groupings]
    base = base.select(*gcols, "cancelled", "etd_dev", "eta_dev", "charged_volume", "confirmed_volume", "volume_booked")
    measures = kpi_measures()
    grouped = base.groupingSets([[g] for g in groupings], *groupings).agg(
        F.grouping_id(*groupings).alias("_gid"), *[e.alias(k) for k, e in measures.items()]
    )
    # grouping_id sets bit (len-1-i) for every column NOT in the set.
    full = (1 << len(groupings)) - 1
    gb = F.lit(None).cast("string")
    gv = F.lit(None).cast("string")
    for i, g in enumerate(groupings):
        gid = full ^ (1 << (len(groupings) - 1 - i))
        gb = F.when(F.col("_gid") == gid, F.lit(g)).otherwise(gb)
        gv = F.when(F.col("_gid") == gid, F.col(g)).otherwise(gv)
    keyed = grouped.withColumns({"group_by": gb, "group_value": gv}).filter(F.col("group_value").isNotNull())
    long = keyed.select("group_by", "group_value", F.inline(F.array(*[_kpi_struct(k) for k in kpis])))
    return long.filter(F.col("n") > 0).select(
        "kpi_id", "group_by", "group_value", "value", "n",
        kpi_level_by_id(F.col("kpi_id"), F.col("value")).alias("level"),
    )


class RatioKpi(NamedTuple):
    """A KPI of the caller's own: one volume column's sum as a percentage of another's, with a goal."""

    kpi_id: str
    label: str
    numerator: str
    denominator: str
    goal: float


def _group_values(groupings) -> Column:
    """One (group_by, group_value) per grouping, for ``inline``."""
    return F.array(*[F.struct(F.lit(g).alias("group_by"), F.col(g).cast("string").alias("group_value")) for g in groupings])


def ratio_kpi(rows: DataFrame, kpi: RatioKpi, groupings=GROUPINGS) -> DataFrame:
    """``kpi`` overall and per group, by the rules of KPI1.

    The overall row is there even without data, with a null value and ``n`` 0.
    """
    num, den = F.col(kpi.numerator), F.col(kpi.denominator)
    base = with_kpi_inputs(rows).filter(~F.col("cancelled") & num.isNotNull() & (den > 0)).withColumn("month", F.month("etd"))
    n = F.count(F.lit(1))
    measures = [_ratio(F.sum("num"), F.sum("den"), n).alias("value"), n.alias("n")]
    overall = base.select(num.alias("num"), den.alias("den")).agg(*measures)
    grouped = base.select(F.inline(_group_values(groupings)), num.alias("num"), den.alias("den")).filter("group_value is not null")
    found = overall.select(F.lit("all").alias("group_by"), F.lit("all").alias("group_value"), "value", "n").unionByName(
        grouped.groupBy("group_by", "group_value").agg(*measures)
    )
    return found.select(
        F.lit(kpi.kpi_id).alias("kpi_id"), F.lit(kpi.label).alias("label"), "group_by", "group_value", "value", "n",
        level_goal(F.col("value"), kpi.goal).alias("level"),
    )


def carrier_scorecard(rows: DataFrame) -> DataFrame:
    """Per carrier KPI1, KPI2, KPI4, KPI5 and the worst level, cancelled rows removed first."""
    from tidewater.functions.levels import worst_level

    base = with_kpi_inputs(rows).filter(~F.col("cancelled"))
    m = kpi_measures()
    agg = base.groupBy("carrier").agg(
        *[m[f"{k}_value"].alias(k.lower()) for k in GROUP_KPIS], m["KPI1_n"].alias("effectif")
    )
    levels = [kpi_level(k, F.col(k.lower())) for k in GROUP_KPIS]
    return agg.select(
        "carrier", "kpi1", "kpi2", "kpi4", "kpi5",
        worst_level(*levels).alias("niveau_global"),
        F.col("effectif").cast("long"),
    ).filter(F.col("carrier").isNotNull())


def carrier_radar(scorecard: DataFrame) -> DataFrame:
    """Four radar axes per carrier; a missing KPI plots as 0."""
    axes = F.array(
        F.struct(F.lit("kpi1").alias("axis"), F.coalesce(F.col("kpi1"), F.lit(0.0)).alias("value")),
        F.struct(F.lit("kpi2").alias("axis"), F.coalesce(F.col("kpi2"), F.lit(0.0)).alias("value")),
        F.struct(F.lit("kpi4").alias("axis"), F.coalesce(100 - F.col("kpi4"), F.lit(0.0)).alias("value")),
        F.struct(F.lit("kpi5").alias("axis"), F.coalesce(100 - F.col("kpi5"), F.lit(0.0)).alias("value")),
    )
    return scorecard.select("carrier", F.inline(axes)).select("carrier", "axis", F.col("value").cast("double"))


def scorecard_level_counts(scorecard: DataFrame) -> DataFrame:
    return scorecard.groupBy("niveau_global").agg(F.count(F.lit(1)).alias("n"))


# Monthly carrier score weights: kpi1, kpi2, 100-kpi4, 100-kpi5; rating bounds.
SCORE_WEIGHTS = (0.30, 0.15, 0.20, 0.35)
SCORE_BOUNDS = (80.0, 65.0)


def carrier_monthly_score(rows: DataFrame, year=None, carrier=None) -> DataFrame:
    """Weighted monthly score per ETD month (all kept years together)."""
    from tidewater.functions.calendar import english_month_abbrev

    base = with_kpi_inputs(filter_period(rows.filter(F.col("etd").isNotNull()), year=year, carrier=carrier))
    m = kpi_measures()
    agg = base.groupBy(F.month("etd").alias("month_num")).agg(
        *[m[f"{k}_value"].alias(k.lower()) for k in GROUP_KPIS]
    ).dropna(subset=["kpi1", "kpi2", "kpi4", "kpi5"])
    w1, w2, w4, w5 = SCORE_WEIGHTS
    score = F.round(
        w1 * F.col("kpi1") + w2 * F.col("kpi2") + w4 * (100 - F.col("kpi4")) + w5 * (100 - F.col("kpi5")), 1
    )
    good, watch = SCORE_BOUNDS
    return agg.select(
        F.col("month_num").cast("int"),
        english_month_abbrev(F.col("month_num")).alias("mois"),
        score.alias("score"),
        F.when(score >= good, "On target").when(score >= watch, "To monitor").otherwise("Critical").alias("niveau"),
        *[F.round(F.col(k), 1).alias(k) for k in ("kpi1", "kpi2", "kpi4", "kpi5")],
    )


def kpi4_status(delay_days: int = DELAY_DAYS) -> Column:
    return (
        F.when(F.col("cancelled"), "Annulé")
        .when(F.coalesce(F.col("etd_dev"), F.lit(0)) >= delay_days, "Modifié")
        .otherwise("Normal")
    )


def kpi4_monthly_pivot(rows: DataFrame, year=None, carrier=None) -> DataFrame:
    """Normal / modified / cancelled counts per ETD month, zeros filled."""
    from tidewater.functions.calendar import french_month_abbrev

    base = with_kpi_inputs(filter_period(rows.filter(F.col("etd").isNotNull()), year=year, carrier=carrier))
    status = kpi4_status()
    agg = base.groupBy(F.month("etd").alias("month_num")).agg(
        F.count_if(status == "Normal").alias("normal"),
        F.count_if(status == "Modifié").alias("modifie"),
        F.count_if(status == "Annulé").alias("annule"),
    )
    return agg.select(
        F.col("month_num").cast("int"),
        french_month_abbrev(F.col("month_num")).alias("label"),
        F.col("normal").cast("long"), F.col("modifie").cast("long"), F.col("annule").cast("long"),
    )


def _pct(count: Column, total: Column) -> Column:
    return F.when(total > 0, F.round(F.lit(100.0) * count / total, 1)).otherwise(F.lit(0.0))


def kpi4_detail(rows: DataFrame, year=None, month=None, carrier=None) -> DataFrame:
    base = with_kpi_inputs(filter_period(rows, year, month, carrier))
    status = kpi4_status()
    agg = base.agg(
        F.count(F.lit(1)).alias("effectif"),
        F.count_if(status == "Annulé").alias("nb_annules"),
        F.count_if(status == "Modifié").alias("nb_modifies"),
        F.count_if(status == "Normal").alias("nb_normaux"),
    )
    total = F.col("effectif")
    valeur = F.when(total > 0, F.round(F.lit(100.0) * (F.col("nb_annules") + F.col("nb_modifies")) / total, 2))
    return agg.select(
        valeur.alias("valeur"),
        kpi_level("KPI4", valeur).alias("niveau"),
        F.col("effectif").cast("long"),
        F.col("nb_annules").cast("long"), F.col("nb_modifies").cast("long"), F.col("nb_normaux").cast("long"),
        _pct(F.col("nb_annules"), total).alias("pct_annules"),
        _pct(F.col("nb_modifies"), total).alias("pct_modifies"),
        _pct(F.col("nb_normaux"), total).alias("pct_normaux"),
    )


def kpi5_detail(rows: DataFrame, year=None, month=None, carrier=None, delay_days: int = DELAY_DAYS) -> DataFrame:
    base = with_kpi_inputs(filter_period(rows, year, month, carrier))
    base = base.filter(~F.col("cancelled") & F.col("eta_dev").isNotNull())
    agg = base.agg(
        F.count(F.lit(1)).alias("effectif"),
        F.count_if(F.col("eta_dev") >= delay_days).alias("nb_en_retard"),
        F.count_if(F.col("eta_dev") < delay_days).alias("nb_a_lheure"),
    )
    total = F.col("effectif")
    valeur = F.when(total > 0, F.round(F.lit(100.0) * F.col("nb_en_retard") / total, 2))
    return agg.select(
        valeur.alias("valeur"),
        kpi_level("KPI5", valeur).alias("niveau"),
        F.col("effectif").cast("long"),
        F.col("nb_en_retard").cast("long"), F.col("nb_a_lheure").cast("long"),
        _pct(F.col("nb_en_retard"), total).alias("pct_en_retard"),
        _pct(F.col("nb_a_lheure"), total).alias("pct_a_lheure"),
    )


def _with_both_deviations(ships: DataFrame) -> DataFrame:
    return with_kpi_inputs(ships).filter(
        ~F.col("cancelled") & F.col("etd_dev").isNotNull() & F.col("eta_dev").isNotNull()
    )


def kpi3_level_pairs(ships: DataFrame, groupings=GROUPINGS) -> DataFrame:
    """Number of shipments per pair of departure and arrival level, overall and per group.

    A shipment without a value for a grouping is left out of that grouping only.
    """
    base = _with_both_deviations(ships).withColumns({"month": F.month("etd"), "all": F.lit("all")})
    levels = {"niveau_etd_deviation": deviation_level(F.col("etd_dev")), "niveau_delay_days": deviation_level(F.col("eta_dev"))}
    pairs = base.select(F.inline(_group_values(("all", *groupings))), *[c.alias(name) for name, c in levels.items()])
    return pairs.filter("group_value is not null").groupBy("group_by", "group_value", *levels).agg(F.count(F.lit(1)).alias("n"))


def kpi3_per_shipment(ships: DataFrame) -> DataFrame:
    """Per-shipment KPI3 levels and category over live, non-cancelled rows with both deviations."""
    from tidewater.functions.levels import kpi3_category, kpi3_global_level

    base = _with_both_deviations(ships)
    cat = kpi3_category(F.col("etd_dev"), F.col("eta_dev"))
    return base.select(
        "id",
        *[c for c in ("carrier",) if c in base.columns],
        F.col("etd_dev").cast("int").alias("etd_deviation"),
        F.col("eta_dev").cast("int").alias("eta_deviation"),
        deviation_level(F.col("etd_dev")).alias("niveau_etd_deviation"),
        deviation_level(F.col("eta_dev")).alias("niveau_delay_days"),
        cat.alias("categorie_metier"),
        kpi3_global_level(cat).alias("niveau_global"),
    )


def kpi3_category_breakdown(per_shipment: DataFrame) -> DataFrame:
    """Seven rows, one per category, zero where absent.

    The category list is a fixed seven-row literal; the counts come from one
    aggregation with one conditional count per category, so no join is needed.
    """
    from tidewater.functions.levels import KPI3_CATEGORIES

    counts = per_shipment.agg(
        *[F.count_if(F.col("categorie_metier") == c).alias(f"c{i}") for i, (c, _) in enumerate(KPI3_CATEGORIES)]
    )
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("categorie_metier"), F.lit(lvl).alias("niveau_global"), F.col(f"c{i}").cast("long").alias("n"))
            for i, (c, lvl) in enumerate(KPI3_CATEGORIES)
        ]
    )
    return counts.select(F.inline(rows))


def kpi3_critical(per_shipment: DataFrame, seuil: str = "Critical") -> DataFrame:
    if seuil not in ("Critical", "To monitor"):
        raise ValueError("seuil must be 'Critical' or 'To monitor'")
    keep = ["Critical"] + (["To monitor"] if seuil == "To monitor" else [])
    return per_shipment.filter(F.col("niveau_global").isin(*keep)).select(
        "id", "carrier", "etd_deviation", "eta_deviation", "categorie_metier", "niveau_global"
    )


def kpi_distributions(ships: DataFrame) -> DataFrame:
    """Value counts of per-shipment KPI1, KPI2 ratios (4 dp) and KPI5 arrival deviations."""
    base = with_kpi_inputs(ships).filter(~F.col("cancelled"))
    charged, confirmed, booked = F.col("charged_volume"), F.col("confirmed_volume"), F.col("volume_booked")

    def ratio(num: Column, den: Column) -> Column:
        ok = num.isNotNull() & den.isNotNull() & (num != 0) & (den > 0)
        return F.when(ok, F.round(num / den, 4))

    values = F.array(
        F.struct(F.lit("KPI1").alias("kpi_id"), ratio(charged, confirmed).alias("value")),
        F.struct(F.lit("KPI2").alias("kpi_id"), ratio(confirmed, booked).alias("value")),
        F.struct(F.lit("KPI5").alias("kpi_id"), F.col("eta_dev").cast("double").alias("value")),
    )
    return (
        base.select(F.inline(values))
        .filter(F.col("value").isNotNull())
        .groupBy("kpi_id", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def dashboard_by(rows: DataFrame, *group_cols: str) -> DataFrame:
    """The five dashboard KPIs per value of ``group_cols`` (one row per group and KPI)."""
    base = with_kpi_inputs(rows)
    measures = kpi_measures()
    agg = base.groupBy(*group_cols).agg(*[e.alias(k) for k, e in measures.items()])
    long = agg.select(*group_cols, F.inline(F.array(*[_kpi_struct(k) for k in KPI_IDS])))
    return long.withColumn("level", kpi_level_by_id(F.col("kpi_id"), F.col("value")))
