"""Quality, missing-value and profiling reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions.dates import days_between
from tidewater.functions.numbers import finite_or_null
from tidewater.functions.quantiles import quantiles
from tidewater.operators.shipments import lateness_level
from tidewater.sources.tables import is_cancelled

# Raw file value columns, in file order.
RAW_VALUE_COLUMNS = (
    "carrier", "vessel", "port_of_loading", "port_of_discharge", "port_of_discharge_country", "incoterm",
    "transit_time", "frequency", "etd", "atd", "eta", "ata", "volume_booked", "confirmed_volume",
    "charged_volume", "month", "operateur",
)

# Cell texts counted as placeholders in the missing-value report (trimmed, lower-cased).
MISSING_PLACEHOLDERS = ("nan", "none", "n/a", "-", "*", "tbd", "tbc", "pending", "end sep")

# Text columns of the shipment table reported by the top-values report.
SHIPMENT_TEXT_COLUMNS = (
    "port_chargement", "port_dechargement", "pays_destination", "incoterm", "frequency", "month", "shipment_status",
)


def quality_report(ships: DataFrame) -> DataFrame:
    """One-row summary of live shipments: cancellations, delay split, lateness, outliers, medians."""
    live = ships.filter(F.col("deleted_at").isNull())
    cancelled = is_cancelled(F.col("shipment_status"))
    r = F.when(~cancelled, days_between(F.col("ata"), F.col("atd")))
    e = F.when(~cancelled, days_between(F.col("ata"), F.col("eta")))
    base = live.select(
        cancelled.alias("c"), r.alias("r"), e.alias("e"),
        F.when(~cancelled, lateness_level(r, F.col("transit_time"))).alias("lvl"),
    )
    quart = base.agg(F.percentile(F.col("r"), F.array(F.lit(0.25), F.lit(0.75))).alias("q"))
    fenced = base.crossJoin(F.broadcast(quart.select(F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3"))))
    iqr = F.col("q3") - F.col("q1")
    outlier = (F.col("r") < F.col("q1") - 1.5 * iqr) | (F.col("r") > F.col("q3") + 1.5 * iqr)
    return fenced.agg(
        F.count(F.lit(1)).alias("total_lignes"),
        F.count_if(F.col("c")).alias("cancelled"),
        F.count_if(F.col("e") >= 4).alias("is_delayed_1"),
        F.count_if(F.col("e") < 4).alias("is_delayed_0"),
        F.count_if(F.col("e").isNull()).alias("is_delayed_unknown"),
        F.count_if(F.col("lvl") == "Retard critique").alias("retard_critique"),
        F.count_if(F.col("lvl") == "Retard important").alias("retard_important"),
        F.count_if(F.col("lvl") == "Retard leger").alias("retard_leger"),
        F.count_if(F.col("lvl") == "A temps").alias("a_temps"),
        F.count_if(F.coalesce(outlier, F.lit(False))).alias("outliers_transit"),
        F.round(F.median(F.col("r")), 1).cast("double").alias("transit_reel_median"),
        F.round(F.median(F.col("e")), 1).cast("double").alias("eta_deviation_median"),
    ).select(
        *[F.col(c).cast("long") for c in (
            "total_lignes", "cancelled", "is_delayed_1", "is_delayed_0", "is_delayed_unknown", "retard_critique",
            "retard_important", "retard_leger", "a_temps", "outliers_transit")],
        "transit_reel_median", "eta_deviation_median",
    )


def missing_value_report(raw: DataFrame, columns=RAW_VALUE_COLUMNS) -> DataFrame:
    """Missing cells per raw column (null / blank / placeholder) plus a TOTAL row."""
    aggs = []
    for c in columns:
        t = F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", "")
        aggs += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            F.count_if(F.col(c).isNotNull() & (t == "")).alias(f"{c}__blank"),
            F.count_if(F.lower(t).isin(*MISSING_PLACEHOLDERS)).alias(f"{c}__ph"),
        ]
    one = raw.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
    per_col = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"), F.col(f"{c}__null").alias("n_null"),
                F.col(f"{c}__blank").alias("n_blank"), F.col(f"{c}__ph").alias("n_placeholder"),
            )
            for c in columns
        ]
    )
    long = one.select("_rows", F.inline(per_col))
    share = F.when(F.col("_rows") > 0, F.round((F.col("n_null") + F.col("n_blank") + F.col("n_placeholder")) / F.col("_rows"), 4))
    cols = long.select(
        "column", F.col("n_null").cast("long"), F.col("n_blank").cast("long"), F.col("n_placeholder").cast("long"),
        share.cast("double").alias("share_missing"), "_rows",
    )
    total = cols.groupBy().agg(
        F.lit("TOTAL").alias("column"),
        F.sum("n_null").cast("long").alias("n_null"),
        F.sum("n_blank").cast("long").alias("n_blank"),
        F.sum("n_placeholder").cast("long").alias("n_placeholder"),
        F.max("_rows").alias("_rows"),
    )
    cells = F.col("_rows") * len(columns)
    total = total.withColumn(
        "share_missing",
        F.when(cells > 0, F.round((F.col("n_null") + F.col("n_blank") + F.col("n_placeholder")) / cells, 4)).cast("double"),
    )
    keep = ["column", "n_null", "n_blank", "n_placeholder", "share_missing"]
    return cols.select(*keep).unionByName(total.select(*keep))


_NUMERIC = (T.LongType, T.IntegerType, T.DoubleType, T.FloatType, T.ShortType)


def dataset_profile(df: DataFrame) -> DataFrame:
    """Per column: type, nulls (NaN for doubles), exact distinct count and numeric summary.

    Three passes, none of them a many-way distinct expansion: (1) one
    aggregation for nulls, counts, means, deviations and extremes; (2) every
    cell as a (column, value) pair, grouped twice for exact distinct counts;
    (3) exact quartiles, interpolated at p*(n-1).
    """
    fields = df.schema.fields
    numeric = [i for i, f in enumerate(fields) if isinstance(f.dataType, _NUMERIC)]

    def finite(i: int) -> Column:
        v = F.col(f"`{fields[i].name}`").cast("double")
        return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)

    aggs: list[Column] = []
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        is_double = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        aggs.append(F.count_if(c.isNull() | F.isnan(c) if is_double else c.isNull()).alias(f"n{i}"))
    for i in numeric:
        v = finite(i)
        aggs += [F.count(v).alias(f"v{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    stats = df.agg(*aggs)

    def cell(i: int) -> Column:
        f = fields[i]
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        return c.cast("string")

    pairs = df.select(F.explode(F.array(*[F.struct(F.lit(i).alias("pos"), cell(i).alias("value")) for i in range(len(fields))])).alias("p"))
    distinct = (
        pairs.select("p.pos", "p.value").filter(F.col("value").isNotNull()).distinct()
        .groupBy("pos").agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    if numeric:
        found = quantiles(df.select(*[finite(i).alias(str(i)) for i in numeric]), [], [str(i) for i in numeric], [0.25, 0.5, 0.75])
        quart = found.groupBy(F.col("column").cast("int").alias("pos")).agg(F.transform(F.array_sort(F.collect_list(F.struct("fraction", "value"))), lambda x: x["value"]).alias("q"))
    else:
        quart = df.sparkSession.createDataFrame([], "pos int, q array<double>")
    rows = []
    nd = F.lit(None).cast("double")
    for i, f in enumerate(fields):
        is_num = i in numeric
        has = (F.col(f"v{i}") > 0) if is_num else F.lit(False)

        def num(name: str, has=has, is_num=is_num) -> Column:
            return F.when(has, F.col(name).cast("double")) if is_num else nd

        rows.append(
            F.struct(
                F.lit(i).alias("pos"),
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"n{i}").cast("long").alias("n_null"),
                (F.col(f"v{i}").cast("long") if is_num else F.lit(None).cast("long")).alias("n_values"),
                num(f"m{i}").alias("mean"),
                (F.when(F.col(f"v{i}") >= 2, F.col(f"s{i}")) if is_num else nd).alias("std"),
                num(f"lo{i}").alias("min"),
                num(f"hi{i}").alias("max"),
            )
        )
    long = stats.select(F.inline(F.array(*rows)))
    out = long.join(distinct, "pos", "left").join(quart, "pos", "left")
    return out.orderBy("pos").select(
        "column", "data_type", "n_null", F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
        "n_values", "mean", "std", "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max",
    )


def profile_shape(df: DataFrame) -> DataFrame:
    """Row count, column count and number of rows that repeat an earlier identical row."""
    distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("d"))
    total = df.agg(F.count(F.lit(1)).alias("n"))
    return total.crossJoin(distinct_rows).select(
        F.col("n").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns"), (F.col("n") - F.col("d")).alias("n_repeated_rows")
    )


def top_values(df: DataFrame, columns=SHIPMENT_TEXT_COLUMNS, k: int = 10) -> DataFrame:
    """The ``k`` most frequent values per column, ties by value (binary order).

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the window shuffle, so only k candidates per column and partition move.
    """
    from pyspark.sql import Window

    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])).alias("p")
    ).select("p.column", "p.value").filter(F.col("value").isNotNull())
    counts = pairs.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k).select(
        "column", "value", F.col("n").cast("long"), F.col("rank").cast("int")
    )


def route_transit_quantiles(ships: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p25/p50/p75/p90 of actual transit days per route (rank error ~1/accuracy)."""
    base = ships.filter(F.col("deleted_at").isNull() & ~is_cancelled(F.col("shipment_status")))
    v = days_between(F.col("ata"), F.col("atd"))
    base = base.select("port_chargement", "port_dechargement", v.alias("v")).filter(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.25, 0.5, 0.75, 0.9], accuracy)
    agg = base.groupBy("port_chargement", "port_dechargement").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "port_chargement", "port_dechargement", F.col("n").cast("long"),
        *[F.col("q")[i].cast("int").alias(name) for i, name in enumerate(("p25", "p50", "p75", "p90"))],
    )


def approx_distinct(df: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct-value estimate and exact null count for every column.

    Cells are stacked as (column, text) pairs and each column gets one theta
    sketch. A sketch keeps ``2**log_entries`` hashes: up to so many distinct
    values it is exact, beyond them its standard error is about 0.8 %. Sketches
    skip empty texts, so each value gets a prefix.
    """
    cols = df.columns
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("pos"), F.col(c).cast("string").alias("v")) for i, c in enumerate(cols)])).alias("p")
    ).select("p.*")
    est = pairs.groupBy("pos").agg(
        F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), "v"), log_entries)).alias("_est"), F.count_if(F.col("v").isNull()).alias("n_null")
    )
    names = df.sparkSession.createDataFrame(list(enumerate(cols)), "pos int, column string")
    out = est.join(F.broadcast(names), "pos")
    return out.orderBy("pos").select(
        "column", F.col("_est").cast("long").alias("n_distinct_approx"), F.col("n_null").cast("long")
    )


#: Columns that a cleaning run adds to those of the file.
ADDED_COLUMNS = (
    "shipment_status", "year", "transit_time_reel", "alerte_outlier", "eta_deviation", "etd_deviation", "is_delayed", "volume_ratio_loaded", "volume_ratio_allocated",
    "niveau_retard",
)


def missing_after_cleaning(cleaned: DataFrame) -> DataFrame:
    """Nulls of each column of the cleaned lines, with totals for the file's own columns, the new ones and all."""
    counts = cleaned.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in (*RAW_VALUE_COLUMNS, *ADDED_COLUMNS)])
    groups = {"original": RAW_VALUE_COLUMNS, "new": ADDED_COLUMNS, "all": (*RAW_VALUE_COLUMNS, *ADDED_COLUMNS)}
    rows = [(c, origin, F.col(c)) for origin in ("original", "new") for c in groups[origin]]
    rows += [("TOTAL", origin, sum((F.col(c) for c in columns), F.lit(0))) for origin, columns in groups.items()]
    return counts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.lit(o).alias("origin"), n.cast("long").alias("n_missing")) for c, o, n in rows])))


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that break a key, reference or value rule: ``constraint_name`` and the row's id.

    Each table is read once for all its references: its reference columns are
    stacked, and only values that the target lacks remain.
    """
    references = {
        "shipments": {"vessel_id": "vessel_registry", "createur_id": "app_users", "updated_by_id": "app_users", "deleted_by_id": "app_users"},
        "messages": {"expediteur_id": "app_users", "destinataire_id": "app_users", "shipment_id": "shipments"},
        "app_users": {"role_id": "user_roles"},
    }
    unique = {"app_users": ("login", ["login"]), "user_roles": ("nom_role", ["nom_role"]), "vessel_registry": ("nom_carrier", ["nom", "carrier"])}
    found = [tables["app_users"].filter(~F.col("statut").isin("actif", "inactif", "bloqué")).select(F.lit("app_users.statut").alias("constraint_name"), F.col("id").alias("row_id"))]
    for table, columns in references.items():
        for target in sorted(set(columns.values())):
            used = [F.struct(F.lit(f"{table}.{c}").alias("constraint_name"), F.col(c).alias("value")) for c, of in columns.items() if of == target]
            values = tables[table].select(F.col("id").alias("row_id"), F.inline(F.array(*used))).filter("value is not null")
            found.append(values.join(tables[target].select(F.col("id").alias("value")), "value", "left_anti").select("constraint_name", "row_id"))
    for table, (name, columns) in unique.items():
        given = tables[table].dropna(subset=columns)
        repeated = given.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        found.append(given.join(repeated, columns, "left_semi").select(F.lit(f"{table}.{name}").alias("constraint_name"), F.col("id").alias("row_id")))
    return reduce(DataFrame.union, found)


def shipments_under_way(ships: DataFrame) -> DataFrame:
    """Shipments at sea and their confirmed volume for each ``carrier`` and day.

    A shipment adds one at its departure and takes it away at its arrival, so
    voyages aren't spread out over their days; only carriers are.
    """
    volume = F.coalesce(finite_or_null(F.col("confirmed_volume")), F.lit(0.0)).cast("decimal(38,9)")
    sailed = ships.filter("atd is not null and (ata is null or ata > atd)").select("carrier", "atd", "ata", volume.alias("v"))
    last = sailed.agg(F.max(F.greatest("atd", "ata")).alias("last"))
    steps = sailed.select("carrier", F.inline(F.array(
        F.struct(F.col("atd").alias("day"), F.lit(1).alias("n"), F.col("v")), F.struct(F.col("ata").alias("day"), F.lit(-1).alias("n"), (-F.col("v")).cast("decimal(38,9)").alias("v"))
    ))).filter("day is not null").groupBy("carrier", "day").agg(F.sum("n").alias("n"), F.sum("v").alias("v"))
    days = steps.groupBy("carrier").agg(F.min("day").alias("first")).crossJoin(F.broadcast(last)).select("carrier", F.explode(F.sequence("first", "last")).alias("day"))
    so_far = Window.partitionBy("carrier").orderBy("day")
    found = days.join(steps, ["carrier", "day"], "left").select("day", "carrier", F.sum("n").over(so_far).alias("n"), F.sum("v").over(so_far).cast("double").alias("confirmed_volume"))
    return found.filter("n > 0")
