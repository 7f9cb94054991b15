"""Cleaning of raw shipment file lines, one DataFrame -> DataFrame step each.

Order matters and follows the business run: text normalisation, cancellation
detection on the raw date text, date parsing, transit-time imputation, year
repair, day/month swap repair, volume parsing, audit, volume imputation,
audit again, outlier flag, derived measures and period labels. Each step is a
projection over the rows (no shuffle) except the medians and the Tukey
fences, which are small aggregates joined back to the rows.

Rows are kept as they come, repeats included; ``source_file`` and
``line_no`` travel with every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions.calendar import period_month_and_year
from tidewater.functions.dates import days_between, parse_date_text, swap_day_month, with_year
from tidewater.functions.numbers import parse_plain_number, parse_volume_text
from tidewater.functions.quantiles import quantiles
from tidewater.functions.text import clean_title, clean_upper, frequency_days
from tidewater.operators.shipments import lateness_level

LINEAGE = ("source_file", "line_no")
DATE_COLUMNS = ("etd", "atd", "eta", "ata")
VOLUME_COLUMNS = ("volume_booked", "confirmed_volume", "charged_volume")
TITLE_COLUMNS = ("vessel", "port_of_loading", "port_of_discharge", "port_of_discharge_country", "operateur")
UPPER_COLUMNS = ("carrier", "incoterm")
CANCELLATION_MARK = "CANCELLED"
AUDIT_RATIO = 1.5
DELAY_DAYS = 4


def normalize_text(raw: DataFrame) -> DataFrame:
    """Trim, collapse spaces, fix case; frequency rewritten as days."""
    cols = {c: clean_upper(F.col(c)) for c in UPPER_COLUMNS}
    cols.update({c: clean_title(F.col(c)) for c in TITLE_COLUMNS})
    cols["frequency"] = frequency_days(F.col("frequency"))
    return raw.withColumns(cols)


def detect_cancellations(raw: DataFrame) -> DataFrame:
    """``shipment_status`` from the raw date text: any date cell holding the cancel mark."""
    hit = F.lit(False)
    for c in DATE_COLUMNS:
        hit = hit | F.coalesce(F.upper(F.trim(F.col(c))) == CANCELLATION_MARK, F.lit(False))
    return raw.withColumn("shipment_status", F.when(hit, "Cancelled").otherwise("Normal"))


def parse_dates(df: DataFrame) -> DataFrame:
    return df.withColumns({c: parse_date_text(F.col(c)) for c in DATE_COLUMNS})


def parse_transit(df: DataFrame) -> DataFrame:
    """Contract transit time as a number ('14', '14.0'); anything else null."""
    return df.withColumn("transit_time", parse_plain_number(F.col("transit_time")))


def impute_transit_time(df: DataFrame) -> DataFrame:
    """Missing transit time <- median of its route <- median of the whole input.

    Route medians are one row per (load port, discharge port) and are sent to
    all tasks. A join by route would bring all lines of a busy route to one
    task. The global median is a single row.
    """
    route = ["port_of_loading", "port_of_discharge"]
    route_med = (
        df.filter(F.col("transit_time").isNotNull() & F.col("port_of_loading").isNotNull() & F.col("port_of_discharge").isNotNull())
        .groupBy(*route)
        .agg(F.median("transit_time").alias("_route_med"))
    )
    global_med = df.agg(F.median("transit_time").alias("_global_med"))
    out = df.join(F.broadcast(route_med), route, "left").crossJoin(F.broadcast(global_med))
    filled = F.coalesce(F.col("transit_time"), F.col("_route_med"), F.col("_global_med"))
    return out.withColumn("transit_time", filled.cast("double")).drop("_route_med", "_global_med")


# Year-repair rules: (rule number, column repaired, new year).
YEAR_RULES = (
    (2, "ata", 2024),
    (3, "ata", 2025),
    (4, "eta", 2025),
    (5, "etd", 2025),
    (6, "eta", 2024),
    (7, "ata", 2024),
)


def _year_rule_masks() -> dict[int, Column]:
    etd, atd, eta, ata = (F.col(c) for c in DATE_COLUMNS)
    y = F.year

    def same_month(a: Column, b: Column) -> Column:
        return F.month(a) == F.month(b)

    return {
        2: (y(ata) == 2025) & (y(eta) == 2024) & (F.abs(days_between(ata, eta)) > 100),
        3: (y(ata) == 2024) & (ata < atd) & (days_between(atd, ata) > 100),
        4: (y(eta) == 2024) & (eta < etd) & (days_between(etd, eta) > 100),
        5: (y(etd) == 2026) & (y(atd) == 2025),
        6: (y(eta) == 2025) & (y(etd) == 2024) & same_month(eta, etd),
        7: (y(ata) == 2025) & (y(atd) == 2024) & same_month(ata, atd),
    }


def repair_years(df: DataFrame) -> DataFrame:
    """Apply the year rules; adds ``_year_rule_<col>`` = winning rule (or null) per date column.

    All masks read the input dates; a later rule wins on the same column.
    """
    masks = _year_rule_masks()
    new_cols: dict[str, Column] = {}
    rule_cols: dict[str, Column] = {}
    for col in DATE_COLUMNS:
        value, rule = F.col(col), F.lit(None).cast("int")
        for number, target, year in YEAR_RULES:
            if target != col:
                continue
            hit = F.coalesce(masks[number], F.lit(False))
            value = F.when(hit, with_year(F.col(col), year)).otherwise(value)
            rule = F.when(hit, F.lit(number)).otherwise(rule)
        new_cols[col] = value
        rule_cols[f"_year_rule_{col}"] = F.when(value != F.col(col), rule)
    return df.withColumns(rule_cols).withColumns(new_cols)


def year_repair_log(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row per changed date cell: line, column, before, after, rule.

    ``after`` must be ``repair_years(before)``; both are projections of the
    same rows, so the log is computed from ``after`` alone by carrying the
    original values alongside.
    """
    del before
    return after.select(
        *LINEAGE,
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.col(f"_orig_{c}").alias("before"),
                        F.col(c).alias("after"),
                        F.col(f"_year_rule_{c}").alias("rule"),
                    )
                    for c in DATE_COLUMNS
                ]
            )
        ).alias("chg"),
    ).select(*LINEAGE, "chg.*").filter(F.col("rule").isNotNull())


def repair_years_with_log(df: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(repaired rows, change log, repaired cell count per rule)."""
    kept = df.withColumns({f"_orig_{c}": F.col(c) for c in DATE_COLUMNS})
    repaired = repair_years(kept)
    log = year_repair_log(kept, repaired)
    counts = log.groupBy("rule").agg(F.count(F.lit(1)).alias("n_cells"))
    clean = repaired.drop(*[f"_orig_{c}" for c in DATE_COLUMNS], *[f"_year_rule_{c}" for c in DATE_COLUMNS])
    return clean, log, counts


def repair_swaps(df: DataFrame, transit_col: str = "transit_time") -> DataFrame:
    """Swap day and month of ATD, then ETD, when the swap makes the voyage consistent.

    Adds boolean ``_atd_swapped`` and ``_etd_swapped``.
    """
    etd, atd, ata, tt = F.col("etd"), F.col("atd"), F.col("ata"), F.col(transit_col)
    r = days_between(ata, atd)
    skip_atd = atd.isNull() | ata.isNull() | tt.isNull() | (F.dayofmonth(atd) == F.month(atd))
    candidate = (atd >= ata) | (r < 0) | (r > tt + 60)
    s_atd = swap_day_month(atd)
    r2 = days_between(ata, s_atd)
    accept_atd = ~skip_atd & candidate & s_atd.isNotNull() & (s_atd < ata) & (r2 > 0) & (F.abs(r2 - tt) < F.abs(r - tt))
    accept_atd = F.coalesce(accept_atd, F.lit(False))
    out = df.withColumn("_atd_swapped", accept_atd).withColumn("atd", F.when(accept_atd, s_atd).otherwise(atd))
    etd, atd = F.col("etd"), F.col("atd")
    skip_etd = etd.isNull() | atd.isNull() | (F.dayofmonth(etd) == F.month(etd)) | (etd <= atd)
    s_etd = swap_day_month(etd)
    accept_etd = F.coalesce(~skip_etd & s_etd.isNotNull() & (s_etd <= atd), F.lit(False))
    return out.withColumn("_etd_swapped", accept_etd).withColumn("etd", F.when(accept_etd, s_etd).otherwise(etd))


def transit_time_reel(df: DataFrame) -> DataFrame:
    return df.withColumn("transit_time_reel", days_between(F.col("ata"), F.col("atd")).cast("int"))


def parse_volumes(df: DataFrame) -> DataFrame:
    return df.withColumns({c: parse_volume_text(F.col(c)) for c in VOLUME_COLUMNS})


def audit_flag(charged: Column, confirmed: Column, ratio: float = AUDIT_RATIO) -> Column:
    """Charged above ``ratio`` x confirmed; never null."""
    return F.coalesce(
        charged.isNotNull() & confirmed.isNotNull() & (confirmed != 0) & (charged / confirmed > ratio), F.lit(False)
    )


def impute_volumes(df: DataFrame) -> DataFrame:
    """Zeros to null, cross-fill in a fixed order, then the carrier's median per column."""
    z = {c: F.when(F.col(c) != 0, F.col(c)) for c in VOLUME_COLUMNS}
    out = df.withColumns(z)
    out = out.withColumn("charged_volume", F.coalesce("charged_volume", "confirmed_volume", "volume_booked"))
    out = out.withColumn("confirmed_volume", F.coalesce("confirmed_volume", "charged_volume", "volume_booked"))
    out = out.withColumn("volume_booked", F.coalesce("volume_booked", "confirmed_volume", "charged_volume"))
    found = quantiles(out.filter(F.col("carrier").isNotNull()), ["carrier"], list(VOLUME_COLUMNS), [0.5])
    medians = found.groupBy("carrier").agg(*[F.max(F.when(F.col("column") == c, F.col("value"))).alias(f"_med_{c}") for c in VOLUME_COLUMNS])
    out = out.join(F.broadcast(medians), "carrier", "left")
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"_med_{c}")) for c in VOLUME_COLUMNS}).drop(*[f"_med_{c}" for c in VOLUME_COLUMNS])


def outlier_flag(df: DataFrame, col: str = "transit_time_reel") -> DataFrame:
    """Tukey fences over all non-null values (one-row aggregate, broadcast back)."""
    q = df.agg(F.percentile(F.col(col), F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
    q = q.select(F.col("_q")[0].alias("_q1"), F.col("_q")[1].alias("_q3"))
    out = df.crossJoin(F.broadcast(q))
    iqr = F.col("_q3") - F.col("_q1")
    v = F.col(col)
    flag = F.coalesce((v < F.col("_q1") - 1.5 * iqr) | (v > F.col("_q3") + 1.5 * iqr), F.lit(False))
    return out.withColumn("alerte_outlier", flag).drop("_q1", "_q3")


def derive_delay_measures(df: DataFrame, delay_days: int = DELAY_DAYS) -> DataFrame:
    etd, atd, eta, ata = (F.col(c) for c in DATE_COLUMNS)
    eta_dev = days_between(ata, eta)
    r = days_between(ata, atd)
    charged, confirmed, booked = F.col("charged_volume"), F.col("confirmed_volume"), F.col("volume_booked")
    return df.withColumns(
        {
            "eta_deviation": eta_dev.cast("int"),
            "etd_deviation": days_between(atd, etd).cast("int"),
            "is_delayed": F.when(eta_dev >= delay_days, 1).when(eta_dev < delay_days, 0).cast("int"),
            "volume_ratio_loaded": F.when(confirmed > 0, charged / confirmed),
            "volume_ratio_allocated": F.when(booked > 0, confirmed / booked),
            "niveau_retard": lateness_level(r, F.col("transit_time")),
        }
    )


def period_labels(df: DataFrame) -> DataFrame:
    month, year = period_month_and_year(F.col("month"))
    return df.withColumns({"month": month, "year": year.cast("int")})


def _same(df: DataFrame) -> DataFrame:
    return df


def clean_lines(raw: DataFrame, materialize=_same) -> DataFrame:
    """The whole cleaning run over raw lines; returns cleaned rows with flags and measures.

    ``materialize`` is applied where a frame feeds both an aggregate and the
    rows it is joined back to (route medians, carrier medians, fences), so
    the steps before it run once; pass e.g. ``lambda d: d.checkpoint()``.
    """
    df = normalize_text(raw)
    df = detect_cancellations(df)
    df = materialize(parse_transit(parse_dates(df)))
    df = impute_transit_time(df)
    df, _, _ = repair_years_with_log(df)
    df = repair_swaps(df).drop("_atd_swapped", "_etd_swapped")
    df = transit_time_reel(df)
    df = parse_volumes(df)
    df = df.withColumn("erreur_charged_trop_superieur_avant", audit_flag(F.col("charged_volume"), F.col("confirmed_volume")))
    df = materialize(df)
    df = impute_volumes(df)
    df = df.withColumn("erreur_charged_trop_superieur", audit_flag(F.col("charged_volume"), F.col("confirmed_volume")))
    df = materialize(df)
    df = outlier_flag(df)
    df = derive_delay_measures(df)
    return period_labels(df)
