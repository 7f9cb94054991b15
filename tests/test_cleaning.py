import os
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tidewater.operators import etl
from tidewater.plans import cleaning, load_sql, loading
from tidewater.sources import raw_files
from tests import cleaning_rowwise as ref
from tests.oracle import assert_same

SQL_JOBS = [
    (cleaning, "normalize_text_fields"), (cleaning, "detect_cancellations"), (cleaning, "parse_raw_volumes"),
    (cleaning, "derive_period_labels"), (cleaning, "impute_transit_time"), (cleaning, "ingest_shipment_file"),
    (loading, "vessels_to_create"), (loading, "operator_user_mapping"),
]


@pytest.mark.parametrize("mod,name", SQL_JOBS, ids=[n for _, n in SQL_JOBS])
def test_cleaning_job_matches_sql(spark, sf001, mod, name):
    assert_same(getattr(mod, name)(spark, sf001), sf001, load_sql(name))


@pytest.mark.parametrize("mod,name", SQL_JOBS, ids=[n for _, n in SQL_JOBS])
def test_cleaning_job_matches_sql_on_odd_rows(spark, odd, mod, name):
    assert_same(getattr(mod, name)(spark, odd), odd, load_sql(name))


def _raw(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "shipment_file.parquet"))


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _key(t):
    return tuple((x is None, str(x)) for x in t)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_parse_dates_rowwise(spark, data_dir):
    raw = _raw(data_dir)
    expected = sorted((
        (r.source_file, r.line_no, *[ref.parse_date(getattr(r, c)) for c in ("etd", "atd", "eta", "ata")])
        for r in raw.itertuples()
    ), key=_key)
    got = sorted(((r["source_file"], r["line_no"], r["etd"], r["atd"], r["eta"], r["ata"]) for r in _rows(cleaning.parse_raw_dates(spark, data_dir))), key=_key)
    assert got == expected


def test_year_repair_rowwise(spark, data_dir):
    raw = _raw(data_dir)
    n_changed = 0
    expected = []
    for r in raw.itertuples():
        before = [ref.parse_date(getattr(r, c)) for c in ("etd", "atd", "eta", "ata")]
        after = ref.repair_years(*before)
        n_changed += sum(1 for a, b in zip(before, after) if a != b)
        expected.append((r.source_file, r.line_no, *after))
    got = sorted(((r["source_file"], r["line_no"], r["etd"], r["atd"], r["eta"], r["ata"]) for r in _rows(cleaning.repair_wrong_years(spark, data_dir))), key=_key)
    assert got == sorted(expected, key=_key)
    log = cleaning.year_repair_log(spark, data_dir)
    counts = {c.rule: c.n_cells for c in cleaning.year_repairs_per_rule(spark, data_dir).collect()}
    assert log.count() == sum(counts.values()) == n_changed and set(counts) == {2, 3, 4, 5, 6, 7}
    assert all(r.before.year != r.after.year and (r.before.month, r.before.day) == (r.after.month, r.after.day) for r in log.collect())


def _transit_imputed(raw):
    tt = [ref.number(x) for x in raw.transit_time]
    pl = [ref.title(x) for x in raw.port_of_loading]
    pd_ = [ref.title(x) for x in raw.port_of_discharge]
    route = defaultdict(list)
    for a, b, t in zip(pl, pd_, tt):
        if t is not None and a is not None and b is not None:
            route[(a, b)].append(t)
    glob = ref.median([t for t in tt if t is not None])
    out = []
    for a, b, t in zip(pl, pd_, tt):
        if t is None:
            t = ref.median(route.get((a, b), [])) if (a, b) in route else None
            t = glob if t is None else t
        out.append(t)
    return out


def test_swap_repair_rowwise(spark, data_dir):
    raw = _raw(data_dir)
    tts = _transit_imputed(raw)
    expected = []
    for r, tt in zip(raw.itertuples(), tts):
        etd, atd, eta, ata = ref.repair_years(*[ref.parse_date(getattr(r, c)) for c in ("etd", "atd", "eta", "ata")])
        etd, atd = ref.repair_swaps(etd, atd, ata, tt)
        expected.append((r.source_file, r.line_no, etd, atd, eta, ata))
    got = sorted(((r["source_file"], r["line_no"], r["etd"], r["atd"], r["eta"], r["ata"]) for r in _rows(cleaning.repair_swapped_day_month(spark, data_dir))), key=_key)
    assert got == sorted(expected, key=_key)


def test_outlier_flag_rowwise(spark, data_dir):
    got = _rows(cleaning.transit_outlier_flag(spark, data_dir))
    values = [r["transit_time_reel"] for r in got if r["transit_time_reel"] is not None]
    q1, q3 = ref.quantile(values, 0.25), ref.quantile(values, 0.75)
    iqr = q3 - q1
    for r in got:
        v = r["transit_time_reel"]
        assert r["alerte_outlier"] == (v is not None and (v < q1 - 1.5 * iqr or v > q3 + 1.5 * iqr))


def test_impute_volumes_rowwise(spark, data_dir):
    raw = _raw(data_dir)
    rows = []
    for r in raw.itertuples():
        b, k, c = (ref.volume(getattr(r, x)) for x in ("volume_booked", "confirmed_volume", "charged_volume"))
        b, k, c = (None if v == 0 else v for v in (b, k, c))
        c = next((v for v in (c, k, b) if v is not None), None)
        k = next((v for v in (k, c, b) if v is not None), None)
        b = next((v for v in (b, k, c) if v is not None), None)
        rows.append([r.source_file, r.line_no, ref.clean(r.carrier).upper() if r.carrier is not None else None, b, k, c])
    meds = {}
    for i in (3, 4, 5):
        groups = defaultdict(list)
        for row in rows:
            if row[2] is not None and row[i] is not None:
                groups[row[2]].append(row[i])
        meds[i] = {g: ref.median(v) for g, v in groups.items()}
    for row in rows:
        for i in (3, 4, 5):
            if row[i] is None and row[2] is not None:
                row[i] = meds[i].get(row[2])
    expected = sorted((tuple(r) for r in rows), key=_key)
    got = sorted((
        (r["source_file"], r["line_no"], r["carrier"], r["volume_booked"], r["confirmed_volume"], r["charged_volume"])
        for r in _rows(cleaning.impute_volumes(spark, data_dir))
    ), key=_key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[:3] == e[:3]
        for a, b in zip(g[3:], e[3:]):
            assert (a is None and b is None) or abs(a - b) < 1e-9


def test_volume_audit_flags_never_null(spark, data_dir):
    rows = _rows(cleaning.volume_audit_flag(spark, data_dir))
    assert all(r["flag_before"] is not None and r["flag_after"] is not None for r in rows)


def test_normalize_is_idempotent(spark, tmp_out):
    from tidewater.operators import etl

    # made-up raw lines for the test
    rows = [("f.csv", 2, "  coral   bay line ", "saint-oriel", "port d'ostrel", "DUNMARRA", "calvessa", " cif ", "2 semaines", "kaven  KARITAN ")]
    cols = ["source_file", "line_no", "carrier", "vessel", "port_of_loading", "port_of_discharge", "port_of_discharge_country",
            "incoterm", "frequency", "operateur"]
    df = spark.createDataFrame(rows, cols)
    once = etl.normalize_text(df)
    twice = etl.normalize_text(once)
    assert once.collect() == twice.collect()
    r = once.first()
    assert (r.carrier, r.vessel, r.port_of_loading, r.incoterm, r.frequency, r.operateur) == (
        "CORAL BAY LINE", "Saint-Oriel", "Port D'Ostrel", "CIF", "14j", "Kaven Karitan")


def test_frequencies_of_any_length(spark):
    from pyspark.sql import functions as F

    from tidewater.functions.text import frequency_days

    texts = {"99999999999999999999 days": "99999999999999999999j", "0014 J": "14j", "2 weeks": "14j", "000": "0j", "weekly": "weekly", "99999999999999999999 semaines": "699999999999999999993j"}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", frequency_days(F.col("t")).alias("f"))
    assert {r.t: r.f for r in rows.collect()} == texts


def test_read_delimited_files_keeps_lineage_and_skips_seen_files(spark, tmp_out):
    from tidewater.sources.raw_files import RAW_VALUE_COLUMNS, ingest_new_files, read_delimited

    src = os.path.join(tmp_out, "in")
    os.makedirs(src)
    header = ";".join(RAW_VALUE_COLUMNS)
    # made-up file content for the test
    line = ";".join(["MERIDIAN LINES", "Aurora Tide", "Port Alder", "Dunmarra", "Calvessa", "CIF", "7", "7j",
                     "2025-01-01", "2025-01-02", "2025-01-08", "2025-01-09", "10", "9", "9", "January 25", "Kaven Karitan"])
    with open(os.path.join(src, "a.csv"), "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + line + "\n" + line.replace("Aurora Tide", "Aurora Tidé") + "\n")
    df = read_delimited(spark, src)
    rows = sorted(df.collect(), key=lambda r: r.line_no)
    assert [(r.source_file, r.line_no) for r in rows] == [("a.csv", 2), ("a.csv", 3)]
    assert rows[1].vessel == "Aurora Tidé" and rows[0].operateur == "Kaven Karitan"
    target = os.path.join(tmp_out, "target")
    assert ingest_new_files(spark, src, target).count() == 2
    assert ingest_new_files(spark, src, target).count() == 2
    # a file of the same name in another folder is another file
    os.makedirs(os.path.join(src, "north"))
    with open(os.path.join(src, "north", "a.csv"), "w", encoding="utf-8") as fh:
        fh.write(header + "\n" + line + "\n")
    assert ingest_new_files(spark, src, target).count() == 3
    assert ingest_new_files(spark, src, target).count() == 3


def test_lines_of_a_file_read_in_several_splits_keep_their_numbers(spark, tmp_out):
    from tidewater.sources.raw_files import RAW_VALUE_COLUMNS, read_delimited

    # made-up file content: each line carries its own number, some lines are empty
    lines = [";".join([f"line {k}"] + ["x"] * (len(RAW_VALUE_COLUMNS) - 1)) if k % 7 else "" for k in range(2, 3000)]
    with open(os.path.join(tmp_out, "long.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join([";".join(RAW_VALUE_COLUMNS), *lines]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        df = read_delimited(spark, tmp_out)
        assert spark.read.text(tmp_out).rdd.getNumPartitions() > 5
        assert sorted((r.line_no, r.carrier) for r in df.collect()) == [(k, f"line {k}") for k in range(2, 3000) if k % 7]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


@pytest.mark.parametrize("split", [60, 1000, 1 << 20])
def test_quoted_cells_may_hold_line_breaks_on_both_sides_of_a_split(spark, tmp_out, split):
    from tidewater.sources.raw_files import RAW_VALUE_COLUMNS, read_delimited

    # made-up cells with line breaks, separators and quote marks in them
    cells = ["plain", 'a "quoted" word', "two\nlines", "semi;colon", 'say ""\n;"x"\n\nend', "5\" pipe", "", "\nstarts and ends\n"]
    rows = [[f"n{k}", *[cells[(k * 7 + c) % len(cells)] for c in range(len(RAW_VALUE_COLUMNS) - 1)]] for k in range(120)]
    for name in ("a.csv", "b.csv"):
        pd.DataFrame(rows, columns=RAW_VALUE_COLUMNS).to_csv(os.path.join(tmp_out, name), sep=";", index=False)
    expected = pd.read_csv(os.path.join(tmp_out, "a.csv"), sep=";", dtype=str, keep_default_na=False).values.tolist()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split))
    try:
        got = read_delimited(spark, tmp_out).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for name in ("a.csv", "b.csv"):
        mine = sorted((r for r in got if r.source_file == name), key=lambda r: r.line_no)
        assert [[r[c] or "" for c in RAW_VALUE_COLUMNS] for r in mine] == expected


def test_run_counters_agree_with_the_single_steps(spark, sf0001):
    got = {r.counter: r.n for r in cleaning.cleaning_run_counters(spark, sf0001).collect()}
    dates = cleaning.parse_raw_dates(spark, sf0001)
    nulls = {f"null_{c}": dates.filter(f"{c} is null").count() for c in ("etd", "atd", "eta", "ata")}
    log = cleaning.year_repair_log(spark, sf0001)
    swaps = {r.column: r.n for r in cleaning.swap_repair_counts(spark, sf0001).collect()}
    before, after = cleaning.volume_audit_counts(spark, sf0001).first()
    assert got == nulls | {
        "lines": dates.count(),
        "cancelled": cleaning.detect_cancellations(spark, sf0001).filter("shipment_status = 'Cancelled'").count(),
        "null_transit_time": cleaning.impute_transit_time(spark, sf0001).filter("transit_time is null").count(),
        "year_repairs": log.count(), "atd_swaps": swaps["atd"], "etd_swaps": swaps["etd"],
        "volume_flags_before": before, "volume_flags_after": after,
    }


def test_delay_measures_equal_a_whole_run_and_store_only_what_they_need(spark, odd, monkeypatch):
    stored, keep = [], cleaning._materialized
    monkeypatch.setattr(cleaning, "_materialized", lambda df: stored.append(set(df.columns)) or keep(df))
    got = cleaning.derive_delay_measures(spark, odd)
    assert len(stored) == 2 and not {"vessel", "operateur", "frequency"} & set.union(*stored)
    whole = etl.clean_lines(spark.read.parquet(f"{odd}/shipment_file.parquet"), materialize=keep).select(*got.columns)
    assert Counter(map(repr, got.collect())) == Counter(map(repr, whole.collect()))


def test_missing_values_after_cleaning_agree_with_the_single_steps(spark, odd):
    got = {(r.column, r.origin): r.n_missing for r in cleaning.cleaned_missing_values(spark, odd).collect()}
    steps = {
        "original": [cleaning.normalize_text_fields, cleaning.impute_transit_time, cleaning.repair_swapped_day_month, cleaning.impute_volumes, cleaning.derive_period_labels],
        "new": [cleaning.detect_cancellations, cleaning.transit_outlier_flag, cleaning.derive_delay_measures, cleaning.derive_period_labels],
    }
    for origin, jobs in steps.items():
        for job in jobs:
            frame = job(spark, odd).toPandas()
            for column in frame.columns:
                if (column, origin) in got:
                    assert got.pop((column, origin)) == int(frame[column].isna().sum()), column
                    got[column + " checked", origin] = 0
    assert {c for c, _ in got if not c.endswith("checked")} == {"TOTAL"}
    assert got["TOTAL", "all"] == got["TOTAL", "original"] + got["TOTAL", "new"]


def test_load_counts_and_guard(spark, odd, tmp_out):
    raw = pd.read_parquet(os.path.join(odd, "shipment_file.parquet"))
    vessel, carrier = ([(ref.title(x) or "").lower() in ("", "nan") for x in raw[c]] for c in ("vessel", "carrier"))
    counts = loading.load_counts(spark, odd).first()
    assert (counts.n_lines, counts.rejected_no_vessel) == (len(raw), sum(vessel))
    assert counts.rejected_no_carrier == sum(c and not v for v, c in zip(vessel, carrier))
    assert counts.inserted == len(raw) - counts.rejected_no_vessel - counts.rejected_no_carrier
    assert counts.vessels_created == loading.vessels_to_create(spark, odd).count()
    loading.write_load(spark, odd, tmp_out)
    stored = spark.read.parquet(f"{tmp_out}/shipments")
    before = sorted(stored.inputFiles())
    assert {r.reason for r in spark.read.parquet(f"{tmp_out}/rejected").select("reason").collect()} <= {"no_vessel", "no_carrier"}
    with pytest.raises(ValueError, match="already holds"):
        loading.write_load(spark, odd, tmp_out)
    assert sorted(spark.read.parquet(f"{tmp_out}/shipments").inputFiles()) == before


def test_loaded_rows_hold_the_values_of_their_lines(spark, sf0001):
    cleaned = cleaning.clean_shipment_file(spark, sf0001).toPandas()
    missing = [cleaned[c].fillna("").str.strip().str.lower().isin(["", "nan"]) for c in ("vessel", "carrier")]
    kept = cleaned[~missing[0] & ~missing[1]]
    loaded = loading.load_cleaned_shipments(spark, sf0001).toPandas()
    assert len(loaded) == len(kept) and loaded["id"].is_unique
    assert loaded["id"].min() == spark.read.parquet(f"{sf0001}/shipments.parquet").agg({"id": "max"}).first()[0] + 1
    pairs = [("port_of_loading", "port_chargement"), ("etd", "etd"), ("ata", "ata"), ("charged_volume", "charged_volume"), ("eta_deviation", "eta_deviation"), ("niveau_retard", "niveau_retard")]
    for before, after in pairs:
        assert sorted(map(str, kept[before].tolist())) == sorted(map(str, loaded[after].tolist())), after


def test_lines_of_a_busy_route_or_carrier_are_not_brought_to_one_task(spark):
    # made-up lines: all of one route and one carrier
    lines = spark.range(2000, numPartitions=4).selectExpr(
        "'A' AS port_of_loading", "'B' AS port_of_discharge", "'C' AS carrier", "if(id % 2 = 0, double(id), null) AS transit_time",
        "if(id % 4 = 0, 5D, null) AS volume_booked", "null AS confirmed_volume", "null AS charged_volume",
    ).withColumns({c: F.col(c).cast("double") for c in ("confirmed_volume", "charged_volume")})
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent around without being told to
    try:
        filled = etl.impute_volumes(etl.impute_transit_time(lines.repartition(4).localCheckpoint()))
        rows = filled.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len({r.task for r in rows}) == 4
    assert {(r.transit_time is None, r.volume_booked, r.charged_volume) for r in rows} == {(False, 5.0, 5.0)}


def test_loaded_lines_are_sorted_in_parts_of_bounded_size(spark, sf0001, monkeypatch):
    monkeypatch.setattr(raw_files, "LINES_TOGETHER", 50)
    loaded = loading.load_cleaned_shipments(spark, sf0001)
    parts = [r["count"] for r in loaded.groupBy(F.spark_partition_id()).count().collect()]
    assert len(parts) > int(spark.conf.get("spark.sql.shuffle.partitions")) and max(parts) < 200
