import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tidewater.plans import load_sql, reports, shipments
from tests.oracle import assert_same, duckdb_rows

SHIPMENT_JOBS = [
    "shipment_scopes", "shipment_status_tabs", "shipments_by_creator", "delete_guard", "shipment_detail_view",
    "shipment_search", "filter_options", "export_shipments_by_status", "validate_shipment_records",
    "recalculate_derived_columns",
]
REPORT_JOBS = ["quality_report", "missing_value_report", "top_values_per_column", "constraint_violations", "daily_shipments_under_way"]


@pytest.mark.parametrize("name", SHIPMENT_JOBS)
def test_shipment_job_matches_sql(spark, sf001, name):
    assert_same(getattr(shipments, name)(spark, sf001), sf001, load_sql(name))


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_job_matches_sql(spark, sf001, name):
    assert_same(getattr(reports, name)(spark, sf001), sf001, load_sql(name))


@pytest.mark.parametrize("name", ["shipments_by_creator", "validate_shipment_records", "recalculate_derived_columns", "filter_options"])
def test_odd_rows(spark, odd, name):
    assert_same(getattr(shipments, name)(spark, odd), odd, load_sql(name))


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_reports_odd_rows(spark, odd, name):
    assert_same(getattr(reports, name)(spark, odd), odd, load_sql(name))


def test_positions_span_partitions_for_a_hot_group(spark):
    from tidewater.functions.ranking import positions

    # one group holds most rows; numbering must still be 1..n within each group
    rows = [(1 if i % 10 else 2, i, (i * 7919) % 1000) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, id long, k long")
    out = positions(df, ["g"], [F.col("k").desc(), F.col("id").asc()], num_partitions=7).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((-r.k, r.id, r.position))
    for items in by_group.values():
        items.sort()
        assert [p for *_, p in items] == list(range(1, len(items) + 1))


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_rows_stay_in_place_once_they_are_sorted(spark, groups):
    from tidewater.functions.ranking import positions

    df = spark.range(2000).select("id", (F.col("id") % 3).alias("g"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # Spark's size estimates count for nothing
    try:
        plan = positions(df, groups, [F.col("id").desc()])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_dataset_profile_against_pandas(spark, sf001):
    import numpy as np
    import pandas as pd

    pdf = pd.read_parquet(os.path.join(sf001, "shipments.parquet"))
    prof = {r.column: r for r in reports.dataset_profile(spark, sf001).collect()}
    assert list(prof) == list(pdf.columns)
    for col in ["id", "volume_booked", "transit_time", "charged_volume"]:
        s = pd.to_numeric(pdf[col], errors="coerce").astype(float)
        vals = s[np.isfinite(s)]
        r = prof[col]
        assert r.n_values == len(vals)
        assert math.isclose(r.mean, vals.mean(), rel_tol=1e-9)
        assert math.isclose(r.std, vals.std(ddof=1), rel_tol=1e-9)
        for q, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert math.isclose(getattr(r, name), float(np.quantile(vals, q)), rel_tol=1e-9)
        assert r.n_null == int(pdf[col].isna().sum())
    assert prof["port_chargement"].n_distinct == pdf["port_chargement"].nunique()
    assert prof["etd"].data_type == "date"


def test_route_quantiles_within_rank_error(spark, sf001):
    got = reports.approx_route_transit_quantiles(spark, sf001).collect()
    _, rows = duckdb_rows(sf001, """
        SELECT port_chargement, port_dechargement, list(date_diff('day', atd, ata) ORDER BY date_diff('day', atd, ata)) AS v
        FROM shipments WHERE deleted_at IS NULL AND NOT coalesce(lower(trim(shipment_status)) = 'cancelled', false)
          AND atd IS NOT NULL AND ata IS NOT NULL GROUP BY 1, 2""")
    exact = {(a, b): v for a, b, v in rows}
    assert len(got) == len(exact)
    for r in got:
        v = exact[(r.port_chargement, r.port_dechargement)]
        n = len(v)
        assert r.n == n
        tol = max(1, math.ceil(0.01 * n))
        for p, got_v in ((25, r.p25), (50, r.p50), (75, r.p75), (90, r.p90)):
            target = math.ceil(p / 100 * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == got_v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol
        assert r.p25 <= r.p50 <= r.p75 <= r.p90


def test_approx_distinct_counts_close_to_exact(spark, sf001):
    got = {r.column: r for r in reports.approx_distinct_counts(spark, sf001).collect()}
    con = duckdb.connect()
    path = os.path.join(sf001, "shipment_file.parquet")
    for col, r in got.items():
        exact, nulls = con.execute(f'SELECT count(DISTINCT "{col}"), count(*) - count("{col}") FROM read_parquet(\'{path}\')').fetchone()
        assert r.n_null == nulls
        if exact < 100:
            assert r.n_distinct_approx == exact, col
        else:
            assert abs(r.n_distinct_approx - exact) <= 0.05 * exact, col


def test_export_writes_one_folder_per_bucket(spark, sf001, tmp_out):
    counts = {r.bucket: r.n for r in shipments.write_export(spark, sf001, os.path.join(tmp_out, "export")).collect()}
    expected = {r.bucket: r.cnt for r in shipments.export_shipments_by_status(spark, sf001).groupBy("bucket").agg(F.count("*").alias("cnt")).collect()}
    assert counts == expected
    assert sorted(d for d in os.listdir(os.path.join(tmp_out, "export")) if d.startswith("bucket=")) == sorted(f"bucket={b}" for b in expected)


def test_quarantine_holds_invalid_rows(spark, odd, tmp_out):
    n = shipments.write_quarantine(spark, odd, os.path.join(tmp_out, "q"))
    assert n == shipments.validate_shipment_records(spark, odd).filter("not valid").count()


def test_recalculated_table_written(spark, sf001, tmp_out):
    n = shipments.write_recalculated(spark, sf001, os.path.join(tmp_out, "t"))
    assert n == spark.read.parquet(os.path.join(sf001, "shipments.parquet")).count()


def test_median_of_a_large_group_is_exact(spark):
    import statistics

    from tidewater.functions.quantiles import quantiles

    # one group holds most rows, values repeat
    rows = [("hot" if i % 3 else f"g{i % 7}", float((i * 37) % 101)) for i in range(2000)] + [("hot", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.value for r in quantiles(df, ["g"], ["v"], [0.5], sorted_at_once=50).collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert got == {g: statistics.median(v) for g, v in groups.items()}


def test_distinct_counts_include_empty_texts(spark):
    from tidewater.operators.reports import approx_distinct

    df = spark.createDataFrame([("", None), ("a", None), ("a", None)], "x string, y string")
    assert [tuple(r) for r in approx_distinct(df).collect()] == [("x", 2, 0), ("y", 0, 3)]
