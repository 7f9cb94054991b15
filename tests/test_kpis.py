import pytest

from tidewater.operators.kpi import RatioKpi, ratio_kpi
from tidewater.plans import kpis
from tidewater.sources.tables import live_shipments_with_carrier

KPI_JOBS = [
    "kpi_dashboard", "kpi_by_group", "carrier_scorecard", "carrier_radar", "scorecard_level_counts",
    "carrier_monthly_score", "kpi4_monthly_pivot", "kpi4_detail", "kpi5_detail", "kpi3_per_shipment",
    "kpi3_category_breakdown", "kpi3_critical_shipments", "kpi_distributions", "kpi3_level_pairs", "registered_kpi",
]


def test_dashboard_filters_narrow_rows(spark, sf001):
    full = {r.kpi_id: r.n for r in kpis.kpi_dashboard(spark, sf001).collect()}
    one = {r.kpi_id: r.n for r in kpis.kpi_dashboard(spark, sf001, year=2025, month=3).collect()}
    assert all(one[k] <= full[k] for k in full)
    bad_year = {r.kpi_id: r.n for r in kpis.kpi_dashboard(spark, sf001, year="abc").collect()}
    assert bad_year == full


def test_by_group_kpi4_counts_sum_to_rows(spark, sf001):
    from pyspark.sql import functions as F

    rows = live_shipments_with_carrier(spark, sf001)
    got = (
        kpis.kpi_by_group(spark, sf001).filter("kpi_id = 'KPI4' and group_by = 'port_chargement'")
        .agg(F.sum("n")).first()[0]
    )
    assert got == rows.filter(F.col("port_chargement").isNotNull()).count()


def test_own_kpi_with_built_in_columns_equals_the_built_in_one(spark, sf001):
    own = kpis.registered_kpi(spark, sf001, RatioKpi("KPI1", "loaded", "charged_volume", "confirmed_volume", 95.0)).drop("label")
    columns = own.columns
    built_in = kpis.kpi_by_group(spark, sf001).select(columns).union(
        kpis.kpi_dashboard(spark, sf001).selectExpr("kpi_id", "'all'", "'all'", "value", "n", "level")
    ).filter("kpi_id = 'KPI1'")
    assert sorted(map(tuple, own.collect())) == sorted(map(tuple, built_in.collect()))


def test_own_kpi_without_rows_has_an_overall_row(spark, sf0001):
    none = live_shipments_with_carrier(spark, sf0001).filter("false")
    assert [tuple(r)[2:] for r in ratio_kpi(none, kpis.CHARGED_OF_BOOKED).collect()] == [("all", "all", None, 0, None)]


def test_scorecard_export_is_one_file(spark, sf001, tmp_out):
    import os

    out = os.path.join(tmp_out, "card")
    n = kpis.write_scorecard(spark, sf001, out)
    assert n == kpis.carrier_scorecard(spark, sf001).count()
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1


def test_cleaned_dataset_partitioned_by_year(spark, sf001, tmp_out):
    import os

    from tidewater.plans import cleaning

    out = os.path.join(tmp_out, "clean")
    n = cleaning.write_cleaned(spark, sf001, out)
    assert n == cleaning.clean_shipment_file(spark, sf001).count()
    assert any(d.startswith("year=") for d in os.listdir(out))
