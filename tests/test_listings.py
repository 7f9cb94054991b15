from pyspark.sql import functions as F
from tests.oracle import assert_same
from tidewater.plans import kpis, listings, load_sql


def test_inbox_and_conversation(spark, sf001):
    users = listings.message_listing(spark, sf001)
    assert users.count() == spark.read.parquet(f"{sf001}/messages.parquet").count()
    first = users.first()
    inbox = listings.inbox(spark, sf001, first.destinataire_id).collect()
    assert all(first.destinataire_id in (r.expediteur_id, r.destinataire_id) for r in inbox)
    assert [r.date_envoi for r in inbox] == sorted((r.date_envoi for r in inbox), reverse=True)
    conv = listings.conversation(spark, sf001, first.expediteur_id, first.destinataire_id).collect()
    assert first.id in {r.id for r in conv}
    assert [r.date_envoi for r in conv] == sorted(r.date_envoi for r in conv)


def test_vessels_recipients_and_sort(spark, sf001):
    v = listings.vessel_listing(spark, sf001).collect()
    assert [(r.carrier, r.nom) for r in v] == sorted((r.carrier, r.nom) for r in v)
    rec = listings.recipients(spark, sf001, 1).collect()
    assert all(r.id != 1 for r in rec)
    df = spark.createDataFrame([(1, None), (2, 3.0), (3, 1.0)], "id int, x double")
    assert [r.id for r in listings.sorted_nulls_last(df, "x").collect()] == [3, 2, 1]
    assert [r.id for r in listings.sorted_nulls_last(df, "x", ascending=False).collect()] == [2, 3, 1]


def test_drilldown_shows_the_shipments_behind_each_category(spark, sf001):
    shown = kpis.kpi3_drilldown(spark, sf001).toPandas().set_index("id")
    counts = {r.categorie_metier: r.n for r in kpis.kpi3_category_breakdown(spark, sf001).collect()}
    assert {c: int((shown["categorie_metier"] == c).sum()) for c in counts} == counts
    category = max(counts, key=counts.get)
    assert {r.id for r in kpis.kpi3_drilldown(spark, sf001, category).collect()} == set(shown.index[shown["categorie_metier"] == category])
    assert kpis.kpi3_drilldown(spark, sf001, "no such category").count() == 0
    ships = {r.id: r for r in spark.read.parquet(f"{sf001}/shipments.parquet").collect()}
    vessels = {r.id: r for r in spark.read.parquet(f"{sf001}/vessel_registry.parquet").collect()}
    for r in shown.head(200).itertuples():
        ship = ships[r.Index]
        assert (r.vessel_nom, r.carrier, r.port_chargement) == (vessels[ship.vessel_id].nom, vessels[ship.vessel_id].carrier, ship.port_chargement)


def test_message_recipients_equal_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(listings.message_recipients(spark, folder), folder, load_sql("message_recipients"))


def test_inboxes_equal_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(listings.user_inbox(spark, folder), folder, load_sql("user_inbox"))


def test_one_inbox_equals_its_part_of_all(spark, sf0001):
    every = listings.user_inbox(spark, sf0001)
    one = every.first().user_id
    assert sorted(map(str, listings.user_inbox(spark, sf0001, one).collect())) == sorted(map(str, every.filter(F.col("user_id") == one).collect()))
