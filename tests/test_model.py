import math
import os
import shutil

import numpy as np
import pandas as pd
import pytest
from tidewater.operators.ml.features import CATEGORICAL, NUMERIC
from tidewater.plans import load_sql, model
from tests.oracle import assert_same

SQL_JOBS = ["delay_feature_frame", "chronological_split", "target_encoding", "prediction_eligibility"]


@pytest.mark.parametrize("name", SQL_JOBS)
def test_model_job_matches_sql(spark, sf001, name):
    assert_same(getattr(model, name)(spark, sf001), sf001, load_sql(name), tol=1e-6)


@pytest.mark.parametrize("name", SQL_JOBS)
def test_model_job_matches_sql_on_odd_rows(spark, odd, name):
    assert_same(getattr(model, name)(spark, odd), odd, load_sql(name), tol=1e-6)


def test_stratified_split_counts_and_determinism(spark, sf001):
    a = model.stratified_split(spark, sf001, seed=3).toPandas()
    b = model.stratified_split(spark, sf001, seed=3).toPandas()
    assert a.sort_values("id").reset_index(drop=True).equals(b.sort_values("id").reset_index(drop=True))
    for label, grp in a.groupby("is_delayed"):
        assert (grp["split"] == "test").sum() == math.floor(0.2 * len(grp) + 0.5)
    assert a["id"].is_unique


def test_stratified_folds_balanced(spark, sf001):
    f = model.stratified_folds(spark, sf001).toPandas()
    train_ids = set(model.chronological_split(spark, sf001).filter("split = 'train'").toPandas()["id"])
    assert set(f["id"]) == train_ids
    for label, grp in f.groupby("is_delayed"):
        sizes = grp["fold"].value_counts()
        assert set(sizes.index) == set(range(5))
        assert sizes.max() - sizes.min() <= 1


def test_stored_rows_are_deleted_after_their_last_use(spark):
    from tidewater.session import store

    with store(spark, "test") as kept:
        assert kept.keep(spark.range(5)).count() == 5 and os.listdir(kept.path)
    assert not os.path.exists(kept.path)


@pytest.fixture(scope="module")
def logistic(spark, sf001):
    return model.train_delay_model(spark, sf001).first()


def test_logistic_model_beats_trivial_baselines(spark, sf001, logistic):
    labelled = model.chronological_split(spark, sf001).join(model.delay_feature_frame(spark, sf001).select("id", "is_delayed"), "id")
    test = labelled.filter("split = 'test'").toPandas()
    q = test["is_delayed"].mean()
    f1_always = 2 * q / (q + 1)
    p = logistic.base_rate
    ll_base = -(q * math.log(p) + (1 - q) * math.log(1 - p))
    assert logistic.f1 > f1_always
    assert logistic.log_loss < ll_base


def test_scores_agree_with_threshold_and_eligibility(spark, sf001, logistic):
    scores = model.score_eligible_shipments(spark, sf001).toPandas()
    elig = model.prediction_eligibility(spark, sf001).filter("eligible").toPandas()
    assert set(scores["id"]) == set(elig["id"])
    assert scores["seuil_decision"].nunique() == 1 and scores["taux_global"].nunique() == 1
    assert ((scores["prediction"] == 1) == (scores["label"] == "Retard probable")).all()
    outlook = model.carrier_delay_outlook(spark, sf001).toPandas()
    assert (outlook["n_predicted_late"] <= outlook["n_open"]).all()
    assert outlook["n_open"].sum() == len(scores)


def test_report_agrees_with_the_trained_model(spark, sf001, logistic):
    rows = model.training_report(spark, sf001).collect()
    found = {(r.section, r.name): r.value for r in rows}
    tp, fp, fn, tn = (found["confusion", k] for k in ("tp", "fp", "fn", "tn"))
    assert tp + fp + fn + tn == logistic.n_test and (tp + tn) / logistic.n_test == pytest.approx(logistic.accuracy)
    assert found["f1", "test"] == pytest.approx(logistic.f1) == pytest.approx(2 * tp / (2 * tp + fp + fn))
    assert found["f1", "cv"] == model.f1_decision_threshold(spark, sf001).first().f1
    assert found["f1", "gap_train_cv"] == found["f1", "train"] - found["f1", "cv"]
    weights = sorted((r for r in rows if r.section == "weight"), key=lambda r: r.position)
    assert {r.name for r in weights} == {*NUMERIC, *CATEGORICAL} and [r.position for r in weights] == list(range(1, 12))
    assert [abs(r.value) for r in weights] == sorted((abs(r.value) for r in weights), reverse=True)


def test_monitor_adds_up_to_the_test_figures(spark, sf001, logistic):
    months = model.delay_model_monitor(spark, sf001).toPandas()
    assert (months["n"] == months[["tp", "fp", "fn", "tn"]].sum(axis=1)).all() and (months["n_late"] == months["tp"] + months["fn"]).all()
    total = months[["tp", "fp", "fn", "tn"]].sum()
    assert months["n"].sum() == logistic.n_test and not months.duplicated(["year", "month_num"]).any()
    assert (total["tp"] + total["tn"]) / logistic.n_test == pytest.approx(logistic.accuracy)
    assert 2 * total["tp"] / (2 * total["tp"] + total["fp"] + total["fn"]) == pytest.approx(logistic.f1)
    assert np.average(months["log_loss"], weights=months["n"]) == pytest.approx(logistic.log_loss)


def test_explanations_add_up_to_the_scores(spark, sf001, logistic):
    parts = model.explain_delay_scores(spark, sf001).toPandas()
    scores = {r.id: r.probabilite_retard for r in model.score_eligible_shipments(spark, sf001).collect()}
    sums = parts.groupby("id")["contribution"].agg(["sum", "size"])
    assert set(sums.index) == set(scores) and (sums["size"] == 12).all()
    assert all(abs(100 / (1 + math.exp(-s)) - scores[k]) < 0.0501 for k, s in sums["sum"].items())
    features = parts[parts["feature"] != "intercept"].assign(size=lambda d: d["contribution"].abs()).sort_values(["id", "position"])
    assert (features.groupby("id")["size"].diff().dropna() <= 0).all() and parts[parts["feature"] == "intercept"]["contribution"].nunique() == 1


def test_a_saved_model_is_found_until_the_tables_change(spark, sf0001, tmp_out, monkeypatch):
    for name in model.MODEL_TABLES:
        shutil.copy(f"{sf0001}/{name}.parquet", tmp_out)
    made = model.trained(spark, tmp_out, "logistic", "chrono", n_iter=2)
    with monkeypatch.context() as patch:
        patch.setattr(model.tr, "train", lambda *args, **kw: pytest.fail("trained again"))
        found = model.trained(spark, tmp_out, "logistic", "chrono", n_iter=2)
        assert (found.model, found.threshold, found.base_rate, found.figures["n_test"]) == (made.model, made.threshold, made.base_rate, made.figures["n_test"])
    os.chmod(f"{tmp_out}/shipments.parquet", 0o644)
    ships = spark.read.parquet(f"{sf0001}/shipments.parquet")
    pd.DataFrame(ships.filter("id % 7 > 0").toPandas()).to_parquet(f"{tmp_out}/shipments.parquet", coerce_timestamps="us")
    assert model.trained(spark, tmp_out, "logistic", "chrono", n_iter=2).figures["n_test"] < made.figures["n_test"]


@pytest.mark.parametrize("job", ["train_delay_model_random_split", "train_delay_model_forest", "train_delay_model_forest_chrono"])
def test_other_models_beat_trivial_baselines(spark, sf001, job):
    found = getattr(model, job)(spark, sf001).first()
    labelled = model.delay_feature_frame(spark, sf001).select("id", "etd", "is_delayed").toPandas().sort_values(["etd", "id"], na_position="last")
    n, late = len(labelled), labelled["is_delayed"]
    if job.endswith("chrono"):
        assert found.n_train == math.floor(0.8 * n)
        test, rate = late.iloc[found.n_train :], late.iloc[: found.n_train].mean()
    else:
        sizes = [math.floor(0.2 * c + 0.5) for c in late.value_counts()]
        assert found.n_test == (sum(sizes) if "random" in job else math.ceil(0.2 * n))
        test, rate = late, late.mean()
    q = test.mean()
    assert found.f1 > 2 * q / (q + 1)
    assert found.log_loss < -(q * math.log(rate) + (1 - q) * math.log(1 - rate))
