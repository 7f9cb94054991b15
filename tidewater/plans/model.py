"""Delay-risk model jobs: features, splits, encodings, oversampling, training and scoring.

Training jobs search, threshold, evaluate and save a model. Models are saved
under the folder that ``spark.tidewater.models`` names, by default in the
checkpoint folder, each by its kind, its split and the state of the tables it
was learnt from. So scoring and monitoring find the model in any later session,
and train a new one only when there is none for the tables as they are.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.ml import encode, evaluate, features, smote, split
from tidewater.operators.ml import score as scoring
from tidewater.operators.ml import train as tr
from tidewater.session import checkpoint_root
from tidewater.sources.tables import read_table
from tidewater.sources.versions import newest_finished, tables_version

DEFAULT_SEED = 42
DEFAULT_RATIO = 0.5
#: Draws of the forest search. A forest of hundreds of trees takes many Spark jobs, so fewer are tried than for the logistic model.
FOREST_DRAWS = 2
MODEL_TABLES = ["shipments", "vessel_registry"]


def delay_feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_frame(read_table(spark, data_dir, "shipments"), read_table(spark, data_dir, "vessel_registry"))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.labelled(read_table(spark, data_dir, "shipments")).select("id", "etd", "is_delayed")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.chronological(_labelled(spark, data_dir)).select("id", "split", "position")


def stratified_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return split.stratified(_labelled(spark, data_dir), seed=seed).select("id", "is_delayed", "split")


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    chrono = split.chronological(_labelled(spark, data_dir)).filter(F.col("split") == "train")
    return split.stratified_folds(chrono, seed=seed).select("id", "is_delayed", "fold")


def _chrono_train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    frame = delay_feature_frame(spark, data_dir)
    chrono = split.chronological(frame.select("id", "etd")).filter(F.col("split") == "train").select("id")
    return frame.join(chrono, "id", "left_semi")


def target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode.fit_target_encoding(_chrono_train_features(spark, data_dir), features.CATEGORICAL)


def minority_oversampling(spark: SparkSession, data_dir: str, ratio: float = DEFAULT_RATIO, seed: int = DEFAULT_SEED) -> DataFrame:
    checkpoint_root(spark)
    train_rows = _chrono_train_features(spark, data_dir).checkpoint(eager=True)
    pre = tr.fit_preprocessor(train_rows, "logistic")
    vectors = tr.transform(pre, train_rows).select("id", "features", "is_delayed")
    return smote.oversample(vectors, ratio, seed=seed).select("features", F.col("is_delayed").cast("int"), "synthetic")


def prediction_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.eligibility(read_table(spark, data_dir, "shipments"), read_table(spark, data_dir, "vessel_registry"))


def _split_rows(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    frame = delay_feature_frame(spark, data_dir)
    if how == "chrono":
        s = split.chronological(frame.select("id", "etd")).select("id", "split")
    elif how == "round":
        s = split.stratified(frame.select("id", "is_delayed"), seed=DEFAULT_SEED, total="round").select("id", "split")
    else:
        s = split.stratified(frame.select("id", "is_delayed"), seed=DEFAULT_SEED, total="ceil").select("id", "split")
    return frame.join(s, "id")


def models_folder(spark: SparkSession) -> str:
    return spark.conf.get("spark.tidewater.models", None) or os.path.join(checkpoint_root(spark), "models")


def trained(spark: SparkSession, data_dir: str, kind: str, how: str, n_iter: int | None = None) -> tr.SavedModel:
    """The saved model for the tables as they are; it is trained and saved first if there is none."""
    n_iter = n_iter or (FOREST_DRAWS if kind == "forest" else tr.DRAWS[kind])
    folder = os.path.join(models_folder(spark), f"{kind}-{how}-{n_iter}-{tables_version(spark, data_dir, MODEL_TABLES)}")
    path = newest_finished(spark, folder, "meta")
    if path is None:
        path = os.path.join(folder, uuid.uuid4().hex[:12])
        tr.save(tr.train(_split_rows(spark, data_dir, how), "split", kind, n_iter=n_iter, seed=DEFAULT_SEED), spark, path)
    return tr.load(spark, path)


def _row(spark: SparkSession, values: dict) -> DataFrame:
    kinds = {int: "bigint", float: "double"}
    return spark.createDataFrame([tuple(values.values())], ", ".join(f"{name} {kinds.get(type(v), 'double')}" for name, v in values.items()))


def _summary(spark: SparkSession, saved: tr.SavedModel, more: dict | None = None) -> DataFrame:
    found = saved.figures
    sizes = {k: found[k] for k in ("n_train", "n_test")} | (more or {})
    return _row(spark, sizes | {"threshold": saved.threshold} | {k: found[k] for k in ("accuracy", "precision", "recall", "f1", "log_loss")})


def train_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic model on the chronological split: one row of test quality."""
    saved = trained(spark, data_dir, "logistic", "chrono")
    return _summary(spark, saved, {"base_rate": saved.base_rate})


def train_delay_model_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary(spark, trained(spark, data_dir, "logistic", "round"))


def train_delay_model_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    saved = trained(spark, data_dir, "forest", "ceil")
    gap = saved.figures["train_search_f1"] - saved.figures["search_f1"]
    return _summary(spark, saved).withColumn("train_cv_gap", F.lit(gap))


def train_delay_model_forest_chrono(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary(spark, trained(spark, data_dir, "forest", "chrono"))


def training_report(spark: SparkSession, data_dir: str, kind: str = "logistic", how: str = "chrono") -> DataFrame:
    """F1 on training, out-of-fold and test rows with their gaps, the confusion matrix and the feature weights by size."""
    found = trained(spark, data_dir, kind, how).figures
    f1 = {"train": found["train_f1"], "cv": found["threshold_row"]["f1"], "test": found["f1"]}
    f1 |= {"gap_train_cv": f1["train"] - f1["cv"], "gap_cv_test": f1["cv"] - f1["test"]}
    rows = [("f1", name, float(value), None) for name, value in f1.items()]
    rows += [("confusion", name, float(found[name]), None) for name in ("tn", "fp", "fn", "tp")]
    rows += [("weight", name, float(value), k) for k, (name, value) in enumerate(found["weights"], start=1)]
    return spark.createDataFrame(rows, "section string, name string, value double, position int")


def logistic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The settings that the search for the logistic model drew, with the cross-validated F1 of each."""
    rows = [(k, d["c"], d["l1_ratio"], d["ratio"], d["mean_f1"], d["chosen"]) for k, d in enumerate(trained(spark, data_dir, "logistic", "chrono").figures["search"], start=1)]
    return spark.createDataFrame(rows, "draw int, c double, l1_ratio double, sampling_ratio double, mean_f1 double, chosen boolean")


def f1_decision_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return _row(spark, trained(spark, data_dir, "logistic", "chrono").figures["threshold_row"])


def delay_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the saved model does on shipments newer than its training data, by month of planned departure."""
    saved = trained(spark, data_dir, "logistic", "chrono")
    newer = _split_rows(spark, data_dir, "chrono").filter("split = 'test'")
    scored = tr.score(saved.model, tr.transform(saved.preprocessor, newer))
    return evaluate.by_month(scored, saved.threshold)


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    saved = trained(spark, data_dir, "logistic", "chrono")
    return scoring.score_open(read_table(spark, data_dir, "shipments"), read_table(spark, data_dir, "vessel_registry"), saved)


def score_eligible_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible open shipments scored with the saved logistic model, its threshold and base rate."""
    return _scores(spark, data_dir).drop("_probability")


def explain_delay_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature adds to the log-odds of delay of each eligible open shipment."""
    saved = trained(spark, data_dir, "logistic", "chrono")
    return scoring.explain_open(read_table(spark, data_dir, "shipments"), read_table(spark, data_dir, "vessel_registry"), saved)


def carrier_delay_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier: eligible open shipments, mean model risk, predicted late, historical delay rate."""
    ships = read_table(spark, data_dir, "shipments")
    vessels = read_table(spark, data_dir, "vessel_registry")
    scored = _scores(spark, data_dir).join(features.with_carrier(ships.select("id", "vessel_id"), vessels), "id")
    outlook = scored.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("n_open"),
        F.round(F.avg("_probability") * 100, 1).alias("mean_probability"),
        F.count_if(F.col("prediction") == 1).alias("n_predicted_late"),
    )
    hist = features.with_carrier(features.labelled(ships), vessels).groupBy("carrier").agg(
        F.round(F.avg(F.col("is_delayed").cast("double")) * 100, 1).alias("historical_rate")
    )
    return outlook.join(hist, "carrier", "left").select(
        "carrier", F.col("n_open").cast("long"), "mean_probability", F.col("n_predicted_late").cast("long"), "historical_rate"
    )
