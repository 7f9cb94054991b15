"""Train/test splits and cross-validation folds, exact and without single-task windows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.functions.ranking import positions

TEST_SHARE = 0.2
N_FOLDS = 5


def _seeded(seed: int):
    return F.xxhash64(F.lit(seed), F.col("id"))


def chronological(rows: DataFrame, test_share: float = TEST_SHARE) -> DataFrame:
    """Oldest ``1 - test_share`` by (etd, nulls last, id) train; adds ``split`` and ``position``."""
    ranked = positions(rows, [], [F.col("etd").asc_nulls_last(), F.col("id").asc()])
    n = rows.agg(F.count(F.lit(1)).alias("_n"))
    out = ranked.crossJoin(F.broadcast(n))
    n_train = F.floor(F.col("_n") * F.lit(1 - test_share) + F.lit(1e-9))
    return out.withColumn("split", F.when(F.col("position") <= n_train, "train").otherwise("test")).drop("_n")


def stratified(rows: DataFrame, seed: int = 42, test_share: float = TEST_SHARE, total: str = "round") -> DataFrame:
    """Seeded split keeping each label's test share.

    ``total='round'``: each label with c rows gives round(test_share*c) (half up)
    test rows. ``total='ceil'``: the test set holds ceil(test_share*n) rows, the
    per-label counts floor(test_share*c) plus the remainder given to the labels
    with the largest fractional parts.
    """
    ranked = positions(rows, ["is_delayed"], [_seeded(seed).asc(), F.col("id").asc()], "_rank")
    counts = rows.groupBy("is_delayed").agg(F.count(F.lit(1)).alias("_c"))
    if total == "round":
        quota = counts.select("is_delayed", F.floor(F.col("_c") * test_share + 0.5).alias("_q"))
    else:
        from pyspark.sql import Window

        exact = F.col("_c") * test_share
        base = counts.select("is_delayed", "_c", F.floor(exact).alias("_f"), (exact - F.floor(exact)).alias("_frac"))
        tot = base.agg(F.ceil(F.sum("_c") * test_share - 1e-9).alias("_t"), F.sum("_f").alias("_sf"))
        w = Window.orderBy(F.col("_frac").desc(), F.col("is_delayed").asc())
        quota = base.crossJoin(tot).withColumn("_r", F.row_number().over(w)).select(
            "is_delayed", (F.col("_f") + F.when(F.col("_r") <= F.col("_t") - F.col("_sf"), 1).otherwise(0)).alias("_q")
        )
    out = ranked.join(F.broadcast(quota), "is_delayed")
    return out.withColumn("split", F.when(F.col("_rank") <= F.col("_q"), "test").otherwise("train")).drop("_rank", "_q")


def stratified_folds(rows: DataFrame, seed: int = 42, n_folds: int = N_FOLDS, keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Fold 0..n-1 per row; per label, fold sizes differ by at most one. ``keep`` is that of :func:`positions`."""
    ranked = positions(rows, ["is_delayed"], [_seeded(seed + 7).asc(), F.col("id").asc()], "_rank", keep=keep)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % n_folds).cast("int")).drop("_rank")
