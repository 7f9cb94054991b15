"""Exact quantiles of groups of any size, in memory that doesn't grow with them.

Spark's ``percentile`` keeps every distinct value of a group in one buffer. Here
approximate quantiles, whose buffers are bounded, first say between which two
values the wanted ones lie. Only the values in between are looked at again, a
few in a thousand, until so few are left that they can be counted one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.session import checkpoint_root

#: Values of one group that are sorted together at most; equal ones at either end of them count once.
SORTED = 100_000
#: Wanted ranks that are sent to all tasks at most. With so few, groups are large, and their values should stay where they are.
_FEW = 20_000
_STEPS = 1000  # approximate quantiles that are taken at a time
_ERROR = 10_000  # their ranks are off by one in so many at most


def quantiles(df: DataFrame, group_cols: list[str], value_cols: list[str], fractions: list[float], sorted_at_once: int = SORTED) -> DataFrame:
    """``column``, ``fraction`` and ``value`` for each group, column of ``value_cols`` and fraction.

    Nulls don't count, and a column without values has no row. Between two
    values the quantile is interpolated, as ``percentile`` does. ``df`` is read
    a few times, so costly steps before it should be stored.
    """
    keys = [*group_cols, "column"]
    span = [*keys, "low", "high"]
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("v")) for c in value_cols]))
    values = df.select(*group_cols, cells).filter("v is not null")
    checkpoint_root(df.sparkSession)
    sizes = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    places = sizes.withColumn("fraction", F.explode(F.array(*map(F.lit, fractions)))).withColumn("place", (F.col("n") - 1) * F.col("fraction")).checkpoint(eager=True)
    ranks = places.select(*keys, F.explode(F.array_distinct(F.array(F.floor("place"), F.ceil("place")))).alias("rank"), "n").distinct()
    # each wanted rank, the values it lies between, and how many values there are below them, from one to the other, and strictly between
    wanted = ranks.withColumns({"low": F.lit(float("-inf")), "high": F.lit(float("inf")), "below": F.lit(0).cast("long"), "within": F.col("n"), "between": F.col("n")}).drop("n")
    wanted = wanted.checkpoint(eager=True)
    few = wanted.limit(_FEW + 1).count() <= _FEW

    def beside(rows: DataFrame, others: DataFrame, on: list[str]) -> DataFrame:
        return _join(rows, F.broadcast(others) if few else others, on)

    inside = (F.col("v") >= F.col("low")) & (F.col("v") <= F.col("high"))
    while wanted.filter((F.col("low") < F.col("high")) & (F.col("between") > sorted_at_once)).limit(1).count():
        steps = [k / _STEPS for k in range(_STEPS + 1)]
        cuts = beside(values, wanted.select(*span).distinct(), keys).filter(inside).groupBy(*span).agg(F.percentile_approx("v", steps, _ERROR).alias("cuts"))
        at = F.floor((F.col("rank") - F.col("below")) / F.greatest(F.col("within") - 1, F.lit(1)) * _STEPS).cast("int")
        narrow = beside(cuts, wanted.drop("between"), span).select(*keys, "rank", F.col("cuts")[F.greatest(at - 1, F.lit(0))].alias("low"), F.col("cuts")[F.least(at + 2, F.lit(_STEPS))].alias("high"))
        narrow = narrow.checkpoint(eager=True)
        counted = beside(values, narrow.select(*span).distinct(), keys).groupBy(*span).agg(
            F.count_if(F.col("v") < F.col("low")).alias("below"), F.count_if(inside).alias("within"), F.count_if((F.col("v") > F.col("low")) & (F.col("v") < F.col("high"))).alias("between")
        )
        wanted = beside(counted, narrow, span).checkpoint(eager=True)
    tally = beside(values, wanted.select(*span).distinct(), keys).filter(inside).groupBy(*span, "v").agg(F.count(F.lit(1)).alias("equal"))
    tally = tally.withColumn("up_to", F.sum("equal").over(Window.partitionBy(*span).orderBy("v")))
    place = F.col("rank") - F.col("below")
    found = beside(tally, wanted, span).filter((place < F.col("up_to")) & (place >= F.col("up_to") - F.col("equal"))).select(*keys, "rank", "v").checkpoint(eager=True)
    lower, upper = (found.select(*keys, F.col("rank").alias(f"{name}_rank"), F.col("v").alias(name)) for name in ("lower", "upper"))
    out = places.withColumns({"lower_rank": F.floor("place"), "upper_rank": F.ceil("place")})
    out = beside(beside(out, lower, [*keys, "lower_rank"]), upper, [*keys, "upper_rank"])
    return out.select(*keys, "fraction", (F.col("lower") + (F.col("place") - F.col("lower_rank")) * (F.col("upper") - F.col("lower"))).alias("value"))


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join in which nulls are equal."""
    on = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    return left.alias("l").join(right.alias("r"), on).select("l.*", *[f"r.{c}" for c in right.columns if c not in keys])
