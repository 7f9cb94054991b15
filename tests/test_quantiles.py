import numpy as np
import pandas as pd
import pytest

from tidewater.functions.quantiles import quantiles


@pytest.mark.parametrize("sorted_at_once", [20, 100_000])
def test_quantiles_are_exact_for_large_groups_ties_and_extremes(spark, sorted_at_once):
    # made-up values: one large group, heavy tails, many equal values, a group without values
    draw = np.random.default_rng(9)
    groups = draw.choice(["big", "small", None], 6000, p=[0.9, 0.05, 0.05])
    frame = pd.DataFrame({"g": groups, "x": np.exp(8 * draw.standard_normal(6000)), "y": draw.choice([1.0, 2.0, 2.0, 7.5], 6000)})
    frame.loc[draw.random(6000) < 0.2, "y"] = None
    frame = pd.concat([frame, pd.DataFrame({"g": ["none", "one"], "x": [None, -3.0], "y": [None, None]})])
    rows = spark.createDataFrame(frame.astype(object).where(frame.notna(), None).values.tolist(), "g string, x double, y double").repartition(5)
    got = {(r.g, r.column, r.fraction): r.value for r in quantiles(rows, ["g"], ["x", "y"], [0.0, 0.25, 0.5, 0.99], sorted_at_once).collect()}
    expected = {}
    for g, mine in frame.groupby("g", dropna=False):
        for c in ("x", "y"):
            values = mine[c].dropna().astype(float)
            expected |= {(g if isinstance(g, str) else None, c, f): np.quantile(values, f) for f in (0.0, 0.25, 0.5, 0.99) if len(values)}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k], rel=1e-12) for k in got)


def test_a_quantile_between_two_frequent_values_is_found(spark):
    # made-up values: the median lies between two values that fill half of the rows each
    rows = spark.range(4000, numPartitions=4).selectExpr("if(id % 2 = 0, 1.0D, 2.0D) AS x")
    got = {r.fraction: r.value for r in quantiles(rows, [], ["x"], [0.25, 0.5, 0.75], sorted_at_once=20).collect()}
    assert got == {0.25: 1.0, 0.5: 1.5, 0.75: 2.0}
