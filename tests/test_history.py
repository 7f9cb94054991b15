"""Values carried along sorted rows over several tasks, and the two jobs that rest on them."""

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.changes_sequential import replay
from tidewater.functions.ranking import along_groups
from tidewater.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("tasks", [1, 7, 40])
def test_values_are_carried_over_task_borders(spark, tasks):
    # made-up rows: group 1 holds most of them, many values are missing
    draw = np.random.default_rng(4)
    rows = [(int(g), k, float(k) if draw.random() < 0.1 else None) for k, g in enumerate(draw.choice([1, 2, 3], 300, p=[0.8, 0.15, 0.05]))]
    frame = spark.createDataFrame(rows, "g long, k long, v double")
    got = {(r.g, r.k): (r.v, r.next_k, r.place) for r in along_groups(frame, ["g"], [F.col("k").asc()], ["v"], {"next_k": "k"}, "place", tasks).collect()}
    expected = {}
    for g in (1, 2, 3):
        mine, last = [r for r in rows if r[0] == g], None
        for place, (_, k, v) in enumerate(mine):
            last = v if v is not None else last
            expected[g, k] = (last, mine[place + 1][1] if place + 1 < len(mine) else None, place + 1)
    assert got == expected
