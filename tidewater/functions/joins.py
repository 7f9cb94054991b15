"""Joins with tables that are small beside the rows they are joined to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a lookup table that are sent to every task at most.
_FEW = 100_000


def small_lookup(table: DataFrame) -> DataFrame:
    """``table``, marked to be sent to every task if it is small, so that the rows joined to it stay where they are.

    Spark can't tell by itself: its size estimate of a stored aggregate grows with the rows behind it. ``table`` is
    counted, so it should be stored.
    """
    return F.broadcast(table) if table.limit(_FEW + 1).count() <= _FEW else table
