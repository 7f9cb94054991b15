"""Numeric parsing and sanitising expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain number: optional sign, digits with an optional dot fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# Volume cells that mean "no value".
VOLUME_PLACEHOLDERS = ("", "*", "-")


def finite_or_null(c: Column) -> Column:
    """NaN and +-infinity to null; other values unchanged."""
    return F.when(F.isnan(c) | (F.abs(c) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(c)


def positive_or_null(c: Column) -> Column:
    """Zero, NaN and infinities to null (the model's notion of a missing volume)."""
    f = finite_or_null(c)
    return F.when(f == 0, F.lit(None).cast("double")).otherwise(f)


def parse_plain_number(text: Column) -> Column:
    """Text that is exactly a plain number, as a double; anything else null."""
    t = F.trim(text)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def parse_volume_text(text: Column) -> Column:
    """Raw volume cell to a double.

    Placeholders give null; ``a->b`` gives the mean of its parts when every
    part is a plain number; otherwise the cell must be a plain number.
    """
    t = F.trim(text)
    parts = F.transform(F.split(t, "->"), lambda p: parse_plain_number(p))
    n_parts = F.size(parts)
    n_good = F.size(F.filter(parts, lambda p: p.isNotNull()))
    total = F.aggregate(parts, F.lit(0.0), lambda acc, p: acc + F.coalesce(p, F.lit(0.0)))
    range_mean = F.when(n_good == n_parts, total / n_parts)
    value = (
        F.when(t.isNull() | t.isin(*VOLUME_PLACEHOLDERS), F.lit(None).cast("double"))
        .when(t.contains("->"), range_mean)
        .otherwise(parse_plain_number(t))
    )
    return finite_or_null(value)
