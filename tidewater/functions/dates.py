"""Date parsing and repair expressions for raw shipment date cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# Date cells that mean "no date" (compared trimmed and lower-cased).
DATE_PLACEHOLDERS = ("", "pending", "tbd", "tbc", "cancelled", "end sep", "nan", "none", "n/a", "-")

_TIME = r"(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?"
_ISO = r"^(\d{4}[-/]\d{1,2}[-/]\d{1,2})" + _TIME + "$"

# (pattern the trimmed text must match, formats tried in order).
_YEAR_LAST_FORMATS = (
    (r"^\d{1,2}/\d{1,2}/\d{4}$", ("M/d/yyyy", "d/M/yyyy")),
    (r"^\d{1,2}-\d{1,2}-\d{4}$", ("M-d-yyyy", "d-M-yyyy")),
    (r"^\d{1,2}/\d{1,2}/\d{2}$", ("M/d/yy", "d/M/yy")),
    (r"^\d{1,2} [A-Za-z]{3} \d{4}$", ("d MMM yyyy",)),
    (r"^\d{1,2} [A-Za-z]+ \d{4}$", ("d MMMM yyyy",)),
)


def make_date_or_null(year: Column, month: Column, day: Column) -> Column:
    """A calendar date from parts, null when the parts name no valid date."""
    text = F.concat_ws("-", year.cast("string"), month.cast("string"), day.cast("string"))
    return F.when(year.isNotNull() & month.isNotNull() & day.isNotNull(), F.try_to_date(text, "y-M-d"))


def parse_date_text(text: Column) -> Column:
    """One raw date cell to a date.

    Accepted: ``yyyy-MM-dd`` / ``yyyy/MM/dd`` with an optional time (dropped);
    ``a/b/yyyy``, ``a-b-yyyy`` and ``a/b/yy`` (20yy), month first when that is
    a valid date, else day first; ``d Mon yyyy`` / ``d Month yyyy`` in
    English, any case. Placeholders, junk and impossible dates give null.
    """
    t = F.regexp_replace(F.trim(text), r"\s+", " ")
    iso_day = F.regexp_replace(F.regexp_extract(t, _ISO, 1), "/", "-")
    expr = F.when(t.isNull() | F.lower(t).isin(*DATE_PLACEHOLDERS), F.lit(None).cast("date"))
    expr = expr.when(t.rlike(_ISO), F.try_to_date(iso_day, "yyyy-M-d"))
    for pattern, formats in _YEAR_LAST_FORMATS:
        expr = expr.when(t.rlike(pattern), F.coalesce(*[F.try_to_date(t, f) for f in formats]))
    return expr.otherwise(F.lit(None).cast("date"))


def days_between(later: Column, earlier: Column) -> Column:
    """Calendar-day difference ``later - earlier``; null when either is null."""
    return F.datediff(later, earlier)


def with_year(d: Column, year: int | Column) -> Column:
    """Same month and day in another year; unchanged when that date does not exist."""
    y = year if isinstance(year, Column) else F.lit(year)
    moved = make_date_or_null(y, F.month(d), F.dayofmonth(d))
    return F.coalesce(moved, d)


def swap_day_month(d: Column) -> Column:
    """Exchange day and month; null when the day is above 12 (no such month)."""
    return F.when(F.dayofmonth(d) <= 12, make_date_or_null(F.year(d), F.dayofmonth(d), F.month(d)))
