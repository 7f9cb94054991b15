"""Text cleaning expressions: spacing, letter case and frequency labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Boundary between a non-letter and a following letter, where title case restarts.
_WORD_START = r"(?<=\P{L})(?=\p{L})"


def clean_spaces(c: Column) -> Column:
    """Trim Unicode white space at both ends and collapse inner runs to one space."""
    trimmed = F.regexp_replace(c, r"(?U)^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"(?U)\s+", " ")


def title_case(c: Column) -> Column:
    """Upper-case a letter at the start or after any non-letter, lower-case the rest.

    ``saint-oriel`` gives ``Saint-Oriel`` and ``port d'ostrel`` gives
    ``Port D'Ostrel``. ``initcap`` alone only restarts after spaces, so the
    text is split where a letter follows a non-letter and each piece is
    capitalised.
    """
    pieces = F.split(c, _WORD_START)
    return F.array_join(
        F.transform(
            pieces,
            lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ),
        "",
    )


def clean_upper(c: Column) -> Column:
    return F.upper(clean_spaces(c))


def clean_title(c: Column) -> Column:
    return title_case(clean_spaces(c))


def frequency_days(c: Column) -> Column:
    """Frequency text to ``{n}j``.

    Lower-cased and space-cleaned; the first digit run ``n`` is taken, times 7
    when the text speaks of weeks (``semaine``/``week``); text without digits
    stays as cleaned.
    """
    t = F.lower(clean_spaces(c))
    digits = F.regexp_extract(t, r"(\d+)", 1)
    n = F.regexp_replace(digits, r"^0+(?=\d)", "")  # may be longer than any number type holds
    weeks = t.contains("semaine") | t.contains("week")
    days = F.when(weeks & (F.length(n) < 37), (n.try_cast("decimal(37,0)") * 7).cast("string")).otherwise(n)
    return F.when(digits != "", F.concat(days, F.lit("j"))).otherwise(t)


def first_number(c: Column) -> Column:
    """The first digit run of a text as a double, null when there is none."""
    digits = F.regexp_extract(c, r"(\d+)", 1)
    return F.when(digits != "", digits.try_cast("double"))


def is_blank(c: Column) -> Column:
    """Null or empty after trimming white space."""
    return c.isNull() | (F.regexp_replace(c, r"(?U)^\s+|\s+$", "") == "")
