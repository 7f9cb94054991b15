"""Row-by-row Python statement of the cleaning rules, used to check the Spark jobs."""

from __future__ import annotations

import calendar
import datetime as dt
import re
import statistics

PLACEHOLDERS = {"", "pending", "tbd", "tbc", "cancelled", "end sep", "nan", "none", "n/a", "-"}
MONTHS = {m.lower(): i for i, m in enumerate(calendar.month_name) if m}
MONTHS.update({m.lower(): i for i, m in enumerate(calendar.month_abbr) if m})


def mk(y, m, d):
    try:
        return dt.date(int(y), int(m), int(d))
    except (ValueError, TypeError):
        return None


def parse_date(text):
    if text is None:
        return None
    t = re.sub(r"\s+", " ", text.strip())
    if t.lower() in PLACEHOLDERS:
        return None
    m = re.fullmatch(r"(\d{4})[-/](\d{1,2})[-/](\d{1,2})(?:[ T]\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?", t)
    if m:
        return mk(m[1], m[2], m[3])
    m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4}|\d{2})", t) or re.fullmatch(r"(\d{1,2})-(\d{1,2})-(\d{4})", t)
    if m:
        y = int(m[3]) + (2000 if len(m[3]) == 2 else 0)
        return mk(y, m[1], m[2]) or mk(y, m[2], m[1])
    m = re.fullmatch(r"(\d{1,2}) ([A-Za-z]+) (\d{4})", t)
    if m and m[2].lower() in MONTHS:
        return mk(m[3], MONTHS[m[2].lower()], m[1])
    return None


def with_year(d, y):
    return mk(y, d.month, d.day) or d


def repair_years(etd, atd, eta, ata):
    def days(a, b):
        return (a - b).days

    def y(d):
        return d.year if d else None

    rules = []
    if y(ata) == 2025 and y(eta) == 2024 and abs(days(ata, eta)) > 100:
        rules.append(("ata", 2024))
    if y(ata) == 2024 and atd and ata < atd and days(atd, ata) > 100:
        rules.append(("ata", 2025))
    if y(eta) == 2024 and etd and eta < etd and days(etd, eta) > 100:
        rules.append(("eta", 2025))
    if y(etd) == 2026 and y(atd) == 2025:
        rules.append(("etd", 2025))
    if y(eta) == 2025 and y(etd) == 2024 and eta.month == etd.month:
        rules.append(("eta", 2024))
    if y(ata) == 2025 and y(atd) == 2024 and ata.month == atd.month:
        rules.append(("ata", 2024))
    out = {"etd": etd, "atd": atd, "eta": eta, "ata": ata}
    orig = dict(out)
    for col, year in rules:
        out[col] = with_year(orig[col], year)
    return out["etd"], out["atd"], out["eta"], out["ata"]


def swap(d):
    return mk(d.year, d.day, d.month) if d.day <= 12 else None


def repair_swaps(etd, atd, ata, tt):
    if not (atd is None or ata is None or tt is None or atd.day == atd.month):
        r = (ata - atd).days
        if atd >= ata or r < 0 or r > tt + 60:
            s = swap(atd)
            if s is not None and s < ata:
                r2 = (ata - s).days
                if r2 > 0 and abs(r2 - tt) < abs(r - tt):
                    atd = s
    if not (etd is None or atd is None or etd.day == etd.month or etd <= atd):
        s = swap(etd)
        if s is not None and s <= atd:
            etd = s
    return etd, atd


def clean(text):
    if text is None:
        return None
    return re.sub(r"\s+", " ", text.strip())


def title(text):
    t = clean(text)
    if t is None:
        return None
    out, prev_letter = [], False
    for ch in t:
        out.append(ch.lower() if prev_letter else ch.upper())
        prev_letter = ch.isalpha()
    return "".join(out)


def number(text):
    if text is None:
        return None
    t = text.strip()
    if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", t):
        v = float(t)
        return v if v == v and abs(v) != float("inf") else None
    return None


def volume(text):
    if text is None:
        return None
    t = text.strip()
    if t in ("", "*", "-"):
        return None
    if "->" in t:
        parts = [number(p) for p in t.split("->")]
        return None if any(p is None for p in parts) else sum(parts) / len(parts)
    return number(t)


def median(values):
    return statistics.median(values) if values else None


def quantile(values, p):
    v = sorted(values)
    pos = p * (len(v) - 1)
    lo = int(pos)
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (v[hi] - v[lo]) * (pos - lo)
