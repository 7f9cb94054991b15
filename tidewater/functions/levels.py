"""KPI level rules and the KPI3 delay categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ON_TARGET = "On target"
TO_MONITOR = "To monitor"
CRITICAL = "Critical"

# KPI goals and level bounds: (kind, on-target bound, to-monitor bound).
KPI1_GOAL = 95.0
KPI2_GOAL = 90.0
KPI3_BOUNDS = (85.0, 60.0)   # higher is better
KPI4_BOUNDS = (10.0, 25.0)   # lower is better
KPI5_BOUNDS = (15.0, 30.0)   # lower is better

# KPI3 deviation bounds in days: <= 4 on target, <= 8 to monitor.
KPI3_DAY_BOUNDS = (4, 8)

# The seven KPI3 business categories with their global level, in display order.
KPI3_CATEGORIES = (
    ("Normal", ON_TARGET),
    ("Retard départ - To Monitor", TO_MONITOR),
    ("Retard départ - Critical", CRITICAL),
    ("Retard arrivée - To Monitor", TO_MONITOR),
    ("Retard arrivée - Critical", CRITICAL),
    ("Retard départ + arrivée - To Monitor", TO_MONITOR),
    ("Retard départ + arrivée - Critical", CRITICAL),
)


def _null_str() -> Column:
    return F.lit(None).cast("string")


def level_goal(value: Column, goal: float) -> Column:
    """KPI1/KPI2: on target when the value at one decimal reaches the goal."""
    v = F.round(value, 1)
    return (
        F.when(value.isNull(), _null_str())
        .when(v >= goal, ON_TARGET)
        .when(v >= goal - 5, TO_MONITOR)
        .otherwise(CRITICAL)
    )


def level_higher_better(value: Column, bounds: tuple[float, float]) -> Column:
    good, watch = bounds
    return (
        F.when(value.isNull(), _null_str())
        .when(value >= good, ON_TARGET)
        .when(value >= watch, TO_MONITOR)
        .otherwise(CRITICAL)
    )


def level_lower_better(value: Column, bounds: tuple[float, float]) -> Column:
    good, watch = bounds
    return (
        F.when(value.isNull(), _null_str())
        .when(value <= good, ON_TARGET)
        .when(value <= watch, TO_MONITOR)
        .otherwise(CRITICAL)
    )


def kpi_level(kpi_id: str, value: Column) -> Column:
    """The level rule of one KPI by id."""
    if kpi_id == "KPI1":
        return level_goal(value, KPI1_GOAL)
    if kpi_id == "KPI2":
        return level_goal(value, KPI2_GOAL)
    if kpi_id == "KPI3":
        return level_higher_better(value, KPI3_BOUNDS)
    if kpi_id == "KPI4":
        return level_lower_better(value, KPI4_BOUNDS)
    if kpi_id == "KPI5":
        return level_lower_better(value, KPI5_BOUNDS)
    raise ValueError(f"unknown KPI {kpi_id!r}")


def kpi_level_by_id(kpi_id: Column, value: Column) -> Column:
    """Level when the KPI id is a column (after unpivoting)."""
    return (
        F.when(kpi_id == "KPI1", kpi_level("KPI1", value))
        .when(kpi_id == "KPI2", kpi_level("KPI2", value))
        .when(kpi_id == "KPI3", kpi_level("KPI3", value))
        .when(kpi_id == "KPI4", kpi_level("KPI4", value))
        .when(kpi_id == "KPI5", kpi_level("KPI5", value))
    )


def deviation_level(v: Column) -> Column:
    """Level of one KPI3 deviation in days; null in, null out."""
    on, watch = KPI3_DAY_BOUNDS
    return (
        F.when(v.isNull(), _null_str())
        .when(v <= on, ON_TARGET)
        .when(v <= watch, TO_MONITOR)
        .otherwise(CRITICAL)
    )


def kpi3_category(etd_dev: Column, eta_dev: Column) -> Column:
    """Seven-way business category from departure and arrival deviations."""
    d, a = deviation_level(etd_dev), deviation_level(eta_dev)
    d_bad, a_bad = d != ON_TARGET, a != ON_TARGET
    either_critical = (d == CRITICAL) | (a == CRITICAL)
    return (
        F.when(~d_bad & ~a_bad, "Normal")
        .when(d_bad & ~a_bad, F.when(d == CRITICAL, "Retard départ - Critical").otherwise("Retard départ - To Monitor"))
        .when(~d_bad & a_bad, F.when(a == CRITICAL, "Retard arrivée - Critical").otherwise("Retard arrivée - To Monitor"))
        .otherwise(
            F.when(either_critical, "Retard départ + arrivée - Critical").otherwise("Retard départ + arrivée - To Monitor")
        )
    )


def kpi3_global_level(category: Column) -> Column:
    return (
        F.when(category == "Normal", ON_TARGET)
        .when(category.endswith("- To Monitor"), TO_MONITOR)
        .when(category.endswith("- Critical"), CRITICAL)
    )


def worst_level(*levels: Column) -> Column:
    """Worst non-null level (Critical, then To monitor, then On target)."""
    rank = [
        F.when(lv == CRITICAL, 3).when(lv == TO_MONITOR, 2).when(lv == ON_TARGET, 1)
        for lv in levels
    ]
    worst = F.greatest(*rank)
    return F.when(worst == 3, CRITICAL).when(worst == 2, TO_MONITOR).when(worst == 1, ON_TARGET)
