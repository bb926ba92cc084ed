"""Column expressions shared by the loaders and the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five canonical delay causes, as the reports spell them.
DELAY_CAUSES = ["Carrier", "Weather", "NAS", "Security", "LateAircraft"]

# Causes the airline itself controls.
CONTROLLABLE_CAUSES = ["Carrier", "LateAircraft"]

# Short day names for day_of_week 0 = Monday .. 6 = Sunday.
DAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

# Days counted as "Weekend/Friday" in the weekday comparison (0 = Monday).
WEEKEND_DAYS = [4, 5, 6]

# Representative month of each season, used to fill a missing month.
SEASON_MONTH = {"Winter": 1, "Spring": 4, "Summer": 7, "Fall": 10}

# Haul classes by route distance in miles.
SHORT_HAUL = "Short-haul (<800mi)"
MEDIUM_HAUL = "Medium-haul (800-1800mi)"
LONG_HAUL = "Long-haul (1800mi+)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season_of_month(month: str | Column) -> Column:
    """Winter (12, 1, 2), Spring (3-5), Summer (6-8), Fall (9-11); null month stays null."""
    m = col(month)
    return (
        F.when(m.isin(12, 1, 2), F.lit("Winter"))
        .when(m.isin(3, 4, 5), F.lit("Spring"))
        .when(m.isin(6, 7, 8), F.lit("Summer"))
        .when(m.isin(9, 10, 11), F.lit("Fall"))
    )


def haul_type(distance: str | Column) -> Column:
    d = col(distance)
    return (
        F.when(d < 800, F.lit(SHORT_HAUL))
        .when(d < 1800, F.lit(MEDIUM_HAUL))
        .otherwise(F.lit(LONG_HAUL))
    )


def is_weekend(day_of_week: str | Column) -> Column:
    """True for Friday to Sunday; a null day counts as not weekend."""
    return F.coalesce(col(day_of_week).isin(*WEEKEND_DAYS), F.lit(False))


def day_type(day_of_week: str | Column) -> Column:
    return F.when(is_weekend(day_of_week), F.lit("Weekend/Friday")).otherwise(F.lit("Weekday"))


def day_name(day_of_week: str | Column) -> Column:
    """Short English day name for 0-6, null otherwise."""
    d = col(day_of_week)
    names = F.array(*[F.lit(n) for n in DAY_NAMES])
    return F.when(d.between(0, 6), F.element_at(names, (d + 1).cast("int")))


def risk_tier(probability: str | Column, high: float = 0.5, moderate: float = 0.3) -> Column:
    p = col(probability)
    return (
        F.when(p >= high, F.lit("high"))
        .when(p >= moderate, F.lit("moderate"))
        .when(p.isNotNull(), F.lit("low"))
    )


def canonical_cause(cause: str | Column) -> Column:
    """Match a raw cause case-insensitively after trimming; anything else is null."""
    key = F.upper(F.trim(col(cause)))
    out = None
    for name in DELAY_CAUSES:
        cond = key == F.lit(name.upper())
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def parse_flight_date(text: str | Column) -> Column:
    """Parse ``YYYY-MM-DD`` or ``M/D/YYYY`` text; anything else gives null.

    The shape is checked with a pattern first and the parse itself is the
    ``try_`` variant, so an impossible calendar date is null under ANSI mode
    as well.
    """
    t = F.trim(col(text))
    iso = t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    us = t.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    return F.when(iso, F.try_to_date(t, "yyyy-MM-dd")).when(
        us, F.try_to_date(t, "M/d/yyyy")
    )


def utc_month(time: str | Column) -> Column:
    """First day of the calendar month (UTC) in which a timestamp lies, whatever the session's time zone."""
    days = F.floor(F.unix_seconds(col(time)) / 86400).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def pct(mean_of: Column) -> Column:
    """100 x the mean of a 0/1 column (nulls skipped, null over no values)."""
    return F.avg(mean_of) * F.lit(100.0)


def when_operated(value: str | Column, cancelled: str | Column = "cancelled") -> Column:
    """The value for operated flights, null for cancelled ones (for conditional means)."""
    return F.when(col(cancelled) == 0, col(value))
