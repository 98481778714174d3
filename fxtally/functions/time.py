"""Calendar and clock-hour expressions on UTC instants.

Every field is computed from epoch microseconds, so results do not depend on
the session time zone: a month, day or hour is always the UTC one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 UTC."""
    return F.unix_micros(ts.cast("timestamp"))


def _floor_div(value: Column, unit: int) -> Column:
    # Exact integer floor division, also for instants before 1970.
    return ((value - F.pmod(value, F.lit(unit))) / F.lit(unit)).cast("long")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(_floor_div(epoch_micros(ts), DAY_US).cast("int"))


def month_key(ts: Column) -> Column:
    """UTC calendar month as 'yyyy-MM'."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def day_of_month(ts: Column) -> Column:
    """UTC day of month, 1 to 31."""
    return F.dayofmonth(utc_date(ts))


def hour_of_day(ts: Column) -> Column:
    """UTC hour of day, 0 to 23."""
    return _floor_div(F.pmod(epoch_micros(ts), F.lit(DAY_US)), HOUR_US).cast("int")


def hour_start(ts: Column) -> Column:
    """The instant truncated to its UTC clock hour."""
    m = epoch_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(HOUR_US)))


def round_to_hour(ts: Column) -> Column:
    """The nearest clock hour; an exact half hour goes to the even hour.

    10:29:59 rounds to 10:00, 10:30 to 10:00 (10 is even), 11:30 to 12:00.
    Integer arithmetic keeps the tie rule exact at microsecond resolution.
    """
    m = epoch_micros(ts)
    q = _floor_div(m, HOUR_US)
    r2 = (m - q * F.lit(HOUR_US)) * 2
    rounded = (
        F.when(r2 > F.lit(HOUR_US), q + 1)
        .when(r2 < F.lit(HOUR_US), q)
        .otherwise(q + F.pmod(q, F.lit(2)))
    )
    return F.timestamp_micros(rounded * F.lit(HOUR_US))


def month_start(year_month: Column) -> Column:
    """First day of a 'yyyy-MM' month, as a date."""
    return F.to_date(year_month, "yyyy-MM")


def shift_month(year_month: Column, months: int) -> Column:
    """The 'yyyy-MM' month that lies `months` calendar months away."""
    return F.date_format(F.add_months(month_start(year_month), months), "yyyy-MM")


def months_apart(later: Column, earlier: Column) -> Column:
    """Whole calendar months from `earlier` to `later` ('yyyy-MM' strings)."""
    return F.months_between(month_start(later), month_start(earlier)).cast("int")


def month_label(year_month: Column) -> Column:
    """'2020-01' as 'Jan 2020'."""
    return F.date_format(month_start(year_month), "MMM yyyy")


def month_range(first: Column, last: Column) -> Column:
    """Array of the first days of the months from `first` to `last` ('yyyy-MM'), both included.

    Explode it and format each element with ``date_format(d, 'yyyy-MM')``.
    """
    return F.sequence(month_start(first), month_start(last), F.expr("INTERVAL 1 MONTH"))


def export_time_text(ts: Column) -> Column:
    """An instant as 'YYYY-MM-DD HH:MM:SS.ffffff' in UTC."""
    m = epoch_micros(ts)
    seconds = _floor_div(m, 1_000_000)
    micros = F.pmod(m, F.lit(1_000_000))
    day = F.date_from_unix_date(_floor_div(m, DAY_US).cast("int"))
    sec_of_day = F.pmod(seconds, F.lit(86_400))
    return F.format_string(
        "%s %02d:%02d:%02d.%06d",
        F.date_format(day, "yyyy-MM-dd"),
        (sec_of_day / 3600).cast("int"),
        (F.pmod(sec_of_day, F.lit(3600)) / 60).cast("int"),
        F.pmod(sec_of_day, F.lit(60)),
        micros,
    )
