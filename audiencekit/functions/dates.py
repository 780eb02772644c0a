"""Date and time expressions, all zone-free.

Timestamps are ``timestamp_ntz`` wall-clock values read as UTC; none of these
expressions depends on the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

EPOCH = _dt.datetime(1970, 1, 1)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value: _dt.datetime) -> Column:
    """A Python datetime as a zone-free timestamp literal, whatever the session
    zone (a datetime literal would be read as a local time and shifted)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zone-free timestamp."""
    return ntz_literal(EPOCH)


def from_epoch_millis(ms: ColumnOrName) -> Column:
    """UTC wall-clock time ``ms`` milliseconds after the epoch (64-bit safe)."""
    return F.timestamp_add("MILLISECOND", _col(ms), epoch_ntz())


def from_epoch_seconds(s: ColumnOrName) -> Column:
    """UTC wall-clock time ``s`` seconds after the epoch (64-bit safe)."""
    return F.timestamp_add("SECOND", _col(s), epoch_ntz())


def to_epoch_seconds(ts: ColumnOrName) -> Column:
    """Whole seconds from the epoch to a zone-free timestamp read as UTC.

    Built from calendar fields (days since the epoch and the time of day), so
    no session zone and no daylight-saving gap can shift it; Spark's
    ``timestamp_diff`` on zone-free values goes through the session zone.
    """
    c = _col(ts)
    days = F.datediff(F.to_date(c), F.lit(EPOCH.date()))
    return (days.cast("long") * 86_400 + F.hour(c) * 3_600 + F.minute(c) * 60 + F.second(c)).cast("long")


def to_epoch_micros(ts: ColumnOrName) -> Column:
    """Microseconds from the epoch to a zone-free timestamp read as UTC."""
    c = _col(ts)
    fraction = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long") % 1_000_000
    return to_epoch_seconds(c) * 1_000_000 + fraction


def diff_years(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Year boundaries crossed from ``a`` to ``b`` (31 Dec to 1 Jan is 1)."""
    return F.year(_col(b)) - F.year(_col(a))


def diff_months(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Month boundaries crossed from ``a`` to ``b``."""
    return diff_years(a, b) * 12 + F.month(_col(b)) - F.month(_col(a))


def diff_days(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Day boundaries crossed from ``a`` to ``b`` (negative when ``b`` is earlier)."""
    return F.datediff(F.to_date(_col(b)), F.to_date(_col(a)))


def add_calendar(ts: ColumnOrName, years: int = 0, months: int = 0, days: int = 0,
                 hours: int = 0, minutes: int = 0, seconds: int = 0) -> Column:
    """Shift a timestamp by a mixed interval, applied as: total calendar months
    first (a day past the target month's end becomes its last day), then days,
    then the time of day. Zone-free, so no daylight-saving shifts.
    """
    c = _col(ts)
    total_months = years * 12 + months
    if total_months:
        c = F.timestamp_add("MONTH", F.lit(total_months), c)
    if days:
        c = F.timestamp_add("DAY", F.lit(days), c)
    micros = ((hours * 60 + minutes) * 60 + seconds) * 1_000_000
    if micros:
        c = F.timestamp_add("MICROSECOND", F.lit(micros), c)
    return c


def hours_between(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Hours from ``earlier`` to ``later`` as a double, fractions kept."""
    return (to_epoch_micros(later) - to_epoch_micros(earlier)).cast("double") / F.lit(3_600_000_000.0)


def calendar_parts(ts: ColumnOrName) -> dict[str, Column]:
    """Year, quarter, month, day, hour and the ISO 8601 week of a timestamp."""
    c = _col(ts)
    return {
        "year": F.year(c),
        "quarter": F.quarter(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
        "hour": F.hour(c),
        "week_of_year": F.weekofyear(c),
        "week_iso": F.weekofyear(c),
    }
