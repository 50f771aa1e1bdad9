"""Time expressions that do not depend on the session time zone.

Instants (``timestamp``) are turned into wall-clock values of an explicit zone
before any calendar part is taken, so a job gives the same dates whatever
``spark.sql.session.timeZone`` the caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_ZONE = "Europe/Tallinn"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(ts, zone: str = "UTC") -> Column:
    """The wall-clock time (``timestamp_ntz``) of instant ``ts`` in ``zone``."""
    return F.convert_timezone(None, F.lit(zone), _col(ts).cast("timestamp_ntz"))


def instant_of(ts_ntz, zone: str) -> Column:
    """The instant at which clocks in ``zone`` show a wall-clock time."""
    c = _col(ts_ntz)
    seconds = F.date_format(c, "s.SSSSSS").cast("decimal(16,6)")
    return F.make_timestamp(F.year(c), F.month(c), F.day(c), F.hour(c), F.minute(c), seconds, F.lit(zone))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(wall_clock(ts, "UTC"))


def utc_hour(ts) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.hour(wall_clock(ts, "UTC"))


def local_date(ts, zone: str = BUSINESS_ZONE) -> Column:
    """Business date of an instant in ``zone`` (Tallinn by default)."""
    return F.to_date(wall_clock(ts, zone))


def hour_of(ts_ntz) -> Column:
    """Hour of a wall-clock timestamp."""
    return F.hour(_col(ts_ntz))


def month_start(d) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def seconds_between(start, end) -> Column:
    """Seconds from ``start`` to ``end`` with fraction, as double."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(1_000_000.0)


def epoch_bin(ts, seconds: int) -> Column:
    """Start of the ``seconds``-long bin holding instant ``ts``, on the grid anchored at the epoch."""
    us = F.unix_micros(_col(ts))
    size = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(us - F.pmod(us, size))
