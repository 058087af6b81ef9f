"""Date and time arithmetic that is independent of the session time zone.

Durations are in microseconds. Arguments named ``time`` are column names or SQL expressions.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Stations are scheduled to report once per slot.
SLOT = 10 * MINUTE

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(instant: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC."""
    return (
        instant.replace(tzinfo=UTC)
        if instant.tzinfo is None
        else instant.astimezone(UTC)
    )


def micros(span: timedelta) -> int:
    """Convert a timedelta to microseconds."""
    return span // timedelta(microseconds=1)


def from_micros(epoch_micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=epoch_micros)


def literal(instant: datetime) -> Column:
    """Convert a datetime to a timestamp literal. Naive datetimes are treated as UTC."""
    return F.timestamp_micros(
        F.lit((as_utc(instant) - _EPOCH) // timedelta(microseconds=1))
    )


def floor_time_sql(time: str, span: int) -> str:
    """Return the SQL expression for :func:`floor_time`."""
    return f"timestamp_micros(unix_micros({time}) - pmod(unix_micros({time}), {span}))"


def floor_time(time: str, span: int) -> Column:
    """Round ``time`` down to the start of its UTC period of length ``span``."""
    return F.expr(floor_time_sql(time, span))


def _period_index_sql(time: str, span: int) -> str:
    return f"(unix_micros({time}) - pmod(unix_micros({time}), {span})) div {span}"


def period_index(time: str, span: int) -> Column:
    """Return the number of whole periods of length ``span`` from the epoch to ``time``."""
    return F.expr(_period_index_sql(time, span))


def shift_time(time: str, span: int) -> Column:
    """Shift ``time`` by ``span`` elapsed microseconds, which may be negative."""
    return F.expr(f"timestamp_micros(unix_micros({time}) + {span})")


def elapsed_micros(start: str, end: str) -> Column:
    """Return the microseconds elapsed from ``start`` to ``end``."""
    return F.expr(f"unix_micros({end}) - unix_micros({start})")


def utc_date_sql(time: str) -> str:
    """Return the SQL expression for :func:`utc_date`."""
    return f"date_from_unix_date(int({_period_index_sql(time, DAY)}))"


def utc_date(time: str) -> Column:
    """Return the UTC calendar date of ``time``."""
    return F.expr(utc_date_sql(time))


def period_start_sql(time: str, grain: str, zone: str = "UTC") -> str:
    """Return the SQL expression for :func:`period_start`."""
    local_time = time if zone == "UTC" else f"from_utc_timestamp({time}, {zone!r})"
    if grain == "hour":
        return f"timestamp_micros(unix_micros({time}) - pmod(unix_micros({local_time}), {HOUR}))"
    if grain == "day":
        start = floor_time_sql(local_time, DAY)
    elif grain in ("week", "month"):
        start = f"timestamp_micros(unix_date(trunc({utc_date_sql(local_time)}, '{grain}')) * {DAY})"
    else:
        raise ValueError(f"grain must be hour, day, week or month, not {grain!r}")
    return start if zone == "UTC" else f"to_utc_timestamp({start}, {zone!r})"


def period_start(time: str, grain: str, zone: str = "UTC") -> Column:
    """Truncate ``time`` to the start of its hour, day, week or month in ``zone``.

    Weeks start on Monday. An hour repeated by a DST transition counts as two distinct hours.
    """
    return F.expr(period_start_sql(time, grain, zone))
