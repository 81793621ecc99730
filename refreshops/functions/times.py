"""Arithmetic on ``timestamp_ntz`` columns that store UTC.

Functions such as ``date_trunc`` and ``timestampdiff`` convert through the session time zone and
give wrong results around DST transitions. This module uses interval arithmetic to avoid that.
"""

from datetime import datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    when,
)

from refreshops.functions import ColumnOrName, column
from refreshops.settings import CYCLE_START_OFFSET

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Maps time zone names used by SQL databases to their IANA equivalents.
ZONE_ALIASES = {
    "Central European Standard Time": "Europe/Warsaw",
    "Tokyo Standard Time": "Asia/Tokyo",
}

_EPOCH = datetime(1970, 1, 1)
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"


def as_utc(value: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def timestamp_ntz_lit(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. It does not enable data skipping; see ``sources.run_log``."""
    return expr(f"TIMESTAMP_NTZ '{as_utc(value).isoformat()}'")


def units_between(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the number of whole units from ``start`` to ``end``, truncated towards zero."""
    return call_function("div", column(end) - column(start), lit(unit))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact duration from ``start`` to ``end`` in microseconds."""
    return units_between(start, end, MICROSECOND)


def next_tick_index(origin: datetime, at: ColumnOrName, step: timedelta) -> Column:
    """Return the smallest index ``i >= 0`` such that ``origin + i * step >= at``."""
    tick_index = units_between(
        timestamp_ntz_lit(as_utc(origin) - step + MICROSECOND), at, step
    )
    return when(tick_index < 0, 0).otherwise(tick_index)


def floor_time(at: ColumnOrName, unit: timedelta) -> Column:
    """Round ``at`` down to the start of its second, minute or other ``unit``."""
    remainder = pmod(
        micros_between(timestamp_ntz_lit(_EPOCH), at), lit(unit // MICROSECOND)
    )
    return column(at) - remainder * lit(MICROSECOND)


def nearest_second(at: ColumnOrName) -> Column:
    """Round to the nearest second, using half-up rounding."""
    return floor_time(column(at) + SECOND / 2, SECOND)


def boundaries_crossed(
    start: ColumnOrName, end: ColumnOrName, unit: timedelta
) -> Column:
    """Count unit boundaries between timestamps, e.g. 0.9 s to 1.1 s crosses one second boundary."""
    return units_between(floor_time(start, unit), floor_time(end, unit), unit)


def to_utc_ntz(instant: ColumnOrName) -> Column:
    """Convert a ``timestamp`` column to a ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_lit(_EPOCH) + unix_micros(instant) * lit(MICROSECOND)


def to_local_time(at: ColumnOrName, zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``zone``, accounting for DST.

    ``convert_timezone`` is equivalent but half as fast, as it looks up both zones for every row.
    """
    instant = timestamp_micros(micros_between(timestamp_ntz_lit(_EPOCH), at))
    return to_utc_ntz(from_utc_timestamp(instant, ZONE_ALIASES.get(zone, zone)))


def extract_date(at: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return column(at).cast("date")


def cycle_start(at: ColumnOrName) -> Column:
    """Return the latest daily cycle start at or before ``at``."""
    return (
        extract_date(column(at) - CYCLE_START_OFFSET).cast("timestamp_ntz")
        + CYCLE_START_OFFSET
    )


def default_cutoff(at: ColumnOrName) -> Column:
    """Return the cutoff used when there is no override: the previous day's cycle start."""
    return extract_date(at).cast("timestamp_ntz") + (CYCLE_START_OFFSET - DAY)


def default_cutoff_at(as_of: datetime) -> datetime:
    """Compute ``default_cutoff`` for a Python datetime."""
    return datetime.combine(as_utc(as_of).date(), time()) + (CYCLE_START_OFFSET - DAY)


def iso_date(text: ColumnOrName) -> Column:
    """Parse a ``YYYY-MM-DD`` date, returning null if invalid."""
    value = column(text)
    return when(value.rlike(rf"\A{_ISO_DATE}\z"), value.try_cast("date"))


def service_time(text: ColumnOrName) -> Column:
    """Parse a service-format UTC timestamp, truncated to microseconds; return null if invalid."""
    value = column(text)
    matches_format = value.rlike(rf"\A{_ISO_DATE}T\d\d:\d\d:\d\d(\.\d{{1,7}})?Z?\z")
    return when(matches_format, value.try_cast("timestamp_ntz"))
