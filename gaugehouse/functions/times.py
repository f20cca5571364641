"""Time arithmetic on epoch microseconds, so results are independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_LOCAL_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} (?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def to_micros(duration: timedelta) -> int:
    return duration // MICROSECOND


def from_micros(epoch_micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=epoch_micros)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are rejected because they are host-dependent."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} needs a time zone")
    return dt.astimezone(UTC)


def to_timestamp_column(
    ts: datetime | Column, offset: timedelta = timedelta()
) -> Column:
    """Add an offset to a datetime or a column like ``current_timestamp()``, returning a column."""
    return (
        add_duration(ts, offset)
        if isinstance(ts, Column)
        else F.lit(to_utc(ts) + offset)
    )


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Add an exact duration. Adding an interval would apply the session time zone's DST rules."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def floor_div_duration(micros: Column, duration: timedelta) -> Column:
    """Divide microseconds by a duration, rounding toward negative infinity."""
    return F.call_function(
        "div", micros - F.pmod(micros, to_micros(duration)), F.lit(to_micros(duration))
    )


def floor_to(ts: Column | str, interval: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``interval`` since the epoch."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(epoch_micros - F.pmod(epoch_micros, to_micros(interval)))


def ceil_to(ts: Column | str, interval: timedelta) -> Column:
    """Round a timestamp up to a multiple of ``interval`` since the epoch."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(epoch_micros + F.pmod(-epoch_micros, to_micros(interval)))


def utc_date(ts: Column | str) -> Column:
    return F.date_from_unix_date(floor_div_duration(F.unix_micros(ts), DAY).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    return F.timestamp_micros(F.unix_date(day) * to_micros(DAY))


def local_date(ts: Column | str, zone: str) -> Column:
    """Return the timestamp's date in the given time zone."""
    return utc_date(F.from_utc_timestamp(ts, zone))


def local_midnight(day: Column | str, zone: str) -> Column:
    """Return the timestamp at which the date starts in the given time zone."""
    return F.to_utc_timestamp(utc_midnight(day), zone)


def micros_to_timestamp_ntz(epoch_micros: Column) -> Column:
    """Convert epoch microseconds to a ``timestamp_ntz``."""
    return F.timestamp_add(
        "MICROSECOND", epoch_micros, F.lit("1970-01-01").cast("timestamp_ntz")
    )


def timestamp_ntz_to_micros(ts_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch microseconds; inverse of ``micros_to_timestamp_ntz``."""
    return F.timestamp_diff("MICROSECOND", micros_to_timestamp_ntz(F.lit(0)), ts_ntz)


def to_local_timestamp(ts: Column | str, zone: str) -> Column:
    """Convert a timestamp to wall-clock time in the given time zone, as a ``timestamp_ntz``."""
    return micros_to_timestamp_ntz(F.unix_micros(F.from_utc_timestamp(ts, zone)))


def parse_local_timestamp(text: Column, zone: str) -> Column:
    """Parse text like ``2025-7-18 21:30:00`` as local time in ``zone``; null if invalid."""
    as_if_utc = F.concat(
        F.regexp_substr(text, F.lit(_LOCAL_TIMESTAMP_PATTERN)), F.lit("Z")
    )
    return F.to_utc_timestamp(as_if_utc.try_cast("timestamp"), zone)


def timestamp_sequence(
    start: Column | str, end: Column | str, step: timedelta
) -> Column:
    """Return timestamps from ``start`` through ``end`` by ``step``. Requires ``start <= end``."""
    epoch_micros = F.sequence(
        F.unix_micros(start), F.unix_micros(end), F.lit(to_micros(step))
    )
    return F.transform(epoch_micros, lambda micros: F.timestamp_micros(micros))
