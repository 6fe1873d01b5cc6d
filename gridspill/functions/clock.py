"""Timestamp arithmetic, parsing and time zone conversion.

``date_trunc``, ``hour`` and interval arithmetic all use the session time zone, and give wrong results around DST
transitions unless it is UTC. These helpers use epoch values instead, so results are the same in any session.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    get_json_object,
    lit,
    pmod,
    regexp_extract,
    sequence,
    substring,
    timestamp_micros,
    timestamp_seconds,
    to_json,
    transform,
    trunc,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from gridspill.defaults import LOCAL_TIMEZONE

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_HOUR = SECONDS_PER_HOUR * 1_000_000

# A time zone name, or a column of per-row time zone names.
Zone = str | Column

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Regex fragments for the accepted timestamp formats. The cast validates the date and time values.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"


def utc_midnight(day: date) -> datetime:
    """Return midnight UTC on ``day``, which is that day's forecast origin."""
    return datetime.combine(day, time(), UTC)


def from_micros(micros: int) -> datetime:
    """Convert epoch microseconds (``unix_micros``) to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return floor(unix_seconds(timestamp) / SECONDS_PER_HOUR)


def epoch_hour_to_timestamp(hour_index: Column) -> Column:
    """Return the start timestamp of the given epoch hour."""
    return timestamp_seconds(hour_index * SECONDS_PER_HOUR)


def floor_to_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the start of its UTC hour."""
    return epoch_hour_to_timestamp(epoch_hour(timestamp))


def is_whole_hour(timestamp: Column | str) -> Column:
    """Return whether the timestamp falls exactly on a UTC hour boundary."""
    return unix_micros(timestamp) % MICROS_PER_HOUR == 0


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours to the timestamp, regardless of DST transitions."""
    return timestamp_micros(unix_micros(timestamp) + hours * MICROS_PER_HOUR)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the fractional hours elapsed from ``start`` to ``end``."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_HOUR


def hourly_sequence(origin: datetime, n_hours: int) -> Column:
    """Return an array of ``n_hours`` hourly timestamps starting at ``origin``."""
    return transform(
        sequence(lit(0), lit(n_hours - 1)),
        lambda offset: add_hours(lit(origin), offset),
    )


def within_hours(timestamp: Column, origin: datetime, n_hours: int) -> Column:
    """Return whether the timestamp is in the half-open interval ``[origin, origin + n_hours)``."""
    return (timestamp >= lit(origin)) & (timestamp < add_hours(lit(origin), n_hours))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of the timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour_of_day(timestamp: Column | str) -> Column:
    """Return the UTC hour of the timestamp (0-23)."""
    return pmod(epoch_hour(timestamp), lit(24)).cast("int")


def local_date(timestamp: Column | str, zone: Zone = LOCAL_TIMEZONE) -> Column:
    """Return the local date of the timestamp."""
    return utc_date(from_utc_timestamp(timestamp, zone))


def local_hour(timestamp: Column | str, zone: Zone = LOCAL_TIMEZONE) -> Column:
    """Return the local hour of the timestamp (0-23)."""
    return utc_hour_of_day(from_utc_timestamp(timestamp, zone))


def local_month(timestamp: Column | str, zone: Zone = LOCAL_TIMEZONE) -> Column:
    """Return the first day of the timestamp's month in local time."""
    return trunc(local_date(timestamp, zone), "month")


def is_weekend(day: Column) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return weekday(day) >= 5


def format_local(
    timestamp: Column | str, pattern: str, zone: Zone = LOCAL_TIMEZONE
) -> Column:
    """Format the timestamp in local time. Uses ``to_json``, the only formatter that accepts an explicit time zone."""
    if isinstance(zone, Column):
        timestamp = from_utc_timestamp(timestamp, zone)
        zone = "UTC"
    json_array = to_json(
        array(timestamp), {"timestampFormat": pattern, "timeZone": zone}
    )
    return get_json_object(json_array, "$[0]")


def zone_label(timestamp: Column | str, zone: Zone = LOCAL_TIMEZONE) -> Column:
    """Return the time zone abbreviation (e.g. ``PDT``), or the zone name if ``zone`` is a column."""
    return zone if isinstance(zone, Column) else format_local(timestamp, "z", zone)


def parse_utc_minute(text: Column) -> Column:
    """Parse a string like ``2026-03-29T00:00`` as UTC; null for other formats or invalid times."""
    return when(
        text.rlike(rf"\A{_DATE}T\d\d:\d\d\z"),
        timestamp_seconds(parse_naive_epoch_seconds(text)),
    )


def parse_offset_time(text: Column) -> Column:
    """Read ``2026-03-08 03:00:00-07:00`` by its own offset; null for any other shape or an impossible time."""
    epoch_seconds = parse_naive_epoch_seconds(substring(text, 1, 19)) - _offset_seconds(
        substring(text, 20, 6)
    )
    return when(
        text.rlike(rf"\A{_DATE} \d\d:\d\d:\d\d{_OFFSET}\z"),
        timestamp_seconds(epoch_seconds),
    )


def parse_iso_time(text: Column) -> Column:
    """Parse a string like ``2026-03-08T03:00`` with optional seconds and optional ``Z`` or offset (default UTC)."""
    pattern = rf"\A({_DATE}T\d\d:\d\d(?::\d\d)?)(?:Z|({_OFFSET}))?\z"
    offset = regexp_extract(text, pattern, 2)
    offset_seconds = when(offset != "", _offset_seconds(offset)).otherwise(0)
    return when(
        text.rlike(pattern),
        timestamp_seconds(
            parse_naive_epoch_seconds(regexp_extract(text, pattern, 1)) - offset_seconds
        ),
    )


def parse_naive_epoch_seconds(text: Column) -> Column:
    """Parse a timezone-naive timestamp string to epoch seconds, or null if it is invalid."""
    return (
        text.try_cast("timestamp_ntz") - lit("1970-01-01").cast("timestamp_ntz")
    ).cast("long")


def _offset_seconds(offset: Column) -> Column:
    """Convert a ``+HH:MM`` or ``-HH:MM`` offset to seconds east of UTC."""
    minutes = substring(offset, 2, 2).try_cast("int") * 60 + substring(
        offset, 5, 2
    ).try_cast("int")
    return when(offset.startswith("-"), -60).otherwise(60) * minutes
