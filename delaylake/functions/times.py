"""Date and time arithmetic on ``timestamp_ntz`` columns.

``date_trunc``, ``timestampdiff`` and ``date_format`` convert through the session time zone and shift
timestamps that fall in a daylight-saving gap. These helpers do not: every day has 24 hours.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
EPOCH = datetime(1970, 1, 1)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d(?::\d\d(?:\.\d+)?)?"
_ZONE = r"Z|[+-]\d\d(?::?\d\d)?"
_ISO_TIME = rf"\A({_DATE}(?:\z|[ T]{_TIME}))(?:{_ZONE})?\z"


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal, or null for None."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO date or timestamp; null if invalid. A time zone suffix is dropped, not applied."""
    return F.regexp_extract(text, _ISO_TIME, 1).try_cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional number of hours from ``start`` to ``end``."""
    return micros_between(start, end) / MICROS_PER_HOUR


def add_hours(timestamp: Column, hours: int | Column) -> Column:
    """Add a whole number of hours to ``timestamp``."""
    return timestamp + F.make_dt_interval(hours=F.lit(hours).cast("int"))


def epoch_hour(timestamp: Column) -> Column:
    """Return the number of hours from the Unix epoch to ``timestamp``, rounded down."""
    return F.unix_date(timestamp.cast("date")).cast("bigint") * 24 + F.hour(timestamp)


def epoch_period(timestamp: Column, hours: int) -> Column:
    """Return the index of the epoch-aligned bucket of ``hours`` hours that contains ``timestamp``."""
    return F.floor(epoch_hour(timestamp) / hours)


def hours_crossed(start: Column, end: Column) -> Column:
    """Count the hour boundaries crossed: 08:59 to 09:01 is 1, while 09:01 to 09:59 is 0."""
    return epoch_hour(end) - epoch_hour(start)


def calendar_days_between(start: Column, end: Column) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(end.cast("date"), start.cast("date")).cast("bigint")


def month_label(timestamp: Column) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return F.substring_index(timestamp.cast("date").cast("string"), "-", 2)
