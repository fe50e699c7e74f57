"""Date and wall-clock time helpers.

Feeds contain local times with no time zone. These helpers use ``timestamp_ntz`` and avoid Spark functions
that depend on the session time zone, so a daylight-saving gap never shifts a ping's timestamp.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    pmod,
    replace,
    substring,
    substring_index,
    when,
)

from stopwise.functions.columns import ColumnOrName, as_column

Day = date | str

SECONDS_PER_DAY = 86_400

# GPS units use dd/MM/yyyy HH:mm:ss; timetables use HH:mm.
PING_TIME_PATTERN = r"^\d\d/\d\d/(?!0000)\d{4} [0-2]\d:[0-5]\d:[0-5]\d\z"
SCHEDULED_TIME_PATTERN = r"^([01]\d|2[0-3]):[0-5]\d\z"


def as_date(day: Day) -> date:
    """Convert an ISO date string to a date. Dates are returned unchanged."""
    return date.fromisoformat(day) if isinstance(day, str) else day


def in_date_range(
    column: ColumnOrName, start: Day | None = None, end: Day | None = None
) -> Column:
    """Return true for dates from ``start`` to ``end``, inclusive. ``None`` leaves that side unbounded."""
    condition = lit(True)
    if start is not None:
        condition &= as_column(column) >= lit(as_date(start))
    if end is not None:
        condition &= as_column(column) <= lit(as_date(end))
    return condition


def extract_file_date(path: ColumnOrName) -> Column:
    """Extract the date prefix from a ``YYYY_MM_DD_<feed>`` file name, at any directory depth."""
    base_name = substring_index(path, "/", -1)
    return replace(substring(base_name, 1, 10), lit("_"), lit("-")).try_cast("date")


def extract_ping_date_string(text: ColumnOrName) -> Column:
    """Reformat ``dd/MM/yyyy ...`` as an unvalidated ISO date string. Much cheaper than parsing, and sorts the same."""
    text = as_column(text)
    return concat_ws("-", text.substr(7, 4), text.substr(4, 2), text.substr(1, 2))


def parse_ping_time(text: ColumnOrName) -> Column:
    """Parse a strict ``dd/MM/yyyy HH:mm:ss`` timestamp, returning null if it is malformed or invalid."""
    text = as_column(text)
    iso_date = extract_ping_date_string(text)
    return when(
        text.rlike(PING_TIME_PATTERN),
        concat(iso_date, text.substr(11, 9)).try_cast("timestamp_ntz"),
    )


def is_valid_scheduled_time(text: ColumnOrName) -> Column:
    """Return true for ``HH:mm`` strings from 00:00 to 23:59."""
    return as_column(text).rlike(SCHEDULED_TIME_PATTERN)


def scheduled_minute_of_day(text: ColumnOrName) -> Column:
    """Convert a valid ``HH:mm`` string to minutes since midnight."""
    return substring(text, 1, 2).try_cast("int") * 60 + substring(text, 4, 2).try_cast(
        "int"
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("long")


def second_of_day(ts: ColumnOrName) -> Column:
    """Return the number of seconds since midnight."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return pmod(seconds_between(epoch, ts), lit(SECONDS_PER_DAY)).cast("int")


def timestamp_at_second(day: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Return the timestamp ``seconds`` after the start of ``day``."""
    return as_column(day).cast("timestamp_ntz") + as_column(seconds).cast(
        "interval second"
    )


def time_text(ts: ColumnOrName) -> Column:
    """Format the time of day as ``HH:mm:ss``."""
    return substring(as_column(ts).cast("string"), 12, 8)
