"""Strict, zone-free parsing of the log's wall-clock text.

The ``date`` field is local wall-clock time with no zone. Parsing it into a
zoned timestamp would let daylight-saving gaps move 02:30 to 03:30, so it is
parsed into ``TIMESTAMP_NTZ`` from its digits: the text must match the format
exactly, and an impossible date (Feb 30, hour 24, second 60) gives NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy/MM/dd HH:mm:ss with every field range-checked except day-of-month,
# which try_make_timestamp_ntz validates against the month.
_WALL_CLOCK = r"^(\d{4})/(0[1-9]|1[0-2])/(\d{2}) ([01]\d|2[0-3]):([0-5]\d):([0-5]\d)\z"

# A yyyy-MM-dd date as one path segment of a log file name.
_FOLDER_DAY = r"(?:^|/)(\d{4})-(\d{2})-(\d{2})(?:/|$)"


def _digits(text: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(text, pattern, group).try_cast("int")


def parse_wall_clock(text: Column | str) -> Column:
    """``yyyy/MM/dd HH:mm:ss`` text to TIMESTAMP_NTZ, NULL unless exact and real.

    One anchored regex validates the layout and ranges; the fixed positions are
    then read with ``substring``, which is far cheaper than one regex per field.
    """
    text = F.col(text) if isinstance(text, str) else text
    parts = [(1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)]
    ts = F.try_make_timestamp_ntz(
        *[F.substring(text, pos, length).try_cast("int") for pos, length in parts]
    )
    return F.when(text.rlike(_WALL_CLOCK), ts)


def parse_day(text: Column | str) -> Column:
    """Calendar day of the wall-clock text, NULL when it does not parse."""
    return F.to_date(parse_wall_clock(text))


def time_of_day(ts: Column | str) -> Column:
    """``HH:mm:ss`` text of a TIMESTAMP_NTZ; compares correctly as text.

    Taken from the value's own text form: ``date_format`` would pass through
    the session time zone and turn a wall-clock 02:30 that a daylight-saving
    jump skips into 03:30.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.substring(ts.cast("timestamp_ntz").cast("string"), 12, 8)


def wall_seconds(ts: str) -> Column:
    """Seconds of wall-clock time since 1970, whatever the session time zone."""
    day = F.datediff(F.to_date(ts), F.lit(dt.date(1970, 1, 1))).cast("bigint")
    return day * 86_400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts).cast("int")


def folder_day(path: Column | str) -> Column:
    """The ``yyyy-MM-dd`` path segment of a log file name, as a DATE."""
    path = F.col(path) if isinstance(path, str) else path
    ts = F.try_make_timestamp_ntz(
        _digits(path, _FOLDER_DAY, 1),
        _digits(path, _FOLDER_DAY, 2),
        _digits(path, _FOLDER_DAY, 3),
        F.lit(0),
        F.lit(0),
        F.lit(0),
    )
    return F.to_date(ts)


def days_from(start: Column | str, end: Column | str) -> Column:
    """Signed whole days from ``start`` to ``end`` (negative when end is earlier)."""
    return F.datediff(end, start)


def wall_clock_text(ts: Column | str) -> Column:
    """A timestamp as ``yyyy/MM/dd HH:mm:ss`` wall-clock text.

    A TIMESTAMP_NTZ is written as it is; a zoned TIMESTAMP as its wall clock
    in the session zone. Built from the NTZ value's text form, so no zone
    conversion can move a wall-clock time that a daylight-saving jump skips.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    text = ts.cast("timestamp_ntz").cast("string")
    return F.concat(F.translate(F.substring(text, 1, 10), "-", "/"), F.lit(" "), F.substring(text, 12, 8))
