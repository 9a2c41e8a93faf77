"""Enrichment and filters over the transaction log.

``enrich_log`` parses the wall-clock ``date`` and adds ``ts``, ``day`` and
``time``. The filters take plain values, so they fold into literals that a
Parquet scan (or a log table partitioned by ``day``) can prune on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.timeparse import days_from, folder_day, parse_wall_clock, time_of_day
from paysift.functions.verdicts import is_accepted, is_rejected


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def day_range(start: str | dt.date, end: str | dt.date) -> tuple[dt.date, dt.date]:
    """An inclusive range; a reversed range means its start day alone."""
    start, end = _as_date(start), _as_date(end)
    return start, max(start, end)


def enrich_log(lines: DataFrame) -> DataFrame:
    """Add ``ts`` (TIMESTAMP_NTZ), ``day`` and ``time``; NULL when ``date`` is invalid."""
    ts = parse_wall_clock("date")
    return (
        lines.withColumn("ts", ts)
        .withColumn("day", F.to_date("ts"))
        .withColumn("time", time_of_day("ts"))
    )


def _date_text(day: dt.date) -> str:
    return day.strftime("%Y/%m/%d")


def _text_range(lo: dt.date, hi: dt.date):
    """A filter on the raw ``date`` text implied by ``lo <= day <= hi``.

    Valid dates are zero-padded ``yyyy/MM/dd HH:mm:ss`` text, so the day range
    is a text range. Unlike the parsed day, this predicate reaches the Parquet
    scan, which skips row groups outside it.
    """
    upper = _date_text(hi + dt.timedelta(days=1)) if hi < dt.date.max else "9999/99/99"
    return (F.col("date") >= F.lit(_date_text(lo))) & (F.col("date") < F.lit(upper))


def filter_day(enriched: DataFrame, day: str | dt.date) -> DataFrame:
    """Lines of one calendar day."""
    day = _as_date(day)
    return enriched.where(_text_range(day, day) & (F.col("day") == F.lit(day)))


def filter_from_time(enriched: DataFrame, time: str) -> DataFrame:
    """Lines at or after a ``HH:mm:ss`` time of day, on every day."""
    return enriched.where(F.col("time") >= F.lit(time))


def filter_day_from_time(enriched: DataFrame, day: str | dt.date, time: str) -> DataFrame:
    """The rest of one day from a time of day on; later days excluded."""
    return filter_day(enriched, day).where(F.col("time") >= F.lit(time))


def filter_verdict(enriched: DataFrame, legit: bool) -> DataFrame:
    """Accepted lines (``legit``) or rejected lines; other IsLegit values in neither."""
    return enriched.where(is_accepted() if legit else is_rejected())


def filter_day_range(enriched: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Lines whose day lies in an inclusive range (reversed: start alone)."""
    lo, hi = day_range(start, end)
    return enriched.where(_text_range(lo, hi) & F.col("day").between(F.lit(lo), F.lit(hi)))


def with_folder_day(enriched: DataFrame) -> DataFrame:
    """Add ``folder_day``, the logger's start day named in ``log_file``."""
    return enriched.withColumn("folder_day", folder_day("log_file"))


def with_days_between(df: DataFrame, start: str, end: str, out: str = "days") -> DataFrame:
    """Add the signed number of days from date column ``start`` to ``end``."""
    return df.withColumn(out, days_from(start, end))


def days_between(enriched: DataFrame) -> DataFrame:
    """Signed days from each line's folder day to its event day."""
    return (
        with_folder_day(enriched.where(F.col("day").isNotNull()))
        .select("line_id", "folder_day", "day", days_from("folder_day", "day").alias("days"))
    )


def log_late_lines(enriched: DataFrame) -> DataFrame:
    """Lines filed under a folder day other than their own event day."""
    dated = with_folder_day(enriched.where(F.col("day").isNotNull()))
    return dated.where(F.col("day") != F.col("folder_day")).select(
        "line_id",
        "log_file",
        "day",
        "folder_day",
        days_from("folder_day", "day").alias("lag_days"),
    )
