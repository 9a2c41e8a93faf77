"""The most-rejected holders of any day range, from one small stored summary per day.

A day's summary tracks up to ``TRACKED_NAMES`` frequent names. Summaries of several days are
merged when a range is asked for, so a long range costs no more than its number of days, and
the log isn't read. Counts are exact while a range has no more names than are tracked.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.verdicts import is_rejected
from paysift.operators.transactions import day_range

TRACKED_NAMES = 10_000
# A summary has room for a power of two, of which three quarters are used; this bounds its error.
_ERROR_SHARE = 3.5 / 2 ** math.ceil(math.log2(TRACKED_NAMES / 0.75))


def frequent_names(enriched: DataFrame) -> DataFrame:
    """Per day: ``n`` rejected lines, and a summary of their holders' ``names``."""
    rejected = enriched.where(F.col("day").isNotNull() & is_rejected())
    return rejected.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k_accumulate(name, {TRACKED_NAMES})").alias("names")
    )


def top_names(summaries: DataFrame, start: str | dt.date, end: str | dt.date, k: int) -> DataFrame:
    """The ``k`` names with the most rejections in an inclusive day range.

    ``n_rejected`` is off by at most ``max_error``. NULL is a name like any other.
    """
    low, high = day_range(start, end)
    inside = summaries.where(F.col("day").between(F.lit(low), F.lit(high)))
    merged = inside.groupBy(F.lit(1).alias("range")).agg(  # a group, so that a range without days has no row
        F.sum("n").alias("n"), F.expr(f"approx_top_k_combine(names, {TRACKED_NAMES})").alias("names")
    )
    found = merged.select("n", F.expr(f"inline(approx_top_k_estimate(names, {k}))").alias("name", "n_rejected"))
    return found.select("name", "n_rejected", F.ceil(F.col("n") * F.lit(_ERROR_SHARE)).alias("max_error"))
