"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.session import shared_dir


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The side is computed once, into a checkpoint that is then counted and joined.
    A larger side is returned unmarked, so Spark plans a shuffle join.
    """
    side = shuffle_ready(df)
    return F.broadcast(side) if side.count() <= max_rows else side


def shuffle_ready(df: DataFrame) -> DataFrame:
    """Materialize a join side that will be shuffled (checkpoint, shared folder).

    Adaptive skew-join handling splits a hot key only when each side of the
    sort-merge join is a plain shuffle; a side that comes straight out of an
    aggregation reuses that aggregation's partitioning and hides the skew.
    Reading the side back from a checkpoint gives the join its own shuffle.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def broadcast_days(days: DataFrame) -> DataFrame:
    """Broadcast a table keyed by calendar day (one row per day).

    Days come from text with a four-digit year, so there are at most 10,000 * 366.

    Joining a large table to per-day values by hash-partitioning on ``day``
    would send each day to one task; broadcasting the per-day side keeps the
    large side where it is.
    """
    return F.broadcast(days)
