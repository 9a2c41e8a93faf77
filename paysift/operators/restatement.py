"""What a new daily summary changes in the published one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.operators.joins import broadcast_days
from paysift.schemas import CARD_FIELDS


def changed_days(old: DataFrame, new: DataFrame) -> DataFrame:
    """Every day of summary ``new`` whose row is missing from ``old`` or differs from it.

    ``card_changed`` tells whether the card shown differs; it is NULL, as are the old
    counts, for a day that ``old`` lacks.
    """
    before = old.select("day", F.struct("n_total", "n_accepted", "n_rejected", *CARD_FIELDS).alias("was"))
    both = new.join(broadcast_days(before), "day", "left")
    differs = lambda columns: ~F.struct(*columns).eqNullSafe(F.struct(*[F.col(f"was.{c}").alias(c) for c in columns]))
    known = F.col("was").isNotNull()
    return both.where(~known | differs(["n_total", "n_accepted", "n_rejected", *CARD_FIELDS])).select(
        "day",
        F.col("was.n_total").alias("old_total"),
        F.col("n_total").alias("new_total"),
        F.col("was.n_rejected").alias("old_rejected"),
        F.col("n_rejected").alias("new_rejected"),
        F.when(known, differs(CARD_FIELDS)).alias("card_changed"),
    )
