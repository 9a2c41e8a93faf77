"""How many cards come back in later weeks, from one small stored summary per week.

A summary is a theta sketch of the card numbers: at most half a megabyte, exact up to 65,536
numbers, and within about 1% beyond. Sketches can be merged and intersected, so new lines
renew only the summaries of their own weeks, and comparing weeks never reads the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators.incremental import read_table_or_none
from paysift.operators.joins import shuffle_ready

LOG2_ENTRIES = 16


def week_sketches(enriched: DataFrame) -> DataFrame:
    """One sketch of card numbers per week, named by its Monday."""
    used = enriched.where(F.col("day").isNotNull() & F.col("number").isNotNull())
    return used.groupBy(F.date_trunc("week", "day").cast("date").alias("week")).agg(
        F.theta_sketch_agg("number", LOG2_ENTRIES).alias("cards")
    )


def renew_weeks(spark: SparkSession, enriched: DataFrame, path: str) -> DataFrame:
    """Add log lines to the summaries stored at ``path``; lines added twice change nothing."""
    fresh, stored = week_sketches(enriched), read_table_or_none(spark, path)
    if stored is not None:
        before = stored.select(F.col("week").cast("date").alias("week"), F.col("cards").alias("known"))
        merged = F.when(F.col("known").isNull(), F.col("cards")).otherwise(F.theta_union("cards", "known", LOG2_ENTRIES))
        fresh = shuffle_ready(fresh.join(before, "week", "left").select("week", merged.alias("cards")))
    fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("week").parquet(path)
    return spark.read.schema("cards binary, week date").parquet(path)


def returning_cards(sketches: DataFrame) -> DataFrame:
    """Per pair of weeks: cards of ``week``, and how many of them were used in ``later_week`` too."""
    weeks = sketches.agg(F.array_sort(F.collect_set("week")).alias("weeks")).select(F.explode("weeks").alias("week"), "weeks")
    pairs = weeks.select("week", F.explode(F.filter("weeks", lambda w: w > F.col("week"))).alias("later_week"))
    later = sketches.select(F.col("week").alias("later_week"), F.col("cards").alias("later_cards"))
    both = pairs.join(sketches.select("week", "cards"), "week").join(later, "later_week")
    return both.select(
        "week",
        "later_week",
        F.theta_sketch_estimate("cards").alias("n_cards"),
        F.theta_sketch_estimate(F.theta_intersection("cards", "later_cards")).alias("n_returned"),
    )
