"""Runs of payments that try one card number with several security codes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paysift.functions.timeparse import wall_seconds
from paysift.functions.verdicts import is_accepted, is_rejected

GAP = dt.timedelta(minutes=10)
MIN_CODES = 3


def card_testing_runs(enriched: DataFrame, gap: dt.timedelta = GAP, min_codes: int = MIN_CODES) -> DataFrame:
    """Runs of lines with one card number, each at most ``gap`` after the one before,
    that hold at least ``min_codes`` security codes.

    Lines of one number within the same stretch of ``gap`` always belong to one run, so
    they are first aggregated by stretch. Only these aggregates are put in order, which
    keeps a number on a large part of all lines from filling one task.
    """
    stretches = (
        enriched.where(F.col("ts").isNotNull() & F.col("number").isNotNull())
        .groupBy("number", F.floor(wall_seconds("ts") / int(gap.total_seconds())).alias("stretch"))
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(is_rejected()).alias("n_rejected"),
            F.collect_set("CVC").alias("codes"),
            F.min(F.when(is_accepted(), F.col("ts"))).alias("accepted_ts"),
        )
    )
    in_order = Window.partitionBy("number").orderBy("stretch")
    begins = F.coalesce(F.col("start_ts") - F.lag("end_ts").over(in_order) > F.lit(gap), F.lit(True))
    runs = (
        stretches.withColumn("begins", begins.cast("int"))
        .withColumn("run", F.sum("begins").over(in_order))
        .groupBy("number", "run")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_rejected").alias("n_rejected"),
            F.size(F.array_distinct(F.flatten(F.collect_list("codes")))).cast("bigint").alias("n_codes"),
            F.min("accepted_ts").alias("accepted_ts"),
        )
    )
    return runs.where(F.col("n_codes") >= min_codes).drop("run")
