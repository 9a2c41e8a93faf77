"""Counts for every drill-down by day, country, terminal and reason, without small groups.

A group can only be large if each of its values is frequent by itself. So lines are counted
once per combination of all four, each value is marked as frequent or not, and a combination
is only expanded to the subsets whose values are all frequent. Values that rarely occur, such
as most terminals, then never reach the second shuffle but as part of the others' counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.verdicts import is_rejected
from paysift.operators.joins import shuffle_ready

DIMENSIONS = ("day", "country", "ID", "reason")
MIN_COUNT = 20


def verdict_cube(enriched: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Lines (``n``) and rejected lines per combination of values shared by at least ``min_count`` lines.

    ``level`` names the dimensions of a row, joined by commas. Others are NULL; inside a
    level NULL is a value like any other.
    """
    dated = enriched.where(F.col("day").isNotNull())
    finest = dated.groupBy(*DIMENSIONS).agg(F.count(F.lit(1)).alias("n"), F.count_if(is_rejected()).alias("n_rejected"))
    finest = shuffle_ready(finest)
    marked = finest.withColumn("frequent", F.lit(0))
    for k, name in enumerate(DIMENSIONS):
        values = finest.groupBy(F.col(name).alias("_value")).agg(F.sum("n").alias("_lines")).where(F.col("_lines") >= min_count)
        marked = marked.join(values, F.col(name).eqNullSafe(F.col("_value")), "left")
        marked = marked.withColumn("frequent", F.col("frequent") + F.when(F.col("_lines").isNotNull(), 1 << k).otherwise(0)).drop("_value", "_lines")
    levels = F.array(*map(F.lit, range(1 << len(DIMENSIONS))))
    level = F.explode(F.filter(levels, lambda x: x.bitwiseAND(F.col("frequent")) == x))
    expanded = marked.withColumn("_level", level)
    inside = [F.col("_level").bitwiseAND(1 << k) != 0 for k in range(len(DIMENSIONS))]
    keys = [F.when(used, F.col(name)).alias(name) for used, name in zip(inside, DIMENSIONS)]
    counted = expanded.select("_level", *keys, "n", "n_rejected").groupBy("_level", *DIMENSIONS)
    counted = counted.agg(F.sum("n").alias("n"), F.sum("n_rejected").alias("n_rejected")).where(F.col("n") >= min_count)
    names = [",".join(d for k, d in enumerate(DIMENSIONS) if x >> k & 1) for x in range(1 << len(DIMENSIONS))]
    named = reduce(lambda done, x: done.when(F.col("_level") == x, names[x]), range(1, len(names)), F.when(F.col("_level") == 0, names[0]))
    return counted.select(named.alias("level"), *DIMENSIONS, "n", "n_rejected")
