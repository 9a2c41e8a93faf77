"""Mixing sources to target weights by systematic sampling.

A source's documents all have the same expected number of copies: its target divided
by its size. Laid end to end, these expectations make a ruler; with one random offset
per source, a document is taken once for every whole number that its stretch crosses.
That is its expected number, rounded up or down, and the documents lie in order of
size, so that long and short ones are taken evenly and the total comes near the target.

The ruler needs each document's place within its source. The rows are range-partitioned
by source and size, so a large source covers many partitions, and only one count per
source and partition is summed up.

Edge cases: a null text has size 0. A null source is a source of its own, the last.
Repeated rows are documents of their own. If no text has words, all targets are 0 and
nothing is taken. Existing columns with the names in ``ADDED_COLUMNS`` are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.llm.tables import write_once

WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
SEED = 17
ADDED_COLUMNS = ("size", "source_size", "target", "copies")


def word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to a table with one row per source (``source``, ``source_size``).

    Sources in order take the weights in turn. All targets add up to the total size;
    none exceeds ``max_copies`` times its source, and what one can't take goes to the
    others by weight. So a target is the lesser of its limit and ``level * weight``,
    with one level for all: the highest that any set of filled sources leaves.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * max_copies
    table = sizes.withColumn("weight", weight).withColumn("limit", limit)
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    filled, open_weights = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(filled), F.lit(0))
    table = table.withColumn("level", left / F.sum("weight").over(open_weights))
    table = table.withColumn("level", F.max("level").over(Window.partitionBy()))
    return table.withColumn("target", F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight"))).drop("weight", "limit", "level")


def count_copies(
    docs: DataFrame,
    size: Column,
    source: str = "source",
    id_col: str = "doc_id",
    weights: tuple[int, ...] = WEIGHTS,
    max_copies: int = MAX_COPIES,
    seed: int = SEED,
) -> DataFrame:
    """Add each document's ``size``, its source's ``source_size`` and ``target``, and ``copies``."""
    row = F.struct(*(c for c in docs.columns if c not in ADDED_COLUMNS))
    order = [F.col("source").asc_nulls_last(), F.col("size"), F.col("row")[id_col]]
    placed = docs.select(row.alias("row"), F.col(source).alias("source"), size.alias("size"))
    placed = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    # consecutive within a partition, with the partition's number in the upper bits
    placed = write_once(placed.withColumn("place", F.monotonically_increasing_id()), "placed-documents")
    placed = placed.withColumn("part", F.shiftright("place", 33))

    parts = placed.groupBy("source", "part").agg(F.min("place").alias("first"), F.count("*").alias("n"), F.sum("size").alias("size"))
    parts = write_once(parts, "source-parts")
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).drop("n", "size", "first")
    targets = share_targets(write_once(placed.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes"), weights, max_copies)
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) / (1 << 20)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = targets.select(F.col("source").alias("s"), "source_size", "target", rate.alias("rate"), offset.alias("offset"))
    parts = parts.join(targets, F.col("source").eqNullSafe(F.col("s"))).select("s", F.col("part").alias("p"), "before", "source_size", "target", "rate", "offset")

    found = placed.join(parts, F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p")))
    rank = F.col("place") + F.col("before")
    crossed = F.floor(F.col("rate") * (rank + 1) + F.col("offset")) - F.floor(F.col("rate") * rank + F.col("offset"))
    return found.select("row.*", "size", "source_size", "target", F.least(crossed, F.lit(max_copies)).alias("copies"))


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", id_col: str = "doc_id") -> DataFrame:
    """The mixed corpus: every document as often as it is taken, with its columns as they were."""
    whole = F.struct(*docs.columns).alias("whole")
    rows = docs.select(whole, word_count(text).alias("words"), F.col(source).alias("of"), F.col(id_col).alias("id"))
    counted = count_copies(rows, F.col("words"), "of", "id")
    copy = F.explode(F.array_repeat("whole", F.col("copies").cast("int"))).alias("whole")
    return counted.where("copies > 0").select(copy).select("whole.*")
