"""The log stored so that all lines of one card are found without reading the rest.

Lines lie along a curve that interleaves the bits of their day and of a hash of their card
number. So each row group covers a few days and a small range of hashes, and both filters by
day and by card leave most of them out by their smallest and largest values. A Bloom filter
of card numbers then rules out most of the remaining ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BITS = 12
ROW_GROUP_BYTES = 16 << 20


def card_range(number: Column | str) -> Column:
    """One of ``2**BITS`` ranges that a card number falls into; NULL has the first one."""
    return F.coalesce(F.pmod(F.xxhash64(number), F.lit(1 << BITS)), F.lit(0)).cast("int")


def _interleaved(a: Column, b: Column) -> Column:
    bit = lambda x, k: F.shiftright(x, k).bitwiseAND(1).cast("bigint")
    parts = [F.shiftleft(bit(x, k), 2 * k + side) for k in range(BITS) for side, x in enumerate((a, b))]
    return reduce(lambda x, y: x + y, parts)


def write_by_card(lines: DataFrame, path: str, files: int | None = None, row_group_bytes: int = ROW_GROUP_BYTES) -> DataFrame:
    """Write dated log lines along the curve, with a Bloom filter of ``number`` per row group."""
    days = F.coalesce(F.datediff("day", F.lit("2000-01-01").cast("date")), F.lit(0)) % (1 << BITS)
    placed = lines.withColumn("card_range", card_range("number")).withColumn("_place", _interleaved(F.pmod(days, F.lit(1 << BITS)), F.col("card_range")))
    # line_id splits a place that many lines share
    ordered = placed.repartitionByRange(*([files] if files else []), "_place", "line_id").sortWithinPartitions("_place", "line_id").drop("_place")
    writer = ordered.write.option("parquet.bloom.filter.enabled#number", "true").option("parquet.block.size", row_group_bytes)
    writer.option("parquet.bloom.filter.adaptive.enabled", "true").parquet(path)
    return lines.sparkSession.read.schema(ordered.schema).parquet(path)


def lines_of_card(spark: SparkSession, stored: DataFrame, number: str) -> DataFrame:
    """All lines of ``stored`` (from ``write_by_card``) whose number equals ``number``."""
    place = spark.range(1).select(card_range(F.lit(number))).first()[0]
    return stored.where((F.col("card_range") == place) & (F.col("number") == number)).drop("card_range")
