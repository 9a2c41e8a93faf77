"""The daily summary and its parts.

For each day: how many verdicts were logged, accepted and rejected, and the card
of the most-rejected holder. The holder is ranked by name (exact text, NULL a
group of its own); ties go to the smallest name by code point, NULL last. The
card shown is that name's first line of the day, whatever its verdict. A day
without rejections shows four empty strings.

Plan: one scan and two aggregations, no join and no window.

1. ``name_stats``: group by (day, name): the three counts and the first line's
   card. Partial aggregation runs map-side, so a holder on a third of all rows
   still reaches the shuffle as one row per map task.
2. ``summarize_name_stats``: group by day: sum the counts and take the minimum
   of (-rejections, name is NULL, name, card) over names with rejections.
   This input is already reduced to one row per (day, name).

The ranking is a minimum over a struct rather than a window, so no day's names
are ever gathered into one task. ``name_stats`` tables are mergeable (sum the
counts, take the earliest card), which the incremental and streaming versions
use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.verdicts import is_accepted, is_rejected


def verdict_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """All, accepted and rejected lines per group of ``keys``."""
    return df.groupBy(*keys).agg(*count_columns())


def count_columns() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n_total"),
        F.count_if(is_accepted()).alias("n_accepted"),
        F.count_if(is_rejected()).alias("n_rejected"),
    ]


def dated(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("day").isNotNull())


def daily_counts(enriched: DataFrame) -> DataFrame:
    """All, accepted and rejected lines per non-NULL day."""
    return verdict_counts(dated(enriched), ["day"])


def distinct_days(enriched: DataFrame) -> DataFrame:
    """Days with at least one line."""
    return dated(enriched).select("day").distinct()


def rejections_by_name(enriched: DataFrame) -> DataFrame:
    """Rejected lines per (day, name), for either reason."""
    return (
        dated(enriched)
        .where(is_rejected())
        .groupBy("day", "name")
        .agg(F.count(F.lit(1)).alias("n_rejected"))
    )


def _rank_key(n_rejected: Column, name: Column, *extra: Column) -> Column:
    # Smallest first: most rejections, then non-NULL names, then code point order.
    return F.struct(
        (-n_rejected).alias("neg"), name.isNull().alias("null_name"), name.alias("name"), *extra
    )


def top_rejected_name(enriched: DataFrame) -> DataFrame:
    """Per day with a rejection: the most-rejected name and its count."""
    best = F.min(_rank_key(F.col("n_rejected"), F.col("name"))).alias("best")
    return (
        rejections_by_name(enriched)
        .groupBy("day")
        .agg(best)
        .select("day", "best.name", (-F.col("best.neg")).alias("n_rejected"))
    )


def first_card(order_col: str) -> Column:
    """Earliest line's card: the minimum of (order, number, CVC, expire)."""
    return F.min(F.struct(F.col(order_col).alias("seq"), "number", "CVC", "expire"))


def first_txn_per_name(enriched: DataFrame, order_col: str = "line_id") -> DataFrame:
    """Per (day, name): the card fields of that name's first line of the day."""
    return (
        dated(enriched)
        .groupBy("day", "name")
        .agg(first_card(order_col).alias("first"))
        .select(
            "day",
            "name",
            F.col("first.seq").alias(order_col),
            "first.number",
            "first.CVC",
            "first.expire",
        )
    )


def name_stats(enriched: DataFrame, order_col: str = "line_id") -> DataFrame:
    """Per (day, name): counts, first line's card and the highest ``order_col``."""
    return (
        dated(enriched)
        .groupBy("day", "name")
        .agg(
            *count_columns(),
            first_card(order_col).alias("first"),
            F.max(order_col).alias("last_seq"),
        )
    )


def merge_name_stats(stats: DataFrame) -> DataFrame:
    """Combine partial ``name_stats`` rows that share (day, name)."""
    return stats.groupBy("day", "name").agg(
        F.sum("n_total").cast("bigint").alias("n_total"),
        F.sum("n_accepted").cast("bigint").alias("n_accepted"),
        F.sum("n_rejected").cast("bigint").alias("n_rejected"),
        F.min("first").alias("first"),
        F.max("last_seq").alias("last_seq"),
    )


def summarize_name_stats(stats: DataFrame) -> DataFrame:
    """Second step of the summary: one row per day from its (day, name) rows."""
    candidate = F.when(
        F.col("n_rejected") > 0,
        _rank_key(
            F.col("n_rejected"),
            F.col("name"),
            F.col("first.number").alias("number"),
            F.col("first.CVC").alias("CVC"),
            F.col("first.expire").alias("expire"),
        ),
    )
    per_day = stats.groupBy("day").agg(
        F.sum("n_total").cast("bigint").alias("n_total"),
        F.sum("n_accepted").cast("bigint").alias("n_accepted"),
        F.sum("n_rejected").cast("bigint").alias("n_rejected"),
        F.min(candidate).alias("top"),
    )
    shown = [
        F.when(F.col("top").isNull(), F.lit("")).otherwise(F.col(f"top.{c}")).alias(c)
        for c in ("name", "number", "CVC", "expire")
    ]
    return per_day.select("day", "n_total", "n_accepted", "n_rejected", *shown)


def daily_summary(enriched: DataFrame, order_col: str = "line_id") -> DataFrame:
    """One row per non-NULL day: counts and the most-rejected holder's card."""
    return summarize_name_stats(name_stats(enriched, order_col))


def top_rejected_card(enriched: DataFrame, order_col: str = "line_id") -> DataFrame:
    """Per day: the card shown for the most-rejected holder (or empty strings)."""
    return daily_summary(enriched, order_col).select("day", "name", "number", "CVC", "expire")
