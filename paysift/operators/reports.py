"""Dashboard reports over the log or over a daily summary.

The range and day reports accept any DataFrame with a ``day`` column and the
summary's count columns, so they run equally on the stored summary (a few rows
per day) or on counts computed straight from the log.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paysift.functions.messages import encode_json
from paysift.functions.verdicts import is_rejected
from paysift.operators.summary import count_columns, dated, verdict_counts
from paysift.operators.transactions import _as_date, day_range, filter_day_range
from paysift.schemas import CARD_FIELDS, REASON_FORBIDDEN


def range_total(summary: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """One row: total lines over an inclusive day range, 0 when it holds none."""
    lo, hi = day_range(start, end)
    return (
        summary.where(F.col("day").between(F.lit(lo), F.lit(hi)))
        .agg(F.coalesce(F.sum("n_total"), F.lit(0)).cast("bigint").alias("total"))
    )


def grand_total(summary: DataFrame) -> DataFrame:
    """One row: total lines over all days, 0 when there are none."""
    return summary.agg(F.coalesce(F.sum("n_total"), F.lit(0)).cast("bigint").alias("total"))


def daily_verdict_series(summary: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Accepted and rejected counts per day in range, labelled True and False.

    Days without data are absent; gaps are not filled.
    """
    lo, hi = day_range(start, end)
    in_range = summary.where(F.col("day").between(F.lit(lo), F.lit(hi)))
    labelled = in_range.select(
        "day", F.col("n_accepted").alias("True"), F.col("n_rejected").alias("False")
    )
    return labelled.unpivot("day", ["True", "False"], "IsLegit", "n").select(
        "day", "IsLegit", F.col("n").cast("bigint").alias("n")
    )


def top_card_on_day(summary: DataFrame, day: str | dt.date) -> DataFrame:
    """The shown card of one summary day; no row when the day is absent."""
    return summary.where(F.col("day") == F.lit(_as_date(day))).select(*CARD_FIELDS)


def dashboard_pages(summary: DataFrame, start: str | dt.date, end: str | dt.date, card_day: str | dt.date) -> DataFrame:
    """The rows of all three dashboard pages, labelled by ``page``, from a stored summary."""
    total = range_total(summary, start, end).select(F.lit("Number of Transaction").alias("page"), F.col("total").alias("n"))
    series = daily_verdict_series(summary, start, end).withColumn("page", F.lit("Transaction per Day"))
    card = top_card_on_day(summary, card_day).select(
        F.lit("Most used card").alias("page"), F.lit(_as_date(card_day)).alias("day"), *CARD_FIELDS
    )
    pages = total.unionByName(series, allowMissingColumns=True).unionByName(card, allowMissingColumns=True)
    return pages.select("page", "day", "IsLegit", "n", *CARD_FIELDS)


def country_counts(lines: DataFrame) -> DataFrame:
    """Lines per exact country text (NULL is its own row)."""
    return lines.groupBy("country").agg(F.count(F.lit(1)).alias("count"))


def country_counts_json(counts: DataFrame) -> DataFrame:
    """One JSON record ``{country, count}`` per country, for the map view."""
    return counts.select("country", encode_json(["country", "count"]).alias("json"))


def country_verdict_counts(lines: DataFrame) -> DataFrame:
    """Per country: lines, acceptances, rejections and deny-list refusals."""
    return lines.groupBy("country").agg(
        *count_columns(),
        F.count_if(F.col("reason") == REASON_FORBIDDEN).alias("n_forbidden"),
    )


def reason_counts_by_day(enriched: DataFrame) -> DataFrame:
    """Lines per (day, reason)."""
    return dated(enriched).groupBy("day", "reason").agg(F.count(F.lit(1)).alias("n"))


def terminal_daily_counts(enriched: DataFrame) -> DataFrame:
    """All, accepted and rejected lines per (day, sending terminal).

    One terminal may send a third of all traffic; the map-side partial
    aggregation reduces it to one row per task before the shuffle.
    """
    return verdict_counts(dated(enriched), ["day", "ID"])


def hourly_verdict_counts(enriched: DataFrame) -> DataFrame:
    """All, accepted and rejected lines per (day, hour of day)."""
    with_hour = enriched.where(F.col("ts").isNotNull()).withColumn(
        "hour", F.hour("ts").cast("int")
    )
    return verdict_counts(with_hour, ["day", "hour"])


def top_rejected_cards(lines: DataFrame, k: int) -> DataFrame:
    """The k card numbers with the most rejected lines, ranked 1..k.

    Ties go to the smaller number by code point, NULL last. The top-k is taken
    per partition before the final merge, so only k rows per task move.
    """
    order = [F.col("n_rejected").desc(), F.col("number").asc_nulls_last()]
    counts = lines.where(is_rejected()).groupBy("number").agg(
        F.count(F.lit(1)).alias("n_rejected")
    )
    top = counts.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "number", "n_rejected")


def top_rejected_name_range(enriched: DataFrame, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """The most-rejected name over a day range; no row if nothing was rejected."""
    per_name = (
        filter_day_range(enriched, start, end)
        .where(is_rejected())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    key = F.struct(
        (-F.col("n")).alias("neg"), F.col("name").isNull().alias("null_name"), F.col("name")
    )
    best = per_name.agg(F.min(key).alias("best"))
    return best.where(F.col("best").isNotNull()).select(
        "best.name", (-F.col("best.neg")).cast("bigint").alias("n_rejected")
    )


def distinct_cards_per_day_approx(enriched: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct card numbers per day, from a mergeable HLL sketch.

    ``lg_k`` 14 keeps the relative standard error near 0.8%. Small sets stay
    in the sketch's exact coupon mode, so counts up to a few hundred are exact.
    Sketches of partial data can be merged with ``hll_union``. A sketch skips the empty
    string, so a letter goes before each number.
    """
    return (
        dated(enriched)
        .groupBy("day")
        .agg(F.hll_sketch_agg(F.concat(F.lit("n"), "number"), lg_k).alias("sketch"))
        .select("day", F.hll_sketch_estimate("sketch").cast("bigint").alias("n_cards"))
    )


def country_code(country: str | Column) -> Column:
    """Country text compared as a code: blanks trimmed, upper case; the text
    ``None`` and NULL are not countries."""
    code = F.upper(F.trim(F.col(country) if isinstance(country, str) else country))
    return F.when(code != "NONE", code)


def multi_country_cards(enriched: DataFrame) -> DataFrame:
    """Per day, card numbers used from two or more countries.

    A card seen from several countries on one day is a classic fraud signal.
    Countries are compared as codes (``' rus'`` is ``RUS``). The distinct
    count is planned as two aggregations, by (day, number, country) and then
    by (day, number), both with map-side partial steps, so a card on a third
    of all lines is reduced before any shuffle.
    """
    per_card = (
        dated(enriched)
        .where(F.col("number").isNotNull())
        .groupBy("day", "number")
        .agg(
            F.count_distinct(country_code("country")).alias("n_countries"),
            F.count(F.lit(1)).alias("n_lines"),
        )
    )
    return per_card.where(F.col("n_countries") >= 2)
