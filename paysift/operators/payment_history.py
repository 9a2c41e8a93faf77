"""What a card and a terminal did just before each payment.

Running totals per card (or terminal) and second cover one day and what still counts of the day
before it, so that a card on a large part of all lines is spread over as many tasks as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paysift.functions.timeparse import wall_seconds
from paysift.functions.verdicts import is_rejected

HOUR = 3600
DAY = 24 * HOUR


def _day(second: str) -> Column:
    return F.floor(F.col(second) / DAY)


def count_earlier(lines: DataFrame, key: str) -> DataFrame:
    """Per ``key`` and ``second``: ``lines_1h`` and ``rejected_24h`` before it, and the
    latest earlier second of the same day (``last``).

    Every count enters a running total, and leaves it when it is too old. So each row is
    added a few times at most, however many others lie in the hour or day before it.
    """
    day = _day("second")
    still_counts = F.col("rejected") | (F.pmod("second", F.lit(DAY)) >= DAY - HOUR)  # on the next day
    days = F.when(still_counts, F.array(day, day + 1)).otherwise(F.array(day))
    beside = lines.where(F.col(key).isNotNull()).select(key, "second", "rejected", F.explode(days).alias("day"))
    # Shuffled here, a line is sent once a day; after inline(), once for every change it makes to a total.
    # A task sorts more than it reads, so it must not take several partitions: their number is set.
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = beside.repartition(tasks, key, "day").groupBy(key, "day", "second")
    counts = counts.agg(F.count(F.lit(1)).alias("n"), F.count_if("rejected").alias("n_rejected"))
    zero, nothing = F.lit(0).cast("bigint"), F.lit(None).cast("bigint")

    def change(wait: int, n: Column, n_rejected: Column, asked: Column = nothing) -> Column:
        parts = {"at": F.col("second") + wait, "n": n, "n_rejected": n_rejected, "asked": asked}
        return F.struct(*(c.alias(name) for name, c in parts.items()))

    changes = F.array(
        change(0, F.col("n"), F.col("n_rejected"), asked=F.when(F.col("day") == day, F.col("second"))),
        change(HOUR, -F.col("n"), zero),
        change(DAY, zero, -F.col("n_rejected")),
    )
    before = Window.partitionBy(key, "day").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    summed = counts.select(key, "day", F.inline(changes)).where(_day("at") <= F.col("day"))
    return summed.select(
        key,
        "day",
        F.col("asked").alias("second"),
        F.coalesce(F.sum("n").over(before), zero).alias("lines_1h"),
        F.coalesce(F.sum("n_rejected").over(before), zero).alias("rejected_24h"),
        F.max("asked").over(before).alias("last"),
    ).where(F.col("second").isNotNull())


def days_before(lines: DataFrame) -> DataFrame:
    """Per ``number`` and the ``second`` at which a day or a place begins for it: the latest
    second of earlier days (``last_before``) and the places not seen before (``new_places``).
    """
    days = lines.where(F.col("number").isNotNull()).groupBy("number", "place", _day("second").alias("day"))
    days = days.agg(F.min("second").alias("second"), F.max("second").alias("latest"))
    earlier = Window.partitionBy("number").orderBy("day").rangeBetween(Window.unboundedPreceding, -1)
    is_new = F.row_number().over(Window.partitionBy("number", "place").orderBy("day")) == 1
    begun = days.select("number", "second", F.max("latest").over(earlier).alias("last_before"), F.when(is_new, F.col("place")).alias("new"))
    return begun.groupBy("number", "second").agg(F.max("last_before").alias("last_before"), F.collect_list("new").alias("new_places"))


def payment_history_features(enriched: DataFrame) -> DataFrame:
    """Per dated line, counts of earlier lines with the same card and terminal.

    Lines of the same second do not count for each other. ``card_gap_s`` is the time since
    the card's latest earlier line; ``new_country`` tells that none was in this country.
    A card's features are NULL without a number, a terminal's without an ID.
    """
    country = F.coalesce(F.concat(F.lit("="), "country"), F.lit("")).alias("place")  # NULL is a place too
    lines = enriched.where(F.col("ts").isNotNull()).select(
        "line_id", "number", "ID", country, is_rejected().alias("rejected"), wall_seconds("ts").alias("second")
    )
    cards = count_earlier(lines, "number").join(days_before(lines).hint("merge"), ["number", "second"], "left")
    cards = cards.select(
        "number",
        "second",
        F.col("lines_1h").alias("card_lines_1h"),
        F.col("rejected_24h").alias("card_rejected_24h"),
        (F.col("second") - F.coalesce("last", "last_before")).alias("card_gap_s"),
        "new_places",
    )
    terminals = count_earlier(lines.withColumn("rejected", F.lit(False)), "ID")
    terminals = terminals.select("ID", "second", F.col("lines_1h").alias("terminal_lines_1h"))
    is_new = F.coalesce(F.array_contains("new_places", F.col("place")), F.lit(False))
    of_card = ["card_lines_1h", "card_rejected_24h", "card_gap_s", F.when(F.col("number").isNotNull(), is_new).alias("new_country")]
    # cards and terminals grow with the log, though its compressed files may look small enough to broadcast: shuffle them
    lines = lines.join(cards.hint("merge"), ["number", "second"], "left").select("line_id", "ID", "second", *of_card)
    return lines.join(terminals.hint("merge"), ["ID", "second"], "left").drop("ID", "second")
