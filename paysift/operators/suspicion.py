"""Suspicion by association, over the graph of cards and the terminals they are used at.

A card's score is half its own share of refusals and half the mean score of its terminals;
a terminal's is the mean score of its cards, each line counting once. Every step halves the
distance to the only solution, and starts from 0, so scores only rise.

The pairs of cards and terminals stay where they are, card by card: a step takes the scores
of terminals to them and sends sums per terminal back, not the pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysift.functions.verdicts import is_accepted, is_rejected
from paysift.operators.joins import broadcast_if_small, shuffle_ready

STEPS_AT_ONCE = 7  # between two looks at how far the scores still rise
PRECISION = 1e-5
# Most terminals whose scores are broadcast, some 80 bytes each. With more, each step shuffles the pairs.
TERMINAL_BROADCAST_ROWS = 500_000


def _of_card(amount: Column) -> Column:
    """The sum over all pairs of the row's card."""
    return F.sum(amount).over(Window.partitionBy("number"))


def pairs_by_card(judged: DataFrame) -> DataFrame:
    """One row per card and terminal, kept card by card: a busy terminal has as many rows as cards, not lines.

    ``n`` lines are the ``share`` of the card's; ``own`` is half the card's share of refusals.
    """
    used = judged.groupBy("number", "ID").agg(F.count(F.lit(1)).alias("n"), F.count_if(is_rejected()).alias("n_rejected"))
    lines = _of_card(F.col("n"))
    # a stored table keeps its partitioning only if their number is given
    parts = int(judged.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return used.repartition(parts, "number").select(
        "number", "ID", "n", (F.col("n") / lines).alias("share"), (_of_card(F.col("n_rejected")) / lines / 2).alias("own")
    ).persist()


def with_card_scores(used: DataFrame, terminals: DataFrame) -> DataFrame:
    """The pairs with their card's ``score``, from the scores ``at`` its terminals."""
    near = _of_card(F.col("share") * F.col("at"))
    return used.join(terminals, "ID").select("number", "ID", "n", (F.col("own") + near / 2).alias("score"))


def terminal_scores(scored: DataFrame) -> DataFrame:
    return scored.groupBy("ID").agg((F.sum(F.col("n") * F.col("score")) / F.sum("n")).alias("at"))


def suspicion_scores(lines: DataFrame, precision: float = PRECISION) -> DataFrame:
    """``kind`` (card or terminal), ``id`` and ``score`` of every number and ID of judged lines.

    Each score lies below its exact value by at most the share ``precision`` of it.
    """
    judged = lines.where((is_accepted() | is_rejected()) & F.col("number").isNotNull() & F.col("ID").isNotNull())
    used = pairs_by_card(judged)
    terminals = broadcast_if_small(used.select("ID").distinct().withColumn("at", F.lit(0.0)), TERMINAL_BROADCAST_ROWS)
    while True:
        for _ in range(STEPS_AT_ONCE):
            before = terminals
            terminals = broadcast_if_small(terminal_scores(with_card_scores(used, before)), TERMINAL_BROADCAST_ROWS)
        # the rise still to come is the sum of steps that shrink; no card rises by a larger share than its terminals
        both = terminals.join(before.withColumnRenamed("at", "before"), "ID").where("at > 0")
        rise = both.agg(F.max((F.col("at") - F.col("before")) / F.col("at"))).first()[0]
        if rise is None or rise <= precision / 4:
            break
    scored = with_card_scores(used, terminals)
    cards = scored.groupBy("number").agg(F.max("score").alias("score"))
    found = shuffle_ready(cards.select(F.lit("card").alias("kind"), F.col("number").alias("id"), "score").unionByName(
        terminal_scores(scored).select(F.lit("terminal").alias("kind"), F.col("ID").alias("id"), F.col("at").alias("score"))
    ))
    used.unpersist()
    return found
