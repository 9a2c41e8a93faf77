"""The risk that a payment is rejected, learned from past verdicts.

Screening refuses a payment for its country or for its card, so the risk has two parts:
how often payments from this country were refused for it, and how often the same card
details failed otherwise. Details not seen before are likely wrong if other details of
the same number were accepted. All shares lean slightly towards the average country or
card, which stands for those never seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.verdicts import is_accepted, is_rejected
from paysift.operators.joins import broadcast_if_small, shuffle_ready
from paysift.operators.screening import REGISTRY_BROADCAST_ROWS
from paysift.schemas import CREDENTIAL_FIELDS, REASON_FORBIDDEN

# What the average weighs against one past payment of the same country or card.
PRIOR_WEIGHT = 0.1
# The risk where nothing at all was learned.
UNKNOWN = 0.5


def _share(refused: str, n: str, average: float) -> Column:
    """The refused share of ``n`` past payments; the average where there are none."""
    seen = [F.coalesce(F.col(c), F.lit(0)) for c in (refused, n)]
    return (seen[0] + PRIOR_WEIGHT * average) / (seen[1] + PRIOR_WEIGHT)


def _average(table: DataFrame, refused: str, n: str) -> float:
    found = table.agg(F.avg(F.col(refused) / F.col(n))).first()[0]
    return UNKNOWN if found is None else found


def score_rejection_risk(training: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``risk`` (0 to 1) to ``payments``; their own verdicts are not looked at.

    ``training`` holds log lines; those that are neither accepted nor rejected are
    ignored. NULL in a field equals NULL. Without training lines every risk is the same.
    """
    # structs compare NULL fields as equal, which a join on the bare columns would not
    place = F.struct("country").alias("_place")
    number = F.struct("number").alias("_number")
    card = F.struct("number", *CREDENTIAL_FIELDS).alias("_card")

    judged = training.where(is_accepted() | is_rejected())
    forbidden = F.coalesce(is_rejected() & (F.col("reason") == REASON_FORBIDDEN), F.lit(False))
    counts = judged.groupBy(place, number, card).agg(
        F.count_if(forbidden).alias("forbidden"), F.count(F.lit(1)).alias("n"), F.count_if(is_rejected()).alias("rejected")
    )
    counts = shuffle_ready(counts)
    places = counts.groupBy("_place").agg(F.sum("forbidden").alias("_forbidden"), F.sum("n").alias("_n_place"))
    places = broadcast_if_small(places, REGISTRY_BROADCAST_ROWS)
    checked = counts.where("n > forbidden").groupBy("_number", "_card")
    cards = checked.agg(F.sum(F.expr("rejected - forbidden")).alias("_failed"), F.sum(F.expr("n - forbidden")).alias("_n_card"))
    cards = broadcast_if_small(cards, REGISTRY_BROADCAST_ROWS)
    numbers = cards.groupBy("_number").agg(F.max(F.expr("_failed < _n_card")).alias("_accepted"))
    numbers = broadcast_if_small(numbers, REGISTRY_BROADCAST_ROWS)

    found = payments.withColumns({"_place": place, "_number": number, "_card": card})
    found = found.join(places, "_place", "left").join(cards.drop("_number"), "_card", "left").join(numbers, "_number", "left")
    by_place = _share("_forbidden", "_n_place", _average(places, "_forbidden", "_n_place"))
    by_card = F.when(F.col("_n_card").isNull() & F.col("_accepted"), F.lit(1.0))
    by_card = by_card.otherwise(_share("_failed", "_n_card", _average(cards, "_failed", "_n_card")))
    return found.select(*payments.columns, (1 - (1 - by_place) * (1 - by_card)).alias("risk"))
