"""Registered cards whose number is one typing slip away from a refused payment's.

Two numbers that are one slip apart become equal when one character is left out of both, or of
the longer one. So every number is written down as it is and without each of its characters,
and those to explain meet the registered ones by equality. Where the characters were left out
tells the slip. These are one key more than a number has characters, however many cards there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.schemas import CREDENTIAL_FIELDS, REASON_FALSE_CARD

MISSING, EXTRA, SWAPPED, WRONG = "missing", "extra", "swapped", "wrong"


def _places(number: str) -> Column:
    """Positions in a number, from 1."""
    return F.filter(F.sequence(F.lit(0), F.length(number)), lambda i: i > 0)


def _part(number: str, start: Column, length: Column | None = None) -> Column:
    return F.substr(F.col(number), start, F.length(number) if length is None else length)


def without(number: str, place: Column) -> Column:
    """A number that lacks the character at ``place``."""
    return F.concat(_part(number, F.lit(1), place - 1), _part(number, place + 1))


def swapped(number: str, place: Column) -> Column:
    """A number whose characters at ``place`` and the next one have changed places."""
    two = F.concat(_part(number, place + 1, F.lit(1)), _part(number, place, F.lit(1)))
    return F.concat(_part(number, F.lit(1), place - 1), two, _part(number, place + 2))


def shortened(number: str) -> Column:
    """A number, and at each place what is left without the character there."""
    return F.concat(F.array(number), F.transform(_places(number), lambda i: without(number, i)))


def near_numbers(numbers: DataFrame, registered: DataFrame) -> DataFrame:
    """Distinct ``number``, ``near_number`` and ``slip``: what is wrong with ``number`` if ``near_number`` was meant."""
    asked = numbers.where(F.col("number").isNotNull()).select("number").distinct()
    known = registered.where(F.col("number").isNotNull()).select(F.col("number").alias("near_number")).distinct()
    asked = asked.select("number", F.posexplode(shortened("number")).alias("place", "key"))
    known = known.select("near_number", F.posexplode(shortened("near_number")).alias("near_place", "key"))
    place, near_place = F.col("place"), F.col("near_place")  # of the character left out, 0 for none
    slip = (
        F.when(place == 0, MISSING)
        .when(near_place == 0, EXTRA)
        .when(near_place == place, WRONG)
        .when((near_place == place + 1) & (swapped("number", place) == F.col("near_number")), SWAPPED)
    )
    # there are some 17 keys a number, which neither the registry's size nor a hint to broadcast it tells: shuffle them
    met = asked.join(known.hint("merge"), "key").where((F.col("number") != F.col("near_number")) & slip.isNotNull())
    return met.select("number", "near_number", slip.alias("slip")).distinct()


def explain_false_cards(verdicts: DataFrame, first_cards: DataFrame) -> DataFrame:
    """For payments refused as False Card, every registered number one slip away.

    ``others_match`` tells whether name, CVC and expiry equal those of that card's
    authoritative row, NULL equal to NULL. ``first_cards`` has one row per number.
    """
    refused = verdicts.where((F.col("reason") == REASON_FALSE_CARD) & F.col("number").isNotNull())
    near = near_numbers(refused, first_cards)
    cards = first_cards.select(F.col("number").alias("near_number"), *[F.col(c).alias(f"near_{c}") for c in CREDENTIAL_FIELDS])
    same = F.lit(True)
    for c in CREDENTIAL_FIELDS:
        same = same & F.col(c).eqNullSafe(F.col(f"near_{c}"))
    found = refused.join(near.join(cards, "near_number"), "number")
    return found.select("msg_id", "number", "near_number", "slip", same.alias("others_match"))
