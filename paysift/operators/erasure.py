"""Removing one card from every table, as its holder may demand.

A record belongs to a card if one of its texts holds the card number, blanks aside: so
numbers in groups of four, log lines shifted by a comma and messages that don't decode
are found too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.verdicts import is_valid_line
from paysift.schemas import CARD_FIELDS

BLANKED, REMOVED = "blanked", "removed"


def holds_number(columns: list[str], number: str) -> Column:
    """Whether any of the columns contains ``number`` once blanks are left out; never NULL."""
    found = [F.coalesce(F.contains(F.replace(F.col(c), F.lit(" "), F.lit("")), F.lit(number)), F.lit(False)) for c in columns]
    return reduce(Column.__or__, found)


def erase_from_messages(messages: DataFrame, number: str) -> tuple[DataFrame, DataFrame]:
    """Messages without those of the card, and the ids and fate of the latter."""
    own = holds_number(["value"], number)
    return messages.where(~own), _records(messages.where(own), "msg_id", F.lit(REMOVED))


def erase_from_registry(registry: DataFrame, number: str) -> tuple[DataFrame, DataFrame]:
    own = holds_number(CARD_FIELDS, number)
    return registry.where(~own), _records(registry.where(own), "reg_seq", F.lit(REMOVED))


def erase_from_log(raw_log: DataFrame, number: str) -> tuple[DataFrame, DataFrame]:
    """Verdict lines of the card stay without its details, so that counts don't change."""
    own = holds_number(CARD_FIELDS, number)
    kept = raw_log.where(~own | is_valid_line())
    blanked = kept.withColumns({c: F.when(~own, F.col(c)) for c in CARD_FIELDS}).select(*raw_log.columns)
    return blanked, _records(raw_log.where(own), "line_id", F.when(is_valid_line(), BLANKED).otherwise(REMOVED))


def _records(found: DataFrame, key: str, action: Column) -> DataFrame:
    """One row per record: copies of a message that was delivered again share its id."""
    return found.select(F.col(key).alias("record_id"), action.alias("action")).distinct()
