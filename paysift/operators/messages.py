"""Building outgoing messages from rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.messages import encode_json
from paysift.functions.timeparse import wall_clock_text
from paysift.schemas import CARD_FIELDS, PAYMENT_FIELDS, VERDICT_FIELDS


def make_payments(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """Payment messages (seven keys) from log lines, to replay history."""
    return lines.select(key, encode_json(PAYMENT_FIELDS).alias("value"))


def encode_verdict_messages(verdicts: DataFrame, key: str = "msg_id") -> DataFrame:
    """Verdict messages (nine keys, NULL kept as JSON null)."""
    return verdicts.select(key, encode_json(VERDICT_FIELDS).alias("value"))


def shape_payments(cards: DataFrame, ts: Column, sender_id: Column, country: Column, *keep: str) -> DataFrame:
    """Payment rows from card uses: the time, terminal and country come as columns.

    ``ts`` is formatted as ``yyyy/MM/dd HH:mm:ss`` wall-clock text; every field
    is text, as on the payment topic. Add ``encode_json(PAYMENT_FIELDS)`` to get
    the message. The columns named in ``keep`` stay beside the fields.
    """
    return cards.select(
        *keep,
        wall_clock_text(ts).alias("date"),
        sender_id.cast("string").alias("ID"),
        country.cast("string").alias("country"),
        *[F.col(c).cast("string").alias(c) for c in CARD_FIELDS],
    )
