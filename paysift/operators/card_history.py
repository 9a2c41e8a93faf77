"""Everything that is held on one card, for a dispute or an access request."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY = ("ID", "country", "name", "CVC", "expire", "IsLegit", "reason")


def card_history(number: str | None, registry: DataFrame, payments: DataFrame, verdicts: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per record whose card number equals ``number``; none if that is None.

    ``source`` tells where it comes from, ``record_id`` is its id there, and ``seen_at`` when
    a message was received or a logged payment was made.
    """
    parts = None
    for source, records, key, time in (
        ("registry", registry, "reg_seq", None),
        ("payment", payments, "msg_id", "received_at"),
        ("verdict", verdicts, "msg_id", "received_at"),
        ("log", lines, "line_id", "ts"),
    ):
        own = [(F.col(c) if c in records.columns else F.lit(None).cast("string")).alias(c) for c in HISTORY]
        seen = F.col(time) if time else F.lit(None)
        found = records.where(F.col("number") == F.lit(number).cast("string")).select(
            F.lit(source).alias("source"), F.col(key).alias("record_id"), seen.cast("timestamp_ntz").alias("seen_at"), *own
        )
        parts = found if parts is None else parts.unionByName(found)
    return parts
