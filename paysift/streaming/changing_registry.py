"""Screening a stream of payments while the card registry changes.

New registry rows arrive as a second stream. For every card number the state holds its
latest registry row, later ones that were read ahead, and payments that wait. A payment is
judged as soon as both streams have passed its time: no earlier registry row can then be
missing, so the verdict doesn't depend on how the streams were cut into batches.

A message without ``value`` and a registry row without ``number`` only tell how far their
stream has come. Send them on a quiet topic, or payments wait for its next row.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from paysift.functions.timeparse import wall_seconds
from paysift.functions.verdicts import legit_text, verdict_reason
from paysift.operators.screening import deny_codes, with_denied
from paysift.schemas import CREDENTIAL_FIELDS, PAYMENT_FIELDS
from paysift.sources.messages import decode_messages
from paysift.streaming.queries import start_file_sink

_CARD = "at bigint, reg_seq bigint, name string, CVC string, expire string"
_PAYMENT = "at bigint, msg_id bigint, country string, name string, CVC string, expire string"
_JUDGED = "msg_id bigint, number string, country string, reg_seq bigint, matched boolean"
_ALWAYS = -(2**62)  # registry rows from before the stream


class CardAtTheTime(StatefulProcessor):
    """Compares the payments of one card number with its registry row at their time."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.cards = handle.getListState("cards", _CARD)
        self.waiting = handle.getListState("waiting", _PAYMENT)

    def handleInitialState(self, key: Any, initialState: Row, timerValues: TimerValues) -> None:
        self.cards.appendValue((_ALWAYS, *(initialState[c] for c in ("reg_seq", *CREDENTIAL_FIELDS))))

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: TimerValues) -> Iterator[Row]:
        cards, payments = [], []
        for r in rows:
            if r.msg_id is None:
                if key[0] is not None:
                    cards.append((r.at, r.reg_seq, r.name, r.CVC, r.expire))
            else:
                payments.append((r.at, r.msg_id, r.country, r.name, r.CVC, r.expire))
        if cards:
            self.cards.appendList(cards)
        if payments:
            self.waiting.appendList(payments)
            self._wake_for(min(p[0] for p in payments))
        return iter(())

    def _wake_for(self, at: int) -> None:
        self.handle.registerTimer(at // 1000 + 1)  # timers count milliseconds

    def handleExpiredTimer(self, key: Any, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[Row]:
        passed = timerValues.getCurrentWatermarkInMs() * 1000
        cards = sorted(tuple(c) for c in self.cards.get())
        waiting = sorted((tuple(p) for p in self.waiting.get()), key=lambda p: p[0])
        ready, later, k = [p for p in waiting if p[0] < passed], [p for p in waiting if p[0] >= passed], -1
        for at, msg_id, country, *credentials in ready:
            while k + 1 < len(cards) and cards[k + 1][0] <= at:
                k += 1
            card = cards[k] if k >= 0 else None
            matched = card is not None and list(card[2:]) == credentials
            yield Row(msg_id=msg_id, number=key[0], country=country, reg_seq=card[1] if card else None, matched=matched)
        if ready:
            self.cards.put(cards[max(k, 0) :]) if cards else self.cards.clear()
            self.waiting.put(later) if later else self.waiting.clear()
        if later:
            self._wake_for(later[0][0])

    def close(self) -> None:
        pass


def _micros(time: str) -> Column:
    """Microseconds of a zone-free time since 1970."""
    return wall_seconds(time) * 1_000_000 + F.date_format(time, "SSSSSS").cast("bigint")


def _timed(stream: DataFrame, time: str, delay: str) -> DataFrame:
    """Add ``at`` (microseconds) and ``happened``, by which the stream's progress is told."""
    return stream.withColumn("at", _micros(time)).withColumn("happened", F.timestamp_micros("at")).withWatermark("happened", delay)


def start_screening_with_changes(
    payments: DataFrame,
    first_cards: DataFrame,
    changes: DataFrame,
    deny_list: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    delay: str = "0 seconds",
) -> list[StreamingQuery]:
    """Screen a payment topic by the registry as it stood when each payment was received.

    ``first_cards`` holds one row per number from before the stream, and counts only when
    the query first starts. ``changes`` streams registry rows with their ``arrived_at``; of
    rows that arrive together the highest ``reg_seq`` counts. Rows may be out of order by
    up to ``delay``. Writes ``verdicts`` and ``quarantine`` (undecodable messages) to ``out_dir``.
    """
    decoded = decode_messages(_timed(payments, "received_at", delay), PAYMENT_FIELDS)
    own = F.when(F.col("number").isNull(), F.col("msg_id"))  # payments without a number need no common state
    nothing = lambda name, kind: F.lit(None).cast(kind).alias(name)
    asked = decoded.where(F.col("error").isNull()).select(
        "number", own.alias("own"), "happened", "at", "msg_id", nothing("reg_seq", "bigint"), "country", *CREDENTIAL_FIELDS
    )
    # no filter on the number here: Spark would apply it first, and not see how far the stream has come
    told = _timed(changes, "arrived_at", delay).select(
        "number", nothing("own", "bigint"), "happened", "at", nothing("msg_id", "bigint"), "reg_seq", nothing("country", "string"), *CREDENTIAL_FIELDS
    )
    known = first_cards.select("number", nothing("own", "bigint"), "reg_seq", *CREDENTIAL_FIELDS)
    judged = asked.unionByName(told).groupBy("number", "own").transformWithState(
        CardAtTheTime(), _JUDGED, "Append", "EventTime", initialState=known.groupBy("number", "own")
    )
    reason = verdict_reason(F.col("_denied"), F.col("matched")).alias("reason")
    verdicts = with_denied(judged, deny_codes(deny_list)).select("msg_id", "number", "reg_seq", reason)
    verdicts = verdicts.select("msg_id", "number", "reg_seq", legit_text(F.col("reason")).alias("IsLegit"), "reason")
    raw = decode_messages(payments.where(F.col("value").isNotNull()), PAYMENT_FIELDS)
    bad = raw.where(F.col("error").isNotNull()).select("msg_id", "value", "error")
    return [
        start_file_sink(verdicts, f"{checkpoint_dir}/verdicts", trigger, path=f"{out_dir}/verdicts"),
        start_file_sink(bad, f"{checkpoint_dir}/quarantine", trigger, path=f"{out_dir}/quarantine"),
    ]
