"""Passing each record of a topic on once, with little state.

Record ids are positions on a topic, so the ids seen so far are a few unbroken runs. Each
stretch of ids keeps its runs as state: its size follows the gaps between them, and not the
number of records. A copy is recognised however late it comes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, TimerValues

# Ids of one stretch, which is the unit of state: a batch of a million records keeps 60 tasks busy.
STRETCH_IDS = 1 << 14


def add_ids(first: np.ndarray, last: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``first`` to ``last`` with more ids in them, joined where they touch."""
    starts = np.concatenate([first, ids])
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(np.concatenate([last, ids])[order])
    gap = np.flatnonzero(starts[1:] > ends[:-1] + 1)
    return starts[np.append(0, gap + 1)], ends[np.append(gap, len(ends) - 1)]


def is_seen(first: np.ndarray, last: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which ids lie in the runs."""
    if not len(first):
        return np.zeros(len(ids), bool)
    run = np.searchsorted(first, ids, "right") - 1
    return (run >= 0) & (ids <= last[run])


class NewRecords(StatefulProcessor):
    """Gives the records of one stretch whose id was not seen before."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.runs = handle.getValueState("runs", "first array<bigint>, last array<bigint>")

    def handleInputRows(self, key: Any, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        kept = self.runs.get() if self.runs.exists() else ([], [])
        first, last = (np.array(x, np.int64) for x in kept)
        for frame in rows:
            frame = frame.drop_duplicates("msg_id")
            ids = frame["msg_id"].to_numpy()
            new = ~is_seen(first, last, ids)
            if new.any():
                first, last = add_ids(first, last, ids[new])
                yield frame[new]
        self.runs.update((first.tolist(), last.tolist()))

    def close(self) -> None:
        pass


def new_records(messages: DataFrame) -> DataFrame:
    """``msg_id`` and ``value`` of every record of a stream, once per ``msg_id``."""
    placed = messages.select(F.floor(F.col("msg_id") / STRETCH_IDS).alias("stretch"), "msg_id", "value")
    return placed.groupBy("stretch").transformWithStateInPandas(NewRecords(), "msg_id bigint, value string", "Append", "None")
