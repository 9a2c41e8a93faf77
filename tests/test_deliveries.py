"""Runs of seen ids, and the state they take. All messages are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from paysift.streaming.deliveries import STRETCH_IDS, add_ids, is_seen, new_records
from paysift.streaming.queries import run_to_completion


def test_runs_hold_exactly_the_ids_added():
    pick, seen = random.Random(2), set()
    first, last = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for _ in range(60):
        ids = np.array(pick.sample(range(200), 5))
        assert list(is_seen(first, last, ids)) == [i in seen for i in ids.tolist()]
        first, last = add_ids(first, last, ids[~is_seen(first, last, ids)])
        seen |= set(ids.tolist())
        assert {i for a, b in zip(first, last) for i in range(a, b + 1)} == seen
        assert (first[1:] > last[:-1] + 1).all()


def test_late_copies_are_dropped_after_a_restart(spark, scratch):
    batches = [range(0, 3000), [*range(2500, 6000), 7], [3, 5999, *range(6001, 6004), STRETCH_IDS * 2, None]]
    for ids in batches:
        rows = spark.createDataFrame([(i, None, str(i)) for i in ids], "msg_id BIGINT, received_at TIMESTAMP_NTZ, value STRING")
        rows.write.mode("append").parquet(f"{scratch}/topic")
        topic = spark.readStream.schema(rows.schema).parquet(f"{scratch}/topic")
        query = new_records(topic.where("msg_id IS NOT NULL")).writeStream.option("checkpointLocation", f"{scratch}/checkpoint")
        run_to_completion(query.trigger(availableNow=True).format("parquet").start(f"{scratch}/out"))
    found = sorted(r.msg_id for r in spark.read.parquet(f"{scratch}/out").collect())
    assert found == sorted({i for ids in batches for i in ids if i is not None})
    state = spark.read.format("statestore").option("stateVarName", "runs").load(f"{scratch}/checkpoint")
    assert sorted(len(r.value.value.first if "value" in r.value else r.value.first) for r in state.collect()) == [1, 2]
