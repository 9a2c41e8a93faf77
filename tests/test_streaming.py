"""Streams equal their batch jobs, across a stop and restart from checkpoint.

Inputs are the given tables, landed here as several files in two halves; the
query runs to completion on the first half, is restarted on the second.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paysift.operators import summary
from paysift.operators import incremental
from paysift.operators.incremental import merge_log_batch, read_incremental_summary
from paysift.plans.common import enriched_log, raw_log, registry, verdict_messages
from paysift.schemas import LOG_SCHEMA
from paysift.streaming.queries import (
    read_stream_summary,
    run_to_completion,
    start_daily_summary,
)

ONCE = {"availableNow": True}


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _land_in_halves(df, order_col, landing, run):
    ordered = df.withColumn("_pos", F.monotonically_increasing_id()) if order_col == "_pos" else df
    row = ordered.agg(F.min(order_col), F.max(order_col)).first()
    mid = (row[0] + row[1]) // 2
    for cond in (F.col(order_col) <= mid, F.col(order_col) > mid):
        half = ordered.where(cond).repartitionByRange(3, order_col).sortWithinPartitions(order_col)
        half.drop("_pos").write.mode("append").parquet(landing)
        run_to_completion(run())


def test_summary_stream_equals_batch(spark, odd_dir, scratch):
    log = raw_log(spark, odd_dir)

    def run():
        lines = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", "2").parquet(f"{scratch}/landing")
        return start_daily_summary(spark, lines, f"{scratch}/store", f"{scratch}/ck", ONCE)

    _land_in_halves(log, "line_id", f"{scratch}/landing", run)
    got = read_stream_summary(spark, f"{scratch}/store")
    assert _rows(got) == _rows(summary.daily_summary(enriched_log(spark, odd_dir)))


def test_summary_stream_updates_each_group_once(spark, scratch):
    # Made-up lines of one holder and day, arriving in two files.
    line = ("a/2025-03-10/log.csv", "2025/03/10 10:00:00", "m", "FRA", "Ada", "1", "2", "3", "False", "False Card")
    for n in (1, 2):
        spark.createDataFrame([(n, *line)], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        lines = spark.readStream.schema(LOG_SCHEMA).parquet(f"{scratch}/landing")
        started = start_daily_summary(spark, lines, f"{scratch}/store", f"{scratch}/ck", ONCE)
        run_to_completion(started)
        updates = [sum(p.stateOperators[0].numRowsUpdated for p in q.recentProgress if p.stateOperators) for q in started]
        assert updates == [1, 1]
    assert [r.n_rejected for r in read_stream_summary(spark, f"{scratch}/store").collect()] == [2]


def test_incremental_merge_is_idempotent_and_local(spark, odd_dir, scratch):
    lines = enriched_log(spark, odd_dir)
    store = f"{scratch}/store"
    first_half = lines.where(F.col("line_id") < 8000)
    merge_log_batch(spark, first_half, store)
    merge_log_batch(spark, first_half, store)
    assert _rows(read_incremental_summary(spark, store)) == _rows(summary.daily_summary(first_half))

    # A batch touching one day rewrites only that day's partition.
    import os

    day_dirs = {d: os.path.join(store, "summary", d) for d in os.listdir(f"{store}/summary") if d.startswith("day=")}
    before = {d: sorted(os.listdir(p)) for d, p in day_dirs.items()}
    rest = lines.where(F.col("line_id") >= 8000)
    one_day = rest.where(F.col("day") == "2025-03-20")
    merge_log_batch(spark, one_day, store)
    after = {d: sorted(os.listdir(p)) for d, p in day_dirs.items()}
    changed = {d for d in before if before[d] != after[d]}
    assert changed <= {"day=2025-03-20"}

    merge_log_batch(spark, rest, store)
    assert _rows(read_incremental_summary(spark, store)) == _rows(summary.daily_summary(lines))



def test_incremental_merge_recovers_between_its_writes(spark, odd_dir, scratch, monkeypatch):
    lines, store = enriched_log(spark, odd_dir), f"{scratch}/store"
    merge_log_batch(spark, lines.where(F.col("line_id") < 8000), store)
    rest, write = lines.where(F.col("line_id") >= 8000), incremental.write_day_partitions

    def stop_before_summary(df, path):
        if path.endswith("/summary"):
            raise RuntimeError("stopped")
        write(df, path)

    with monkeypatch.context() as patched:
        patched.setattr(incremental, "write_day_partitions", stop_before_summary)
        with pytest.raises(RuntimeError):
            merge_log_batch(spark, rest, store)
    merge_log_batch(spark, rest, store)
    assert _rows(read_incremental_summary(spark, store)) == _rows(summary.daily_summary(lines))


def test_summaries_are_empty_before_any_input(spark, scratch):
    assert read_stream_summary(spark, f"{scratch}/none").count() == 0
    assert read_incremental_summary(spark, f"{scratch}/none").columns == [
        "day", "n_total", "n_accepted", "n_rejected", "name", "number", "CVC", "expire"
    ]
