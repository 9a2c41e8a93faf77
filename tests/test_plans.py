"""Plan shape: no Python in the hot path, one scan, pruning and pushdown."""

from __future__ import annotations

from pyspark.sql import functions as F

from paysift.operators import reports, summary, transactions
from paysift.operators.near_numbers import near_numbers
from paysift.plans import log_jobs, screening_jobs
from paysift.plans.common import enriched_log, log_lines
from paysift.sources.log import write_log_table


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udfs(spark, small_dir):
    for df in (
        log_jobs.daily_summary_job(spark, small_dir),
        screening_jobs.screened(spark, small_dir),
        screening_jobs.stale_registry_rejections_job(spark, small_dir),
    ):
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_summary_scans_the_log_once_with_two_shuffles(spark, small_dir):
    text = plan_text(summary.daily_summary(enriched_log(spark, small_dir)))
    assert text.count("verdict_log.parquet") == 1
    assert text.count("Exchange hashpartitioning") == 2
    assert "Join" not in text and "Window" not in text


def test_column_pruning(spark, small_dir):
    text = plan_text(reports.country_counts(log_lines(spark, small_dir)))
    assert "ReadSchema: struct<country:string,reason:string>" in text


def test_day_filter_prunes_partitions(spark, small_dir, scratch):
    lines = enriched_log(spark, small_dir).select("line_id", "date", "IsLegit", "reason", "day")
    table = write_log_table(lines, f"{scratch}/log")
    text = plan_text(table.where(F.col("day") == "2025-03-14"))
    assert "PartitionFilters: [isnotnull(day" in text


def test_deny_list_is_broadcast(spark, small_dir):
    text = plan_text(screening_jobs.screened(spark, small_dir))
    assert "BroadcastExchange" in text


def test_keys_of_near_numbers_are_not_broadcast(spark):
    numbers = spark.createDataFrame([("4000123412341234",), ("400012341234123",)], "number STRING")
    found = near_numbers(numbers, F.broadcast(numbers))
    assert "Broadcast" not in plan_text(found)
    assert found.count() == 2


def test_payment_history_shuffles_lines_before_their_changes(spark, small_dir):
    text = plan_text(log_jobs.payment_history_features_job(spark, small_dir))
    below = [part.partition("Exchange ")[2].partition("\n")[0] for part in text.split("Generate inline(")[1:]]
    assert [("number" in shuffle, "day" in shuffle) for shuffle in below] == [(True, True), (False, True)]
    assert text.count("Exchange hashpartitioning") == 9
    assert "Broadcast" not in text  # cards and terminals grow with the log


def test_top_k_is_taken_per_partition(spark, small_dir):
    text = plan_text(reports.top_rejected_cards(log_lines(spark, small_dir), 20))
    assert "TakeOrderedAndProject" in text


def test_reason_and_day_filters_reach_the_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        text = plan_text(transactions.filter_day(enriched_log(spark, small_dir), "2025-03-14"))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = text[text.index("PushedFilters"):]
    assert "In(reason" in pushed
    assert "GreaterThanOrEqual(date,2025/03/14)" in pushed and "LessThan(date,2025/03/15)" in pushed


def test_partitioned_writes_are_rebalanced(spark, small_dir):
    from paysift.sources.log import LOG_COLUMNS

    lines = enriched_log(spark, small_dir).select(*LOG_COLUMNS, "day").hint("rebalance", "day")
    assert "REBALANCE_PARTITIONS_BY_COL" in plan_text(lines)


def test_compacted_log_prunes_day_folders(spark, small_dir, scratch):
    from paysift.sources.log import LOG_COLUMNS, read_compacted_log

    write_log_table(enriched_log(spark, small_dir).select(*LOG_COLUMNS, "day"), f"{scratch}/log")
    compacted = read_compacted_log(spark, f"{scratch}/log")
    one_day = transactions.filter_day(compacted, "2025-03-14")
    assert "PartitionFilters: [isnotnull(day" in plan_text(one_day)
    direct = transactions.filter_day(enriched_log(spark, small_dir), "2025-03-14")
    cols = ["line_id", "date", "day", "time"]
    assert sorted(map(tuple, one_day.select(*cols).collect())) == sorted(map(tuple, direct.select(*cols).collect()))


def test_hot_card_number_is_split_when_registry_is_shuffled(spark, monkeypatch):
    from paysift.operators import screening

    # A registry too large to broadcast (limit lowered for the test) and one
    # card number on a third of all payments.
    monkeypatch.setattr(screening, "REGISTRY_BROADCAST_ROWS", 10)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        number = F.lpad((F.col("id") % 5000).cast("string"), 16, "0")
        payments = spark.range(120_000).select(
            F.col("id").alias("msg_id"),
            F.when(F.col("id") % 3 == 0, F.lit("0000000000000001")).otherwise(number).alias("number"),
            F.lit("A").alias("name"), F.lit("007").alias("CVC"), F.lit("01/30").alias("expire"),
        )
        cards = spark.range(5000).select(
            F.col("id").alias("reg_seq"), F.lit("f").alias("src_file"), F.lit("A").alias("name"),
            F.lpad(F.col("id").cast("string"), 16, "0").alias("number"),
            F.lit("007").alias("CVC"), F.lit("01/30").alias("expire"),
        )
        looked = screening.lookup_card(payments, screening.prepare_registry(cards))
        rows = looked.collect()
        text = plan_text(looked)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(rows) == 120_000
    assert "SortMergeJoin(skew=true)" in text
