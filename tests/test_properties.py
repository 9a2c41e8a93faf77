"""Laws that hold on any input, checked on the given tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from paysift.operators import reports, summary
from paysift.plans import log_jobs, screening_jobs, verdict_jobs
from paysift.plans.common import enriched_log, payment_messages, raw_log
from paysift.sources.log import quarantine_log_lines, scan_log
from paysift.sources.messages import decode_payment_messages, quarantine_payment_messages


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_one_verdict_per_decodable_message(spark, odd_dir):
    verdicts = screening_jobs.screened(spark, odd_dir)
    decodable = decode_payment_messages(payment_messages(spark, odd_dir))
    assert verdicts.count() == decodable.count() == verdicts.select("msg_id").distinct().count()


def test_messages_split_into_decoded_and_quarantined(spark, odd_dir):
    messages = payment_messages(spark, odd_dir)
    good = decode_payment_messages(messages).select("msg_id")
    bad = quarantine_payment_messages(messages).select("msg_id")
    assert good.count() + bad.count() == messages.count()
    assert good.intersect(bad).count() == 0


def test_log_splits_into_valid_and_quarantined(spark, odd_dir):
    raw = raw_log(spark, odd_dir)
    valid = scan_log(raw).select("line_id")
    bad = quarantine_log_lines(raw).select("line_id")
    assert valid.count() + bad.count() == raw.count()
    assert valid.intersect(bad).count() == 0


def test_counts_add_up(spark, odd_dir):
    enriched = enriched_log(spark, odd_dir)
    daily = summary.daily_counts(enriched)
    assert daily.where(F.col("n_accepted") + F.col("n_rejected") > F.col("n_total")).count() == 0
    hourly = reports.hourly_verdict_counts(enriched).groupBy("day").agg(
        F.sum("n_total").alias("n_total"), F.sum("n_accepted").alias("n_accepted"), F.sum("n_rejected").alias("n_rejected")
    )
    assert _rows(hourly.select("day", "n_total", "n_accepted", "n_rejected")) == _rows(daily)


def test_adjacent_ranges_add_up(spark, odd_dir):
    counts = summary.daily_counts(enriched_log(spark, odd_dir))

    def total(a, b):
        return reports.range_total(counts, a, b).first()["total"]

    assert total("2025-03-01", "2025-03-20") + total("2025-03-21", "2025-04-30") == total("2025-03-01", "2025-04-30")
    assert total("2025-04-30", "2025-03-01") == total("2025-04-30", "2025-04-30")


def test_repartitioning_changes_nothing(spark, odd_dir):
    enriched = enriched_log(spark, odd_dir)
    shuffled = enriched.repartition(7, "ID")
    assert _rows(summary.daily_summary(shuffled)) == _rows(summary.daily_summary(enriched))


def test_summary_equals_its_parts(spark, odd_dir):
    enriched = enriched_log(spark, odd_dir)
    full = summary.daily_summary(enriched)
    parts = summary.daily_counts(enriched).join(summary.top_rejected_card(enriched), "day")
    assert _rows(full) == _rows(parts.select(*full.columns))


def test_top_k_size(spark, odd_dir):
    groups = log_jobs.log_lines(spark, odd_dir).where(F.lower("IsLegit") == "false").select("number").distinct().count()
    for k in (1, 5, groups + 3):
        assert log_jobs.top_rejected_cards_job(spark, odd_dir, k).count() == min(k, groups)


def test_distinct_cards_estimate_is_close(spark, odd_dir):
    enriched = enriched_log(spark, odd_dir)
    exact = dict(
        summary.dated(enriched).groupBy("day").agg(F.countDistinct("number").alias("n")).collect()
    )
    approx = dict(reports.distinct_cards_per_day_approx(enriched).collect())
    assert set(approx) == set(exact)
    for day, n in exact.items():
        if n <= 100:
            assert approx[day] == n
        else:
            assert abs(approx[day] - n) <= 0.05 * n


def test_log_verdicts_rerun_adds_nothing(spark, small_dir, scratch):
    from paysift.functions.timeparse import parse_day
    from paysift.sources.log import append_new_verdicts
    from paysift.sources.messages import decode_verdict_messages

    verdicts = decode_verdict_messages(verdict_jobs.verdict_messages(spark, small_dir)).withColumn("day", parse_day("date"))
    verdicts = verdicts.drop("received_at")
    first = append_new_verdicts(verdicts, f"{scratch}/log")
    again = append_new_verdicts(verdicts, f"{scratch}/log")
    assert first == verdicts.count() and again == 0
    assert spark.read.parquet(f"{scratch}/log").count() == first
