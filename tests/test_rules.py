"""Screening and summary rules on hand-written rows."""

from __future__ import annotations

import datetime as dt

import pytest

from paysift.operators import reports, screening, summary, transactions
from paysift.schemas import DEFAULT_DENY_LIST, VERDICT_FIELDS
from paysift.sources.log import quarantine_log_lines, scan_log
from tests.cases import REGISTRY_CSV, SUMMARY_ROWS, VERDICTS_CSV, read_rows

LOG_SCHEMA = "line_id BIGINT, log_file STRING, " + ", ".join(f"{f} STRING" for f in VERDICT_FIELDS)


@pytest.fixture(scope="module")
def registry(spark):
    rows = [
        (int(r["seq"]), "cards.csv", r["name"], r["number"], r["CVC"], r["expire"])
        for r in read_rows(REGISTRY_CSV)
    ]
    return spark.createDataFrame(
        rows, "reg_seq BIGINT, src_file STRING, name STRING, number STRING, CVC STRING, expire STRING"
    )


@pytest.fixture(scope="module")
def deny(spark):
    return spark.createDataFrame([(c,) for c in DEFAULT_DENY_LIST], "code STRING")


@pytest.fixture(scope="module")
def expected():
    return {int(r["seq"]): r for r in read_rows(VERDICTS_CSV)}


@pytest.fixture(scope="module")
def payments(spark, expected):
    rows = [
        (seq, r["date"], r["ID"], r["country"], r["name"], r["number"], r["CVC"], r["expire"])
        for seq, r in expected.items()
    ]
    return spark.createDataFrame(
        rows,
        "msg_id BIGINT, date STRING, ID STRING, country STRING, name STRING, "
        "number STRING, CVC STRING, expire STRING",
    )


@pytest.fixture(scope="module")
def log(spark, expected):
    rows = [
        (seq, "logger-000/2022-12-13/log.csv", *[r[f] for f in VERDICT_FIELDS])
        for seq, r in expected.items()
    ]
    return spark.createDataFrame(rows, LOG_SCHEMA)


@pytest.fixture(scope="module")
def enriched(log):
    return transactions.enrich_log(scan_log(log))


def test_verdicts(payments, registry, deny, expected):
    got = screening.screen_payments(payments, registry, deny).collect()
    assert len(got) == len(expected)
    for row in got:
        want = expected[row["msg_id"]]
        assert (row["IsLegit"], row["reason"]) == (want["IsLegit"], want["reason"]), row["msg_id"]


def test_first_registry_row_wins(registry):
    first = {r["number"]: r["reg_seq"] for r in screening.first_card_per_number(registry).collect()}
    assert first == {"0001": 1, "0002": 2, "0004": 4, "0005": 5}


def test_credentials_never_null(payments, registry):
    first = screening.first_card_per_number(registry)
    looked = screening.lookup_card(payments, first)
    flags = looked.select("msg_id", screening.credentials_match().alias("m")).collect()
    assert all(r["m"] is not None for r in flags)
    assert {r["msg_id"] for r in flags if r["m"]} == {1, 5, 6, 7, 9}


def test_country_allowed(payments, deny):
    rows = screening.country_allowed(payments, deny).collect()
    denied = {r["msg_id"] for r in rows if not r["allowed"]}
    assert denied == {3, 9}


def test_daily_summary(enriched):
    got = sorted(
        (r["day"].isoformat(), r["n_total"], r["n_accepted"], r["n_rejected"], r["name"], r["number"], r["CVC"], r["expire"])
        for r in summary.daily_summary(enriched).collect()
    )
    assert got == SUMMARY_ROWS


def _seqs(df):
    return sorted(r["line_id"] for r in df.collect())


def test_filters(enriched):
    assert _seqs(transactions.filter_day(enriched, "2022-12-14")) == [6, 7]
    assert _seqs(transactions.filter_from_time(enriched, "12:00:00")) == [3, 4, 5, 10, 11, 12]
    assert _seqs(transactions.filter_day_from_time(enriched, "2022-12-13", "12:00:00")) == [3, 4, 5]
    assert _seqs(transactions.filter_day_range(enriched, "2022-12-16", "2022-12-13")) == [8, 9, 10, 11]
    assert _seqs(transactions.filter_verdict(enriched, True)) == [1, 5, 6, 7]


def test_range_reports(enriched):
    counts = summary.daily_counts(enriched)
    def total(a, b):
        return reports.range_total(counts, a, b).first()["total"]

    assert total("2022-12-13", "2022-12-16") == 11
    assert total("2022-12-16", "2022-12-13") == 4
    assert total("2022-12-15", "2022-12-15") == 0
    assert total("2022-12-13", "2022-12-14") + total("2022-12-15", "2022-12-17") == total(
        "2022-12-13", "2022-12-17"
    )
    series = reports.daily_verdict_series(counts, "2022-12-13", "2022-12-16").collect()
    assert len(series) == 6
    assert dt.date(2022, 12, 15) not in {r["day"] for r in series}
    assert reports.top_card_on_day(summary.daily_summary(enriched), "2022-12-15").count() == 0


def test_country_counts(enriched):
    got = {r["country"]: r["count"] for r in reports.country_counts(enriched).collect()}
    assert got == {"FRA": 7, "RUS": 1, "rus": 1, "BLR": 1, "BEL": 1, None: 1}


def test_days_between(spark):
    rows = [(1, "logger-000/2022-12-16/log.csv", "2022/12/13 10:00:00", "m", "FRA", "A", "1", "1", "1", "True", "Card accepted")]
    lines = transactions.enrich_log(spark.createDataFrame(rows, LOG_SCHEMA))
    row = transactions.days_between(lines).first()
    assert row["days"] == -3


def test_dirty_log_lines(spark):
    # Made-up log lines: a repeated header, a comma-shifted name, a bad date.
    header = [2, "logger-001/2022-12-13/log.csv", *VERDICT_FIELDS]
    shifted = [3, "logger-001/2022-12-13/log.csv", "2022/12/13 10:00:00", "m", "FRA", "Doe", " Jo", "0001", "007", "01/30", "True"]
    bad_date = [4, "logger-001/2023-01-01/log.csv", "2022/02/30 01:02:03", "m", "FRA", "A", "1", "1", "1", "True", "Card accepted"]
    good = [5, "logger-001/2023-01-01/log.csv", "2023/01/01 01:02:03", "m", "FRA", "A", "1", "1", "1", "True", "Card accepted"]
    raw = spark.createDataFrame([header, shifted, bad_date, good], LOG_SCHEMA)
    kinds = {r["line_id"]: r["kind"] for r in quarantine_log_lines(raw).collect()}
    assert kinds == {2: "header", 3: "malformed"}
    enriched = transactions.enrich_log(scan_log(raw))
    days = {r["line_id"]: r["day"] for r in enriched.collect()}
    assert days == {4: None, 5: dt.date(2023, 1, 1)}
    assert summary.daily_summary(enriched).count() == 1


def test_wall_clock_is_strict(spark):
    from paysift.functions.timeparse import parse_wall_clock

    texts = ["2025/03/03 01:02:03", "2025/3/3 01:02:03", "2025/03/03 24:00:00", "2025/03/03 01:02:60",
             "2025/02/29 00:00:00", "2024/02/29 00:00:00", " 2025/03/03 01:02:03", "2025/03/03 01:02:03\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r["ts"] for r in df.select(parse_wall_clock("t").alias("ts")).collect()]
    assert got == [dt.datetime(2025, 3, 3, 1, 2, 3), None, None, None, None, dt.datetime(2024, 2, 29), None, None, None]


def test_results_ignore_the_session_time_zone(spark):
    # 02:30 on 2025-03-09 does not exist in New York (clocks jump to 03:00).
    rows = [(1, "logger-000/2025-03-09/log.csv", "2025/03/09 02:30:00", "m", "FRA", "A", "1", "1", "1", "False", "False Card")]
    log = spark.createDataFrame(rows, LOG_SCHEMA)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        enriched = transactions.enrich_log(scan_log(log))
        row = enriched.first()
        day_rows = summary.daily_summary(enriched).collect()
        hours = [r["hour"] for r in reports.hourly_verdict_counts(enriched).collect()]
        from_time = transactions.filter_from_time(enriched, "02:30:00").count()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row["ts"] == dt.datetime(2025, 3, 9, 2, 30) and row["time"] == "02:30:00"
    assert [r["day"] for r in day_rows] == [dt.date(2025, 3, 9)]
    assert hours == [2] and from_time == 1
