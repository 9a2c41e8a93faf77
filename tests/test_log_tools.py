"""Log repair, tokens, card-testing runs, dashboard pages and test payments."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from paysift.functions.tokens import card_token
from paysift.operators.card_testing import card_testing_runs
from paysift.operators.screening import deny_codes
from paysift.plans import common, log_jobs, screening_jobs
from paysift.sources.log import repair_log
from tests.test_rules import LOG_SCHEMA


def test_runs_of_guessed_codes(spark):
    # Made-up guesses: the third comes exactly ten minutes after the second, past midnight.
    tries = [("1", "a", "2025-03-03 23:45:00", "False"), ("1", "b", "2025-03-03 23:55:00", "False"),
             ("1", "c", "2025-03-04 00:05:00", "TRUE"), ("1", None, "2025-03-04 00:05:00", "False"),
             ("1", "d", "2025-03-04 00:15:01", "False"), ("2", "a", "2025-03-03 10:00:00", "False"),
             ("2", "a", "2025-03-03 10:00:00", "False"), (None, "b", "2025-03-03 10:00:00", "False")]
    lines = spark.createDataFrame(tries, "number STRING, CVC STRING, ts STRING, IsLegit STRING")
    lines = lines.withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    start, end = dt.datetime(2025, 3, 3, 23, 45), dt.datetime(2025, 3, 4, 0, 5)
    assert [tuple(r) for r in card_testing_runs(lines).collect()] == [("1", start, end, 4, 3, 3, end)]


def test_shifted_lines_are_restored(spark):
    # Made-up lines, shifted by the comma in the name.
    place = ["logger-000/2025-03-03/log.csv", "2025/03/03 10:00:00", "m"]
    rows = [
        (1, *place, "FRA", "Doe", " Jo", "0001", "007", "01/30", "True"),
        (2, *place, "RUS", None, "Jo", "0001", None, "01/30", "False"),
        (3, *place, None, "Doe", None, "0001", "007", "01/30", "False"),
        (4, *place, "FRA", "Doe", "0001", "007", "01/30", "None", None),
    ]
    codes = deny_codes(spark.createDataFrame([("RUS",)], "code STRING"))
    got = repair_log(spark.createDataFrame(rows, LOG_SCHEMA), codes).orderBy("line_id")
    assert [tuple(r)[5:] for r in got.collect()] == [
        ("Doe, Jo", "0001", "007", "01/30", "True", "Card accepted", True),
        (",Jo", "0001", None, "01/30", "False", "Forbidden Country", True),
        ("Doe,", "0001", "007", "01/30", "False", "False Card", True),
    ]


def test_token_is_a_keyed_hash(spark):
    numbers = spark.createDataFrame([("0001",), ("",), (None,)], "number STRING")
    got = [r[0] for r in numbers.select(card_token("number", "made-up secret")).collect()]
    key = hashlib.sha256(b"made-up secret").digest()
    assert got == [hmac.new(key, b"0001", "sha256").hexdigest(), hmac.new(key, b"", "sha256").hexdigest(), None]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tokenized_log_keeps_counts(spark, data_root, folder):
    data_dir = str(data_root / folder)
    tokens = log_jobs.tokenize_log_job(spark, data_dir, "made-up secret")
    assert not {"number", "CVC"} & set(tokens.columns)
    counts = [sorted(r[0] for r in df.groupBy(c).count().select("count").collect())
              for df, c in ((tokens, "card_token"), (common.log_lines(spark, data_dir), "number"))]
    assert counts[0] == counts[1]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pages_equal_reports_on_the_log(spark, data_root, folder):
    data_dir = str(data_root / folder)
    pages = log_jobs.dashboard_pages_job(spark, data_dir).collect()
    by_page = {p: [r for r in pages if r.page == p] for p in {r.page for r in pages}}
    assert [r.n for r in by_page["Number of Transaction"]] == [log_jobs.range_total_job(spark, data_dir).first().total]
    series = sorted(tuple(r) for r in log_jobs.daily_verdict_series_job(spark, data_dir).collect())
    assert sorted((r.day, r.IsLegit, r.n) for r in by_page.get("Transaction per Day", [])) == series
    card = [tuple(r) for r in log_jobs.top_card_on_day_job(spark, data_dir).collect()]
    assert [tuple(r)[4:] for r in by_page.get("Most used card", [])] == card


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_first_rows_of_the_registry_are_accepted(spark, data_root, folder):
    data_dir = str(data_root / folder)
    cards = sorted(common.registry(spark, data_dir).collect(), key=lambda r: r.reg_seq)
    first = {}
    for r in cards:
        first.setdefault(r.number, (r.name, r.CVC, r.expire))
    want = [(r.reg_seq, r.number is not None and first[r.number] == (r.name, r.CVC, r.expire)) for r in cards]
    got = screening_jobs.pay_with_every_card_job(spark, data_dir).collect()
    assert sorted((r.reg_seq, r.IsLegit == "True") for r in got) == want
    assert {r.reason for r in got} <= {"Card accepted", "False Card"}


def test_text_files_are_summarized_in_file_order(spark, scratch):
    # Made-up log files: the larger one is later, a name opens with a quote, one line is shifted.
    end = "FRA,{},{},007,01/30,False,False Card\n"
    (first, later) = ("2025/03/03 10:00:00,m," + end, "2025/03/03 09:00:00,m," + end)
    shifted = "2025/03/03 10:00:00,m,FRA,Doe, Jo,0001,007,01/30,False\n"
    for name, text in (("a.csv", "date,ID\n" + first.format('"Bo', "1") + shifted), ("b.csv", later.format('"Bo', "2") + later.format("Al", "3") + later.format('"Bo', "") * 50)):
        with open(f"{scratch}/{name}", "w") as file:
            file.write(text)
    got = log_jobs.summarize_text_log(spark, scratch).collect()
    assert [tuple(r) for r in got] == [(dt.date(2025, 3, 3), 53, 0, 53, '"Bo', "1", "007", "01/30")]
