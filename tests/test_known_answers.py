"""Audits and reports on a few made-up rows, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from paysift.operators.risk import score_rejection_risk
from paysift.plans import log_jobs, registry_jobs, screening_jobs, verdict_jobs
from paysift.schemas import LOG_SCHEMA, PAYMENT_FIELDS, VERDICT_FIELDS

ADA, BO, DI = "1111000011110000", "2222000022220000", "4444000044440000"

# The second version of Bo's card is there twice; Di's card has no security code.
REGISTRY = [
    (1, "Ada", ADA, "007", "01/30"),
    (2, "Bo", BO, "222", "02/30"),
    (3, "Bo", BO, "223", "02/31"),
    (4, "Bo", BO, "222", "02/30"),
    (5, "Cy ", "333", "7", "13/30"),
    (6, None, None, None, None),
    (7, "Ada", ADA, "007", "01/30"),
    (8, "Di", DI, None, "04/30"),
    (9, "Di", DI, None, "04/30"),
    (10, "Bo", BO, "223", "02/31"),
]

PAYMENTS = [
    ("FRA", "Bo", BO, "223", "02/31"),
    ("FRA", "Bo", BO, "222", "02/30"),
    ("RUS", "Bo", BO, "223", "02/31"),
    ("FRA", "Bo", BO, "999", "02/31"),
]

VERDICTS = [
    (1, "FRA", "Ada", ADA, "007", "01/30", "True", "Card accepted"),
    (2, "RUS", "Ada", ADA, "007", "01/30", "True", "Card accepted"),
    (3, "FRA", "Bo", BO, "222", "02/30", "False", None),
    (3, "FRA", "Bo", BO, "222", "02/30", "False", None),
]

FIRST, SECOND, THIRD = (f"logger-00{i}/2025-03-{d}/log.csv" for i, d in ((0, 10), (0, 12), (1, 12)))
# Line 5 was shifted by a comma in its name, line 7 has an impossible date.
LOG = [
    (1, FIRST, *VERDICT_FIELDS),
    (2, FIRST, "2025/03/10 23:00:00", "m1", "FRA", "Ada", ADA, "007", "01/30", "True", "Card accepted"),
    (3, FIRST, "2025/03/11 00:30:00", "m1", "RUS", "Bo", BO, "222", "02/30", "FALSE", "Forbidden Country"),
    (4, FIRST, "2025/03/11 00:31:00", "m1", "FRA", "Ada", ADA, "999", "01/30", "False", "False Card"),
    (5, FIRST, "2025/03/11 00:32:00", "m1", "FRA", "Doe", " Jo", ADA, "007", "01/30", "False"),
    (6, SECOND, "2025/03/11 09:00:00", "m2", "BEL", None, DI, None, "04/30", "False", "False Card"),
    (7, SECOND, "2025/02/30 10:00:00", "m2", "FRA", "Bo", BO, "222", "02/30", "False", "False Card"),
    (8, THIRD, *VERDICT_FIELDS),
    (9, SECOND, "2025/03/11 10:00:00", "m2", " ita", "Ada", ADA, "007", "01/30", "True", "Card accepted"),
    (10, SECOND, "2025/03/11 11:00:00", "m2", "fra ", "Ada", ADA, "007", "01/30", "True", "Card accepted"),
]

DAY_10, DAY_11, DAY_12 = (dt.date(2025, 3, d) for d in (10, 11, 12))

ANSWERS = {
    registry_jobs.registry_conflicts_job: [(ADA, 2, 1, 1), (BO, 4, 2, 2), (DI, 2, 1, 8)],
    registry_jobs.registry_format_check_job: [
        (5, True, True, True, True),
        (6, True, True, True, True),
        (8, False, True, False, False),
        (9, False, True, False, False),
    ],
    screening_jobs.stale_registry_rejections_job: [(1, BO, 2, 3)],
    verdict_jobs.rescreen_verdict_messages_job: [(2, "Card accepted", "Forbidden Country"), (3, None, "Card accepted")],
    log_jobs.rescreen_log_job: [(7, "False Card", "Card accepted")],
    log_jobs.log_file_inventory_job: [
        (FIRST, 5, 1, 1, DAY_10, DAY_11),
        (SECOND, 4, 0, 0, DAY_11, DAY_11),
        (THIRD, 1, 1, 0, None, None),
    ],
    log_jobs.log_late_lines_job: [
        (3, FIRST, DAY_11, DAY_10, 1),
        (4, FIRST, DAY_11, DAY_10, 1),
        (6, SECOND, DAY_11, DAY_12, -1),
        (9, SECOND, DAY_11, DAY_12, -1),
        (10, SECOND, DAY_11, DAY_12, -1),
    ],
    log_jobs.terminal_daily_counts_job: [(DAY_10, "m1", 1, 1, 0), (DAY_11, "m1", 2, 0, 2), (DAY_11, "m2", 3, 2, 1)],
    # Ada, Bo and the missing name each have one rejection: the smallest name wins
    log_jobs.top_rejected_name_range_job: [("Ada", 1)],
    log_jobs.multi_country_cards_job: [(DAY_11, ADA, 2, 3)],
    # the card shown is that of Ada's first line on the day
    log_jobs.publish_daily_summary_job: [
        ("2025-03-10", 1, 0, 1, "", "", "", ""),
        ("2025-03-11", 5, 3, 2, "Ada", ADA, "999", "01/30"),
    ],
}


@pytest.fixture(scope="module")
def folder(spark) -> str:
    out, when = tempfile.mkdtemp(prefix="paysift-test-"), dt.datetime(2025, 3, 10)
    payments = [(i, when, json.dumps(dict(zip(PAYMENT_FIELDS, ("2025/03/10 10:00:00", "m1", *p))))) for i, p in enumerate(PAYMENTS, 1)]
    verdicts = [(i, when, json.dumps(dict(zip(VERDICT_FIELDS, ("2025/03/10 10:00:00", "m1", *v))))) for i, *v in VERDICTS]
    message = "msg_id LONG, received_at TIMESTAMP, value STRING"
    tables = {
        "card_registry": ([(i, "a.csv", *r) for i, *r in REGISTRY], "reg_seq LONG, src_file STRING, name STRING, number STRING, CVC STRING, expire STRING"),
        "deny_list": ([("RUS",)], "code STRING"),
        "bank_messages": (payments, message),
        "server_messages": (verdicts, message),
        "verdict_log": (LOG, LOG_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("job", ANSWERS, ids=lambda job: job.__name__.removesuffix("_job"))
def test_answers(spark, folder, job):
    assert sorted(tuple(r) for r in job(spark, folder).collect()) == ANSWERS[job]


def test_risk_follows_country_and_card(spark):
    rows = [r for r in LOG if r[0] not in (1, 5, 8)]
    later = [
        ("FRA", "Ada", ADA, "007", "01/30"),  # accepted before
        ("FRA", "Ada", ADA, "123", "01/30"),  # other details of an accepted card
        ("RUS", "Ada", ADA, "007", "01/30"),  # refused country
        ("FRA", None, DI, None, "04/30"),  # failed before, with missing fields
    ]
    later = spark.createDataFrame(later, "country STRING, name STRING, number STRING, CVC STRING, expire STRING")
    risks = [r.risk for r in score_rejection_risk(spark.createDataFrame(rows, LOG_SCHEMA), later).orderBy("CVC", "country").collect()]
    missing, accepted, refused, other = risks
    assert accepted < 0.2 and min(missing, refused, other) > 0.8
    alone = score_rejection_risk(spark.createDataFrame([], LOG_SCHEMA), later)
    assert len({r.risk for r in alone.collect()}) == 1


def test_risk_beats_the_average(spark, small_dir):
    lines = log_jobs.enriched_log(spark, small_dir).where(F.lower("IsLegit").isin("true", "false"))
    lines = lines.withColumn("y", (F.lower("IsLegit") == "false").cast("int"))
    late = F.col("ts") >= F.lit(log_jobs.DEFAULT_SPLIT).cast("timestamp_ntz")
    average = lines.where(~late).agg(F.avg("y")).first()[0]
    scored = lines.where(late).join(log_jobs.score_rejection_risk_job(spark, small_dir), "line_id")
    error, constant = scored.agg(F.avg((F.col("risk") - F.col("y")) ** 2), F.avg((F.lit(average) - F.col("y")) ** 2)).first()
    assert error <= 0.7 * constant
