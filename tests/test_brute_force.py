"""Spark results against plain-Python versions of the same rules, on random rows.

All rows are generated for the test; values are drawn from small pools so that
collisions, NULLs, case variants and ties are frequent.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from paysift.operators import screening, summary, transactions
from paysift.operators.payment_history import payment_history_features
from paysift.schemas import VERDICT_FIELDS
from paysift.sources.log import scan_log

NAMES = st.sampled_from(["Ada", "ada", "Bo", "Bo ", "Éa", None, "None", ""])
NUMBERS = st.sampled_from(["0001", "0002", "0003", "9999", None])
CVCS = st.sampled_from(["007", "7", "222", None])
EXPIRES = st.sampled_from(["01/30", "1/30", None])
COUNTRIES = st.sampled_from(["FRA", "RUS", "rus", " RUS", "BEL", None])
DENY = ["RUS", "BEL"]

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


def screen_by_hand(payments, registry):
    first = {}
    for seq, name, number, cvc, expire in sorted(registry, key=lambda r: r[0]):
        if number is not None and number not in first:
            first[number] = (name, cvc, expire)
    out = {}
    for msg_id, country, name, number, cvc, expire in payments:
        if country in DENY:
            out[msg_id] = "Forbidden Country"
        elif number is not None and first.get(number) == (name, cvc, expire):
            out[msg_id] = "Card accepted"
        else:
            out[msg_id] = "False Card"
    return out


@SLOW
@given(
    registry=st.lists(st.tuples(NAMES, NUMBERS, CVCS, EXPIRES), max_size=12),
    payments=st.lists(st.tuples(COUNTRIES, NAMES, NUMBERS, CVCS, EXPIRES), max_size=20),
)
def test_screening_matches_rules(spark, registry, payments):
    reg_rows = [(i, *r) for i, r in enumerate(registry)]
    pay_rows = [(i, *p) for i, p in enumerate(payments)]
    reg = spark.createDataFrame(
        [(seq, "f.csv", n, num, c, e) for seq, n, num, c, e in reg_rows],
        "reg_seq BIGINT, src_file STRING, name STRING, number STRING, CVC STRING, expire STRING",
    )
    pay = spark.createDataFrame(
        [(i, "2025/03/03 00:00:00", "t", c, n, num, cvc, e) for i, c, n, num, cvc, e in pay_rows],
        "msg_id BIGINT, date STRING, ID STRING, country STRING, name STRING, number STRING, CVC STRING, expire STRING",
    )
    deny = spark.createDataFrame([(c,) for c in DENY], "code STRING")
    got = {r["msg_id"]: r["reason"] for r in screening.screen_payments(pay, reg, deny).collect()}
    assert got == screen_by_hand(pay_rows, reg_rows)


STRICT_DATE = re.compile(r"\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}")


def summary_by_hand(lines):
    per_day = defaultdict(list)
    for line in lines:
        line_id, date, name, number, legit = line
        if date is None or not STRICT_DATE.fullmatch(date):
            continue
        try:
            day = dt.datetime.strptime(date, "%Y/%m/%d %H:%M:%S").date()
        except ValueError:
            continue
        per_day[day].append(line)
    out = {}
    for day, rows in per_day.items():
        acc = sum(1 for r in rows if r[4] is not None and r[4].lower() == "true")
        rej = Counter(r[2] for r in rows if r[4] is not None and r[4].lower() == "false")
        card = ("", "", "", "")
        if rej:
            top = min(rej, key=lambda n: (-rej[n], n is None, n or ""))
            first = min((r for r in rows if r[2] == top), key=lambda r: r[0])
            card = (top, first[3], "c", "e")
        out[day] = (len(rows), acc, sum(rej.values()), *card)
    return out


@SLOW
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["2025/03/03 10:00:00", "2025/03/04 23:59:59", "2025/02/30 01:00:00", "2025/3/5 01:00:00"]),
            NAMES,
            NUMBERS,
            st.sampled_from(["True", "False", "false", "TRUE", "None", None]),
        ),
        max_size=30,
    )
)
def test_daily_summary_matches_rules(spark, lines):
    rows = [(i, d, n, num, legit) for i, (d, n, num, legit) in enumerate(lines)]
    schema = "line_id BIGINT, log_file STRING, " + ", ".join(f"{f} STRING" for f in VERDICT_FIELDS)
    log = spark.createDataFrame(
        [(i, "logger-0/2025-03-03/log.csv", d, "t", "FRA", n, num, "c", "e", legit, "False Card") for i, d, n, num, legit in rows],
        schema,
    )
    got = {
        r["day"]: (r["n_total"], r["n_accepted"], r["n_rejected"], r["name"], r["number"], r["CVC"], r["expire"])
        for r in summary.daily_summary(transactions.enrich_log(scan_log(log))).collect()
    }
    assert got == summary_by_hand(rows)


def strptime_strict(text):
    if not STRICT_DATE.fullmatch(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y/%m/%d %H:%M:%S")
    except ValueError:
        return None


# Years start at 0001: Python cannot hold year 0.
TEXTS = st.text(alphabet="0123456789/: -", min_size=17, max_size=21).filter(lambda t: not t.startswith("0000"))
NEAR_DATES = st.builds(
    "{:04d}/{:02d}/{:02d} {:02d}:{:02d}:{:02d}".format,
    st.integers(1, 9999), st.integers(0, 13), st.integers(0, 32),
    st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
)


@SLOW
@given(st.lists(st.one_of(TEXTS, NEAR_DATES), min_size=1, max_size=300))
def test_wall_clock_parse_matches_strptime(spark, texts):
    from paysift.functions.timeparse import parse_wall_clock

    texts = list(dict.fromkeys(texts)) + ["2024/02/29 00:00:00", "2023/02/29 00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = {r["t"]: r["ts"] for r in df.select("t", parse_wall_clock("t").alias("ts")).collect()}
    for text in texts:
        assert got[text] == strptime_strict(text), text


def history_by_hand(lines):
    out = {}
    for i, ts, number, terminal, country, legit in lines:
        ago = lambda t: int((ts - t).total_seconds())
        card = [(ago(t), c, v) for _, t, n, _, c, v in lines if number is not None and n == number and t < ts]
        same_terminal = [ago(t) for _, t, _, d, _, _ in lines if terminal is not None and d == terminal and t < ts]
        of_card = (
            sum(a <= 3600 for a, _, _ in card),
            sum(a <= 86400 and v is not None and v.lower() == "false" for a, _, v in card),
            min((a for a, _, _ in card), default=None),
            all(c != country for _, c, _ in card),
        )
        of_card = (None,) * 4 if number is None else of_card
        out[i] = (*of_card, None if terminal is None else sum(a <= 3600 for a in same_terminal))
    return out


# around midnight, an hour and a day apart to the second, within one second, and days later
WAITS = [0, 1, 3599, 3600, 3601, 7200, 82799, 82800, 86399, 86400, 86401, 90000, 172800, 172801, 500000]
SECONDS = st.sampled_from(WAITS + [-w for w in WAITS])


@SLOW
@given(st.lists(st.tuples(SECONDS, NUMBERS, st.sampled_from(["t1", "t2", None]), COUNTRIES, st.sampled_from(["False", "FALSE", "True", None])), max_size=60))
def test_payment_history(spark, drawn):
    start = dt.datetime(1970, 1, 2)
    lines = [(i, start + dt.timedelta(seconds=s), *rest) for i, (s, *rest) in enumerate(drawn)]
    schema = "line_id BIGINT, ts TIMESTAMP_NTZ, number STRING, ID STRING, country STRING, IsLegit STRING"
    found = payment_history_features(spark.createDataFrame(lines, schema)).collect()
    assert len(found) == len(lines)
    assert {r[0]: tuple(r[1:]) for r in found} == history_by_hand(lines)
