"""Decoding, quarantine and encoding of topic messages."""

from __future__ import annotations

import json

from paysift.operators.messages import encode_verdict_messages
from paysift.schemas import PAYMENT_FIELDS, VERDICT_FIELDS
from paysift.sources.messages import (
    decode_messages,
    decode_payment_messages,
    decode_verdict_messages,
    quarantine_payment_messages,
    quarantine_verdict_messages,
)

GOOD = {"date": "2025/03/03 01:02:03", "ID": "t1", "country": "FRA", "name": "Åsa",
        "number": "0001", "CVC": "007", "expire": "01/30"}

# All messages below are made up for the test.
CASES = [
    (1, json.dumps(GOOD), None),
    (2, json.dumps({**GOOD, "device": "x" * 4000, "IsLegit": "True", "reason": "stale"}), None),
    (3, json.dumps({**GOOD, "country": None}), None),
    (4, "{bad", "not_json"),
    (5, json.dumps(GOOD)[:40], "not_json"),
    (6, json.dumps([GOOD]), "not_json"),
    (7, json.dumps({k: v for k, v in GOOD.items() if k != "country"}), "missing_key"),
    (8, json.dumps({**GOOD, "CVC": 7}), "not_string"),
    (9, json.dumps({**GOOD, "name": ["a"]}), "not_string"),
    (10, json.dumps({**GOOD, "name": {"a": 1}}), "not_string"),
    (11, json.dumps({**GOOD, "name": True}), "not_string"),
    (12, json.dumps({k: v for k, v in GOOD.items() if k != "date"} | {"CVC": 7}), "missing_key"),
    (13, "  \n" + json.dumps(GOOD), None),
    (14, '"just text"', "not_json"),
    (15, json.dumps(GOOD) + " trailing", "not_json"),
    (16, json.dumps(GOOD) * 2, "not_json"),
    (17, json.dumps(GOOD) + "}", "not_json"),
    (18, json.dumps(GOOD) + "," + json.dumps(GOOD), "not_json"),
    (19, json.dumps(GOOD)[:-1] + ', "device": {"a": 1, "a": 2}}', None),
    (20, json.dumps(GOOD) + ' \n', None),
]


def _messages(spark, cases):
    return spark.createDataFrame(
        [(i, None, v) for i, v, _ in cases], "msg_id BIGINT, received_at TIMESTAMP_NTZ, value STRING"
    )


def test_error_kinds(spark):
    got = {r["msg_id"]: r["error"] for r in decode_messages(_messages(spark, CASES), PAYMENT_FIELDS).collect()}
    assert got == {i: e for i, _, e in CASES}


def test_decoded_and_quarantined_partition_the_input(spark):
    df = _messages(spark, CASES)
    good = {r["msg_id"] for r in decode_payment_messages(df).collect()}
    bad = {r["msg_id"] for r in quarantine_payment_messages(df).collect()}
    assert good | bad == {i for i, _, _ in CASES}
    assert not good & bad


def test_fields_are_decoded_text(spark):
    rows = {r["msg_id"]: r for r in decode_payment_messages(_messages(spark, CASES)).collect()}
    assert rows[1]["name"] == "Åsa"
    assert rows[1]["CVC"] == "007"
    assert rows[3]["country"] is None
    assert "IsLegit" not in rows[2].asDict()


def test_verdict_redeliveries_appear_once(spark):
    verdict = json.dumps({**GOOD, "IsLegit": "True", "reason": "Card accepted"})
    rows = [(1, None, verdict), (1, None, verdict), (2, None, "{bad"), (2, None, "{bad"), (3, None, json.dumps(GOOD))]
    df = spark.createDataFrame(rows, "msg_id BIGINT, received_at TIMESTAMP_NTZ, value STRING")
    assert [r["msg_id"] for r in decode_verdict_messages(df).collect()] == [1]
    bad = {r["msg_id"]: r["error"] for r in quarantine_verdict_messages(df).collect()}
    assert bad == {2: "not_json", 3: "missing_key"}


def test_encode_decode_round_trip(spark):
    rows = [
        (1, "2025/03/03 01:02:03", "t", "FRA", "A \"q\", b", "0001", "007", "01/30", "True", "Card accepted"),
        (2, None, None, None, None, None, None, None, None, None),
        (3, "d", "t", " RUS", "éè", "", "7", "3/27", "False", "False Card"),
    ]
    schema = "msg_id BIGINT, " + ", ".join(f"{f} STRING" for f in VERDICT_FIELDS)
    verdicts = spark.createDataFrame(rows, schema)
    encoded = encode_verdict_messages(verdicts)
    for r in encoded.collect():
        assert sorted(json.loads(r["value"])) == sorted(VERDICT_FIELDS)
    back = decode_messages(encoded, VERDICT_FIELDS)
    got = sorted(tuple(r[c] for c in ["msg_id", *VERDICT_FIELDS]) for r in back.collect())
    assert got == sorted(rows)


def test_shape_payments(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from paysift.functions.messages import encode_json
    from paysift.operators.messages import shape_payments

    cards = spark.createDataFrame(
        [("Ada", "0001", "007", "01/30", dt.datetime(2025, 3, 3, 1, 2, 3))],
        "name STRING, number STRING, CVC STRING, expire STRING, at TIMESTAMP_NTZ",
    )
    shaped = shape_payments(cards, F.col("at"), F.lit("t-1"), F.lit("FRA"))
    row = shaped.select(encode_json(PAYMENT_FIELDS).alias("v")).first()
    assert json.loads(row["v"]) == {"date": "2025/03/03 01:02:03", "ID": "t-1", "country": "FRA",
                                    "name": "Ada", "number": "0001", "CVC": "007", "expire": "01/30"}


def test_shaped_date_ignores_the_session_time_zone(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from paysift.operators.messages import shape_payments

    cards = spark.createDataFrame(
        [("Ada", "0001", "007", "01/30", dt.datetime(2025, 3, 9, 2, 30, 5))],
        "name STRING, number STRING, CVC STRING, expire STRING, at TIMESTAMP_NTZ",
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        date = shape_payments(cards, F.col("at"), F.lit("t"), F.lit("FRA")).first()["date"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert date == "2025/03/09 02:30:05"


def test_repeated_texts_are_found_exactly(spark):
    import datetime as dt

    from paysift.operators.audits import repeated_payment_messages

    t0 = dt.datetime(2025, 3, 3, 1, 0, 0)
    # Made-up message texts: one sent three times, two of equal length sent once.
    rows = [
        (1, t0, '{"a":"x"}'),
        (2, t0 + dt.timedelta(seconds=1), '{"a":"y"}'),
        (3, t0 + dt.timedelta(seconds=2), '{"a":"x"}'),
        (4, t0 + dt.timedelta(seconds=5), '{"a":"z"}'),
        (5, t0 + dt.timedelta(seconds=9), '{"a":"x"}'),
    ]
    df = spark.createDataFrame(rows, "msg_id BIGINT, received_at TIMESTAMP_NTZ, value STRING")
    got = [tuple(r) for r in repeated_payment_messages(df).collect()]
    assert got == [('{"a":"x"}', 3, 1, 5, 9_000_000)]


def test_text_after_an_object_is_refused(spark):
    # Made-up attempts to end the message early and go on with other text.
    whole = json.dumps({f: "x" for f in VERDICT_FIELDS})
    values = [whole, whole + ',"end"]', whole + ',"end"] more', whole + ',"end", 1', whole + " ", whole + "{}"]
    messages = spark.createDataFrame(list(enumerate(values)), "msg_id BIGINT, value STRING")
    for fields in (PAYMENT_FIELDS, VERDICT_FIELDS):
        errors = {r.msg_id: r.error for r in decode_messages(messages, fields).collect()}
        assert errors == {0: None, 1: "not_json", 2: "not_json", 3: "not_json", 4: None, 5: "not_json"}
