"""Jobs over the payment topic: decoding, screening and screening reports."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.messages import encode_json
from paysift.functions.timeparse import parse_day
from paysift.operators import audits, screening, summary
from paysift.operators.messages import encode_verdict_messages, shape_payments
from paysift.plans.common import deny_list, payment_messages, registry
from paysift.schemas import PAYMENT_FIELDS, VERDICT_FIELDS
from paysift.session import run_dir
from paysift.sources.log import write_log_table
from paysift.sources.messages import decode_messages, decode_payment_messages, quarantine_payment_messages, stage_decoded
from paysift.sources.summary_store import write_summary_table
from paysift.streaming.topics import publish_messages

VERDICT_COLUMNS = ["msg_id", *VERDICT_FIELDS]


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_payment_messages(payment_messages(spark, data_dir))


def decode_payment_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment messages that decode cleanly, as seven text columns."""
    return payments(spark, data_dir)


def quarantine_payment_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment messages that cannot be screened, with raw text and error."""
    return quarantine_payment_messages(payment_messages(spark, data_dir))


def country_allowed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decodable payment with whether its country is allowed."""
    allowed = screening.country_allowed(payments(spark, data_dir), deny_list(spark, data_dir))
    return allowed.select("msg_id", "country", "allowed")


def lookup_card_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each decodable payment with its number's authoritative registry row."""
    first = screening.prepare_registry(registry(spark, data_dir))
    looked = screening.lookup_card(payments(spark, data_dir), first)
    return looked.select(
        "msg_id", "number", "reg_seq", "reg_name", "reg_CVC", "reg_expire"
    )


def credentials_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each payment's credentials equal its authoritative registry row."""
    first = screening.prepare_registry(registry(spark, data_dir))
    looked = screening.lookup_card(payments(spark, data_dir), first)
    return looked.select("msg_id", screening.credentials_match().alias("matched"))


def screened(spark: SparkSession, data_dir: str) -> DataFrame:
    verdicts = screening.screen_payments(
        payments(spark, data_dir), registry(spark, data_dir), deny_list(spark, data_dir)
    )
    return verdicts.select(*VERDICT_COLUMNS)


def screen_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per decodable payment message.

    Undecodable messages go to a quarantine table; each verdict is published
    as a nine-key JSON message to the verdict outbox; the deny-list comes from
    its table. Returns the verdicts as published.
    """
    out = run_dir(spark, "screen_payments")
    good, bad = stage_decoded(payment_messages(spark, data_dir), PAYMENT_FIELDS, f"{out}/decoded")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    verdicts = screening.screen_payments(good, registry(spark, data_dir), deny_list(spark, data_dir))
    outbox = verdicts.select(*VERDICT_COLUMNS, encode_json(VERDICT_FIELDS).alias("value"))
    outbox.write.mode("overwrite").parquet(f"{out}/verdict_messages")
    return spark.read.parquet(f"{out}/verdict_messages").select(*VERDICT_COLUMNS)


def encode_verdict_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each verdict as its outgoing nine-key JSON message."""
    return encode_verdict_messages(screened(spark, data_dir))


def stale_registry_rejections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """False-Card payments that a later registry row would have accepted."""
    cards = registry(spark, data_dir)
    first = screening.prepare_registry(cards)
    verdicts = screening.screen(payments(spark, data_dir), first, deny_list(spark, data_dir))
    return screening.stale_registry_rejections(verdicts, cards, first)


def repeated_payment_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment texts received more than once (such as retries)."""
    return audits.repeated_payment_messages(payment_messages(spark, data_dir))


def screen_to_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end: screen, log by day, summarize per day.

    Quarantines undecodable messages, writes the verdicts to a log partitioned
    by event day, and summarizes the logged verdicts with ``msg_id`` standing
    for the line order. Returns the stored summary.
    """
    out = run_dir(spark, "screen_to_summary")
    good, bad = stage_decoded(payment_messages(spark, data_dir), PAYMENT_FIELDS, f"{out}/decoded")
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    verdicts = screening.screen_payments(good, registry(spark, data_dir), deny_list(spark, data_dir))
    logged = verdicts.select(*VERDICT_COLUMNS).withColumn("day", parse_day("date"))
    log = write_log_table(logged, f"{out}/log", mode="overwrite")
    log = log.withColumn("day", F.col("day").cast("date"))
    day_summary = summary.daily_summary(log, order_col="msg_id")
    return write_summary_table(day_summary, f"{out}/summary")


def pay_with_every_card_job(spark: SparkSession, data_dir: str, country: str = "France") -> DataFrame:
    """One test payment per registry row, published, read back and screened.

    Shows which registered cards would be refused. Verdicts are published as messages too.
    """
    out = run_dir(spark, "pay_with_every_card")
    cards = registry(spark, data_dir)
    payments = shape_payments(cards, F.current_timestamp(), F.lit(str(uuid4())), F.lit(country), "reg_seq")
    publish_messages(payments.select(F.col("reg_seq").alias("msg_id"), encode_json(PAYMENT_FIELDS).alias("value")), f"{out}/payments")
    messages = spark.read.schema("msg_id BIGINT, value STRING").parquet(f"{out}/payments")
    sent = decode_messages(messages, PAYMENT_FIELDS).select("msg_id", *PAYMENT_FIELDS)
    verdicts = screening.screen_payments(sent, cards, deny_list(spark, data_dir)).select(*VERDICT_COLUMNS)
    verdicts.write.parquet(f"{out}/verdicts")
    verdicts = spark.read.schema(verdicts.schema).parquet(f"{out}/verdicts")
    publish_messages(encode_verdict_messages(verdicts), f"{out}/verdict_messages")
    return verdicts.withColumnRenamed("msg_id", "reg_seq")
