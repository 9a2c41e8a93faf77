"""Jobs over the verdict topic: decoding, logging and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.timeparse import parse_day
from paysift.operators import audits, screening
from paysift.plans.common import deny_list, registry, verdict_messages
from paysift.schemas import VERDICT_FIELDS
from paysift.session import run_dir
from paysift.sources.log import append_new_verdicts
from paysift.sources.messages import (
    decode_verdict_messages,
    distinct_deliveries,
    quarantine_verdict_messages,
    stage_decoded,
)

LOGGED_COLUMNS = ["msg_id", *VERDICT_FIELDS, "day"]


def decode_verdict_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumed verdict messages, once per delivered record, as nine columns."""
    return decode_verdict_messages(verdict_messages(spark, data_dir))


def quarantine_verdict_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict messages that cannot be logged, with raw text and error."""
    return quarantine_verdict_messages(verdict_messages(spark, data_dir))


def redelivered_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict records delivered more than once, with their copy count."""
    return audits.redelivered_verdicts(verdict_messages(spark, data_dir))


def rescreen_verdict_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumed verdicts that the current registry and deny-list would change."""
    decoded = decode_verdict_messages(verdict_messages(spark, data_dir))
    return screening.rescreen_changes(
        decoded, registry(spark, data_dir), deny_list(spark, data_dir), "msg_id"
    )


def log_verdicts_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Append consumed verdicts to a day-partitioned log, each record once.

    Undecodable messages are quarantined with their raw text. Rerunning over the same
    input with the same folder ``out`` for the log appends nothing; without it, each run
    starts a log of its own. Returns the log as stored.
    """
    run = run_dir(spark, "log_verdicts")
    out = out or run
    messages = distinct_deliveries(verdict_messages(spark, data_dir))
    good, bad = stage_decoded(messages, VERDICT_FIELDS, f"{run}/decoded")
    bad.write.mode("overwrite").parquet(f"{run}/quarantine")
    verdicts = good.withColumn("day", parse_day("date"))
    verdicts = verdicts.select(*LOGGED_COLUMNS)
    append_new_verdicts(verdicts, f"{out}/log")
    log = spark.read.schema(verdicts.schema).parquet(f"{out}/log")
    return log.withColumn("day", F.col("day").cast("date")).select(*LOGGED_COLUMNS)
