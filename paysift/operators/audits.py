"""Data-quality reports on the registry, the topics and the log files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.formats import bad_cvc, bad_expire, bad_name, bad_number
from paysift.functions.timeparse import parse_day
from paysift.functions.verdicts import is_header_line, is_valid_line
from paysift.operators.joins import broadcast_if_small
from paysift.schemas import CREDENTIAL_FIELDS


def registry_conflicts(registry: DataFrame) -> DataFrame:
    """Card numbers on several registry rows, with their distinct versions.

    A version is a (name, CVC, expire) triple, NULL equal to NULL. The count of
    distinct versions is computed by grouping on (number, version) first, so
    a number carried by a third of all rows is still pre-aggregated map-side.
    """
    versions = (
        registry.where(F.col("number").isNotNull())
        .groupBy("number", *CREDENTIAL_FIELDS)
        .agg(F.count(F.lit(1)).alias("n"), F.min("reg_seq").alias("seq"))
    )
    return (
        versions.groupBy("number")
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("seq").alias("first_seq"),
        )
        .where(F.col("n_rows") >= 2)
    )


def registry_format_check(registry: DataFrame) -> DataFrame:
    """Registry rows breaking a card format, with one flag per check."""
    flags = registry.select(
        "reg_seq",
        bad_number().alias("bad_number"),
        bad_cvc().alias("bad_cvc"),
        bad_expire().alias("bad_expire"),
        bad_name().alias("bad_name"),
    )
    return flags.where(
        F.col("bad_number") | F.col("bad_cvc") | F.col("bad_expire") | F.col("bad_name")
    )


def log_file_inventory(raw_log: DataFrame) -> DataFrame:
    """Per log file: lines, header lines, malformed lines and the event-day span."""
    valid = is_valid_line()
    header = ~valid & is_header_line()
    day = F.when(valid, parse_day("date"))
    return raw_log.groupBy("log_file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(header).alias("n_headers"),
        F.count_if(~valid & ~is_header_line()).alias("n_malformed"),
        F.min(day).alias("min_day"),
        F.max(day).alias("max_day"),
    )


def redelivered_verdicts(messages: DataFrame) -> DataFrame:
    """``msg_id`` values delivered two or more times, with their copy count."""
    return (
        messages.groupBy("msg_id")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


# Most candidate fingerprints (texts seen twice or more) broadcast to fetch
# their rows; each is 12 bytes.
MAX_BROADCAST_FINGERPRINTS = 5_000_000


def repeated_payment_messages(messages: DataFrame) -> DataFrame:
    """Message texts received more than once (such as producer retries).

    Nothing is removed; this is a report. ``span_us`` is the arrival gap in
    microseconds between the lowest and highest ``msg_id`` carrying the text.

    Texts are first grouped by a fingerprint (64-bit hash and length), so the
    shuffle moves a few fixed-width columns instead of every message's text.
    Only rows whose fingerprint occurs twice or more are then grouped by their
    exact text: equal texts always share a fingerprint, and a fingerprint
    shared by different texts is split again by the exact grouping.
    """
    fingerprint = [F.xxhash64("value").alias("_h"), F.length("value").alias("_len")]
    candidates = (
        messages.select(*fingerprint)
        .groupBy("_h", "_len")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .drop("_n")
    )
    candidates = broadcast_if_small(candidates, MAX_BROADCAST_FINGERPRINTS)
    repeated = messages.select("msg_id", "received_at", "value", *fingerprint).join(
        candidates, ["_h", "_len"], "left_semi"
    )
    arrived = F.col("received_at").cast("timestamp_ntz")
    grouped = repeated.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("msg_id").alias("first_msg_id"),
        F.max("msg_id").alias("last_msg_id"),
        F.min_by(arrived, F.col("msg_id")).alias("first_at"),
        F.max_by(arrived, F.col("msg_id")).alias("last_at"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        "value",
        "copies",
        "first_msg_id",
        "last_msg_id",
        F.abs(F.timestamp_diff("MICROSECOND", F.col("first_at"), F.col("last_at")))
        .cast("bigint")
        .alias("span_us"),
    )
