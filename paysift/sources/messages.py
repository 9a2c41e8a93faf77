"""Payment and verdict messages: decoding, quarantine and de-duplication.

Both topics carry unkeyed JSON text in a ``value`` column, whether they are read
from Kafka, from landed files or from a stored table. Messages that cannot be
decoded are set aside with their raw text and an error instead of stopping the
job.

On the verdict topic a consumer restart can deliver a run of records twice;
the copies repeat ``msg_id``. On the payment topic a producer retry repeats the
text under a new ``msg_id``, and identical payments can be real, so payments are
never de-duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.functions.messages import message_document, message_error, message_field
from paysift.operators.joins import broadcast_if_small
from paysift.schemas import PAYMENT_FIELDS, VERDICT_FIELDS


def decode_messages(messages: DataFrame, fields: list[str]) -> DataFrame:
    """Every message with its decoded ``fields`` and ``error`` (NULL if clean).

    Columns other than ``value`` pass through unchanged.

    The parsed document and its error come out of a one-row ``inline``
    generator. Callers filter on ``error``; without the generator the
    optimizer would push that filter under the projection and inline the
    parse into it, parsing every message many times over. A filter on a
    generator's output cannot be pushed below it, so each message is parsed
    once.
    """
    # A key repeated inside a field that is ignored must not fail the message.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    keep = list(messages.columns)
    parsed = messages.select(*keep, message_document("value").alias("_doc"))
    checked = parsed.select(
        *keep,
        F.inline(
            F.array(
                F.struct(
                    F.col("_doc").alias("_doc"),
                    message_error(F.col("_doc"), "value", fields).alias("error"),
                )
            )
        ),
    )
    return checked.select(
        *keep,
        *[F.when(F.col("error").isNull(), message_field(F.col("_doc"), f)).alias(f) for f in fields],
        "error",
    )


def decode_payment_messages(messages: DataFrame) -> DataFrame:
    """One row per decodable payment message, with its seven fields.

    Retries are kept as separate rows: two equal payments can be real.
    """
    decoded = decode_messages(messages, PAYMENT_FIELDS)
    return decoded.where(F.col("error").isNull()).select(
        "msg_id", "received_at", *PAYMENT_FIELDS
    )


def quarantine_payment_messages(messages: DataFrame) -> DataFrame:
    """Payment messages that cannot be screened, with raw text and error."""
    decoded = decode_messages(messages, PAYMENT_FIELDS)
    return decoded.where(F.col("error").isNotNull()).select("msg_id", "value", "error")


# Most repeated ids broadcast to split the repeated deliveries off.
MAX_BROADCAST_REPEATED_IDS = 5_000_000


def distinct_deliveries(messages: DataFrame) -> DataFrame:
    """One row per ``msg_id``: redelivered copies are whole-row repeats.

    Only ids delivered more than once need de-duplicating. They are found by
    counting ``msg_id`` alone (an 8-byte key with map-side partial counts);
    messages delivered once pass through without a shuffle, and only the
    repeated ones are grouped by id. A streaming source is de-duplicated
    directly, with every id kept in state.
    """
    if messages.isStreaming:
        return messages.dropDuplicates(["msg_id"])
    repeated = (
        messages.groupBy("msg_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .where(F.col("_copies") >= 2)
        .select("msg_id")
    )
    repeated = broadcast_if_small(repeated, MAX_BROADCAST_REPEATED_IDS)
    once = messages.join(repeated, "msg_id", "left_anti")
    again = messages.join(repeated, "msg_id", "left_semi").dropDuplicates(["msg_id"])
    return once.unionByName(again)


def decode_verdict_messages(messages: DataFrame) -> DataFrame:
    """One row per distinct decodable verdict message, nine fields as text."""
    decoded = decode_messages(distinct_deliveries(messages), VERDICT_FIELDS)
    return decoded.where(F.col("error").isNull()).select(
        "msg_id", "received_at", *VERDICT_FIELDS
    )


def quarantine_verdict_messages(messages: DataFrame) -> DataFrame:
    """Distinct verdict messages that cannot be logged, with raw text and error."""
    decoded = decode_messages(distinct_deliveries(messages), VERDICT_FIELDS)
    return decoded.where(F.col("error").isNotNull()).select("msg_id", "value", "error")


def stage_decoded(messages: DataFrame, fields: list[str], path: str) -> tuple[DataFrame, DataFrame]:
    """Decode every message once, write the result split by outcome, re-read it.

    Returns (decoded rows with ``fields``, quarantined rows with ``msg_id``,
    raw ``value`` and ``error``). Jobs that need both outputs read them from
    the staged table (partition ``status``) instead of parsing twice; the raw
    text is kept only for quarantined messages.
    """
    keep = [c for c in messages.columns if c != "value"]
    decoded = decode_messages(messages, fields)
    staged = decoded.select(
        *keep,
        *fields,
        F.when(F.col("error").isNotNull(), F.col("value")).alias("value"),
        "error",
        F.when(F.col("error").isNull(), F.lit("ok")).otherwise(F.lit("quarantine")).alias("status"),
    )
    staged.write.mode("overwrite").partitionBy("status").parquet(path)
    table = messages.sparkSession.read.schema(staged.schema).parquet(path)
    good = table.where(F.col("status") == "ok").select(*keep, *fields)
    bad = table.where(F.col("status") == "quarantine").select("msg_id", "value", "error")
    return good, bad
