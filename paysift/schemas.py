"""Field names, verdict strings, formats and schemas shared by every module.

The field names and the three verdict strings are the data contract between the
screening service, the transaction log and the dashboard, so they keep their
historical spelling (``ID``, ``CVC``, ``IsLegit``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The seven fields of a payment message, in message order.
PAYMENT_FIELDS = ["date", "ID", "country", "name", "number", "CVC", "expire"]

# A verdict is a payment plus the screening outcome.
VERDICT_FIELDS = PAYMENT_FIELDS + ["IsLegit", "reason"]

# The card details shown on the dashboard, in display order.
CARD_FIELDS = ["name", "number", "CVC", "expire"]

# Credentials compared against the registry besides the card number.
CREDENTIAL_FIELDS = ["name", "CVC", "expire"]

# Verdict reasons, exactly as the screening service emits them.
REASON_FORBIDDEN = "Forbidden Country"
REASON_ACCEPTED = "Card accepted"
REASON_FALSE_CARD = "False Card"
REASONS = [REASON_ACCEPTED, REASON_FALSE_CARD, REASON_FORBIDDEN]

# IsLegit values written with each verdict.
LEGIT_TRUE = "True"
LEGIT_FALSE = "False"

# Wall-clock timestamp format of the ``date`` field (no time zone).
DATE_FORMAT = "yyyy/MM/dd HH:mm:ss"

# Countries refused by default: the deny-list the screening service shipped
# with (ISO 3166 alpha-3 codes). Jobs read the live list from the deny_list
# table; this default only serves callers that have no table.
DEFAULT_DENY_LIST = ("PRK", "RUS", "IRN", "CUB", "SDN", "SYR", "BEL")

# Reasons a message is set aside instead of screened or logged, in the order
# they are tested.
ERROR_NOT_JSON = "not_json"
ERROR_MISSING_KEY = "missing_key"
ERROR_NOT_STRING = "not_string"


def string_struct(fields: list[str]) -> StructType:
    return StructType([StructField(f, StringType(), True) for f in fields])


PAYMENT_SCHEMA = string_struct(PAYMENT_FIELDS)
VERDICT_SCHEMA = string_struct(VERDICT_FIELDS)

# The transaction log as stored: line position, source file, nine text fields.
LOG_SCHEMA = StructType(
    [StructField("line_id", LongType(), True), StructField("log_file", StringType(), True)]
    + list(VERDICT_SCHEMA.fields)
)

# One row per day of the daily summary.
SUMMARY_SCHEMA = StructType(
    [
        StructField("day", DateType(), True),
        StructField("n_total", LongType(), True),
        StructField("n_accepted", LongType(), True),
        StructField("n_rejected", LongType(), True),
    ]
    + [StructField(f, StringType(), True) for f in CARD_FIELDS]
)

# The dashboard document stores each day under these historical field names.
SUMMARY_DOCUMENT_VALUE_SCHEMA = StructType(
    [
        StructField("count", LongType(), True),
        StructField("false", LongType(), True),
        StructField("true", LongType(), True),
    ]
    + [StructField(f, StringType(), True) for f in CARD_FIELDS]
)

REGISTRY_FIELDS = ["reg_seq", "src_file", "name", "number", "CVC", "expire"]

FORMAT_CHECK_SCHEMA = StructType(
    [
        StructField("reg_seq", LongType(), True),
        StructField("bad_number", BooleanType(), True),
        StructField("bad_cvc", BooleanType(), True),
        StructField("bad_expire", BooleanType(), True),
        StructField("bad_name", BooleanType(), True),
    ]
)
