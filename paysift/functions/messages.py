"""Decoding and encoding of the JSON messages on the payment and verdict topics.

A message decodes when it is a JSON object that holds every expected key, each
as a JSON string or null. Anything else is set aside with the first error that
applies: not a JSON object, a missing key, or a key holding a number, boolean,
array or object. Other keys are ignored.

Parsing goes through VARIANT so that the JSON type of each field stays visible:
``from_json`` would quietly turn the number 222 into the text "222".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysift.schemas import ERROR_MISSING_KEY, ERROR_NOT_JSON, ERROR_NOT_STRING


def _path(key: str) -> str:
    return "$[0]['" + key.replace("'", "\\'") + "']"


# A JSON text whose first non-blank character opens an object.
_OBJECT_TEXT = r"^[ \t\r\n]*\{"


def _marker(value: Column | str) -> Column:
    """A text that the message cannot hold: its own digest."""
    return F.md5(value)


def message_document(value: Column | str) -> Column:
    """The message parsed as VARIANT, or NULL when it does not begin as a JSON object.

    The parser ignores whatever follows a complete value, so the message is parsed as
    the first element of an array that a marker closes. ``message_error`` looks for it.
    """
    value = F.col(value) if isinstance(value, str) else value
    closed = F.concat(F.lit("["), value, F.lit(',"'), _marker(value), F.lit('"]'))
    return F.when(value.rlike(_OBJECT_TEXT), F.try_parse_json(closed))


def message_error(doc: Column, value: Column | str, fields: list[str]) -> Column:
    """First error of a message and its parsed ``doc`` (see module doc), NULL when it decodes."""
    raw = {f: F.variant_get(doc, _path(f), "variant") for f in fields}
    missing = F.lit(False)
    not_string = F.lit(False)
    for f in fields:
        missing = missing | raw[f].isNull()
        not_string = not_string | ~F.coalesce(
            F.schema_of_variant(raw[f]).isin("STRING", "VOID"), F.lit(False)
        )
    marked = F.schema_of_variant(F.variant_get(doc, "$[1]", "variant")) == "STRING"
    whole = marked & (F.try_variant_get(doc, "$[1]", "string") == _marker(value)) & F.variant_get(doc, "$[2]", "variant").isNull()
    return (
        F.when(~F.coalesce(whole, F.lit(False)), F.lit(ERROR_NOT_JSON))
        .when(missing, F.lit(ERROR_MISSING_KEY))
        .when(not_string, F.lit(ERROR_NOT_STRING))
    )


def message_field(doc: Column, field: str) -> Column:
    """One decoded string field of a parsed message."""
    return F.variant_get(doc, _path(field), "string")


def encode_json(fields: list[str]) -> Column:
    """A JSON object of the named columns; NULL fields stay as JSON null."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
