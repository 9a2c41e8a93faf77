"""Format checks for registry rows. Values are tested as stored, never trimmed.

``\\z`` anchors at the very end of the text: ``$`` would also accept a trailing
line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _fails(c: str, pattern: str) -> Column:
    return F.col(c).isNull() | ~F.col(c).rlike(pattern)


def bad_number() -> Column:
    """Number is NULL or not exactly 16 ASCII digits."""
    return _fails("number", r"^[0-9]{16}\z")


def bad_cvc() -> Column:
    """CVC is NULL or not exactly 3 ASCII digits."""
    return _fails("CVC", r"^[0-9]{3}\z")


def bad_expire() -> Column:
    """Expiry is NULL or not MM/yy with a month from 01 to 12."""
    return _fails("expire", r"^(0[1-9]|1[0-2])/[0-9]{2}\z")


def bad_name() -> Column:
    """Name is NULL, empty, or starts or ends with white space."""
    name = F.col("name")
    return name.isNull() | (name == "") | name.rlike(r"^\s") | name.rlike(r"\s\z")
