"""Tokens that stand for card numbers."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_BYTES = 64


def card_token(number: str, secret: str) -> Column:
    """The HMAC-SHA256 of a card number under ``secret``, in hexadecimal; NULL for NULL.

    Equal numbers get equal tokens. Without the secret, a token cannot be traced back by
    trying all numbers, as it could with a plain hash.
    """
    key = hashlib.sha256(secret.encode()).digest().ljust(_BLOCK_BYTES, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.concat(inner, F.col(number).cast("binary"))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(message, 256))), 256)
