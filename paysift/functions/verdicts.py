"""Verdict rules as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysift.schemas import (
    LEGIT_FALSE,
    LEGIT_TRUE,
    REASON_ACCEPTED,
    REASON_FALSE_CARD,
    REASON_FORBIDDEN,
    REASONS,
    VERDICT_FIELDS,
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_accepted(is_legit: Column | str = "IsLegit") -> Column:
    """True for an accepted verdict: IsLegit is 'True', in any case."""
    return F.lower(_col(is_legit)) == "true"


def is_rejected(is_legit: Column | str = "IsLegit") -> Column:
    """True for a rejected verdict: IsLegit is 'False', in any case."""
    return F.lower(_col(is_legit)) == "false"


def is_valid_line(reason: Column | str = "reason") -> Column:
    """A log line is a verdict when its reason is one of the three reasons.

    Repeated header lines and lines whose fields an unquoted comma shifted
    fail this test. Never NULL.
    """
    return F.coalesce(_col(reason).isin(REASONS), F.lit(False))


def is_header_line() -> Column:
    """A repeated header: each of the nine fields holds its own column name."""
    cond = F.lit(True)
    for field in VERDICT_FIELDS:
        cond = cond & F.coalesce(F.col(field) == field, F.lit(False))
    return cond


def verdict_reason(denied: Column, matched: Column) -> Column:
    """First rule that applies: denied country, matching card, else false card."""
    return (
        F.when(denied, F.lit(REASON_FORBIDDEN))
        .when(matched, F.lit(REASON_ACCEPTED))
        .otherwise(F.lit(REASON_FALSE_CARD))
    )


def legit_text(reason: Column) -> Column:
    """IsLegit text for a reason: 'True' only for an accepted card."""
    return F.when(reason == REASON_ACCEPTED, F.lit(LEGIT_TRUE)).otherwise(F.lit(LEGIT_FALSE))
