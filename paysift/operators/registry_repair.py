"""Mending registry rows that lost leading zeros or gained blanks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.operators.screening import credentials_match, deny_codes, lookup_card, prepare_registry, with_denied
from paysift.schemas import CARD_FIELDS


def repair_registry(registry: DataFrame) -> DataFrame:
    """Every registry row with its fields mended, and ``repaired`` if any has changed.

    A number loses all blanks, a name those around it. A security code of one or two digits
    gets zeros in front, and an expiry such as 3/27 gets one. All else stays, NULL too.
    """
    mended = {
        "name": F.trim("name"),
        "number": F.replace("number", F.lit(" "), F.lit("")),
        "CVC": F.when(F.col("CVC").rlike(r"\A[0-9]{1,2}\z"), F.lpad("CVC", 3, "0")).otherwise(F.col("CVC")),
        "expire": F.when(F.col("expire").rlike(r"\A[0-9]/[0-9]{2}\z"), F.concat(F.lit("0"), "expire")).otherwise(F.col("expire")),
    }
    changed = ~F.struct(*CARD_FIELDS).eqNullSafe(F.struct(*[mended[c].alias(c) for c in CARD_FIELDS]))
    return registry.select("reg_seq", *[mended[c].alias(c) for c in CARD_FIELDS], changed.alias("repaired"))


def _accepted_by(payments: DataFrame, registry: DataFrame, name: str) -> DataFrame:
    """Add the ``reg_seq`` of the row that accepts each payment, NULL if it is refused."""
    kept = payments.columns
    looked = lookup_card(payments, prepare_registry(registry))
    accepts: Column = F.when(~F.col("_denied") & credentials_match(), F.col("reg_seq"))
    return looked.select(*kept, accepts.alias(name))


def count_changed_verdicts(payments: DataFrame, stored: DataFrame, repaired: DataFrame, deny_list: DataFrame) -> DataFrame:
    """``repaired`` rows with the payments that only they accept, and those that only the stored row accepted."""
    both = _accepted_by(with_denied(payments, deny_codes(deny_list)), stored, "_before")
    both = _accepted_by(both, repaired, "_after").where(F.col("_before").isNull() != F.col("_after").isNull())
    counts = both.groupBy(F.coalesce("_after", "_before").alias("reg_seq")).agg(
        F.count("_after").alias("n_recovered"), F.count("_before").alias("n_lost")
    )
    zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
    return repaired.join(counts, "reg_seq", "left").select(*repaired.columns, zero("n_recovered"), zero("n_lost"))
