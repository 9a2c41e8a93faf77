"""Payment screening: deny-list, registry lookup and the verdict.

Rules, first that applies:

1. the country exactly equals a deny-list code (case and blanks matter; a NULL
   country is never denied): ``False`` / ``Forbidden Country``;
2. the card number's authoritative registry row exists (a NULL number never
   matches) and name, CVC and expiry each equal that row's exactly, NULL equal
   to NULL: ``True`` / ``Card accepted``;
3. otherwise ``False`` / ``False Card``.

Only a number's first registry row (lowest ``reg_seq``) counts. The registry is
reduced to that row before joining, so every payment finds at most one row and
the join never multiplies payments.

Scale: the reduced registry's row count decides the join (``prepare_registry``). Up to ``REGISTRY_BROADCAST_ROWS`` rows it is
broadcast; beyond that both sides are shuffled on ``number``, and a card
number that is hot on the payment side is split across tasks by adaptive
skew-join handling, which is safe because the registry side holds one row per
number. (The skew split needs a plain shuffle of each side directly under the
join; joining the reduction's own aggregation output would hide it, so a
shuffled registry is checkpointed first.) The deny-list is broadcast behind a
row-count check as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.functions.verdicts import legit_text, verdict_reason
from paysift.operators.joins import broadcast_if_small
from paysift.schemas import CREDENTIAL_FIELDS, REASON_FALSE_CARD

# A deny-list larger than this is not broadcast. Country codes are three
# letters, so any real list is far below it.
DENY_LIST_BROADCAST_ROWS = 20_000

# Largest reduced registry that is broadcast: about 100 bytes a card, so some
# 50 MB per executor. Larger registries are joined by shuffling both sides.
REGISTRY_BROADCAST_ROWS = 500_000


def first_card_per_number(registry: DataFrame) -> DataFrame:
    """One row per non-NULL card number: its lowest-``reg_seq`` registry row."""
    first = F.min(F.struct("reg_seq", *CREDENTIAL_FIELDS)).alias("r")
    return (
        registry.where(F.col("number").isNotNull())
        .groupBy("number")
        .agg(first)
        .select("number", "r.reg_seq", *[f"r.{c}" for c in CREDENTIAL_FIELDS])
    )


def prepare_registry(registry: DataFrame) -> DataFrame:
    """First rows per number, sized for the lookup join: broadcast when small,
    else materialized so that the shuffle join can split hot card numbers."""
    first = first_card_per_number(registry)
    return broadcast_if_small(first, REGISTRY_BROADCAST_ROWS)


def deny_codes(deny_list: DataFrame) -> DataFrame:
    """Distinct deny-list codes in one column, ready to broadcast."""
    codes = deny_list.select(F.col("code").alias("_deny_code")).where(
        F.col("_deny_code").isNotNull()
    ).distinct()
    return broadcast_if_small(codes, DENY_LIST_BROADCAST_ROWS)


def with_denied(df: DataFrame, codes: DataFrame, out: str = "_denied") -> DataFrame:
    """Add a never-NULL flag: the row's country is on the deny-list."""
    joined = df.join(codes, F.col("country") == F.col("_deny_code"), "left")
    return joined.withColumn(out, F.col("_deny_code").isNotNull()).drop("_deny_code")


def country_allowed(payments: DataFrame, deny_list: DataFrame) -> DataFrame:
    """Each payment with ``allowed``: false exactly when its country is denied."""
    flagged = with_denied(payments, deny_codes(deny_list))
    return flagged.withColumn("allowed", ~F.col("_denied")).drop("_denied")


def lookup_card(payments: DataFrame, first_cards: DataFrame) -> DataFrame:
    """Each payment with its number's authoritative row as ``reg_*`` columns.

    Payments whose number is NULL or unknown keep NULL ``reg_*`` columns.
    """
    reg = first_cards.select(
        F.col("number").alias("_reg_number"),
        F.col("reg_seq"),
        *[F.col(c).alias(f"reg_{c}") for c in CREDENTIAL_FIELDS],
    )
    joined = payments.join(reg, F.col("number") == F.col("_reg_number"), "left")
    return joined.drop("_reg_number")


def credentials_match() -> Column:
    """Never NULL: a registry row was found and every credential equals it."""
    cond = F.col("reg_seq").isNotNull()
    for c in CREDENTIAL_FIELDS:
        cond = cond & F.col(c).eqNullSafe(F.col(f"reg_{c}"))
    return cond


def screen(
    df: DataFrame,
    first_cards: DataFrame,
    deny_list: DataFrame,
    reason_col: str = "reason",
    legit_col: str | None = "IsLegit",
) -> DataFrame:
    """Add the verdict to rows holding country, number, name, CVC and expire.

    Existing ``reason_col`` / ``legit_col`` columns are replaced.
    """
    drop = [c for c in (reason_col, legit_col) if c and c in df.columns]
    base = df.drop(*drop)
    looked = lookup_card(with_denied(base, deny_codes(deny_list)), first_cards)
    reason = verdict_reason(F.col("_denied"), credentials_match())
    out = looked.withColumn(reason_col, reason)
    if legit_col:
        out = out.withColumn(legit_col, legit_text(F.col(reason_col)))
    return out.drop("_denied", "reg_seq", *[f"reg_{c}" for c in CREDENTIAL_FIELDS])


def screen_payments(payments: DataFrame, registry: DataFrame, deny_list: DataFrame) -> DataFrame:
    """One verdict per payment: the payment's columns plus IsLegit and reason."""
    cols = [c for c in payments.columns if c not in ("IsLegit", "reason")]
    screened = screen(payments, prepare_registry(registry), deny_list)
    return screened.select(*cols, "IsLegit", "reason")


def rescreen_changes(lines: DataFrame, registry: DataFrame, deny_list: DataFrame, key: str) -> DataFrame:
    """Rows whose verdict under the current registry differs from the recorded one.

    A NULL recorded reason always differs.
    """
    screened = screen(lines, prepare_registry(registry), deny_list, "new_reason", None)
    return screened.where(~F.col("new_reason").eqNullSafe(F.col("reason"))).select(
        key, "reason", "new_reason"
    )


def stale_registry_rejections(
    verdicts: DataFrame, registry: DataFrame, first_cards: DataFrame | None = None
) -> DataFrame:
    """False-Card payments that a later registry row of their number would accept.

    ``match_seq`` is the lowest such row; ``first_seq`` the number's first row.
    Later rows are reduced to one row per distinct credential version before
    the join, so each payment meets at most one row. Pass ``first_cards`` when
    the caller already reduced the registry for screening.
    """
    if first_cards is None:
        first_cards = first_card_per_number(registry)
    first = first_cards.select(
        F.col("number").alias("_n"), F.col("reg_seq").alias("first_seq")
    )
    later = (
        registry.where(F.col("number").isNotNull())
        .join(first, F.col("number") == F.col("_n"))
        .where(F.col("reg_seq") != F.col("first_seq"))
        .groupBy("number", *CREDENTIAL_FIELDS)
        .agg(F.min("reg_seq").alias("match_seq"), F.min("first_seq").alias("first_seq"))
    )
    later = later.select(
        F.col("number").alias("_l_number"),
        *[F.col(c).alias(f"_l_{c}") for c in CREDENTIAL_FIELDS],
        "match_seq",
        "first_seq",
    )
    later = broadcast_if_small(later, REGISTRY_BROADCAST_ROWS)
    refused = verdicts.where(
        (F.col("reason") == REASON_FALSE_CARD) & F.col("number").isNotNull()
    )
    cond = F.col("number") == F.col("_l_number")
    for c in CREDENTIAL_FIELDS:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_l_{c}"))
    return refused.join(later, cond).select("msg_id", "number", "first_seq", "match_seq")
