"""Jobs over the card registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.operators import audits, screening
from paysift.operators.erasure import erase_from_log, erase_from_messages, erase_from_registry
from paysift.operators.registry_repair import count_changed_verdicts, repair_registry
from paysift.operators.summary import daily_summary
from paysift.plans.common import deny_list, enriched_log, payment_messages, registry
from paysift.session import run_dir
from paysift.sources.messages import decode_payment_messages
from paysift.sources.registry import write_registry_snapshot
from paysift.sources.summary_store import write_summary_table
from paysift.sources.tables import PAYMENT_MESSAGES, REGISTRY, VERDICT_LOG, VERDICT_MESSAGES, read_table, table_path


def scan_registry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry as text, every row kept; written as the screening snapshot."""
    out = run_dir(spark, "scan_registry")
    return write_registry_snapshot(registry(spark, data_dir), f"{out}/registry")


def first_card_per_number_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One authoritative row per card number, written as the lookup snapshot."""
    out = run_dir(spark, "first_card_per_number")
    first = screening.first_card_per_number(registry(spark, data_dir))
    snapshot = write_registry_snapshot(first, f"{out}/first_cards")
    return snapshot.select("number", "reg_seq", "name", "CVC", "expire")


def registry_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card numbers on several registry rows, with their credential versions."""
    return audits.registry_conflicts(registry(spark, data_dir))


def registry_format_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows that break a card format, with one flag per check."""
    return audits.registry_format_check(registry(spark, data_dir))
