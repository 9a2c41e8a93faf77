"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysift.operators.transactions import enrich_log
from paysift.sources import tables
from paysift.sources.log import scan_log
from paysift.sources.registry import scan_registry

# Defaults of the dashboard's day and range pickers.
DEFAULT_DAY = "2025-03-14"
DEFAULT_START = "2025-03-10"
DEFAULT_END = "2025-03-16"
DEFAULT_TIME = "12:00:00"
DEFAULT_TOP_K = 20
# Log folders up to this day make up the summary that later lines restate.
DEFAULT_CUT = "2025-03-30"
# Verdicts before this time teach the risk model, later payments are scored.
DEFAULT_SPLIT = "2025-03-31 00:00:00"


def raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.VERDICT_LOG)


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_log(raw_log(spark, data_dir))


def enriched_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_log(log_lines(spark, data_dir))


def registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_registry(tables.read_table(spark, data_dir, tables.REGISTRY))


def deny_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.DENY_LIST)


def payment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.PAYMENT_MESSAGES)


def verdict_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.VERDICT_MESSAGES)
