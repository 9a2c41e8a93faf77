"""Loading the stored tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Reads are
lazy: Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REGISTRY = "card_registry"
DENY_LIST = "deny_list"
PAYMENT_MESSAGES = "bank_messages"
VERDICT_MESSAGES = "server_messages"
VERDICT_LOG = "verdict_log"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
