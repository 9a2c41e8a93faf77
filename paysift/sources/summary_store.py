"""Storing the daily summary for the dashboard.

Two forms are written: a Parquet table (one row per day) that reports query,
and one JSON document keyed by ``yyyy-MM-dd`` in the dashboard's historical
field names (``count``, ``false``, ``true`` plus the card). The document holds
one small object per day, so its size follows the number of days, not the
number of payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from paysift.schemas import CARD_FIELDS, SUMMARY_DOCUMENT_VALUE_SCHEMA

SUMMARY_COLUMNS = ["day", "n_total", "n_accepted", "n_rejected", *CARD_FIELDS]


def write_summary_table(summary: DataFrame, path: str) -> DataFrame:
    """Write the summary, replacing the previous one, and read it back."""
    summary.select(*SUMMARY_COLUMNS).write.mode("overwrite").parquet(path)
    return scan_summary(summary.sparkSession, path)


def scan_summary(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored summary table."""
    return spark.read.parquet(path).select(*SUMMARY_COLUMNS)


def summary_document(summary: DataFrame) -> DataFrame:
    """One row holding the whole summary as a JSON object keyed by day."""
    entry = F.struct(
        F.col("day").cast("string").alias("key"),
        F.struct(
            F.col("n_total").alias("count"),
            F.col("n_rejected").alias("false"),
            F.col("n_accepted").alias("true"),
            *[F.col(c) for c in CARD_FIELDS],
        ).alias("value"),
    )
    doc = summary.where(F.col("day").isNotNull()).agg(
        F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("doc")
    )
    return doc.select(F.to_json("doc", {"ignoreNullFields": "false"}).alias("value"))


def publish_summary_document(summary: DataFrame, path: str) -> None:
    """Write the JSON document as a single text file, replacing the old one."""
    summary_document(summary).coalesce(1).write.mode("overwrite").text(path)


def read_summary_document(spark: SparkSession, path: str) -> DataFrame:
    """The stored document as rows: one per day key, dashboard field names."""
    doc_type = MapType(StringType(), SUMMARY_DOCUMENT_VALUE_SCHEMA)
    parsed = spark.read.text(path).select(F.from_json("value", doc_type).alias("doc"))
    exploded = parsed.select(F.explode("doc").alias("day_key", "v"))
    return exploded.select(
        "day_key",
        *[F.col(f"v.{f.name}").alias(f.name) for f in SUMMARY_DOCUMENT_VALUE_SCHEMA.fields],
    )


def summary_from_document(document: DataFrame) -> DataFrame:
    """A stored document's rows in the columns of the summary table."""
    return document.select(
        F.to_date("day_key").alias("day"),
        F.col("count").alias("n_total"),
        F.col("true").alias("n_accepted"),
        F.col("false").alias("n_rejected"),
        *CARD_FIELDS,
    )
