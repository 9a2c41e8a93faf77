"""Keeping the daily summary current as log lines arrive.

State is a Parquet table of ``name_stats`` rows partitioned by day: for each
(day, name), the three counts, the first line's card and the highest line seen.
A batch of new lines touches a few days; only those days' partitions of the
state and of the summary are rewritten (dynamic partition overwrite). Other days
are never read or written, so the cost of a batch follows the days it touches.

Raw lines arrive in batches of increasing ``line_id``: new partial stats are
added to the stored ones. A day's highest stored ``line_id`` is its high-water
mark, and lines at or below it are skipped, so rerunning a batch changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from paysift.operators.joins import broadcast_days
from paysift.session import shared_dir
from paysift.operators.summary import merge_name_stats, name_stats, summarize_name_stats
from paysift.schemas import CARD_FIELDS, SUMMARY_SCHEMA
from paysift.sources.summary_store import SUMMARY_COLUMNS

STATS_COLUMNS = ["name", "n_total", "n_accepted", "n_rejected", "first", "last_seq", "day"]


def read_table_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None before its first write."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def write_day_partitions(df: DataFrame, path: str) -> None:
    """Replace only the ``day`` partitions present in ``df``."""
    (
        df.hint("rebalance", "day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("day")
        .parquet(path)
    )


def upsert_days(spark: SparkSession, updates: DataFrame, store_dir: str, days: DataFrame | None = None) -> None:
    """Add (day, name) stats to the store and refresh the touched days.

    ``days`` names further days to refresh. A run that ended between its two writes
    leaves a summary older than its statistics; naming the days again mends it.

    ``updates`` has the ``name_stats`` columns. The merged rows of the touched
    days are checkpointed (written to the shared checkpoint folder) before
    they overwrite their partitions, because they were computed from those
    same partitions.
    """
    shared_dir(spark)
    stats_path = f"{store_dir}/name_stats"
    summary_path = f"{store_dir}/summary"
    updates = updates.select(*STATS_COLUMNS)
    touched = broadcast_days((updates if days is None else days).select("day").distinct())
    stored = read_table_or_none(spark, stats_path)
    if stored is not None:
        old = stored.select(*STATS_COLUMNS).join(touched, "day", "left_semi")
        updates = old.unionByName(updates)
    merged = merge_name_stats(updates).select(*STATS_COLUMNS).checkpoint(eager=True)
    write_day_partitions(merged, stats_path)
    summary = summarize_name_stats(merged).select(*SUMMARY_COLUMNS)
    write_day_partitions(summary, summary_path)


def merge_log_batch(spark: SparkSession, enriched_batch: DataFrame, store_dir: str) -> None:
    """Fold a batch of enriched log lines into the stored summary.

    Lines at or below their day's high-water mark were merged before and are
    skipped, which makes a rerun of the same batch a no-op. The summary of every day
    in the batch is rebuilt from the stored statistics even so. The batch is read once.
    """
    shared_dir(spark)
    lines = enriched_batch.select("line_id", "day", "IsLegit", *CARD_FIELDS)
    batch = lines.where(F.col("day").isNotNull()).checkpoint(eager=True)
    touched = batch.select("day").distinct()
    stored = read_table_or_none(spark, f"{store_dir}/name_stats")
    if stored is not None:
        marks = (
            stored.join(broadcast_days(touched), "day", "left_semi")
            .groupBy("day")
            .agg(F.max("last_seq").alias("_mark"))
        )
        batch = batch.join(broadcast_days(marks), "day", "left").where(
            F.col("_mark").isNull() | (F.col("line_id") > F.col("_mark"))
        ).drop("_mark")
    upsert_days(spark, name_stats(batch), store_dir, touched)


def read_incremental_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """The maintained summary, one row per day (empty before the first batch)."""
    df = read_table_or_none(spark, f"{store_dir}/summary")
    if df is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return df.withColumn("day", F.col("day").cast("date")).select(*SUMMARY_COLUMNS)
