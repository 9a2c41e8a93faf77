"""The transaction log: nine text fields per verdict line.

The logger appended one CSV line per verdict, without quoting, and wrote a
header line on every start. So the raw log holds three kinds of line: verdicts,
repeated headers, and lines that a comma inside a name shifted one place right.
Only verdicts are read into the log table; the rest is quarantined. Missing
values were written as the text ``None``, which stays text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from paysift.functions.timeparse import parse_day, parse_wall_clock, time_of_day
from paysift.functions.verdicts import is_header_line, is_valid_line, verdict_reason
from paysift.operators.joins import broadcast_days, broadcast_if_small
from paysift.operators.screening import with_denied
from paysift.schemas import LEGIT_FALSE, LEGIT_TRUE, REASONS, VERDICT_FIELDS
from paysift.session import shared_dir
from paysift.sources.registry import CSV_READ_OPTIONS

LOG_COLUMNS = ["line_id", "log_file"] + VERDICT_FIELDS


def scan_log(raw_log: DataFrame) -> DataFrame:
    """Valid verdict lines, fields as stored, repeated lines kept.

    A plain ``IN`` filter (NULL reason is dropped either way) so that it is
    pushed into the Parquet scan.
    """
    return raw_log.where(F.col("reason").isin(REASONS)).select(*LOG_COLUMNS)


def quarantine_log_lines(raw_log: DataFrame) -> DataFrame:
    """Lines that are not verdicts, labelled ``header`` or ``malformed``."""
    return raw_log.where(~is_valid_line()).select(
        "line_id",
        "log_file",
        F.when(is_header_line(), F.lit("header")).otherwise(F.lit("malformed")).alias("kind"),
    )


def repair_log(raw_log: DataFrame, codes: DataFrame) -> DataFrame:
    """Verdict lines, and those that one comma in the holder's name had shifted.

    Such a line lost its reason and has ``True`` or ``False`` in its place. The name gets
    its comma back, the fields after it move back, and the reason follows from the verdict
    and the deny-list ``codes`` (from ``deny_codes``). ``repaired`` marks these lines.
    """
    shifted = with_denied(raw_log.where(F.col("reason").isin(LEGIT_TRUE, LEGIT_FALSE)), codes)
    name = F.concat(F.coalesce("name", F.lit("")), F.lit(","), F.coalesce("number", F.lit("")))
    restored = shifted.select(
        "line_id",
        "log_file",
        "date",
        "ID",
        "country",
        name.alias("name"),
        F.col("CVC").alias("number"),
        F.col("expire").alias("CVC"),
        F.col("IsLegit").alias("expire"),
        F.col("reason").alias("IsLegit"),
        verdict_reason(F.col("_denied"), F.col("reason") == LEGIT_TRUE).alias("reason"),
        F.lit(True).alias("repaired"),
    )
    return scan_log(raw_log).withColumn("repaired", F.lit(False)).unionByName(restored)


def read_text_log(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Read the logger's text files into the raw log shape, one row per line.

    The logger never quotes, so a line is split at every comma, a double quote is an
    ordinary character, and a shifted line is caught by ``scan_log``. An empty or missing
    piece is NULL. ``log_file`` is the partition column of that name if the folders have
    one, else the file's path. ``line_id`` orders lines by file, then by position, however
    the files are split over tasks.
    """
    lines = spark.read.text(paths, lineSep="\n")
    log_file = F.col("log_file") if "log_file" in lines.columns else F.col("_metadata.file_path")
    place = F.struct(
        log_file.alias("log_file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
    )
    pieces = F.split("value", ",")
    return lines.select(
        place.alias("line_id"),
        log_file.alias("log_file"),
        *[F.nullif(F.get(pieces, F.lit(i)), F.lit("")).alias(c) for i, c in enumerate(VERDICT_FIELDS)],
    )


# CSV log files keep text exactly: no trimming, NULL written as an empty
# field and the empty string as "" (read back with CSV_READ_OPTIONS).
CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_log_table(lines: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> DataFrame:
    """Write log lines partitioned by event ``day`` and read the table back.

    ``overwrite`` replaces the whole table, so a rerun never duplicates. Lines
    whose day is NULL land in their own partition and read back as NULL.
    ``fmt`` is ``parquet`` (the default, columnar and pruned) or ``csv`` for
    plain-text interchange.
    """
    if "day" not in lines.columns:
        lines = lines.withColumn("day", parse_day("date"))
    # Rebalancing by day lets adaptive execution split a large day over
    # several tasks and pack small days together, so each task writes few
    # day folders and no task holds a whole hot day.
    writer = lines.hint("rebalance", "day").write.mode(mode).partitionBy("day")
    spark = lines.sparkSession
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
        schema = lines.drop("day").schema
        return (
            spark.read.schema(schema.add("day", "date"))
            .options(**{**CSV_WRITE_OPTIONS, **CSV_READ_OPTIONS})
            .csv(path)
        )
    writer.parquet(path)
    return spark.read.schema(lines.schema).parquet(path)


# Most already-logged ids broadcast when a batch is appended again.
MAX_BROADCAST_SEEN_IDS = 5_000_000


def append_new_verdicts(verdicts: DataFrame, path: str) -> int:
    """Append verdict rows whose ``msg_id`` the log at ``path`` lacks.

    ``verdicts`` must hold one row per ``msg_id`` and a ``day`` column. A
    redelivered record has the same ``msg_id`` and the same day, so only the
    stored partitions of the incoming days are consulted, and rerunning the
    same input appends nothing. Returns the number of rows appended.
    """
    spark = verdicts.sparkSession
    shared_dir(spark)
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        stored = None
    fresh = verdicts
    if stored is not None:
        days = broadcast_days(verdicts.select(F.col("day").alias("_day")).distinct())
        stored_ids = stored.join(days, stored["day"].eqNullSafe(days["_day"]), "left_semi").select(
            F.col("msg_id").alias("_seen")
        )
        # Match ids alone first; only then drop the (usually few) rows already
        # logged, so the incoming rows are not shuffled with all their text.
        seen = verdicts.select(F.col("msg_id").alias("_seen")).join(stored_ids, "_seen", "left_semi")
        seen = broadcast_if_small(seen, MAX_BROADCAST_SEEN_IDS)
        fresh = verdicts.join(seen, F.col("msg_id") == F.col("_seen"), "left_anti")
    fresh = fresh.checkpoint(eager=True)
    n = fresh.count()
    if n or stored is None:
        fresh.hint("rebalance", "day").write.mode("append").partitionBy("day").parquet(path)
    return n


def read_compacted_log(spark: SparkSession, path: str) -> DataFrame:
    """A log table written by ``write_log_table``, enriched, keeping its ``day``.

    ``day`` stays the partition column, so a filter on it prunes folders; the
    timestamp and time of day are parsed from ``date`` as ``enrich_log`` does.
    """
    table = spark.read.parquet(path)
    ts = parse_wall_clock("date")
    return table.withColumn("day", F.col("day").cast("date")).withColumn("ts", ts).withColumn(
        "time", time_of_day("ts")
    )
