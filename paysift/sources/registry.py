"""The card registry: card rows stacked from several CSV files, all text.

No key is enforced: a card number can repeat (reissues, exact copies), and only
its first row in file order is authoritative. ``reg_seq`` carries that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paysift.operators.joins import broadcast_if_small
from paysift.schemas import CARD_FIELDS, REGISTRY_FIELDS
from paysift.session import run_dir, shared_dir

# CSV parsing that keeps text exactly: nothing is trimmed, an unquoted empty
# field is NULL and a quoted empty field ("") is the empty string. Spark turns
# any field equal to nullValue into NULL, so nullValue is a character that
# never occurs in card data rather than the empty string.
CSV_READ_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
}

# Most files whose one-row headers are broadcast (about 1 KB each).
MAX_BROADCAST_FILES = 100_000


def scan_registry(registry: DataFrame) -> DataFrame:
    """The registry in its stored shape: every row, every field as stored text."""
    return registry.select(
        F.col("reg_seq").cast("bigint"),
        F.col("src_file").cast("string"),
        *[F.col(c).cast("string") for c in CARD_FIELDS],
    )


def write_registry_snapshot(registry: DataFrame, path: str) -> DataFrame:
    """Write the registry to Parquet, replacing any earlier copy, and re-read it.

    Screening joins against the re-read snapshot: a fixed table that a long
    running stream can use as its static side.
    """
    registry.write.mode("overwrite").parquet(path)
    return registry.sparkSession.read.parquet(path)


def union_card_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Stack card CSV files by column name, keeping duplicates, all values text.

    Files may order their columns differently; each file's own header decides
    which field a position holds, and a column a file lacks is NULL. Lines are
    parsed with the CSV rules (quotes, embedded commas and line breaks), nothing
    is trimmed and no type is inferred, so ``007`` stays ``007``.

    ``reg_seq`` numbers the rows in file order: files by path, then rows by
    position. The files are parsed once, into a written table from which headers,
    offsets and rows are taken. As a quoted field may hold line breaks, one task
    reads a whole file.
    """
    if isinstance(paths, str):
        paths = [paths]
    lines = spark.read.text(paths).select(
        "value", F.col("_metadata.file_path").alias("file_path"), F.monotonically_increasing_id().alias("row_id")
    )
    starts = lines.where((F.col("_metadata.file_block_start") == 0) & (F.length("value") > 0))
    # A header has at most one column more than it has commas.
    commas = F.length(F.min_by("value", "row_id")) - F.length(F.replace(F.min_by("value", "row_id"), F.lit(","), F.lit("")))
    widest = starts.groupBy("file_path").agg(commas.alias("commas")).agg(F.max("commas")).first()[0] or 0
    positions = [f"c{i}" for i in range(widest + 1)]
    reader = spark.read.schema(", ".join(f"{c} STRING" for c in positions)).options(**CSV_READ_OPTIONS, multiLine="true")
    parsed = reader.csv(paths).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.monotonically_increasing_id().alias("row_id"),
        F.array(*positions).alias("fields"),
    )
    staged = run_dir(spark, "card_files")
    parsed.write.parquet(staged)
    parsed = spark.read.schema(parsed.schema).parquet(staged)

    # A file's rows have consecutive ids, its header first.
    headers = parsed.groupBy("file_path").agg(
        F.min_by("fields", "row_id").alias("header"), F.min("row_id").alias("header_id"), (F.count(F.lit(1)) - 1).alias("n")
    )
    # One row per file, broadcast behind a count check: a shuffle join on the
    # file path would put a whole large file into one task.
    headers = broadcast_if_small(running_offsets(headers, ["file_path"], "n"), MAX_BROADCAST_FILES)
    rows = parsed.join(headers, "file_path").where(F.col("row_id") != F.col("header_id"))
    picked = [
        F.when(
            F.array_position("header", c) > 0,
            F.element_at("fields", F.array_position("header", c).cast("int")),
        ).alias(c)
        for c in CARD_FIELDS
    ]
    numbered = rows.select(
        (F.col("offset") + F.col("row_id") - F.col("header_id") - 1).cast("bigint").alias("reg_seq"),
        F.col("file_path").alias("src_file"),
        *picked,
    )
    return numbered.select(*REGISTRY_FIELDS)


def running_offsets(df: DataFrame, order: list[str], count_col: str) -> DataFrame:
    """Add ``offset``: the sum of ``count_col`` over all rows before each row.

    A distributed prefix sum: rows are range-partitioned by ``order`` (and the
    result pinned with a checkpoint so the ranges stay fixed), summed within
    each range, and each range is shifted by the totals of the ranges before
    it. Only one row per range partition is combined across partitions.
    """
    shared_dir(df.sparkSession)
    ranged = (
        df.repartitionByRange(*order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    before_in_part = Window.partitionBy("_part").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = ranged.withColumn("_local", F.coalesce(F.sum(count_col).over(before_in_part), F.lit(0)))
    # One row per range partition: their running total orders only as many
    # rows as there are partitions.
    totals = ranged.groupBy("_part").agg(F.sum(count_col).alias("_total"))
    before_part = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    part_offsets = totals.select(
        "_part", F.coalesce(F.sum("_total").over(before_part), F.lit(0)).alias("_part_offset")
    )
    return (
        local.join(F.broadcast(part_offsets), "_part")
        .withColumn("offset", F.col("_part_offset") + F.col("_local"))
        .drop("_part", "_local", "_part_offset")
    )
