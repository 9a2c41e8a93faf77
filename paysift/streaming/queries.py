"""The streaming queries.

Each ``start_*`` function takes a streaming DataFrame of messages or log lines,
output and checkpoint folders and a trigger, starts the queries and returns
them. Sinks are exactly-once: file sinks commit through their metadata log, and
``foreachBatch`` sinks rewrite whole partitions (or the whole small result) per
batch, so a replayed batch writes the same files again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paysift.functions.messages import encode_json
from paysift.functions.timeparse import parse_day
from paysift.functions.verdicts import is_rejected
from paysift.operators.incremental import read_table_or_none, write_day_partitions
from paysift.operators.joins import broadcast_days, broadcast_if_small, shuffle_ready
from paysift.operators.screening import REGISTRY_BROADCAST_ROWS, first_card_per_number, screen
from paysift.operators.summary import dated, first_card, verdict_counts
from paysift.session import rocksdb_state, shared_dir
from paysift.operators.transactions import enrich_log
from paysift.schemas import PAYMENT_FIELDS, SUMMARY_SCHEMA, VERDICT_FIELDS
from paysift.sources.log import CSV_WRITE_OPTIONS, scan_log
from paysift.sources.messages import decode_messages
from paysift.sources.registry import write_registry_snapshot
from paysift.streaming.deliveries import new_records

STATUS_LOGGED = "logged"
STATUS_QUARANTINED = "quarantined"
FILES_PER_DAY = 4


def start_file_sink(df: DataFrame, checkpoint: str, trigger: dict | None, **sink) -> StreamingQuery:
    """Append a stream to files; ``sink`` has ``path``, and may have ``format`` and ``partition_by``.

    State lives in RocksDB: Spark's default store refuses the keyed state of these streams.
    """
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    partition_by = sink.pop("partition_by", None)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    fmt = sink.pop("format", "parquet")
    if fmt == "csv":
        writer = writer.options(**CSV_WRITE_OPTIONS)
    with rocksdb_state(df.sparkSession):
        return writer.format(fmt).outputMode("append").option("path", sink.pop("path")).start()


def snapshot_first_cards(registry: DataFrame, path: str) -> DataFrame:
    """Reduce the registry to first rows and freeze it as a Parquet table.

    The stream joins against this snapshot; restart the query to refresh it.
    """
    return write_registry_snapshot(first_card_per_number(registry), path)


def start_screening(
    payments: DataFrame,
    first_cards: DataFrame,
    deny_list: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Screen a payment topic; publish one verdict message per decodable payment.

    ``out_dir/verdicts`` receives the verdict rows with their JSON ``value``
    (the verdict topic); ``out_dir/quarantine`` the undecodable messages. The
    registry join is stream-static and keeps no state.
    """
    decoded = decode_messages(payments, PAYMENT_FIELDS)
    good = decoded.where(F.col("error").isNull()).select("msg_id", *PAYMENT_FIELDS)
    first_cards = broadcast_if_small(first_cards, REGISTRY_BROADCAST_ROWS)
    verdicts = screen(good, first_cards, deny_list).select(
        "msg_id", *VERDICT_FIELDS, encode_json(VERDICT_FIELDS).alias("value")
    )
    bad = decoded.where(F.col("error").isNotNull()).select("msg_id", "value", "error")
    return [
        start_file_sink(verdicts, f"{checkpoint_dir}/verdicts", trigger, path=f"{out_dir}/verdicts"),
        start_file_sink(bad, f"{checkpoint_dir}/quarantine", trigger, path=f"{out_dir}/quarantine"),
    ]


def unique_deliveries(messages: DataFrame) -> DataFrame:
    """Drop redelivered records by ``msg_id``, however late the copy arrives.

    Every ``msg_id`` seen is remembered, so the state grows with the topic;
    it belongs in the RocksDB state store. A watermark would bound it, but
    Spark then drops any row arriving behind the watermark, which would lose
    records.
    """
    return messages.dropDuplicates(["msg_id"])


def start_verdict_logging(
    verdicts: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append each consumed verdict once to a log partitioned by event day.

    Redelivered records are dropped by ``msg_id``, however late the copy comes; the state
    for that holds runs of ids and not each id (see ``new_records``). Undecodable
    messages are kept beside the log, also once per ``msg_id``: one query writes
    both, partitioned by ``status`` and ``day``, so each ``msg_id`` is remembered
    once. ``read_verdict_log`` and ``read_verdict_quarantine`` read them back. The
    files are Parquet by default, or text with ``fmt="csv"``; for a periodic sink
    pass ``trigger={"processingTime": "5 seconds"}``.
    """
    decoded = decode_messages(new_records(verdicts), VERDICT_FIELDS)
    failed = F.col("error").isNotNull()
    rows = decoded.select(
        "msg_id",
        *VERDICT_FIELDS,
        F.when(failed, F.col("value")).alias("value"),
        "error",
        F.when(failed, STATUS_QUARANTINED).otherwise(STATUS_LOGGED).alias("status"),
        parse_day("date").alias("day"),
    )
    # a day's rows go to a few tasks: few files a batch, and no task gets a busy day whole
    part = F.pmod(F.xxhash64("msg_id"), F.lit(FILES_PER_DAY))
    rows = rows.repartition("status", "day", part)
    return start_file_sink(rows, f"{checkpoint_dir}/log", trigger, path=f"{out_dir}/log", partition_by=["status", "day"], format=fmt)


def read_verdict_log(spark: SparkSession, out_dir: str) -> DataFrame:
    """The verdicts that ``start_verdict_logging`` wrote as Parquet."""
    logged = spark.read.parquet(f"{out_dir}/log").where(F.col("status") == STATUS_LOGGED)
    return logged.select("msg_id", *VERDICT_FIELDS, F.col("day").cast("date").alias("day"))


def read_verdict_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The messages that ``start_verdict_logging`` could not decode."""
    kept = spark.read.parquet(f"{out_dir}/log").where(F.col("status") == STATUS_QUARANTINED)
    return kept.select("msg_id", "value", "error")


def start_verdict_counts(
    verdicts: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Running verdict counts per (event day, reason), each record counted once.

    The result has one row per day and reason, so each batch rewrites it whole
    (complete mode); the per-``msg_id`` de-duplication state is what grows.
    """
    unique = unique_deliveries(verdicts)
    decoded = decode_messages(unique, VERDICT_FIELDS).where(F.col("error").isNull())
    dated = decoded.select(parse_day("date").alias("day"), "reason").where(F.col("day").isNotNull())
    counts = dated.groupBy("day", "reason").agg(F.count(F.lit(1)).alias("n"))
    path = f"{out_dir}/counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = counts.writeStream.outputMode("complete").option(
        "checkpointLocation", f"{checkpoint_dir}/counts"
    ).foreachBatch(publish)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_daily_summary(
    spark: SparkSession,
    raw_log: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Maintain the daily summary from a stream of raw log lines.

    Two stateful queries over the same lines, both in update mode and without
    a watermark (a late line updates its old day):

    * counts per day; each batch overwrites the partitions of the days it
      changed in ``store_dir/day_counts``;
    * rejections and first card per (day, name); each batch merges only the
      changed groups into ``store_dir/tops``, one row per day.

    The log is append-only, so a group's rejection count never decreases: a
    day's new top holder is its previous top or one of the groups changed in
    this batch. Per-batch work therefore follows the batch, not the number of
    names a day has seen. ``read_stream_summary`` joins the two tables.
    """
    lines = dated(enrich_log(scan_log(raw_log)))
    counts = verdict_counts(lines, ["day"])
    groups = lines.groupBy("day", "name").agg(
        F.count_if(is_rejected()).alias("n_rejected"), first_card("line_id").alias("first")
    )

    def save_counts(batch: DataFrame, batch_id: int) -> None:
        write_day_partitions(batch, f"{store_dir}/day_counts")

    def save_tops(batch: DataFrame, batch_id: int) -> None:
        # the merge reads the changed groups twice, but the state is updated once
        merge_day_tops(spark, shuffle_ready(batch), f"{store_dir}/tops")

    started = []
    for name, df, fn in (("counts", counts, save_counts), ("tops", groups, save_tops)):
        writer = (
            df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .foreachBatch(fn)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        started.append(writer.start())
    return started


def merge_day_tops(spark: SparkSession, changed: DataFrame, path: str) -> None:
    """Fold changed (day, name) groups into the per-day top holders at ``path``.

    For each day touched, the candidates are the stored top and the changed
    groups with rejections; for a name present in both, the changed (newer)
    value wins. The smallest rank (most rejections, non-NULL name, name by
    code point) becomes the day's top. The merged rows are checkpointed
    before they overwrite the partitions they were read from.
    """
    shared_dir(spark)
    fresh = changed.where(F.col("n_rejected") > 0).select(
        "day", "name", "n_rejected", "first", F.lit(1).alias("newer")
    )
    stored = read_table_or_none(spark, path)
    if stored is not None:
        days = broadcast_days(fresh.select("day").distinct())
        old = stored.join(days, "day", "left_semi").select(
            F.col("day").cast("date").alias("day"), "name", "n_rejected", "first", F.lit(0).alias("newer")
        )
        fresh = fresh.unionByName(old)
    latest = fresh.groupBy("day", "name").agg(
        F.max_by(F.struct("n_rejected", "first"), "newer").alias("v")
    )
    rank = F.struct(
        (-F.col("v.n_rejected")).alias("neg"),
        F.col("name").isNull().alias("null_name"),
        F.col("name").alias("name"),
        F.col("v.n_rejected").alias("n_rejected"),
        F.col("v.first").alias("first"),
    )
    tops = (
        latest.groupBy("day")
        .agg(F.min(rank).alias("top"))
        .select("day", "top.name", "top.n_rejected", "top.first")
        .checkpoint(eager=True)
    )
    write_day_partitions(tops, path)


def read_stream_summary(spark: SparkSession, store_dir: str) -> DataFrame:
    """The summary kept by ``start_daily_summary``: one row per day."""
    counts = read_table_or_none(spark, f"{store_dir}/day_counts")
    if counts is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    counts = counts.withColumn("day", F.col("day").cast("date"))
    tops = read_table_or_none(spark, f"{store_dir}/tops")
    if tops is None:
        tops = spark.createDataFrame([], "day DATE, name STRING, n_rejected BIGINT, first STRUCT<seq: BIGINT, number: STRING, CVC: STRING, expire: STRING>")
    tops = tops.withColumn("day", F.col("day").cast("date")).select(
        "day", F.lit(True).alias("_has_top"), F.col("name").alias("_name"), "first"
    )
    joined = counts.join(broadcast_days(tops), "day", "left")
    shown = [
        F.when(F.col("_has_top").isNull(), F.lit("")).otherwise(value).alias(c)
        for c, value in (
            ("name", F.col("_name")),
            ("number", F.col("first.number")),
            ("CVC", F.col("first.CVC")),
            ("expire", F.col("first.expire")),
        )
    ]
    return joined.select("day", "n_total", "n_accepted", "n_rejected", *shown)


def run_to_completion(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to finish; re-raise a failure."""
    if isinstance(queries, StreamingQuery):
        queries = [queries]
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
