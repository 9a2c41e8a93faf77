"""Jobs over the transaction log: filters, the daily summary and reports."""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.functions.tokens import card_token
from paysift.operators import audits, card_testing, reports, summary, transactions
from paysift.operators.card_history import card_history
from paysift.operators.frequent_names import frequent_names, top_names
from paysift.operators.messages import make_payments
from paysift.operators.payment_history import payment_history_features
from paysift.operators.rate_shifts import PENALTY, rejection_rate_shifts
from paysift.operators.restatement import changed_days
from paysift.operators.returning_cards import renew_weeks, returning_cards
from paysift.operators.risk import score_rejection_risk
from paysift.operators.screening import deny_codes, rescreen_changes
from paysift.operators.suspicion import suspicion_scores
from paysift.operators.verdict_cube import MIN_COUNT, verdict_cube
from paysift.plans.common import (
    DEFAULT_CUT,
    DEFAULT_DAY,
    DEFAULT_END,
    DEFAULT_SPLIT,
    DEFAULT_START,
    DEFAULT_TIME,
    DEFAULT_TOP_K,
    deny_list,
    enriched_log,
    log_lines,
    payment_messages,
    raw_log,
    registry,
    verdict_messages,
)
from paysift.session import run_dir
from paysift.sources.card_store import lines_of_card, write_by_card
from paysift.sources.log import LOG_COLUMNS, quarantine_log_lines, read_text_log, repair_log, scan_log, write_log_table
from paysift.sources.messages import decode_payment_messages, decode_verdict_messages
from paysift.sources.summary_store import (
    publish_summary_document,
    read_summary_document,
    scan_summary,
    summary_from_document,
    write_summary_table,
)
from paysift.sources.versions import current_version, replace_table


def scan_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid verdict lines; the other lines are written to a quarantine table."""
    out = run_dir(spark, "scan_log")
    quarantine_log_lines(raw_log(spark, data_dir)).write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )
    return log_lines(spark, data_dir)


def quarantine_log_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated headers and comma-shifted lines, labelled by kind."""
    return quarantine_log_lines(raw_log(spark, data_dir))


def enrich_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines with parsed ``ts``, ``day`` and ``time``."""
    return enriched_log(spark, data_dir)


def filter_day_job(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Log lines of one calendar day."""
    return transactions.filter_day(enriched_log(spark, data_dir), day)


def filter_from_time_job(spark: SparkSession, data_dir: str, time: str = DEFAULT_TIME) -> DataFrame:
    """Log lines at or after a time of day, on every day."""
    return transactions.filter_from_time(enriched_log(spark, data_dir), time)


def filter_day_from_time_job(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, time: str = DEFAULT_TIME
) -> DataFrame:
    """The rest of one day from a time of day on."""
    return transactions.filter_day_from_time(enriched_log(spark, data_dir), day, time)


def filter_verdict_job(spark: SparkSession, data_dir: str, legit: bool = False) -> DataFrame:
    """Only accepted (legit=True) or only rejected log lines."""
    return transactions.filter_verdict(enriched_log(spark, data_dir), legit)


def filter_day_range_job(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Log lines in an inclusive day range; a reversed range means its start day."""
    return transactions.filter_day_range(enriched_log(spark, data_dir), start, end)


def distinct_days_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days with at least one logged transaction."""
    return summary.distinct_days(enriched_log(spark, data_dir))


def daily_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All, accepted and rejected lines per day."""
    return summary.daily_counts(enriched_log(spark, data_dir))


def rejections_by_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per day and holder name."""
    return summary.rejections_by_name(enriched_log(spark, data_dir))


def top_rejected_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the holder name with the most rejections."""
    return summary.top_rejected_name(enriched_log(spark, data_dir))


def first_txn_per_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and name, the card of that name's first line of the day."""
    return summary.first_txn_per_name(enriched_log(spark, data_dir))


def top_rejected_card_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the card shown for the most-rejected holder."""
    return summary.top_rejected_card(enriched_log(spark, data_dir))


def _write_summary(computed: DataFrame, folder: str) -> DataFrame:
    """Write a summary's table and its JSON document; returns the table."""
    stored = write_summary_table(computed, f"{folder}/summary")
    publish_summary_document(stored, f"{folder}/summary_document")
    return stored


def _store_summary(spark: SparkSession, data_dir: str, name: str, out: str | None = None) -> tuple[DataFrame, str]:
    """Compute and store the summary, in place of the one at ``out`` if that is given."""
    out = out or run_dir(spark, name)
    computed = summary.daily_summary(enriched_log(spark, data_dir))
    stored = replace_table(spark, out, lambda folder: _write_summary(computed, folder))
    return stored, current_version(spark, out)


def stored_summary(spark: SparkSession, out: str) -> DataFrame:
    """The summary that a job stored at ``out``; reports take it in place of the log."""
    return scan_summary(spark, f"{current_version(spark, out)}/summary")


def daily_summary_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The flagship report: per day counts and the most-rejected holder's card.

    Writes the summary table and the dashboard document, in place of those at ``out`` if
    that is given; returns the table.
    """
    stored, _ = _store_summary(spark, data_dir, "daily_summary", out)
    return stored


def publish_daily_summary_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Writes the summary and its document, replacing those at ``out``; returns the document's rows."""
    _, folder = _store_summary(spark, data_dir, "publish_daily_summary", out)
    return read_summary_document(spark, f"{folder}/summary_document")


def restate_summary_job(spark: SparkSession, data_dir: str, cut: str = DEFAULT_CUT, out: str | None = None) -> DataFrame:
    """Replace the stored summary as late lines come in; returns every day whose figures changed.

    The summary at ``out`` is the published one. If there is none yet, it is first built from
    the lines in folders of days up to ``cut``.
    """
    lines = enriched_log(spark, data_dir)
    out = out or run_dir(spark, "restate_summary")
    if current_version(spark, out) is None:
        on_time = transactions.with_folder_day(lines).where(F.col("folder_day") <= F.lit(cut).cast("date"))
        replace_table(spark, out, lambda folder: _write_summary(summary.daily_summary(on_time), folder))
    published = stored_summary(spark, out)
    restated = replace_table(spark, out, lambda folder: _write_summary(summary.daily_summary(lines), folder))
    return changed_days(published, restated)


def scan_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds and stores the summary, then loads it back as the dashboard does."""
    stored, _ = _store_summary(spark, data_dir, "scan_summary")
    return stored


def top_card_on_day_job(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The most-rejected holder's card for one day; no row if the day is absent."""
    one_day = transactions.filter_day(enriched_log(spark, data_dir), day)
    return reports.top_card_on_day(summary.daily_summary(one_day), day)


def range_total_job(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Total logged lines over an inclusive day range; 0 when empty."""
    in_range = transactions.filter_day_range(enriched_log(spark, data_dir), start, end)
    return reports.range_total(summary.daily_counts(in_range), start, end)


def grand_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total logged lines over all days."""
    return reports.grand_total(summary.daily_counts(enriched_log(spark, data_dir)))


def daily_verdict_series_job(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """Accepted and rejected counts per day in a range, labelled True/False."""
    in_range = transactions.filter_day_range(enriched_log(spark, data_dir), start, end)
    return reports.daily_verdict_series(summary.daily_counts(in_range), start, end)


def country_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged lines per exact country text, over all time."""
    return reports.country_counts(log_lines(spark, data_dir))


def country_counts_on_day_job(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Logged lines per country on one day."""
    return reports.country_counts(transactions.filter_day(enriched_log(spark, data_dir), day))


def country_counts_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One {country, count} JSON record per country, for the map view."""
    return reports.country_counts_json(reports.country_counts(log_lines(spark, data_dir)))


def reason_counts_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged lines per day and verdict reason."""
    return reports.reason_counts_by_day(enriched_log(spark, data_dir))


def country_verdict_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: lines, acceptances, rejections and deny-list refusals."""
    return reports.country_verdict_counts(log_lines(spark, data_dir))


def terminal_daily_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All, accepted and rejected lines per day and sending terminal."""
    return reports.terminal_daily_counts(enriched_log(spark, data_dir))


def hourly_verdict_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All, accepted and rejected lines per day and hour of day."""
    return reports.hourly_verdict_counts(enriched_log(spark, data_dir))


def top_rejected_cards_job(spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k card numbers with the most rejected lines, ranked."""
    return reports.top_rejected_cards(log_lines(spark, data_dir), k)


def top_rejected_name_range_job(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END
) -> DataFrame:
    """The most-rejected holder name over a day range."""
    return reports.top_rejected_name_range(enriched_log(spark, data_dir), start, end)


def distinct_cards_per_day_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct card numbers per day (HLL sketch)."""
    return reports.distinct_cards_per_day_approx(enriched_log(spark, data_dir))


def multi_country_cards_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, card numbers used from two or more countries."""
    return reports.multi_country_cards(enriched_log(spark, data_dir))


def days_between_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed days from each line's folder day to its event day."""
    return transactions.days_between(enriched_log(spark, data_dir))


def log_late_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines filed under a folder day other than their own event day."""
    return transactions.log_late_lines(enriched_log(spark, data_dir))


def log_file_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log file: lines, headers, malformed lines and event-day span."""
    return audits.log_file_inventory(raw_log(spark, data_dir))


def make_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid log lines re-shaped into payment messages, to replay history."""
    return make_payments(log_lines(spark, data_dir))


def rescreen_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged lines whose verdict the current registry and deny-list would change."""
    return rescreen_changes(
        log_lines(spark, data_dir), registry(spark, data_dir), deny_list(spark, data_dir), "line_id"
    )


def compact_log_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Rewrite the valid log as Parquet partitioned by day; return the table.

    The write replaces an earlier copy at ``out``, so a rerun gives the same rows.
    """
    lines = enriched_log(spark, data_dir).select(*LOG_COLUMNS, "day")
    table = replace_table(spark, out or run_dir(spark, "compact_log"), lambda folder: write_log_table(lines, f"{folder}/log"))
    return table.withColumn("day", F.col("day").cast("date")).select(*LOG_COLUMNS, "day")


def repair_log_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The log with comma-shifted lines restored, so that reports count them.

    Writes the repaired log by day, and the lines left out to a quarantine table. Both
    replace an earlier copy at ``out``.
    """
    raw = raw_log(spark, data_dir)
    repaired = repair_log(raw, deny_codes(deny_list(spark, data_dir)))
    left_out = quarantine_log_lines(raw.where(~F.coalesce(F.col("reason").isin("True", "False"), F.lit(False))))

    def write(folder: str) -> DataFrame:
        left_out.write.parquet(f"{folder}/quarantine")
        return write_log_table(repaired, f"{folder}/log")

    table = replace_table(spark, out or run_dir(spark, "repair_log"), write)
    return table.select(*LOG_COLUMNS, "repaired")


def card_testing_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of payments that try one card number with several security codes."""
    return card_testing.card_testing_runs(enriched_log(spark, data_dir))


def payment_history_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each logged payment's card and terminal did just before it."""
    return payment_history_features(enriched_log(spark, data_dir))


def score_rejection_risk_job(spark: SparkSession, data_dir: str, split: str = DEFAULT_SPLIT) -> DataFrame:
    """The risk of rejection of every payment from ``split`` on, learned from those before."""
    lines, start = enriched_log(spark, data_dir), F.lit(split).cast("timestamp_ntz")
    scored = score_rejection_risk(lines.where(F.col("ts") < start), lines.where(F.col("ts") >= start))
    return scored.select("line_id", "risk")


def dashboard_pages_job(
    spark: SparkSession,
    data_dir: str,
    start: str = DEFAULT_START,
    end: str = DEFAULT_END,
    card_day: str = DEFAULT_DAY,
    stored: str | None = None,
) -> DataFrame:
    """All three dashboard pages, answered from the stored summary document alone.

    ``stored`` names a place where a job has stored the summary; without it, one is built first.
    """
    folder = current_version(spark, stored) if stored else _store_summary(spark, data_dir, "dashboard_pages")[1]
    document = read_summary_document(spark, f"{folder}/summary_document")
    return reports.dashboard_pages(summary_from_document(document), start, end, card_day)


def tokenize_log_job(spark: SparkSession, data_dir: str, secret: str | None = None) -> DataFrame:
    """A copy of the log for analysts: tokens for card numbers, no security codes.

    Writes the registry with the same tokens beside it. The same ``secret`` gives the same
    tokens in every run; without one, each run draws its own. Returns the log as written.
    """
    out = run_dir(spark, "tokenize_log")
    token = card_token("number", secret or token_hex(32)).alias("card_token")
    cards = registry(spark, data_dir).select("reg_seq", "src_file", "name", token, "expire")
    cards.write.parquet(f"{out}/registry")
    lines = log_lines(spark, data_dir).select(
        "line_id", "log_file", "date", "ID", "country", "name", token, "expire", "IsLegit", "reason"
    )
    lines.write.parquet(f"{out}/log")
    return spark.read.schema(lines.schema).parquet(f"{out}/log")


def summarize_text_log(spark: SparkSession, paths: list[str] | str, out: str | None = None) -> DataFrame:
    """The stored daily summary of the logger's plain-text files, replacing that at ``out``."""
    computed = summary.daily_summary(transactions.enrich_log(scan_log(read_text_log(spark, paths))))
    return replace_table(spark, out or run_dir(spark, "summarize_text_log"), lambda folder: _write_summary(computed, folder))


def suspicion_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspicion of every card and terminal, from its own refusals and those around it."""
    return suspicion_scores(log_lines(spark, data_dir))


def rejection_rate_shifts_job(spark: SparkSession, data_dir: str, penalty: float = PENALTY) -> DataFrame:
    """Per terminal, the stretches of days on which its rejection rate was steady."""
    return rejection_rate_shifts(enriched_log(spark, data_dir), penalty)


def returning_cards_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Cards that come back in later weeks; the weeks' summaries are stored or renewed at ``out``."""
    sketches = renew_weeks(spark, enriched_log(spark, data_dir), out or run_dir(spark, "returning_cards"))
    return returning_cards(sketches)


def top_names_from_summaries_job(
    spark: SparkSession, data_dir: str, start: str = DEFAULT_START, end: str = DEFAULT_END, k: int = DEFAULT_TOP_K, out: str | None = None
) -> DataFrame:
    """The most-rejected holders of a day range, from daily summaries stored at ``out``."""

    def write(folder: str) -> DataFrame:
        summaries = frequent_names(enriched_log(spark, data_dir))
        summaries.write.parquet(folder)
        return spark.read.schema(summaries.schema).parquet(folder)

    return top_names(replace_table(spark, out or run_dir(spark, "frequent_names"), write), start, end, k)


def verdict_cube_job(spark: SparkSession, data_dir: str, min_count: int = MIN_COUNT) -> DataFrame:
    """Counts of every drill-down by day, country, terminal and reason, without small groups."""
    return verdict_cube(enriched_log(spark, data_dir), min_count)


def card_history_job(spark: SparkSession, data_dir: str, number: str | None = None) -> DataFrame:
    """All records on one card: registry rows, payments, verdicts and log lines.

    The log is first stored by card, so that only a small part of it is read again. Without
    ``number``, the card with the second most refusals is taken.
    """
    lines = enriched_log(spark, data_dir)
    stored = write_by_card(lines, f"{run_dir(spark, 'card_history')}/log")
    if number is None:
        worst = reports.top_rejected_cards(stored, 3).where(F.col("number").isNotNull()).orderBy("rank").limit(2).collect()
        number = worst[1].number if len(worst) > 1 else None
    return card_history(
        number,
        registry(spark, data_dir),
        decode_payment_messages(payment_messages(spark, data_dir)),
        decode_verdict_messages(verdict_messages(spark, data_dir)),
        lines.limit(0) if number is None else lines_of_card(spark, stored, number),
    )
