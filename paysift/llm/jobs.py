"""Corpus jobs of the form ``job(spark, data_dir)``, with their production settings.

Each reads whole tables of a data folder (``documents``, ``pages``,
``conversations``, ``benchmark``, ``labels``), applies one operator of this package,
and returns a digest of its result per document, page or conversation.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysift.llm import decontamination, lm_scoring, mixing, near_duplicates, quality_classifier, quality_rules, token_alignment, token_files, toxicity, warc
from paysift.llm.tables import remainder
from paysift.session import run_dir
from paysift.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every document, and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    judged = quality_rules.apply_rules(docs, counts=quality_rules.COUNTS)
    failed = (F.col("n_words") < quality_rules.MIN_WORDS) | (
        100 * F.col("n_repeat_words") > quality_rules.MAX_REPEATED_PERCENT * F.col("n_words")
    )
    kept = ~failed & F.col("rejected_by").isNull()
    return judged.select("doc_id", *quality_rules.COUNTS, failed.alias("base_failed"), kept.alias("kept"))


def lm_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under a model trained on nine tenths of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    docs = docs.withColumn("held_out", remainder("doc_id", 10) == 0)
    return lm_scoring.score_texts(docs, ~F.col("held_out"))


def quality_classifier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    labels = quality_classifier.draw_rows(labels.where((remainder("doc_id", 5) != 0) & F.col("label").isNotNull()), "doc_id")
    model = quality_classifier.train(docs.join(F.broadcast(labels), "doc_id"))
    scored = quality_classifier.add_score(docs, model)
    return scored.select(
        "doc_id",
        (remainder("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    labels = quality_classifier.draw_rows(labels.where((remainder("doc_id", 3) != 1) & F.col("label").isNotNull()), "doc_id")
    model = toxicity.train(docs.join(F.broadcast(labels), "doc_id"))
    return toxicity.add_score(docs, model).select(
        "doc_id",
        (remainder("doc_id", 3) == 1).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near-duplicates, and the one document kept of each."""
    return near_duplicates.find_near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document, and its source's target."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("words"))
    mixed = mixing.count_copies(docs, F.col("words"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def decontamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    words = docs.select("doc_id", F.size(decontamination.split_words("text")).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return words.join(found, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of every document's tokens, read from the files written."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    files = token_files.write_tokens(docs, run_dir(spark, "tokens"), tokenizer)
    return token_files.read_tokens(spark, files, checksums=True)


def token_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    byte_path, piece_path = (os.path.join(os.environ["TOKENIZER_DIR"], x) for x in (TOKENIZER, PIECE_TOKENIZER))
    weighed = token_alignment.weigh_links(token_alignment.align_documents(docs, byte_path, piece_path, digests=True))
    return weighed.select("doc_id", *token_alignment.COUNTS, "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def web_archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's record, read back from the archives written."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    files = warc.write_archives(pages, run_dir(spark, "archives"))
    columns = ("record_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    records = warc.read_archives(spark, [r.path for r in files.select("path").collect()], columns)
    return records.select(
        F.col("record_id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long").alias("refers_to"),
    )
