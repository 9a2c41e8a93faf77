"""From raw documents to a token file for training, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the one
before it kept. ``run`` writes every stage's result in the shared folder and reads it
back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from paysift.llm import decontamination, mixing, near_duplicates, quality_rules, token_files
from paysift.llm.jobs import TOKENIZER
from paysift.llm.tables import write_once
from paysift.session import run_dir
from paysift.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that contain a passage of the benchmark."""
    return decontamination.keep_clean(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights."""
    return mixing.mix_sources(docs)


def write_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as token files; returns each document's place in them."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    files = token_files.write_tokens(docs, run_dir(spark, "corpus-tokens"), tokenizer)
    return token_files.read_tokens(spark, files, checksums=True)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", filter_quality),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token files", write_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
