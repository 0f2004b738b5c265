"""Prepare the documents of a corpus for training: from raw documents to files of token ids.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps, with the columns of
``documents``; the last returns what it wrote. Every stage's result is written as Parquet and
read again by the next, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reportflow.llm import language_id, ngram_join, source_mix, template_leaks, token_files
from reportflow.llm.jobs import tokenizer_file
from reportflow.llm.tables import small_batches, stored, table
from reportflow.session import work_dir


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language_id.keep_identified(docs, language_id.sample_dictionaries(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word n-grams, similarity 0.8."""
    return ngram_join.one_of_each_group(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions."""
    return template_leaks.without_leaks(docs, table(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or sample documents so that the sources reach their weights."""
    _, plan = source_mix.mix_copies(docs)
    return source_mix.expand(docs, plan)


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token ids to compressed files; return each document's place in them."""
    manifest = token_files.write_token_files(docs, tokenizer_file(), work_dir(spark, "corpus-tokens"))
    return token_files.read_digests(spark, manifest)


STAGES = [
    ("language", identified),
    ("near duplicates", distinct_texts),
    ("benchmark", decontaminated),
    ("mix", mixed),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = table(spark, data_dir, "documents")
    with small_batches(spark):
        for name, stage in STAGES[:-1]:
            docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, data_dir)
