"""The corpus jobs as named queries over a folder of tables, each taking ``(spark, data_dir)``."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportflow.llm import context_tree, hard_negatives, host_rules, language_id, ngram_join, pseudonyms, quality_model, resampling, source_mix, template_leaks, token_files, url_rules, warc_files
from reportflow.llm.tables import table
from reportflow.session import work_dir

TOKENIZER = "byte_bpe_50k.json"
# A score from which a text counts as good.
MIN_QUALITY = 0.3
URL_RULES = [
    url_rules.Rule("allow", "org", "/"),
    url_rules.Rule("block", "example.org", "/es/"),
    url_rules.Rule("block", "example.org", "/en/1"),
    url_rules.Rule("allow", "com", "/fr/"),
    url_rules.Rule("block", "com", "/de/"),
]


def _fold(folds: int) -> Column:
    """Which of so many parts of the documents one belongs to."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def tokenizer_file() -> str:
    """The tokenizer to encode with, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality. A fifth of the labels is held out from learning."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    weights = quality_model.train(quality_model.training_rows(docs, labels.where(_fold(5) != 0)))
    scores = quality_model.score_documents(docs, weights)
    return scores.select("doc_id", F.coalesce(_fold(5) == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark questions, and which ones."""
    leaks = template_leaks.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return leaks.drop("row_key")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents to compressed files and read them back."""
    manifest = token_files.write_token_files(table(spark, data_dir, "documents"), tokenizer_file(), work_dir(spark, "token-files"))
    return token_files.read_digests(spark, manifest)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    copies, _ = source_mix.mix_copies(table(spark, data_dir, "documents"))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by the similarity of their word n-grams."""
    groups = ngram_join.similar_documents(table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.col("n_grams").alias("n_shingles"), F.col("group_key").alias("component_id"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_rules.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language. A quarter of the documents is held out from learning."""
    docs = table(spark, data_dir, "documents")
    dictionaries = language_id.sample_dictionaries(docs.where(_fold(4) != 2))
    found = language_id.identify_languages(docs, dictionaries)
    return found.select("doc_id", F.coalesce(_fold(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with the personal data in their texts replaced by pseudonyms.

    The secret comes from ``PSEUDONYM_KEY``; keep it to have the same pseudonyms next time. Without
    it each run draws a secret of its own, so values are linked only within the run.
    """
    secret = os.environ.get("PSEUDONYM_KEY") or secrets.token_hex(32)
    return pseudonyms.pseudonymise(table(spark, data_dir, "documents").select("doc_id", "text"), secret)


def warc_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read the records back."""
    manifest = warc_files.write_warc_files(table(spark, data_dir, "pages"), work_dir(spark, "warc-files"))
    return warc_files.read_warc_files(spark, manifest)


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by quality rules and by the record of its source."""
    return host_rules.judge_documents(table(spark, data_dir, "documents"))


def target_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a quarter of the documents by their likeness to the benchmark texts."""
    drawn = resampling.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def mined_negatives(embeddings: DataFrame, every: int = 100) -> DataFrame:
    """Hard negatives for each row of ``embeddings`` whose ``vec_id`` is divisible by ``every``.

    Vectors are compared as whole numbers, 256 times their components and rounded down. Rows
    with a component that is not finite take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNull() | (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    rows = embeddings.where(finite).select(F.col("vec_id").alias("id"), "label", whole.alias("vector"))
    return hard_negatives.hard_negatives(rows, rows.where(F.col("id") % every == 0))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with language models. A tenth of the documents is held out from learning."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", F.coalesce(_fold(10) == 0, F.lit(False)))
    return context_tree.score_texts(docs)
