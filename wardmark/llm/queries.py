"""Queries that run the corpus operators on a dataset directory with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from wardmark.llm.decontamination import find_contamination
from wardmark.llm.language_id import identify_languages, train_language_model
from wardmark.llm.lattice import Vocabulary
from wardmark.llm.license_scan import scan_licenses
from wardmark.llm.line_dedup import dedup_lines
from wardmark.llm.lm_scoring import score_documents
from wardmark.llm.mixing import MixConfig, plan_mix
from wardmark.llm.near_dedup import NearDedupConfig, find_near_duplicates
from wardmark.llm.quality_rules import apply_quality_rules
from wardmark.llm.suffix_dedup import remove_repeats
from wardmark.llm.url_filter import RULE_SCHEMA, apply_url_rules

TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.0, max_epochs=3)
VOCABULARY_FILE = "piece_bpe_32k.model"
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def in_fold(fold: int) -> Column:
    """Check whether a document belongs to ``fold``, one of five hash-based folds. A null id matches no fold."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once in the corpus and summarise the result per document."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using four-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        NearDedupConfig(shingle_words=4, threshold=0.8),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents with benchmark contamination and list the matching benchmark items."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("item_ids"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and filter results for each document, using ``source`` as the host."""
    return apply_quality_rules(
        read_table(spark, data_dir, "documents"), host="source"
    ).drop("clean_text")


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's likelihood, with one fold held out. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE
    )
    return score_documents(
        read_table(spark, data_dir, "documents"),
        Vocabulary.from_sentencepiece(vocab_path),
        in_fold(1),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan_df = plan_mix(read_table(spark, data_dir, "documents"), TRAINING_MIX)
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one fold held out from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~in_fold(0)))
    )
    return predictions_df.select(
        "doc_id", in_fold(0).alias("held_out"), "lang_pred", "score", "rejected"
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license mentions and license notices detected in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("mentions").cast("long").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        array_join(sort_array(array_distinct("mentions.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page's URL."""
    pages_df = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(
        pages_df, spark.createDataFrame(URL_RULES, RULE_SCHEMA).coalesce(1)
    ).drop("url")
