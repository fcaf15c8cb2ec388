"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory, and returns the documents for
the next stage. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from wardmark.llm.decontamination import decontaminate
from wardmark.llm.language_id import drop_unidentified, train_language_model
from wardmark.llm.line_dedup import drop_repeated_lines
from wardmark.llm.mixing import mix_sources
from wardmark.llm.near_dedup import NearDedupConfig, drop_near_duplicates
from wardmark.llm.queries import TRAINING_MIX, read_table
from wardmark.scratch import make_scratch_path
from wardmark.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents it cannot identify confidently.

    Texts that are null or contain no letters are dropped. A missing label does not cause a document to be dropped,
    unless the whole corpus is unlabelled.
    """
    return drop_unidentified(docs, train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first line of each near-duplicate cluster. Drop duplicate rows and documents left with no words."""
    deduped_df = drop_repeated_lines(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Texts with no words are not clustered."""
    return drop_near_duplicates(docs, NearDedupConfig(shingle_words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the dataset's benchmark. Null and empty texts never match."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per sampled copy of a document, numbered by ``epoch``. Texts with no words are dropped."""
    return mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, writing each result as Parquet to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = make_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new Parquet folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
