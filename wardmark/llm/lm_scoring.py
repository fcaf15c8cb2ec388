"""Document scoring by marginal probability under a unigram subword language model.

Subword pieces never cross word boundaries, so a text's sum over all segmentations is the product of the
per-word sums. The forward algorithm therefore runs once per distinct word in the corpus. Scores for a bounded
number of the most frequent words are broadcast, which keeps hot keys out of the shuffle join used for the rest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from wardmark.llm.batches import chunks, split_words
from wardmark.llm.intermediate import materialize, materialize_with_metrics
from wardmark.llm.lattice import Lattice, Vocabulary

Batches = Iterator[pa.RecordBatch]

_LATTICE_BYTES = 1 << 17
_BROADCAST_WORD_BYTES = 64
# Total pseudo-count, in observed pieces, given to the vocabulary's original scores as a prior.
_PRIOR_PIECES = 10_000


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column | None = None,
    adaptation_rounds: int = 1,
    broadcast_words: int = 250_000,
) -> DataFrame:
    """Score every row of ``docs`` with the unigram language model.

    Text is tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending one end-of-text token.

    The vocabulary's set of pieces is fixed. Their probabilities are fitted to the rows where ``held_out`` is not
    true, using ``adaptation_rounds`` iterations of expectation maximization (EM); with 0 they are used as given.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score``, ``score`` and ``score_per_token``. ``score`` is the log10 marginal probability of the text.
    ``base_score`` is a baseline: the log10 probability under whole-token frequencies with add-0.5 smoothing.

    A null text is treated as empty and has only the end-of-text token. Duplicate rows each count in training,
    and ids may be null or non-unique. With no training rows, no token is known and the vocabulary is used as given.
    """
    held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts_df = docs.select(
        col("doc_id").cast("long"), held_out.alias("held_out"), "text"
    )
    n_train_docs = texts_df.filter("NOT held_out").count()
    word_counts_df, train_metrics = materialize_with_metrics(
        texts_df.mapInArrow(_count_words, "word string, trained long, total long")
        .groupBy("word")
        .agg(F.sum("trained").alias("trained"), F.sum("total").alias("total")),
        tokens=F.sum("trained"),
        distinct=count_if(col("trained") > 0),
    )
    prior = vocabulary
    for _ in range(adaptation_rounds):
        vocabulary = _run_em_step(
            vocabulary, prior, word_counts_df.filter("trained > 0"), n_train_docs
        )

    word_scores_df = word_counts_df.mapInArrow(
        partial(_score_words, vocabulary=vocabulary),
        "word string, trained long, total long, score double",
    )
    doc_sums_df = _sum_over_words(
        texts_df, materialize(word_scores_df), broadcast_words
    )

    train_tokens = (train_metrics["tokens"] or 0) + n_train_docs
    distinct_tokens = train_metrics["distinct"] + (n_train_docs > 0)
    n_tokens = col("n_words") + 1
    base_score = (
        col("base")
        + math.log10(n_train_docs + 0.5)
        - n_tokens * math.log10(train_tokens + 0.5 * (distinct_tokens + 1))
    )
    score = col("score") + float(vocabulary.scores[0]) / math.log(10)
    return doc_sums_df.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("known") + int(n_train_docs > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        (score / n_tokens).alias("score_per_token"),
    )


def _count_words(batches: Batches) -> Batches:
    for batch in chunks(batches):
        words = split_words(batch["text"])
        is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)[words.rows]
        train_counts, total_counts = (
            np.bincount(ids, minlength=len(words.distinct))
            for ids in (words.ids[is_train], words.ids)
        )
        yield pa.record_batch(
            {"word": words.distinct, "trained": train_counts, "total": total_counts}
        )


def _run_em_step(
    vocabulary: Vocabulary,
    prior: Vocabulary,
    word_counts_df: DataFrame,
    n_train_docs: int,
) -> Vocabulary:
    """Run one EM iteration. At most one row per piece is collected to the driver."""

    def compute_expected_counts(batches: Batches) -> Batches:
        piece_counts = np.zeros(len(vocabulary.scores))
        for batch in chunks(batches, "word", _LATTICE_BYTES):
            piece_counts += Lattice(batch["word"], vocabulary).expected_counts(
                batch["trained"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    expected_counts = (
        word_counts_df.mapInArrow(compute_expected_counts, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    piece_counts = _PRIOR_PIECES * np.exp(prior.scores)
    piece_counts[expected_counts[0].to_numpy()] += expected_counts[1].to_numpy()
    piece_counts[0] += n_train_docs
    return vocabulary._replace(
        scores=np.log(
            piece_counts / piece_counts.sum(),
            out=np.full(len(piece_counts), -np.inf),
            where=piece_counts > 0,
        )
    )


def _score_words(batches: Batches, vocabulary: Vocabulary) -> Batches:
    for batch in chunks(batches, "word", _LATTICE_BYTES):
        scores = Lattice(batch["word"], vocabulary).log_probabilities() / math.log(10)
        yield batch.append_column("score", pa.array(scores))


def _sum_over_words(
    texts_df: DataFrame, word_scores_df: DataFrame, broadcast_words: int
) -> DataFrame:
    """Compute each row's ``n_words`` and its sums of word ``score``, ``known`` and ``base`` (a smoothed log count)."""
    frequent = texts_df.sparkSession.sparkContext.broadcast(
        _collect_most_frequent_words(word_scores_df, broadcast_words)
    )
    partial_sums_df = texts_df.mapInArrow(
        partial(_sum_frequent_words, frequent=frequent),
        "doc_id long, held_out boolean, n_words long, known long, base double, score double, rare array<string>",
    )
    indexed_df = materialize(
        partial_sums_df.withColumn("row", monotonically_increasing_id())
    )
    rare_sums_df = (
        indexed_df.select("row", explode("rare").alias("word"))
        .join(word_scores_df.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(
            count_if(col("trained") > 0).alias("rare_known"),
            F.sum(log10(col("trained") + 0.5)).alias("rare_base"),
            F.sum("score").alias("rare_score"),
        )
    )
    totals = {
        name: col(name) + coalesce(f"rare_{name}", lit(0))
        for name in ("known", "base", "score")
    }
    return indexed_df.join(rare_sums_df, "row", "left").withColumns(totals)


def _collect_most_frequent_words(word_scores_df: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` of the most frequent short words.

    The cutoff comes from a histogram of word counts with at most 256 bins, which avoids sorting the words.
    """
    short_words_df = word_scores_df.filter(
        octet_length("word") <= _BROADCAST_WORD_BYTES
    )
    frequency_bin = floor(4 * log2("total"))
    histogram = sorted(
        short_words_df.groupBy(frequency_bin).count().collect(), reverse=True
    )
    cumulative_counts = accumulate(count for _, count in histogram)
    cutoff = next(
        (
            bin_id
            for (bin_id, _), total in zip(histogram, cumulative_counts)
            if total > limit
        ),
        -1,
    )
    return (
        short_words_df.filter(frequency_bin > cutoff)
        .drop("total")
        .toArrow()
        .combine_chunks()
    )


def _sum_frequent_words(batches: Batches, frequent: Broadcast) -> Batches:
    """Sum over the words found in the broadcast lookup table, and list the remaining words in ``rare``."""
    lookup_table = frequent.value
    train_counts = lookup_table["trained"].to_numpy()
    word_values = {
        "known": train_counts > 0,
        "base": np.log10(train_counts + 0.5),
        "score": lookup_table["score"].to_numpy(),
    }
    word_values = {name: np.append(column, 0.0) for name, column in word_values.items()}
    for batch in chunks(batches):
        words = split_words(batch["text"])
        lookup_indices = (
            pc.index_in(words.distinct, lookup_table["word"])
            .fill_null(len(lookup_table))
            .to_numpy()
        )
        sums = {
            name: words.totals(column[lookup_indices])
            for name, column in word_values.items()
        }
        is_rare = (lookup_indices == len(lookup_table))[words.ids]
        offsets = np.searchsorted(
            words.rows[is_rare], np.arange(len(batch) + 1)
        ).astype(np.int32)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_words": words.per_text,
                **(sums | {"known": sums["known"].astype(np.int64)}),
                "rare": pa.ListArray.from_arrays(
                    offsets, words.distinct.take(words.ids[is_rare])
                ),
            }
        )
