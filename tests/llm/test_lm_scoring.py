import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import (
    SYLLABLES,
    ascii_lower,
    documents,
    make_edge_case_rows,
    generate_text,
    words,
)
from wardmark.llm.lattice import Lattice, Vocabulary
from wardmark.llm.lm_scoring import score_documents

SCORES = {
    "▁": -1.0,
    "▁th": -2.0,
    "the": -2.5,
    "t": -4.0,
    "é": -6.0,
    **dict.fromkeys(SYLLABLES["en"], -3.0),
}
VOCABULARY = Vocabulary.from_scores(SCORES, end_probability=0.01)

WEIGHTS = {bytes([byte]): math.exp(-6) for byte in range(256)}
WEIGHTS |= {
    piece.replace("▁", " ").encode(): math.exp(score) for piece, score in SCORES.items()
}
PROBABILITIES = {
    piece: 0.99 * weight / sum(WEIGHTS.values()) for piece, weight in WEIGHTS.items()
}


def enumerate_segmentations(data):
    if not data:
        yield []
    for end in range(1, len(data) + 1):
        if data[:end] in PROBABILITIES:
            yield from (
                [data[:end], *rest] for rest in enumerate_segmentations(data[end:])
            )


def probability(pieces):
    return math.prod(PROBABILITIES[piece] for piece in pieces)


def log10_marginal(word):
    return math.log10(
        sum(map(probability, enumerate_segmentations(b" " + word.encode())))
    )


def test_expected_counts_are_weighted_over_all_segmentations():
    segmentations = list(enumerate_segmentations(b" there"))
    expected = sum(len(pieces) * probability(pieces) for pieces in segmentations) / sum(
        map(probability, segmentations)
    )
    counts = Lattice(pa.array(["there", "unused"]), VOCABULARY).expected_counts(
        np.array([3, 0])
    )
    assert counts.sum() == pytest.approx(3 * expected)


def test_very_long_word_does_not_underflow():
    [score] = Lattice(pa.array(["q" * 70_000]), VOCABULARY).log_probabilities()
    assert score == pytest.approx(
        math.log(PROBABILITIES[b" "]) + 70_000 * math.log(PROBABILITIES[b"q"])
    )


@pytest.mark.parametrize("broadcast_words", [0, 300, 250_000])
def test_scores_match_brute_force(spark, broadcast_words):
    rows = [(n, generate_text(n, 40).title()) for n in range(10)] + make_edge_case_rows(
        long_words=3000
    )
    tokenized_docs = [[*words(ascii_lower(text)), None] for _, text in rows]
    held_out = [doc_id is not None and doc_id % 3 == 0 for doc_id, _ in rows]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    expected = [
        (
            sum(map(log10_marginal, tokens[:-1])) - 2,
            sum(
                math.log10(
                    (counts[token] + 0.5) / (counts.total() + 0.5 * (len(counts) + 1))
                )
                for token in tokens
            ),
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        for tokens in tokenized_docs
    ]

    docs = documents(spark, rows, clashing=True)
    results = score_documents(
        docs, VOCABULARY, col("doc_id") % 3 == 0, 0, broadcast_words
    ).collect()
    actual = [
        (row.score, row.base_score, row.n_tokens, row.n_known, row.train_tokens)
        for row in results
    ]
    np.testing.assert_allclose(sorted(actual), sorted(expected))
    assert Counter((row.doc_id, row.held_out) for row in results) == Counter(
        zip((row[0] for row in rows), held_out)
    )


def test_adaptation_uses_only_training_rows(spark):
    train_rows = [(n, generate_text(n, 200)) for n in range(50)]
    test_rows = [(100, generate_text(100, 100)), (101, generate_text(100, 100)[::-1])]

    def compute_scores(rows, num_rounds):
        scored_df = score_documents(
            documents(spark, rows), VOCABULARY, col("doc_id") >= 100, num_rounds
        )
        return {row.doc_id: row.score for row in scored_df.collect()}

    baseline = compute_scores(train_rows + test_rows, 0)
    adapted = compute_scores(train_rows + test_rows, 2)
    assert adapted[101] < baseline[101] < baseline[100] < adapted[100]
    assert compute_scores([*train_rows, *test_rows, (102, "zzz " * 5000)], 2)[
        100
    ] == pytest.approx(adapted[100])


def test_empty_input_or_no_training_rows(spark):
    assert score_documents(documents(spark, []), VOCABULARY).collect() == []
    [row] = score_documents(
        documents(spark, [(1, "The")]), VOCABULARY, lit(True)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (2, 0, 0)
    assert (row.base_score, row.score) == pytest.approx((0, log10_marginal("the") - 2))
