import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    ascii_lower,
    collect_multiset,
    brute_force_components,
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    words,
)
from wardmark.llm import intermediate
from wardmark.llm.near_dedup import (
    NearDedupConfig,
    drop_near_duplicates,
    find_near_duplicates,
)


def shingles(text, shingle_size):
    tokens = words(ascii_lower(text))
    return (
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(1, len(tokens) - shingle_size + 1))
        }
        if tokens
        else set()
    )


def brute_force_near_dedup(rows, shingle_size):
    shingle_sets = [shingles(text, shingle_size) for _, text in rows]
    labels = brute_force_components(shingle_sets)
    for (doc_id, _), doc_shingles, label in zip(rows, shingle_sets, labels):
        min_id = min(
            (
                row[0]
                for row, row_label in zip(rows, labels)
                if row_label == label and row[0] is not None
            ),
            default=None,
        )
        yield doc_id, len(doc_shingles), min_id, doc_id == min_id


def make_varied_corpus():
    original = generate_text("original", 120)
    boilerplate = generate_text("boilerplate", 80)
    chain_tokens = words(generate_text("road", 400))
    texts = [
        *(edited(original, n, n % 6) for n in range(90)),
        *(f"{boilerplate} {generate_text(n, 5 + n)}" for n in range(30)),
        # Sliding windows form a chain in which only adjacent texts are near-duplicates.
        *(" ".join(chain_tokens[8 * n : 8 * n + 100]) for n in range(30)),
    ]
    return [(997 * n % 1000, text) for n, text in enumerate(texts)]


@pytest.mark.parametrize(
    "block_shingles", [1_000_000, 8_000], ids=["whole", "in blocks"]
)
def test_clusters_match_brute_force(spark, block_shingles):
    rows = make_varied_corpus() + make_edge_case_rows()
    config = NearDedupConfig(shingle_words=4, block_shingles=block_shingles)
    result_df = find_near_duplicates(documents(spark, rows, clashing=True), config)
    assert collect_multiset(result_df) == Counter(brute_force_near_dedup(rows, 4))


def test_threshold_is_inclusive_and_exact(spark):
    at_threshold = words(generate_text("at", 104))
    below_threshold = words(generate_text("below", 104))
    rows = [
        (1, " ".join(at_threshold)),
        (2, "\n".join(at_threshold[:84]).upper()),
        (3, " ".join(below_threshold)),
        (4, " ".join(below_threshold[:83])),
    ]
    result_df = find_near_duplicates(documents(spark, rows))
    assert {row.doc_id: row.component_id for row in result_df.collect()} == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
    }


def test_keeps_exactly_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    null_id_text = generate_text(2, 200)
    rows = [
        (5, text),
        (5, text),
        (5, f"{text} end"),
        (None, text),
        (None, null_id_text),
        (None, f"{null_id_text} end"),
    ]
    docs = documents(spark, [*rows, (6, None), (7, None)], clashing=True)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduped_df.collect()) == {
        5: 1,
        None: 1,
        6: 1,
        7: 1,
    }


def test_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_threshold_too_low_for_signature_length():
    with pytest.raises(ValueError, match="more coordinates"):
        NearDedupConfig(threshold=0.1, coordinates=16)


def test_texts_without_near_duplicates_are_not_shuffled(
    spark, spark_folder, monkeypatch
):
    monkeypatch.setattr(intermediate, "_RELEASE_SHUFFLES", {})
    text = generate_text("copied", 200)
    unrelated_rows = [
        (n, random.Random(n).randbytes(25_000).hex()) for n in range(2, 42)
    ]
    docs = documents(spark, [(0, text), (1, f"{text} end"), *unrelated_rows])

    existing_files = set(spark_folder.rglob("shuffle_*.data"))
    result_df = find_near_duplicates(docs)
    new_files = set(spark_folder.rglob("shuffle_*.data")) - existing_files
    assert sum(file.stat().st_size for file in new_files if file.exists()) < 500_000
    assert [row.doc_id for row in result_df.collect() if not row.kept] == [1]
