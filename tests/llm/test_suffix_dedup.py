import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import documents, edited, make_edge_case_rows, generate_text
from wardmark.llm.string_sort import sort_strings
from wardmark.llm.suffix_dedup import remove_repeats


def brute_force_suffix_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, rows, length, **options):
    actual = remove_repeats(
        documents(spark, rows, clashing=True), length, **options
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in actual
    )
    assert actual == Counter(brute_force_suffix_dedup(rows, length))


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"abcdefgh"]), max_size=6).map(
            b"".join
        ),
        max_size=30,
    )
)
def test_multikey_quicksort_returns_sort_order_and_lcp_lengths(strings):
    order, lcp_lengths = sort_strings(pa.array(strings, pa.binary()))
    sorted_strings = [strings[index] for index in order]
    assert sorted_strings == sorted(strings)
    assert list(lcp_lengths[1:]) == [
        len(os.path.commonprefix(pair))
        for pair in zip(sorted_strings, sorted_strings[1:])
    ]


def test_shared_passages_near_duplicates_periodic_text_and_edge_cases(spark):
    passage = generate_text("passage", 100)
    original = generate_text("original", 300, "de")
    rows = [
        (1, f"a{passage[:200]}b"),
        (2, f"c{passage[:200]}d"),
        (3, f"1{passage[300:499]}2"),
        (4, f"3{passage[300:499]}4"),
        (5, "x" * 200),
        (6, "y" * 201),
        (7, "loop " * 9000 + generate_text(7, 50)),
        (8, "é" + generate_text(8, 40) + "è"),
        (9, "©" + generate_text(8, 40) + "ê"),
        *((10 + n, edited(original, n, 6)) for n in range(8)),
        # The same 300 bytes appear twice, but each occurrence is split across two documents.
        *(
            (20 + n, generate_text("halves", 60)[150 * (n % 2) :][:150])
            for n in range(4)
        ),
    ]
    assert_matches_brute_force(spark, rows + make_edge_case_rows(), 200)


def test_passage_shared_by_all_documents_is_matched_across_buckets(spark):
    rng = random.Random(0)
    passage = generate_text("everywhere", 40)[:190]

    def generate_noise():
        return "".join(rng.choices("ab\0", k=rng.randint(0, 30)))

    assert_matches_brute_force(
        spark,
        [(n, generate_noise() + passage + generate_noise()) for n in range(400)],
        200,
        bucket_bytes=3000,
    )


@pytest.mark.parametrize("length", [16, 33])
def test_random_texts_with_small_alphabet(spark, length):
    rng = random.Random(length)
    tokens = ["a", "\0"] if length == 16 else ["aa", "ab", "aab"]
    rows = [
        (n, "".join(rng.choices(tokens, k=rng.randint(0, 400)))) for n in range(150)
    ]
    assert_matches_brute_force(spark, rows, length, bucket_bytes=3000)


def test_empty_input_and_input_without_repeats(spark):
    assert_matches_brute_force(spark, [], 200)
    assert_matches_brute_force(spark, [(1, None), (2, generate_text(2, 200))], 200)
