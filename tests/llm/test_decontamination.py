import math
from collections import Counter

import pytest
from pyspark.sql.functions import split, transform, xxhash64

from tests.llm.corpus import (
    documents,
    edited,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support.builders import get_executed_plan
from wardmark import tuning
from wardmark.llm.decontamination import MatchConfig, decontaminate, find_contamination
from wardmark.llm.simhash import WINDOW_SIZES, compute_window_fingerprints

ITEMS = [
    (size, generate_text(f"item {size}", size, "es"))
    for size in (5, 6, 9, 14, 20, 27, 33, 46, 59, 300)
]


def benchmark(spark, items):
    return documents(spark, items, clashing=True).withColumnRenamed("doc_id", "item_id")


def collect_matched_item_ids(df):
    return {
        row.doc_id: [match.item_id for match in row.matches]
        for row in df.collect()
        if row.contaminated
    }


def shingles(tokens, size=5):
    return {" ".join(tokens[i : i + size]) for i in range(len(tokens) - size + 1)}


def brute_force_best_similarity(doc_tokens, item_tokens):
    """Return the highest similarity to the item, scoring the window at every word offset in the document."""
    item_shingles = shingles(item_tokens)
    window_size = len(item_tokens) + 2 * math.ceil(len(item_tokens) / 5)
    overlaps = (
        item_shingles & shingles(doc_tokens[i : i + window_size])
        for i in range(len(doc_tokens))
    )
    return max(len("".join(overlap)) for overlap in overlaps) / len(
        "".join(item_shingles)
    )


def collect_fingerprints(spark, rows, window_sizes):
    tokenized_df = documents(spark, rows).select(
        "doc_id", split("text", " ").alias("words")
    )
    hashed_df = tokenized_df.withColumn(
        "hashes", transform("words", lambda word: xxhash64(word))
    )
    return compute_window_fingerprints(hashed_df, window_sizes).collect()


def test_fingerprints_are_the_bitwise_majority_of_word_hashes(spark):
    windows = collect_fingerprints(spark, [(1, generate_text(1, 50))], WINDOW_SIZES)
    assert Counter(row.size for row in windows) == {
        size: 51 - size for size in WINDOW_SIZES
    }
    for row in windows:
        bit_counts = [
            sum(h >> bit & 1 for h in row.hashes[row.start : row.start + row.size])
            for bit in range(64)
        ]
        assert row.fingerprint % (1 << 64) == sum(
            (2 * count > row.size) << bit for bit, count in enumerate(bit_counts)
        )


@pytest.mark.parametrize(
    "broadcast_bytes",
    [96 << 20, 1 << 20, 1 << 16],
    ids=["one index", "low limit", "in parts"],
)
def test_finds_items_of_every_size_at_every_offset(spark, override, broadcast_bytes):
    override(tuning.BROADCAST_BYTES.setting, broadcast_bytes)
    rows = [
        (
            10 * item_id + offset,
            f"{generate_text(offset, offset)} {text} {generate_text(item_id, 3 - offset)}",
        )
        for item_id, text in ITEMS
        for offset in range(4)
    ]
    clean_rows = [(-n, generate_text(n, 300, "es")) for n in range(1, 30)]
    result_df = find_contamination(
        documents(spark, rows + clean_rows), benchmark(spark, ITEMS)
    )
    assert collect_matched_item_ids(result_df) == {
        doc_id: [doc_id // 10] for doc_id, _ in rows
    }


def test_matches_reformatted_and_lightly_edited_copies_but_not_reordered_words(spark):
    item = words(dict(ITEMS)[59])
    variants = {
        1: ",\n".join(item).upper(),
        2: " ".join([*item[:20], "changed", *item[21:]]),
        3: " ".join([*item[:40], "inserted", *item[40:]]),
        4: " ".join(item[:52]),
        5: " ".join(item[:35]),
        6: " ".join(reversed(item)),
    }
    rows = [
        (doc_id, f"{generate_text(doc_id, 100)} {text} {generate_text(0, 30)}")
        for doc_id, text in variants.items()
    ]
    matches_by_id = dict(
        find_contamination(documents(spark, rows), benchmark(spark, ITEMS))
        .drop("contaminated")
        .collect()
    )
    assert {doc_id for doc_id, matches in matches_by_id.items() if matches} == {
        1,
        2,
        3,
        4,
        5,
    }
    assert (
        matches_by_id[1][0].similarity == 1
        and abs(matches_by_id[1][0].word - 100) <= 12
    )

    weights = [len(" ".join(item[i : i + 5])) for i in range(55)]
    assert matches_by_id[2][0].similarity == pytest.approx(
        1 - sum(weights[16:21]) / sum(weights)
    )


def test_finds_every_text_that_meets_the_threshold(spark):
    item = words(generate_text("item", 20)) * 3
    rows = [
        (n, " ".join([*item[:5], generate_text(n, 1), *item[6:11]])) for n in range(200)
    ]
    lenient_config = MatchConfig(threshold=0.2, shingle_words=2)
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, [(1, " ".join(item))]), lenient_config
    )
    assert set(collect_matched_item_ids(result_df)) == set(range(200))


@pytest.mark.parametrize(
    "quote_words", [100, 13], ids=["by similarity alone", "with quotations"]
)
def test_edited_copy_scores_match_brute_force(spark, quote_words):
    # The items and their corrupted copies are synthetic.
    items = {
        size: words(generate_text(f"edited {size}", size)) for size in range(24, 60)
    }
    copies = []
    for size, item in items.items():
        copies.append((size, edited(" ".join(item), size, 2)))
        for added, removed in [
            (5, 0),
            (5, 5),
            (3, 3),
            (0, 2),
            (size // 3, 0),
            (size, 0),
        ]:
            copies.append(
                (
                    size,
                    " ".join(
                        [
                            *item[: size // 2],
                            generate_text(size, added),
                            *item[size // 2 + removed :],
                        ]
                    ),
                )
            )
    rows = [
        (n, f"{generate_text(n, n % 7)} {text} {generate_text(-n, n % 5)}")
        for n, (_, text) in enumerate(copies)
    ]
    scores = {
        (n, size): brute_force_best_similarity(words(text), items[size])
        for (n, text), (size, _) in zip(rows, copies)
    }
    expected = {
        (n, size): score
        for (n, size), score in scores.items()
        if score >= 0.8
        or shingles(words(rows[n][1]), quote_words) & shingles(items[size], quote_words)
    }

    benchmark_df = benchmark(
        spark, [(size, " ".join(item)) for size, item in items.items()]
    )
    results = find_contamination(
        documents(spark, rows), benchmark_df, MatchConfig(quote_words=quote_words)
    ).collect()
    assert 100 < sum(score >= 0.8 for score in scores.values()) < len(rows) - 50
    assert {
        (row.doc_id, match.item_id): match.similarity
        for row in results
        for match in row.matches
    } == pytest.approx(expected)


def test_thirteen_consecutive_words_match_anywhere_in_an_item_but_twelve_do_not(spark):
    # The complete and partial quotations are synthetic. The item contains a repeated shingle.
    item = words(
        f"{generate_text('opening', 5)} {generate_text('first', 25)} {generate_text('opening', 5)} {generate_text('second', 25)}"
    )
    quotes = [item[i : i + 13] for i in range(len(item) - 12)]
    near_misses = [item[i : i + 12] for i in range(len(item) - 11)]
    near_misses += [[*item[:12], "changed", *item[13:25]], [*item[23:35], *item[5:12]]]
    texts = [
        [*words(generate_text(n, n % 3)), *excerpt, *words(generate_text(n, n % 2))]
        for n, excerpt in enumerate(quotes + near_misses)
    ]
    docs = documents(spark, [(n, " ".join(text)) for n, text in enumerate(texts)])
    contaminated_rows = (
        find_contamination(docs, benchmark(spark, [(1, " ".join(item))]))
        .filter("contaminated")
        .collect()
    )
    assert {row.doc_id: row.matches for row in contaminated_rows} == {
        n: [(1, pytest.approx(brute_force_best_similarity(texts[n], item)), n % 3)]
        for n in range(len(quotes))
    }


def test_edge_case_rows(spark):
    passage = " ".join(words(generate_text("long", 30_000))[-25:])
    items = [
        (1, passage),
        (1, passage),
        (None, generate_text("twice", 60)),
        (6, generate_text("no id", 60)),
    ]
    items += [(3, None), (4, ""), (5, "One")]
    docs = documents(spark, make_edge_case_rows(), clashing=True)
    result_df = find_contamination(docs, benchmark(spark, items))
    assert result_df.count() == len(make_edge_case_rows())
    assert collect_matched_item_ids(result_df) == {1006: [1], 1007: [None], None: [6]}

    clean_df = decontaminate(docs, benchmark(spark, items))
    assert (
        clean_df.dtypes == docs.dtypes
        and clean_df.count() == len(make_edge_case_rows()) - 4
    )


def test_empty_corpus_or_empty_benchmark(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, ITEMS[:1])).collect()
        == []
    )
    assert decontaminate(documents(spark, ITEMS), benchmark(spark, [])).count() == len(
        ITEMS
    )


def test_document_containing_entire_benchmark_fits_in_memory(spark):
    # Copying this synthetic text for each of its 18,400 hits would take about 8 GB.
    items = [(n, generate_text(f"mirrored {n}", 50)) for n in range(400)]
    docs = documents(spark, [(1, "\n".join(text for _, text in items))])
    assert collect_matched_item_ids(
        find_contamination(docs, benchmark(spark, items))
    ) == {1: list(range(400))}


@pytest.mark.parametrize(
    "broadcast_bytes", [96 << 20, 0], ids=["keys fit", "keys do not fit"]
)
def test_shuffles_texts_only_if_contaminated_keys_cannot_be_broadcast(
    spark, override, broadcast_bytes
):
    override("spark.sql.autoBroadcastJoinThreshold", -1)
    override(tuning.BROADCAST_BYTES.setting, broadcast_bytes)
    clean_df = decontaminate(documents(spark, ITEMS * 2), benchmark(spark, ITEMS[2:8]))
    assert ("Exchange hashpartitioning" in get_executed_plan(clean_df)) == (
        broadcast_bytes == 0
    )
    assert Counter(row.doc_id for row in clean_df.collect()) == {
        5: 2,
        6: 2,
        59: 2,
        300: 2,
    }
