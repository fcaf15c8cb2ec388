from collections import Counter

from tests.llm.corpus import (
    collect_multiset,
    brute_force_components,
    documents,
    edited,
    generate_text,
    words,
)
from wardmark.llm.line_dedup import LineDedupConfig, dedup_lines, drop_repeated_lines


def brute_force_line_dedup(rows, shingle_size):
    lines = [
        (doc_id, line) for doc_id, text in sorted(rows) for line in text.split("\n")
    ]
    shingle_sets = [
        {
            line[i : i + shingle_size]
            for i in range(max(1, len(line) - shingle_size + 1))
        }
        for _, line in lines
    ]
    deduped_lines = [
        line
        for index, (line, label) in enumerate(
            zip(lines, brute_force_components(shingle_sets))
        )
        if label == index
    ]
    for doc_id, text in rows:
        doc_lines = [
            line for line_doc_id, line in deduped_lines if line_doc_id == doc_id
        ]
        num_lines = text.count("\n") + 1
        yield doc_id, num_lines, num_lines - len(doc_lines), "\n".join(doc_lines)


def test_components_match_brute_force(spark):
    original = generate_text("original", 50, "es")
    chain_tokens = words(generate_text("road", 200))
    rows = [
        (
            37 * n % 151,
            "\n".join(
                [
                    generate_text(n, 12),
                    # Many of these variants are near-duplicates of each other but not of the original.
                    edited(edited(original, n % 12, n % 12 // 2), n, n % 2),
                    "Home | About",
                    (
                        " ".join(chain_tokens[n : n + 40])
                        if n % 3 == 0
                        else generate_text(-n, 3)
                    ),
                ]
            ),
        )
        for n in range(150)
    ]
    config = LineDedupConfig(bands=16)
    assert collect_multiset(dedup_lines(documents(spark, rows), config)) == Counter(
        brute_force_line_dedup(rows, 10)
    )


def test_default_bands_match_pairs_just_above_threshold_and_none_below(spark):
    lines = [generate_text(n, 60)[:209] for n in range(600)]
    rows = [
        (n, f"{line}\n{line[: 172 if n < 500 else 165]}")
        for n, line in enumerate(lines)
    ]
    deduped_ids = {
        row.doc_id
        for row in dedup_lines(documents(spark, rows)).filter("n_removed = 1").collect()
    }
    assert len(deduped_ids) >= 495 and max(deduped_ids) < 500


def test_short_lines_at_threshold_meet_documented_recall(spark):
    lines = [f"{n:04}{generate_text(n, 4)[:10]}"[::-1] for n in range(1000)]
    # Each pair shares four of its five shingles.
    rows = [(n, f"{line}\n{line[1:]}") for n, line in enumerate(lines)]
    assert dedup_lines(documents(spark, rows)).filter("n_removed = 1").count() >= 920


def test_edge_case_rows(spark):
    long_text = generate_text("long", 30_000, "de")
    rows = [
        (1, None),
        (2, ""),
        (3, "a\n\n \t\na\n😀\n"),
        (3, "a\n\n \t\na\n😀\n"),
        (4, long_text),
        (5, f"😀\n{edited(long_text, 0, 20)}"),
        (None, "no id\nno id"),
    ]
    docs = documents(spark, rows, clashing=True)
    assert collect_multiset(dedup_lines(docs)) == {
        (1, 0, 0, None): 1,
        (2, 0, 0, ""): 1,
        (3, 3, 1, "a\n\n \t\n😀\n"): 2,
        (4, 1, 0, long_text): 1,
        (5, 2, 2, ""): 1,
        (None, 2, 1, "no id"): 1,
    }
    deduped_df = drop_repeated_lines(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_multiset(deduped_df.select("doc_id", "kept")) == {
        (3, "kept"): 1,
        (4, "kept"): 1,
        (None, "kept"): 1,
    }


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
