import random
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support.builders import get_executed_plan
from wardmark.llm.license_notices import NOTICE_TEMPLATES
from wardmark.llm.license_scan import scan_licenses


def tokens(text):
    words = re.findall(r"\w+", text.lower())
    return set(zip(words, words[1:]))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_similarity_join_matches_brute_force(spark, at_any_size, threshold):
    rng = random.Random(1)

    def random_text(max_words):
        return " ".join(rng.choices("abcde", k=rng.randint(1, max_words)))

    templates = [(f"label {n}", random_text(12)) for n in range(12)]
    rows = [(n, "\n\n".join(random_text(25) for _ in range(4))) for n in range(100)]
    expected = {
        (
            doc_id,
            block_index,
            label,
            len(tokens(block) & template_bigrams) / len(template_bigrams),
        )
        for doc_id, text in rows
        for block_index, block in enumerate(text.split("\n\n"))
        for label, template in templates
        if (template_bigrams := tokens(template))
        and len(tokens(block) & template_bigrams) / len(template_bigrams) >= threshold
    }
    results = scan_licenses(documents(spark, rows), templates, {}, threshold).collect()
    assert (
        len(expected) > 50
        and {(row.doc_id, *notice) for row in results for notice in row.notices}
        == expected
    )


def test_mentions_wrapped_notices_and_edge_case_rows(spark):
    header = next(
        text for _, text in NOTICE_TEMPLATES if text.startswith("Redistribution")
    )
    rows = [
        (1, "MIT-License; the GNU General\nPublic LICENSE, mit license"),
        (2, "submit license, mit licenses, émit license, apache\u00a0license"),
        (
            3,
            f"{generate_text(3, 30_000)}\n \n"
            + header.replace(", ", ",\n * ").replace("binary", "compiled"),
        ),
        (4, "Licensed under CC BY-NC 4.0."),
        *make_edge_case_rows(),
    ]
    results = scan_licenses(documents(spark, rows + rows[3:4], clashing=True)).collect()
    assert len(results) == len(rows) + 1
    assert sorted((row.doc_id, row.labels) for row in results if row.labels) == [
        (1, ["gpl", "mit"]),
        (3, ["bsd"]),
        (4, ["cc-by-nc"]),
        (4, ["cc-by-nc"]),
    ]
    by_id = {row.doc_id: row for row in results}
    assert (
        list(map(tuple, by_id[1].mentions)) == [(0, "mit"), (4, "gpl"), (7, "mit")]
        and by_id[1].n_words == 9
    )
    assert by_id[3].notices[0].block == 1 and 0.8 < by_id[3].score < 1 == by_id[4].score
    assert (by_id[1000].n_words, by_id[1000].mentions, by_id[1000].score) == (0, [], 0)


def test_only_non_alphanumeric_ascii_characters_delimit_words(spark):
    chars = [*map(chr, range(256)), "\u0130", "\u212a", "\u2003", "漢", "😀"]
    rows = [
        (n, char.join(["", "Released", "UNDER", "the", "MIT", "License", "", ""]))
        for n, char in enumerate(chars)
    ]
    result_df = scan_licenses(documents(spark, rows)).selectExpr(
        "doc_id", "n_words", "size(mentions)", "score"
    )
    assert collect_multiset(result_df) == Counter(
        (n, 5, 1, 1.0) if char.isascii() and not char.isalnum() else (n, 1, 0, 0.0)
        for n, char in enumerate(chars)
    )


def test_counts_words_for_each_edge_case_row(spark):
    result_df = scan_licenses(documents(spark, make_edge_case_rows())).select(
        "doc_id", "n_words"
    )
    assert collect_multiset(result_df) == Counter(
        (doc_id, len(re.findall(rb"[0-9A-Za-z\x80-\xFF]+", (text or "").encode())))
        for doc_id, text in make_edge_case_rows()
    )


def test_word_regex_has_no_character_ranges(spark):
    plan = get_executed_plan(
        scan_licenses(documents(spark, [(1, "All rights reserved.")]))
    )
    patterns = re.findall(r"regexp_extract_all\(.*?, (\[.*?\]\+), 0\)", plan)
    assert patterns and not any("-" in pattern for pattern in patterns)


def test_empty_input_or_no_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert (
        scan_licenses(documents(spark, [(1, "All rights reserved.")]), templates=[])
        .first()
        .labels
        == []
    )
