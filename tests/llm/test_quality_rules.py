import re
from collections import Counter

from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    words,
)
from wardmark.llm.quality_rules import QualityRules, apply_quality_rules

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_base_counts(doc_id, text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        tokens
    ) < 50 or 2 * n_repeat_words > len(tokens)
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_counts_match_brute_force(spark):
    rows = [
        (1, "a b c\na b c\n\n\nA b c\na b c "),
        (2, "x " * 20_000),
        (3, "#1 <b>&|</b> 5% $* ab c a bc ab c"),
        (4, generate_text(4, 49)),
        (5, generate_text(5, 50)),
        (6, f"{generate_text(6, 15)} {generate_text(7, 30)} {generate_text(6, 15)}"),
        (7, f"{generate_text(6, 15)} {generate_text(7, 29)} {generate_text(6, 15)}"),
        *make_edge_case_rows(),
    ]
    result_df = apply_quality_rules(documents(spark, rows, clashing=True))
    assert collect_multiset(result_df.select(*BASE_COLUMNS)) == Counter(
        compute_base_counts(*row) for row in rows
    )
    assert result_df.filter("kept = base_failed").count() == 0


def test_removes_boilerplate_lines_only_on_hosts_that_repeat_them(spark):
    footer = generate_text("footer", 40)
    rare_line = generate_text("rare", 10)
    rows = [
        (
            n,
            f"{generate_text(n, 60)}\n\n Page\t{n}  of 9\n{footer.upper() if n % 2 else footer}",
        )
        for n in range(6)
    ]
    rows += [
        (6, f"{generate_text(6, 20)}\n{footer}", None, None),
        (7, f"{generate_text(7, 20)}\n{footer}", None, "elsewhere"),
    ]
    rows += [(8, f"{generate_text(8, 200)}" + f"\n{rare_line}" * 7, None, None)] * 7
    by_id = {
        row.doc_id: row for row in apply_quality_rules(documents(spark, rows)).collect()
    }

    assert all(
        by_id[n].clean_text == f"{generate_text(n, 60)}\n" and by_id[n].kept
        for n in range(6)
    )
    assert (by_id[0].n_removed_lines, by_id[0].n_removed_words) == (2, 44)
    assert by_id[6].depleted and not by_id[6].kept and not by_id[6].base_failed
    assert by_id[7].kept and by_id[7].n_removed_lines == by_id[8].n_removed_lines == 0

    lenient_df = apply_quality_rules(
        documents(spark, rows), rules=QualityRules(max_line_share=0.9)
    )
    assert lenient_df.filter("n_removed_lines > 0").count() == 0


def test_duplicates_get_same_result_on_small_and_large_hosts(spark):
    duplicate_texts = [generate_text("six copies", 60)] * 6 + [
        generate_text("five copies", 60)
    ] * 5
    rows = [
        (n, text, None, host)
        for n, text in enumerate(duplicate_texts)
        for host in ("small", "large")
    ]
    rows += [(n, generate_text(n, 5), None, "large") for n in range(100, 7100)]
    result_df = apply_quality_rules(documents(spark, rows)).filter("doc_id < 100")
    expected = {(n, 1, True, False): 2 for n in range(6)} | {
        (n, 0, False, True): 2 for n in range(6, 11)
    }
    assert (
        collect_multiset(
            result_df.select("doc_id", "n_removed_lines", "depleted", "kept")
        )
        == expected
    )


def test_document_on_multiple_hosts_is_evaluated_per_host(spark):
    rows = [
        (n, f"{generate_text(n, 60)}\nfooter", None, host)
        for n in range(6)
        for host in "ab"
    ]
    result_df = apply_quality_rules(
        documents(spark, [*rows, (*rows[0][:3], "c")])
    ).filter("doc_id = 0")
    assert collect_multiset(result_df.select("n_removed_words")) == {(1,): 2, (0,): 1}


def test_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
