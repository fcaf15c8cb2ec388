"""Quality filtering: remove per-host boilerplate lines and flag documents that consist mostly of boilerplate.

Only line hashes and word counts are shuffled. Document text is shuffled only if the cleaned text is selected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    flatten,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    trim,
    xxhash64,
)

from wardmark.llm.documents import (
    DOC_KEY,
    bind_once,
    has_word,
    select_with_key,
    explode_parts_with_key,
    split_lines,
    index_range,
    text_or_empty,
    join_results,
    extract_words,
)
from wardmark.llm.intermediate import materialize

_SYMBOL_PATTERN = "[#*$%&|<>]+"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering.

    A line is boilerplate if it appears in more than ``max_line_documents`` documents from one host. A document is
    flagged ``depleted`` if boilerplate exceeds ``max_removed_percent`` of its words. It fails the base rules if it
    has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of them are in repeated trigrams.

    Setting ``max_line_share`` above 0 exempts lines that appear in at most that fraction of a host's documents.
    Results then depend on how many unrelated documents the host has.
    """

    max_line_documents: int = 5
    max_line_share: float = 0.0
    max_removed_percent: int = 50
    min_words: int = 50
    max_repeat_percent: int = 50


def apply_quality_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Evaluate the quality rules for each row and remove boilerplate from its text.

    Returns ``doc_id``; the counts ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` for the original text; ``base_failed``; ``kept``; ``n_removed_lines``, ``n_removed_words``
    and ``depleted``; and ``clean_text``.

    Line comparison ignores case, spacing and numeric values, and blank lines are never removed.
    Rows with a null host are grouped as one host. Null text is treated as empty and fails the base rules. Rows
    with the same id, text and host count as one document and get the same result; ids may be null.
    """
    text = text_or_empty()
    host_hash = xxhash64(host).alias("host")
    stats_df = select_with_key(
        docs,
        host_hash,
        "doc_id",
        text.alias("text"),
        bind_once(extract_words(text), _compute_word_stats).alias("counts"),
        (octet_length(text) - octet_length(regexp_replace(text, _SYMBOL_PATTERN, "")))
        .cast("long")
        .alias("n_symbols"),
        bind_once(F.filter(split_lines(text), has_word), _count_duplicates).alias(
            "n_dup_lines"
        ),
    )
    n_words = col("counts.n_words")
    n_repeat_words = col("counts.n_repeat_words")
    removed_indices = coalesce("removed", array().cast("array<int>"))
    n_removed_words = coalesce("removed_words", lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    exceeds_removal_limit = 100 * n_removed_words > rules.max_removed_percent * n_words

    def drop_boilerplate(lines: Column) -> Column:
        return transform(
            array_except(index_range(size(lines)), removed_indices), lambda i: lines[i]
        )

    return join_results(
        stats_df, _find_boilerplate(docs, host_hash, rules), "host"
    ).select(
        "doc_id",
        "counts.n_words",
        "counts.word_chars",
        "n_symbols",
        "n_dup_lines",
        "counts.n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~exceeds_removal_limit).alias("kept"),
        size(removed_indices).cast("long").alias("n_removed_lines"),
        n_removed_words.alias("n_removed_words"),
        exceeds_removal_limit.alias("depleted"),
        array_join(bind_once(split_lines("text"), drop_boilerplate), "\n").alias(
            "clean_text"
        ),
    )


def _find_boilerplate(
    docs: DataFrame, host_hash: Column, rules: QualityRules
) -> DataFrame:
    """Return boilerplate line indices (``removed``) and their word count (``removed_words``) per affected document."""
    exploded_df = explode_parts_with_key(
        docs, split_lines(_normalise_text(col("text"))), host_hash
    )
    line = trim("text")
    n_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
    hashed_df = exploded_df.filter(line != "").select(
        *DOC_KEY,
        "host",
        "number",
        xxhash64("host", line).alias("line"),
        (n_spaces + 1).alias("words"),
    )
    lines_df = materialize(hashed_df.distinct())

    doc_freq_df = lines_df.groupBy("host", "line").agg(
        count_distinct(*DOC_KEY).alias("documents")
    )
    frequent_df = materialize(
        doc_freq_df.filter(col("documents") > rules.max_line_documents)
    )
    if rules.max_line_share:
        hosts_df = (
            select_with_key(docs, host_hash)
            .groupBy("host")
            .agg(count_distinct(*DOC_KEY).alias("host_documents"))
        )
        candidates_df = frequent_df.join(materialize(hosts_df), "host")
        frequent_df = candidates_df.filter(
            col("documents") > rules.max_line_share * col("host_documents")
        )
    return (
        lines_df.join(frequent_df, "line", "left_semi")
        .groupBy(*DOC_KEY, "host")
        .agg(
            collect_list("number").alias("removed"),
            F.sum("words").alias("removed_words"),
        )
    )


def _normalise_text(text: Column) -> Column:
    """Lowercase the text, collapse whitespace and replace each number with 0. Line breaks are preserved."""
    collapsed = regexp_replace(text, r"[\t\x0B-\r][ \t\x0B-\r]*| [ \t\x0B-\r]+", " ")
    return regexp_replace(lower(collapsed), "[0-9]+", "0")


def _count_duplicates(values: Column) -> Column:
    return (size(values) - size(array_distinct(values))).cast("long")


def _compute_word_stats(words: Column) -> Column:
    def hash_trigram(start: Column) -> Column:
        return struct(
            xxhash64(words[start], words[start + 1], words[start + 2]).alias("hash"),
            start.alias("at"),
        )

    def find_repeated_positions(trigrams: Column) -> Column:
        repeats = F.filter(
            trigrams,
            lambda x, i: x.hash.isin(
                get(trigrams, i - 1).hash, get(trigrams, i + 1).hash
            ),
        )
        return array_distinct(
            flatten(transform(repeats, lambda x: array(x.at, x.at + 1, x.at + 2)))
        )

    sorted_trigrams = sort_array(transform(index_range(size(words) - 2), hash_trigram))
    return struct(
        size(words).cast("long").alias("n_words"),
        length(concat_ws("", words)).cast("long").alias("word_chars"),
        size(bind_once(sorted_trigrams, find_repeated_positions))
        .cast("long")
        .alias("n_repeat_words"),
    )
