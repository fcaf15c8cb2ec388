"""URL allowlist and blocklist filtering, using a trie keyed by reversed host labels and path segments."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    length,
    lit,
    octet_length,
    pandas_udf,
    regexp_count,
    regexp_extract,
    size,
    split,
    startswith,
    struct,
    transform,
    translate,
)

from wardmark import tuning
from wardmark.llm.documents import bind_once
from wardmark.llm.intermediate import materialize, materialize_with_metrics

RULE_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_BYTES_PER_NODE = 300

# A trie node is a dict mapping a host label or path segment to its child. These sentinel keys hold the path
# subtrie and the rules by final segment; they are integers so they cannot collide with a label or segment.
_PATHS, _ENDINGS = 0, 1


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Match each row's ``url`` against the rules, adding or replacing ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` must follow ``RULE_SCHEMA``. A rule matches its host and all subdomains when its path is a prefix of
    the URL's path. The longest match by combined host and path length wins, and block takes precedence over
    allow on ties. If no rule matches, ``rule`` is null and the verdict is ``default``.

    The host is everything between ``://`` and the path, ASCII-lowercased. A URL that is null or has no ``://``
    gets an empty host and path. Duplicate rows are preserved. A rule without a host is ignored, a rule without
    a path matches every path, and a verdict other than allow or block raises ``ValueError``.

    If the trie's estimated size is within the broadcast limit, it is broadcast and the pages are not shuffled.
    Larger rule sets fall back to a join on host suffixes, which gives the same result.
    """
    entries, metrics = materialize_with_metrics(
        rules.where("host != ''").select(
            _ascii_lower(col("host")).alias("host"),
            coalesce("path", lit("")).alias("path"),
            "verdict",
        ),
        size=F.sum(_estimate_trie_bytes(concat("host", "path"))),
        invalid=count_if(~coalesce("verdict", lit("")).isin(*VERDICTS)),
    )
    if metrics["invalid"] or default not in VERDICTS:
        raise ValueError("A verdict must be allow or block")

    url = coalesce("url", lit(""))
    parsed = pages.select(
        struct("*").alias("row"),
        _ascii_lower(regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
        regexp_extract(url, _URL_PATTERN, 2).alias("path"),
    )
    can_broadcast = (metrics["size"] or 0) <= tuning.BROADCAST_BYTES.get(
        pages.sparkSession
    )
    matched_df = (_match_by_trie if can_broadcast else _match_by_join)(parsed, entries)

    added_cols = {
        "host": col("host"),
        "path": col("path"),
        "rule": col("match.rule"),
        "verdict": coalesce("match.verdict", lit(default)),
    }
    passthrough_cols = {
        name: col("row")[name]
        for name in pages.columns
        if name.lower() not in added_cols
    }
    return matched_df.select(
        *(
            column.alias(name)
            for name, column in (passthrough_cols | added_cols).items()
        )
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _estimate_trie_bytes(rule: Column) -> Column:
    """Estimate an upper bound on the bytes that a rule adds to the trie."""
    return (regexp_count(rule, lit("[./]")) + 3) * _BYTES_PER_NODE + 2 * octet_length(
        rule
    )


def _match_by_trie(parsed: DataFrame, entries: DataFrame) -> DataFrame:
    broadcast_trie = parsed.sparkSession.sparkContext.broadcast(
        _build_trie(entries.collect())
    )

    @pandas_udf("rule string, verdict string")
    def match_urls(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        best_matches = (
            max(
                _find_matching_rules(broadcast_trie.value, *url),
                default=(0, None, None),
            )
            for url in zip(hosts, paths)
        )
        return pd.DataFrame(
            [(rule, verdict) for _, verdict, rule in best_matches],
            columns=["rule", "verdict"],
            dtype=object,
        )

    return parsed.withColumn("match", match_urls("host", "path"))


def _build_trie(entries: Iterable[tuple[str, str, str]]) -> dict:
    root: dict = {}
    for host, path, verdict in entries:
        *segments, last_segment = path.split("/")
        node = root
        for key in (*reversed(host.split(".")), _PATHS, *segments, _ENDINGS):
            node = node.setdefault(key, {})
        node[last_segment] = max(
            node.get(last_segment, ()), (len(host + path), verdict, host + path)
        )
    return root


def _find_matching_rules(
    node: dict, host: str, path: str
) -> Iterator[tuple[int, str, str]]:
    """Yield the length, verdict and text of every matching rule. A rule's path may end mid-segment."""
    segments = path.split("/")
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            return
        path_node = node.get(_PATHS)
        for segment in segments:
            if path_node is None:
                break
            rules = path_node.get(_ENDINGS, {})
            candidates = (
                rules
                if len(rules) <= len(segment)
                else (segment[:end] for end in range(len(segment) + 1))
            )
            yield from (
                rules[prefix]
                for prefix in candidates
                if prefix in rules and segment.startswith(prefix)
            )
            path_node = path_node.get(segment)


def _match_by_join(parsed: DataFrame, entries: DataFrame) -> DataFrame:
    def build_host_suffixes(labels: Column) -> Column:
        return transform(
            labels, lambda _, i: array_join(F.slice(labels, i + 1, size(labels)), ".")
        )

    distinct_urls_df = parsed.select("host", "path").distinct()
    rule = concat("suffix", "prefix")
    best_matches_df = (
        distinct_urls_df.withColumn(
            "suffix", explode(bind_once(split("host", r"\."), build_host_suffixes))
        )
        .join(entries.toDF("suffix", "prefix", "verdict"), "suffix")
        .where(startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(F.max(struct(length(rule), "verdict", rule.alias("rule"))).alias("match"))
    )
    return parsed.join(materialize(best_matches_df), ["host", "path"], "left")
