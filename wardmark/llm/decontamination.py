"""Finding benchmark items in documents, with DataFrame functions alone.

Every shingle of every text is looked up in an index of the items' shingles. A passage is scored by the shingles
that it shares with an item, so these hits are all that is needed, and no match is missed wherever its edits lie.
Each hit is also compared with the long runs of the item's words that start with its shingle, which finds quotations.

The index goes to the documents, so only the shingles that hit are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    isnotnull,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wardmark import tuning
from wardmark.llm.documents import (
    DOC_KEY,
    select_filter_keys,
    select_with_key,
    pack_with_key,
    index_range,
    text_or_empty,
    with_columns_computed_once,
    join_results,
    extract_words,
)
from wardmark.llm.intermediate import materialize, materialize_with_metrics

_WORD_PATTERN = r"[\p{L}\p{N}]+"
_INDEX_ROW_BYTES = 100
_ITEM_COLUMNS = ["item", "item_id", "item_weight", "passage_words"]


@dataclass(frozen=True)
class MatchConfig:
    """When a passage counts as an item.

    Words are runs of letters and digits, in lower case. A shingle of ``shingle_words`` words weighs its length
    in characters, so runs of short, common words count least. A passage matches if it holds ``threshold`` of
    the weight of the item's distinct shingles. To leave room for insertions, it may be longer than the item by
    ``1 - threshold`` of the item's words at either end.

    A text also matches if it quotes ``quote_words`` consecutive words of an item, however small a part that is.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    quote_words: int = 13

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and a shingle must have at least one word"
            )
        if self.quote_words < self.shingle_words:
            raise ValueError("A quotation must have at least the words of a shingle")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Search every row for the items of ``benchmark``, which has ``item_id`` and ``text``.

    Returns ``doc_id``, ``contaminated`` and ``matches``: for each item found, in order of id, its ``item_id``,
    its best ``similarity`` and the ``word`` of the text, from 0, at which that passage starts. The similarity
    is to the whole item, so it can be below the threshold where only a part is quoted.

    Null and empty texts match nothing, and neither do items of fewer words than a shingle. Null ids are
    reported as null. Repeated documents get the same result, and items that share an id are listed once.
    """
    found = (
        _find_best_matches(docs, benchmark, matching)
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(collect_list(struct("item_id", "similarity", "word"))).alias(
                "matches"
            )
        )
    )
    none = array().cast(found.schema["matches"].dataType)
    return join_results(select_with_key(docs, "doc_id"), found).select(
        "doc_id",
        isnotnull("matches").alias("contaminated"),
        coalesce("matches", none).alias("matches"),
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The rows of ``docs`` in which ``find_contamination`` finds nothing."""
    return (
        pack_with_key(docs)
        .join(
            select_filter_keys(_find_best_matches(docs, benchmark, matching)),
            DOC_KEY,
            "left_anti",
        )
        .select("row.*")
    )


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    """The best match of each item in each document. An index too large to broadcast is applied in parts."""
    words = extract_words(lower(text_or_empty()), _WORD_PATTERN).alias("words")
    row_bytes = octet_length(concat_ws(" ", "shingle", "quotes")) + _INDEX_ROW_BYTES
    index, measured = materialize_with_metrics(
        _build_shingle_index(benchmark.select("item_id", words), matching),
        size=F.sum(row_bytes),
    )
    parts = math.ceil(
        (measured["size"] or 1)
        / max(tuning.BROADCAST_BYTES.get(docs.sparkSession), 1 << 16)
    )

    windows = _explode_shingles(select_with_key(docs, words), matching)
    shares = (
        index.filter(pmod(F.hash("item"), lit(parts)) == part) for part in range(parts)
    )
    found = [
        materialize(
            _verify_candidates(_find_candidates(windows, share, matching), matching)
        )
        for share in shares
    ]
    first_best = min_by("word", struct(-col("similarity"), "word"))
    return (
        reduce(DataFrame.union, found)
        .groupBy(*DOC_KEY, "item_id")
        .agg(F.max("similarity").alias("similarity"), first_best.alias("word"))
    )


def _slice_phrase(start: Column, size: int) -> Column:
    return concat_ws(" ", F.slice("words", start + 1, size))


def _shingle_starts(matching: MatchConfig) -> Column:
    return index_range(F.size("words") - matching.shingle_words + 1)


def _shingle_weight(shingles: Column) -> Column:
    return F.length(concat_ws("", array_distinct(shingles)))


def _explode_shingles(rows: DataFrame, matching: MatchConfig) -> DataFrame:
    """A row for each shingle of ``words``, with its ``start`` and its ``hash``.

    Select ``words`` away before grouping these rows. An aggregate that names it gets a copy of the whole text
    with every row, and all copies of one text are in memory at once.
    """
    words = (
        col("words")[col("start") + step] for step in range(matching.shingle_words)
    )
    return rows.withColumn("start", explode(_shingle_starts(matching))).withColumn(
        "hash", xxhash64(*words)
    )


def _build_shingle_index(items: DataFrame, matching: MatchConfig) -> DataFrame:
    """A row for each distinct ``shingle`` of each ``item``, with the ``quotes`` that start with it."""
    shingles = transform(
        _shingle_starts(matching),
        lambda start: _slice_phrase(start, matching.shingle_words),
    )
    slack = ceil(F.size("words") * (1 - matching.threshold)).cast("int")
    items = items.filter(F.size("words") >= matching.shingle_words).distinct()
    items = items.withColumns(
        {
            "item": monotonically_increasing_id(),
            "item_weight": _shingle_weight(shingles),
            "passage_words": F.size("words") + 2 * slack,
        }
    )
    start = col("start")
    shingle = _slice_phrase(start, matching.shingle_words).alias("shingle")
    quote = when(
        start + matching.quote_words <= F.size("words"),
        _slice_phrase(start, matching.quote_words),
    )
    entries = _explode_shingles(materialize(items), matching).select(
        *_ITEM_COLUMNS, "hash", shingle, quote.alias("quote")
    )
    return entries.groupBy(*_ITEM_COLUMNS, "hash", "shingle").agg(
        collect_set("quote").alias("quotes")
    )


def _find_candidates(
    windows: DataFrame, index: DataFrame, matching: MatchConfig
) -> DataFrame:
    """The ``hits`` of each item's shingles in each document, in the text's order, and whether it is ``quoted``."""
    quoted = array_contains("quotes", _slice_phrase(col("start"), matching.quote_words))
    return (
        windows.join(broadcast(index), "hash")
        # Written as an equality, this would become a join key, and a string would be built for every window.
        .filter(
            array_contains(
                array("shingle"), _slice_phrase(col("start"), matching.shingle_words)
            )
        )
        .select(
            *DOC_KEY,
            *_ITEM_COLUMNS,
            struct("start", "shingle").alias("hit"),
            quoted.alias("quoted"),
        )
        .groupBy(*DOC_KEY, *_ITEM_COLUMNS)
        .agg(
            sort_array(collect_set("hit")).alias("hits"),
            bool_or("quoted").alias("quoted"),
        )
    )


def _verify_candidates(candidates: DataFrame, matching: MatchConfig) -> DataFrame:
    """The candidates that match, each with its best passage. Only passages that start at a hit need a score."""
    hits = col("hits")
    length = col("passage_words")

    def similarity(held: Column) -> Column:
        return _shingle_weight(held["shingle"]) / col("item_weight")

    def scored(first: Column, place: Column) -> Column:
        last_start = first["start"] + length - matching.shingle_words
        held = F.filter(
            F.slice(hits, place + 1, length), lambda hit: hit["start"] <= last_start
        )
        return struct(
            similarity(held).alias("similarity"), (-first["start"]).alias("earliness")
        )

    def matches(score: Column) -> Column:
        return col("quoted") | (score >= matching.threshold)

    passages = with_columns_computed_once(
        candidates.filter(matches(similarity(hits))),
        best=array_max(transform(hits, scored)),
    )
    return passages.filter(matches(col("best.similarity"))).select(
        *DOC_KEY, "item_id", (-col("best.earliness")).alias("word"), "best.similarity"
    )
