"""Detect license notices with an exact set-similarity join, using only DataFrame functions.

Text blocks and templates are represented as sets of word bigrams; with unigrams, any long block would contain
any notice. Tokens on both sides are sorted by the number of corpus blocks they occur in, rarest first.
A block that contains enough of a template must then share a token with it in both prefixes, so only the prefixes
are joined. Length and positional filters prune further, and the remaining candidates are verified exactly
(Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    array_union,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    greatest,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from wardmark import tuning
from wardmark.llm.documents import (
    DOC_KEY,
    bind_once,
    select_with_key,
    explode_parts_with_key,
    index_range,
    text_or_empty,
    join_results,
    extract_words,
)
from wardmark.llm.intermediate import materialize, materialize_with_metrics
from wardmark.llm.license_notices import NOTICE_TEMPLATES, LICENSE_PHRASES

PARAGRAPH_BREAK = r"\n[ \t\r]*\n"

# Words are delimited by non-alphanumeric ASCII characters. These are listed individually because Java's regex
# engine uses a lookup table for such a list, but tests ranges through a chain of calls, which is many times slower.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_TOKEN_BYTES = 100
_FLOAT_TOLERANCE = 1e-9


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICE_TEMPLATES,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    threshold: float = 0.8,
    block_break: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Label each document with the licenses it mentions by name or contains a notice for.

    ``templates`` are (label, text) pairs. Documents are split into blocks on the ``block_break`` regex, and a block
    matches a template if it contains at least ``threshold`` of the template's tokens. ``phrases`` maps license
    names to labels. Case and ASCII punctuation are ignored.

    Returns ``doc_id``; ``n_words``; ``mentions``, each with the phrase's zero-based ``word`` offset and its
    ``label``; ``notices``, each with its ``block``, ``label`` and ``containment``; the distinct ``labels``; and
    ``score``, the maximum containment, or 0 if there are no notices. All arrays are sorted.

    Null text is treated as empty. Duplicate rows get the same result, and ids may be null. Tied templates are
    all reported. Templates with fewer than two words never match.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be in (0, 1]")
    doc_notices = (
        _match_notice_templates(docs, templates, threshold, block_break)
        .groupBy(*DOC_KEY)
        .agg(
            sort_array(collect_list(struct("block", "label", "containment"))).alias(
                "notices"
            )
        )
    )
    n_words = size(extract_words(text_or_empty(), _WORD_PATTERN)).cast("long")
    doc_mentions = select_with_key(
        docs,
        "doc_id",
        n_words.alias("n_words"),
        _find_license_mentions(phrases).alias("mentions"),
    )
    notices = coalesce("notices", array().cast(doc_notices.schema["notices"].dataType))
    return join_results(doc_mentions, doc_notices).select(
        "doc_id",
        "n_words",
        "mentions",
        notices.alias("notices"),
        sort_array(array_union("mentions.label", notices["label"])).alias("labels"),
        coalesce(array_max(notices["containment"]), lit(0.0)).alias("score"),
    )


def _find_license_mentions(phrases: Mapping[str, str]) -> Column:
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    tokenized_phrases = [
        (re.findall(_WORD_PATTERN, phrase.translate(lowercase_table)), label)
        for phrase, label in phrases.items()
    ]
    tokenized_phrases = [
        (phrase, label) for phrase, label in tokenized_phrases if phrase
    ]
    empty_array = array().cast("array<struct<word: bigint, label: string>>")

    def find_phrase(words: Column, phrase: list[str], label: str) -> Column:
        starts = F.filter(
            index_range(size(words)),
            lambda pos: (words[pos] == phrase[0])
            & (F.slice(words, pos + 1, len(phrase)) == lit(phrase)),
        )
        return transform(
            starts,
            lambda pos: struct(
                pos.cast("long").alias("word"), lit(label).alias("label")
            ),
        )

    words = extract_words(
        translate("text", string.ascii_uppercase, string.ascii_lowercase), _WORD_PATTERN
    )
    mentions = bind_once(
        words,
        lambda bound: sort_array(
            concat(
                empty_array,
                *(find_phrase(bound, *entry) for entry in tokenized_phrases),
            )
        ),
    )
    prefilter_pattern = "|".join(
        sorted({phrase[-1] for phrase, _ in tokenized_phrases})
    )
    return when(col("text").rlike(f"(?i){prefilter_pattern}"), mentions).otherwise(
        empty_array
    )


def _explode_tokens(df: DataFrame) -> DataFrame:
    """Replace ``text`` with one row per ``token`` (a hashed word bigram), keeping duplicates."""
    other_columns = [name for name in df.columns if name != "text"]
    tokenized = df.select(
        *other_columns, extract_words(lower("text"), _WORD_PATTERN).alias("words")
    )
    bigram_starts = tokenized.select(
        "*", explode(index_range(size("words") - 1)).alias("at")
    )
    return bigram_starts.select(
        *other_columns, expr("xxhash64(words[at], words[at + 1])").alias("token")
    )


def _match_notice_templates(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]],
    threshold: float,
    block_break: str,
) -> DataFrame:
    """Return the maximum template ``containment`` per ``block`` and ``label``, where it meets the threshold."""
    spark = docs.sparkSession
    template_rows = array(*(struct(lit(label), lit(text)) for label, text in templates))
    template_rows = spark.range(0, 1, 1, 1).select(
        posexplode(template_rows.cast("array<struct<label: string, text: string>>"))
    )
    template_tokens, token_metrics = materialize_with_metrics(
        _explode_tokens(
            template_rows.select(col("pos").alias("template"), "col.*")
        ).distinct(),
        count=count("*"),
    )

    def maybe_broadcast(df: DataFrame) -> DataFrame:
        """Broadcast ``df`` if it fits. It must have no more entries than there are template tokens."""
        return (
            broadcast(df)
            if token_metrics["count"] * _TOKEN_BYTES
            <= tuning.BROADCAST_BYTES.get(spark)
            else df
        )

    # Tokens that appear in no template cannot contribute to an overlap, so filter them out during the scan.
    blocks = explode_parts_with_key(docs, split("text", block_break)).withColumnRenamed(
        "number", "block"
    )
    vocabulary = template_tokens.select("token").distinct()
    block_tokens = materialize(
        _explode_tokens(blocks)
        .join(maybe_broadcast(vocabulary), "token", "left_semi")
        .distinct()
    )
    frequencies = materialize(
        block_tokens.select("token").union(vocabulary).groupBy("token").count()
    )

    def collect_sorted_tokens(
        tokens: DataFrame, output_column: str, *group_keys: str
    ) -> DataFrame:
        rarest_first = sort_array(collect_list(struct("count", "token")))["token"]
        return (
            tokens.join(maybe_broadcast(frequencies), "token")
            .groupBy(*group_keys)
            .agg(rarest_first.alias(output_column))
        )

    required_overlap = greatest(
        lit(1), ceil(size("wanted") * threshold - _FLOAT_TOLERANCE)
    ).cast("int")
    template_sets, overlap_metrics = materialize_with_metrics(
        collect_sorted_tokens(
            template_tokens, "wanted", "template", "label"
        ).withColumn("needed", required_overlap),
        least=F.min("needed"),
    )
    min_overlap = lit(overlap_metrics["least"] or 1)

    def prefix(tokens_column: str, overlap: Column) -> Column:
        return F.slice(tokens_column, 1, size(tokens_column) - overlap + 1)

    prefix_index = template_sets.select(
        "template", "needed", explode(prefix("wanted", col("needed"))).alias("token")
    )
    eligible_blocks = collect_sorted_tokens(
        block_tokens, "held", *DOC_KEY, "block"
    ).filter(size("held") >= min_overlap)
    candidates = (
        eligible_blocks.select(
            "*", posexplode(prefix("held", min_overlap)).alias("position", "token")
        )
        .join(maybe_broadcast(prefix_index), "token")
        .filter(size("held") - col("position") >= col("needed"))
        .select(*DOC_KEY, "block", "held", "template")
        .distinct()
    )
    overlap = size(array_intersect("held", "wanted"))
    return (
        candidates.join(maybe_broadcast(template_sets), "template")
        .filter(overlap >= col("needed"))
        .groupBy(*DOC_KEY, "block", "label")
        .agg(F.max(overlap / size("wanted")).alias("containment"))
    )
