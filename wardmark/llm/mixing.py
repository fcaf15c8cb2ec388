"""Source mixing to target weights, using weighted sampling without replacement.

Each source is allocated a word budget, which is first filled with as many full epochs as fit. For the remainder,
each document gets an exponentially distributed key divided by its quality weight, and documents are selected in
key order until the budget is met (Efraimidis and Spirakis, "Weighted random sampling with a reservoir", 2006).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    create_map,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from wardmark.llm.documents import (
    DOC_KEY,
    bind_once,
    select_with_key,
    pack_with_key,
    text_or_empty,
    extract_words,
)
from wardmark.llm.intermediate import materialize, materialize_with_metrics
from wardmark.llm.prefix_sums import with_prefix_sums

_MIN_QUALITY = 1e-9


@dataclass(frozen=True)
class MixConfig:
    """Settings for source mixing.

    ``weights`` maps sources to weights; unlisted sources get weight 0. A sequence of weights is assigned to the
    sources in code point order, nulls last, cycling if there are more sources than weights. The total word budget
    is ``budget`` times the corpus word count. Each source is capped at ``max_epochs`` epochs, and any shortfall
    is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "A mix needs weights and a budget of 0 or more, and at least one epoch"
            )


def lexical_diversity(words: Column) -> Column:
    """Compute the default quality weight: near 1 for prose of any length, and near 0 for a single repeated word."""
    return log(size(array_distinct(words)) + 2) / log(size(words) + 2)


def plan_mix(
    docs: DataFrame, mix: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Compute how many times each row of ``docs`` is sampled. Requires a ``source`` column.

    Returns ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``, ``copies``
    and ``taken`` (words sampled). Documents are never truncated: the one that crosses a target is included if at
    least half of it fits. ``quality`` is an expression over ``docs``; documents where it is null, NaN or not
    positive are sampled last.

    A null source is treated like any other source. A null or empty text has size 0 and is never sampled.
    Duplicate rows count separately, and ties between sampling keys are broken by id. The result is
    deterministic for the same rows and seed.
    """
    return _build_mix_plan(docs, mix, quality).select(
        "doc_id", "source", "size", "source_size", "target", "copies", "taken"
    )


def mix_sources(
    docs: DataFrame, mix: MixConfig, quality: Column | None = None
) -> DataFrame:
    """Return the rows sampled by ``plan_mix``, one per copy, numbered from 0 in ``epoch`` (added or replaced).

    Rows with the same id, text and source are treated as one document and share one ``epoch`` sequence.
    """
    join_keys = [*DOC_KEY, "origin"]
    copies_df = (
        _build_mix_plan(docs, mix, quality)
        .filter("copies > 0")
        .groupBy(*join_keys)
        .agg(F.sum("copies").alias("copies"))
    )
    sampled_df = (
        pack_with_key(docs, _source_key())
        .dropDuplicates(join_keys)
        .join(copies_df, join_keys)
    )
    exploded_df = sampled_df.select(
        "row", explode(sequence(lit(0), col("copies") - 1)).alias("epoch")
    )
    return exploded_df.select(
        col("row").withField("epoch", col("epoch")).alias("row")
    ).select("row.*")


def _source_key() -> Column:
    """Wrap ``source`` in a null-safe join key that sorts nulls last."""
    return struct(col("source").isNull().alias("missing"), "source").alias("origin")


def _build_mix_plan(
    docs: DataFrame, mix: MixConfig, quality: Column | None
) -> DataFrame:
    def compute_doc_stats(words: Column) -> Column:
        weight = lexical_diversity(words) if quality is None else quality.cast("double")
        weight = greatest(nanvl(weight, lit(0.0)), lit(_MIN_QUALITY))
        return struct(size(words).cast("long").alias("size"), weight.alias("quality"))

    nested_stats_df = select_with_key(
        docs,
        "doc_id",
        _source_key(),
        bind_once(extract_words(text_or_empty()), compute_doc_stats).alias("measures"),
    )
    doc_stats_df = materialize(
        nested_stats_df.select(*DOC_KEY, "doc_id", "origin", "measures.*")
    )

    uniform = (shiftrightunsigned(xxhash64(lit(mix.seed), *DOC_KEY), 12) + 0.5) / float(
        1 << 52
    )
    sampling_keys_df = doc_stats_df.withColumn(
        "draw", -log(uniform) / col("quality")
    ).join(_targets(doc_stats_df, mix), "origin")
    cumulative_df = with_prefix_sums(
        sampling_keys_df, col("rank"), ["draw", *DOC_KEY], ahead=col("size")
    )

    full_epochs = floor(try_divide("target", "source_size"))
    fits_remainder = col("ahead") + col("size") / 2 <= col(
        "target"
    ) - full_epochs * col("source_size")
    copies = when(col("size") > 0, full_epochs + fits_remainder.cast("long")).otherwise(
        0
    )
    return cumulative_df.withColumns(
        {
            "source": col("origin.source"),
            "copies": copies,
            "taken": copies * col("size"),
        }
    )


def _targets(doc_stats_df: DataFrame, mix: MixConfig) -> DataFrame:
    """Compute each source's ``rank``, ``source_size`` and ``target``. Scales to any number of sources.

    Targets are allocated by water-filling: each is the source's weight times a common level, limited to its cap.
    Sources reach their caps in order of cap / weight. Assuming that only a prefix of that order is capped gives
    a lower bound on the level, and the level is the maximum of these bounds.
    """
    sources_df = doc_stats_df.groupBy("origin").agg(F.sum("size").alias("source_size"))
    ranked_df = with_prefix_sums(sources_df, lit(0), ["origin"], rank=lit(1))
    sources_df, totals = materialize_with_metrics(
        ranked_df.withColumns(
            {
                "weight": _source_weight(mix.weights),
                "cap": col("source_size") * mix.max_epochs,
            }
        ),
        size=F.sum("source_size"),
        weight=F.sum("weight"),
    )
    weighted_df = sources_df.filter("weight > 0").withColumn(
        "full_at", col("cap") / col("weight")
    )
    cumulative_df = with_prefix_sums(
        weighted_df, lit(0), ["full_at", "rank"], capped=col("cap"), spent=col("weight")
    )
    uncapped_weight = greatest(lit(totals["weight"]) - col("spent"), "weight")
    level = cumulative_df.agg(
        F.max((mix.budget * (totals["size"] or 0) - col("capped")) / uncapped_weight)
    ).first()[0]
    target = least(col("cap").cast("double"), col("weight") * (level or 0.0))
    return sources_df.select("origin", "rank", "source_size", target.alias("target"))


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return get(
            lit([float(weight) for weight in weights]),
            (col("rank") % len(weights)).cast("int"),
        )
    entries = (
        (array(lit(source).cast("string")), lit(float(weight)))
        for source, weight in weights.items()
    )
    return coalesce(
        try_element_at(create_map(*chain(*entries)), array("origin.source")), lit(0.0)
    )
