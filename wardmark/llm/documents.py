"""Document keys and column expressions shared across operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wardmark import tuning
from wardmark.llm.intermediate import materialize, materialize_with_count

# Ids can be null or duplicated, so results are joined back to rows on both the id and a hash of the text.
DOC_KEY = ["doc", "variant"]
_BROADCAST_KEY_BYTES = 100

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def select_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select the ``DOC_KEY`` columns, followed by ``columns``. Rows with the same id and text share a key."""
    non_null_id = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    return docs.select(
        non_null_id.alias("doc"), F.hash("text").alias("variant"), *columns
    )


def pack_with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Like ``select_with_key``, but also pack the input row into a ``row`` struct to avoid column name collisions."""
    return select_with_key(docs, struct("*").alias("row"), *columns)


def explode_parts_with_key(
    docs: DataFrame, parts: Column, *columns: Column
) -> DataFrame:
    """Like ``select_with_key``, but explode ``parts`` into rows with a zero-based ``number`` and their own ``text``."""
    # Compute the key first. In the same select as the generator, it would be recomputed for every part.
    keyed_docs = select_with_key(docs, *columns, "text")
    return keyed_docs.select(
        *keyed_docs.columns[:-1], posexplode(parts).alias("number", "text")
    )


def join_results(df: DataFrame, results: DataFrame, *extra_keys: str) -> DataFrame:
    """Left join ``results`` to ``df`` on ``DOC_KEY`` and any ``extra_keys``.

    Materializing the results makes both sides of the join read directly from a shuffle, which lets Spark's skew
    join optimization split a heavily duplicated row across several tasks.
    """
    return df.join(materialize(results), [*DOC_KEY, *extra_keys], "left")


def select_filter_keys(df: DataFrame) -> DataFrame:
    """Return the distinct keys of ``df`` for filtering documents, broadcast if they fit to avoid shuffling text."""
    keys, count = materialize_with_count(df.select(*DOC_KEY).distinct())
    return (
        broadcast(keys)
        if count * _BROADCAST_KEY_BYTES <= tuning.BROADCAST_BYTES.get(df.sparkSession)
        else keys
    )


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def extract_words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def split_lines(text: Column | str) -> Column:
    return split(text, "\n")


def has_word(text: Column) -> Column:
    """Check for a word. Text that sorts at or after ``!`` starts with one, so most lines skip the regex."""
    return (text >= "!") | text.rlike(WORD_PATTERN)


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    An expression used inside a lambda is otherwise re-evaluated for every element. Moving it to a separate
    column does not prevent this, since the optimizer may inline the column.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def with_columns_computed_once(df: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once, no matter how often they are referenced.

    The columns are produced by a generator, which the optimizer does not inline. Expressions with lambdas are
    interpreted, so this also lets downstream expressions use code generation.
    """
    return df.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )
