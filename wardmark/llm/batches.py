"""Array helpers for the operators that work on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 4 << 20


class TokenizedBatch(NamedTuple):
    """The words of several texts, in order. Word ``i`` is ``distinct[ids[i]]`` and stands in text ``rows[i]``."""

    distinct: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    per_text: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """For each text, the sum over its words of a value given per distinct word."""
        return np.bincount(self.rows, values[self.ids], len(self.per_text)).astype(
            np.float64
        )


def chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = _CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows into about ``size`` bytes of ``column``, which bounds a task's working arrays."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        cuts = np.flatnonzero(np.diff(ends // size)) + 1
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise([0, *cuts, len(batch)])
            if end > start
        )


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Lower-case A-Z and split at ASCII white space. A null text has no words."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    parts = lists.flatten()
    is_word = pc.greater(pc.binary_length(parts), 0)
    words = parts.filter(is_word).dictionary_encode()
    rows = pc.list_parent_indices(lists).filter(is_word).to_numpy()
    return TokenizedBatch(
        words.dictionary,
        words.indices.to_numpy(),
        rows,
        np.bincount(rows, minlength=len(texts)),
    )


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the offset of each string followed by their total length."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        strings.offset : strings.offset + len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each start and length, end to end."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values, one to one."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(32))
