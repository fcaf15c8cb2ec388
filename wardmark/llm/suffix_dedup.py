"""Exact substring deduplication across a corpus, using a distributed sparse suffix array.

A *window* is a substring of the minimum duplicate length. Its *anchor* (minimizer) is the position within it
whose prefix has the smallest hash. Equal windows have their anchors at the same offset, so only the suffixes that
start at anchors (about one in 85) need sorting, each with the preceding bytes that its windows cover.

1. Count prefix hashes and discard suffixes with a unique prefix, since they cannot be part of a duplicate.
2. Range-partition the remaining suffixes into buckets using sampled boundaries. Ties are broken by document
   key, so a heavily duplicated passage is spread over many buckets instead of causing skew.
3. Sort each bucket with multikey quicksort, both forwards and backwards from the anchors. Two windows are equal
   if they fall in the same common-prefix run in both sort orders.
4. Only a bucket's first and last runs can continue into another bucket. Compare their distinct windows across
   bucket boundaries using a 128-bit digest.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    octet_length,
    struct,
    when,
    xxhash64,
)

from wardmark import tuning
from wardmark.llm.batches import chunks, concat_ranges, get_bytes_and_offsets
from wardmark.llm.documents import DOC_KEY, select_with_key, join_results
from wardmark.llm.intermediate import materialize
from wardmark.llm.string_sort import sort_strings

Batches = Iterator[pa.RecordBatch]

# Arbitrary odd constants, one per eight bytes of the hashed prefix.
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93],
    np.uint64,
)
# Anchors are computed in blocks so that the hashes fit in the CPU cache.
_WINDOWS_PER_BLOCK = 1 << 15
_POSITION_MASK = np.uint64((1 << 16) - 1)


class _Anchors(NamedTuple):
    """Anchor positions in a batch's concatenated text, with the start offsets of each one's first and last window."""

    row: np.ndarray
    place: np.ndarray
    first: np.ndarray
    last: np.ndarray
    lead: np.ndarray


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, even if they overlap or are in the same document. Matches never cross document
    boundaries. Returns, for every row, ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as ``start`` and
    exclusive ``end``, and the remaining bytes in ``kept``, which is binary because a span can end mid-character.

    Null text is treated as empty. Duplicate rows match each other, and ids may be null or non-unique. One
    bucket is created per ``bucket_bytes`` of text; if all text is duplicated, each task needs roughly twenty times
    that much memory.
    """
    if not 16 <= min_bytes <= 4096:
        raise ValueError("A repeat must be from 16 to 4096 bytes long")
    texts_df = select_with_key(docs, "doc_id", "text")
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_buckets = max(
        tuning.get_shuffle_partitions(docs.sparkSession),
        math.ceil(total_bytes / bucket_bytes),
    )

    prefixes_df = texts_df.mapInArrow(
        partial(_hash_anchor_prefixes, length=min_bytes),
        "lead long, doc long, variant int, place int",
    )
    counts_df = prefixes_df.groupBy("lead").agg(
        count("*").alias("n"), *(F.min(c).alias(c) for c in [*DOC_KEY, "place"])
    )
    unique_df = materialize(
        counts_df.filter("n = 1")
        .groupBy(*DOC_KEY)
        .agg(collect_list("place").alias("unique"))
    )

    suffixes_df = texts_df.join(unique_df, DOC_KEY, "left").mapInArrow(
        partial(_extract_candidate_suffixes, length=min_bytes),
        "suffix binary, before binary, doc long, variant int, places array<int>",
    )
    candidates_df = suffixes_df.repartitionByRange(
        num_buckets, "suffix", "before", *DOC_KEY
    ).mapInArrow(
        partial(_find_duplicate_spans, length=min_bytes),
        "doc long, variant int, start long, end long, digest binary",
    )
    # Each bucket emits a digest at most once. Confirmed spans have a null digest, so salt them by document to avoid skew.
    is_confirmed = col("digest").isNull()
    digest_count = count("*").over(
        Window.partitionBy("digest", when(is_confirmed, xxhash64(*DOC_KEY)))
    )
    duplicates_df = candidates_df.withColumn("sightings", digest_count).filter(
        is_confirmed | (col("sightings") > 1)
    )
    spans_df = duplicates_df.groupBy(*DOC_KEY).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return join_results(texts_df, spans_df).mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def _find_anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> _Anchors:
    multipliers = _HASH_MULTIPLIERS[: length // 16]
    n_candidates = length - 8 * len(multipliers) + 1
    padded = np.append(data, np.zeros(length + 8, np.uint8))
    uint64_view = np.ndarray(len(data) + length, "<u8", padded, strides=1)

    window_anchors = np.full(len(data) + 1, -1, np.int32)
    for start in range(0, len(data), _WINDOWS_PER_BLOCK):
        n_windows = min(_WINDOWS_PER_BLOCK, len(data) - start)
        block, n_positions = (
            uint64_view[start : start + n_windows + length].copy(),
            n_windows + n_candidates - 1,
        )
        hashes = sum(
            block[8 * i : 8 * i + n_positions] * multiplier
            for i, multiplier in enumerate(multipliers)
        )
        rolling_min = (hashes & ~_POSITION_MASK) | np.arange(
            n_positions, dtype=np.uint64
        )
        width = 1
        while step := min(width, n_candidates - width):
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step
        window_anchors[start : start + n_windows] = (
            rolling_min & _POSITION_MASK
        ).astype(np.int32) + start
    tail_lengths = np.minimum(np.diff(offsets), length - 1)
    window_anchors[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = -1

    run_starts = np.append(
        0, np.flatnonzero(window_anchors[1:] != window_anchors[:-1]) + 1
    )
    is_valid = window_anchors[run_starts[:-1]] >= 0
    first = run_starts[:-1][is_valid]
    last = run_starts[1:][is_valid] - 1
    positions = window_anchors[first]
    prefix_hashes = sum(
        uint64_view[positions + 8 * i] * multiplier
        for i, multiplier in enumerate(multipliers)
    )
    return _Anchors(
        np.searchsorted(offsets, first, "right") - 1,
        positions,
        first,
        last,
        prefix_hashes.view(np.int64),
    )


def _hash_anchor_prefixes(batches: Batches, length: int) -> Batches:
    """Yield the prefix hash of every suffix that starts at an anchor."""
    for batch in chunks(batches):
        data, offsets = get_bytes_and_offsets(batch["text"])
        anchors = _find_anchors(data, offsets, length)
        doc_keys = {name: batch[name].take(anchors.row) for name in DOC_KEY}
        positions = (anchors.place - offsets[anchors.row]).astype(np.int32)
        yield pa.record_batch({"lead": anchors.lead, **doc_keys, "place": positions})


def _extract_candidate_suffixes(batches: Batches, length: int) -> Batches:
    """Yield candidate suffixes and their reversed left context (``before``), both truncated to their windows.

    A suffix that recurs within a document with the same context is emitted once, with its positions in ``places``.
    """
    for batch in chunks(batches):
        data, offsets = get_bytes_and_offsets(batch["text"])
        anchors, text, doc_starts = (
            _find_anchors(data, offsets, length),
            data.tobytes(),
            offsets.tolist(),
        )
        unique_positions = (
            batch["unique"].flatten().to_numpy()
            + offsets[pc.list_parent_indices(batch["unique"]).to_numpy()]
        )
        is_candidate = ~np.isin(anchors.place, unique_positions)

        positions_by_suffix = defaultdict(list)
        for row, pos, first, last in zip(
            *(memoryview(column[is_candidate]) for column in anchors[:4])
        ):
            positions_by_suffix[
                row, text[pos : last + length], text[first:pos][::-1]
            ].append(pos - doc_starts[row])
        if positions_by_suffix:
            rows, suffixes, left_contexts = map(list, zip(*positions_by_suffix))
            yield pa.record_batch(
                {
                    "suffix": pa.array(suffixes, pa.binary()),
                    "before": pa.array(left_contexts, pa.binary()),
                    **{name: batch[name].take(rows) for name in DOC_KEY},
                    "places": pa.array(
                        positions_by_suffix.values(), pa.list_(pa.int32())
                    ),
                }
            )


def _find_duplicate_spans(batches: Batches, length: int) -> Batches:
    """Yield the spans duplicated within a bucket, then the bucket's boundary windows with their digests."""
    if not (batches := list(batches)):
        return
    bucket = pa.concat_batches(batches)
    order, forward_lcp = sort_strings(bucket["suffix"])
    bucket = bucket.take(order)
    order, backward_lcp = sort_strings(bucket["before"])
    backward_rank = np.argsort(order)

    suffix_lengths, context_lengths = (
        pc.binary_length(bucket[name]).to_numpy() for name in ("suffix", "before")
    )
    counts = pc.list_value_length(bucket["places"]).to_numpy()
    positions = bucket["places"].flatten().to_numpy()
    list_offsets = np.cumsum(counts) - counts
    is_duplicate = np.zeros((context_lengths.max() + 1, len(bucket)), bool)
    boundary_windows = []
    for offset in range(len(is_duplicate)):
        rows = np.flatnonzero(
            (context_lengths >= offset) & (suffix_lengths >= length - offset)
        )
        runs = np.cumsum(forward_lcp < length - offset)
        window_keys = (
            runs[rows] * (len(bucket) + 1)
            + np.cumsum(backward_lcp < offset)[backward_rank[rows]]
        )
        _, first_indices, group_ids = np.unique(
            window_keys, return_index=True, return_inverse=True
        )
        is_duplicate[offset, rows] = np.bincount(group_ids, counts[rows])[group_ids] > 1
        distinct = rows[first_indices]
        boundary_windows += [
            (row, offset)
            for row in distinct[
                (runs[distinct] == runs[0]) | (runs[distinct] == runs[-1])
            ]
        ]

    def build_span_batch(
        rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, digests: pa.Array
    ) -> pa.RecordBatch:
        doc_keys = {name: bucket[name].take(rows) for name in DOC_KEY}
        return pa.record_batch(
            {**doc_keys, "start": starts, "end": ends, "digest": digests}
        )

    rows, edges = np.nonzero(
        np.diff(is_duplicate.T, axis=1, prepend=False, append=False)
    )
    rows, min_offsets, max_offsets = rows[::2], edges[::2], edges[1::2] - 1
    run_ids = np.repeat(np.arange(len(rows)), counts[rows])
    anchors = positions[concat_ranges(list_offsets[rows], counts[rows])]
    run_ids, starts, ends = _merge_spans(
        run_ids, anchors - max_offsets[run_ids], anchors - min_offsets[run_ids] + length
    )
    yield build_span_batch(
        rows[run_ids], starts, ends, pa.nulls(len(run_ids), pa.binary())
    )

    def hash_window(row: int, offset: int) -> bytes:
        window = (
            left_contexts[row].as_py()[:offset][::-1]
            + suffixes[row].as_py()[: length - offset]
        )
        return blake2b(window, digest_size=16).digest()

    suffixes = bucket["suffix"]
    left_contexts = bucket["before"]
    rows, offsets = np.array(boundary_windows).T
    starts = positions[list_offsets[rows]] - offsets
    yield build_span_batch(
        rows,
        starts,
        starts + length,
        pa.array([hash_window(*window) for window in boundary_windows], pa.binary()),
    )


def _merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each group. The result is sorted by group and start."""
    group_bits = group_ids.astype(np.int64) << 32
    starts = np.sort(group_bits + starts)
    ends = np.sort(group_bits + ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return (
        starts[is_new_span] >> 32,
        starts[is_new_span] & 0xFFFFFFFF,
        ends[np.roll(is_new_span, -1)] & 0xFFFFFFFF,
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in chunks(batches):
        data, offsets = get_bytes_and_offsets(batch["text"])
        bounds = (column.to_numpy() for column in batch["spans"].flatten().flatten())
        rows, starts, ends = _merge_spans(
            pc.list_parent_indices(batch["spans"]).to_numpy(), *bounds
        )
        span_offsets = np.searchsorted(rows, np.arange(len(batch) + 1))

        kept_ranges = zip(
            np.append(0, offsets[rows] + ends),
            np.append(offsets[rows] + starts, len(data)),
        )
        kept_bytes = b"".join(data[start:end] for start, end in kept_ranges)
        kept_offsets = (
            offsets - np.append(0, np.cumsum(ends - starts))[span_offsets]
        ).astype(np.int32)
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].cast(pa.int64()),
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
                "kept": pa.Array.from_buffers(
                    pa.binary(),
                    len(batch),
                    [None, pa.py_buffer(kept_offsets), pa.py_buffer(kept_bytes)],
                ),
            }
        )
