"""Multikey quicksort (Bentley and Sedgewick, "Fast algorithms for sorting and searching strings", 1997).

Each key is eight bytes, and partitioning is vectorised across all unsorted ranges.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from wardmark.llm.batches import concat_ranges, get_bytes_and_offsets


def sort_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order of short byte strings and each one's longest common prefix (LCP) length with its predecessor."""
    data, offsets = get_bytes_and_offsets(strings)
    lengths = np.diff(offsets)
    width = (lengths.max(initial=0) // 8 + 1) * 8
    padded = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        offsets[:-1]
    ]
    padded *= np.arange(width) < lengths[:, None]

    # Break ties by length, so a string sorts before the same string with trailing zero bytes.
    order = _multikey_quicksort(
        np.column_stack(
            [padded.view(">u8").astype(np.uint64), lengths.astype(np.uint64)]
        )
    )
    padded, lengths = padded[order], lengths[order]
    mismatches = padded[1:] != padded[:-1]
    mismatches[:, -1] = True
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = np.minimum(
        mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
    )
    return order, lcp


def _multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Argsort rows by three-way partitioning each range on one key; the equal partition advances to the next key."""
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while (is_active := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        positions = concat_ranges(starts, sizes)
        range_ids = np.repeat(np.arange(len(sizes)), sizes)
        rows = order[positions]
        values = keys[rows, depths[range_ids]]
        pivots = keys[order[starts + rng.integers(sizes)], depths][range_ids]
        partition_ids = 3 * range_ids + (values >= pivots) + (values > pivots)
        order[positions] = rows[np.argsort(partition_ids, kind="stable")]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(
            -1, 3
        )
        starts = (
            starts[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes
        ).ravel()
        sizes = partition_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order
