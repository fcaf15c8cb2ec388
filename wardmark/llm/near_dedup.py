"""Near-duplicate document detection, using an inverted-index join on MinHash signature coordinates.

1. Documents with the same set of word shingles are collapsed into one node.
2. Each node is added to a posting list for every (coordinate, value) pair of its signature. Similar sets collide
   in at least a known number t of these lists, so prefix filtering can skip a node's t - 1 longest lists and still
   find all its matches in the rest. Boilerplate, which produces long lists, therefore generates no candidates.
3. Prefix lists with the same hub (representative node) are merged into one candidate group, so each text is
   shuffled once for all of them.
4. Within a candidate group, collisions are counted over all coordinates, including skipped ones. Pairs with at
   least t are verified on their full shingle sets unless already connected. Only a spanning forest is emitted.
5. A group too large for one task is split into blocks that each contain the hub. Nodes still not connected to the
   hub are then compared against every block, so no edge is lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wardmark.llm.batches import chunks, concat_ranges, mix_bits, split_words
from wardmark.llm.documents import (
    DOC_KEY,
    select_filter_keys,
    select_with_key,
    pack_with_key,
)
from wardmark.llm.intermediate import (
    materialize,
    materialize_with_metrics,
    with_group_totals,
)
from wardmark.llm.union_find import union_find, with_root

_SHINGLES_PER_STEP = 2048
# Fixed per-document overhead added to its shingle count, which bounds the number of short documents in a block.
_DOCUMENT_WEIGHT = 500
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NearDedupConfig:
    """Settings for near-duplicate detection.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``.

    A pair exactly at the threshold is missed with probability at most ``miss_probability``, and more similar pairs
    far less often. Pairs below the threshold never match. A task compares about ``block_shingles`` shingles at a time.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 64
    miss_probability: float = 1e-6
    block_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.coordinates, self.block_shingles) < 1
        ):
            raise ValueError("The threshold must be in (0, 1], and the sizes positive")
        if not self.min_collisions:
            raise ValueError("So low a threshold needs more coordinates")

    @property
    def min_collisions(self) -> int:
        n, p = self.coordinates, self.threshold
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_probability for probability in binomial_cdf)

    @property
    def multipliers(self) -> np.ndarray:
        """One odd multiplier per MinHash coordinate, used to permute the shingle hashes."""
        return mix_bits(
            mix_bits(np.arange(1, self.coordinates + 1, dtype=np.uint64))
        ) | np.uint64(1)


def find_near_duplicates(
    docs: DataFrame, resemblance: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Cluster documents into connected components of near duplicates.

    Text is tokenized by splitting on ASCII whitespace and lowercasing A-Z. A text shorter than one shingle is
    treated as a single shingle. A text that is null or has no words matches nothing.

    Returns, for every row, ``doc_id``, ``n_shingles``, ``component_id`` (the component's minimum id) and ``kept``
    (whether the two ids are equal). Duplicate rows get the same result. Null ids sort last, so ``component_id``
    is null only if every id in the component is null. Sharing an id does not make two texts match.
    """
    return _with_canonical_doc(docs, resemblance).select(
        "doc_id",
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        col("doc_id").eqNullSafe(col("first.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep exactly one row per component: the one with the minimum id, breaking ties by a hash of the text."""
    canonical_df = _with_canonical_doc(docs, resemblance).where(
        "doc = first.doc AND variant = first.variant"
    )
    return (
        pack_with_key(docs)
        .dropDuplicates(DOC_KEY)
        .join(canonical_df, DOC_KEY, "left_semi")
        .select("row.*")
    )


def _with_canonical_doc(docs: DataFrame, resemblance: NearDedupConfig) -> DataFrame:
    """Return each row's key, id and ``n_shingles``, with the key and id of its canonical document in ``first``."""
    signatures_df = select_with_key(
        docs, col("doc_id").cast("long"), "text"
    ).mapInArrow(
        partial(_minhash_batches, resemblance=resemblance),
        "doc long, variant int, doc_id long, n_shingles long, digest binary, signature array<long>",
    )
    indexed_df = materialize(
        signatures_df.withColumn("node", monotonically_increasing_id())
    )
    doc_sort_key = struct(isnull("doc_id").alias("nameless"), *DOC_KEY, "doc_id")
    grouped_by_digest = indexed_df.where("n_shingles > 0").groupBy("digest")
    distinct_sets_df = materialize(
        grouped_by_digest.agg(
            F.min("node").alias("node"), F.min(doc_sort_key).alias("own")
        )
    )
    nodes_df = materialize(indexed_df.join(distinct_sets_df, "node", "left_semi"))

    members_df = _build_candidate_groups(nodes_df, resemblance)
    # Only candidate group members are compared, so fetch their texts once and avoid shuffling the rest of the corpus.
    texts_df = materialize(
        select_with_key(docs, "text")
        .dropDuplicates(DOC_KEY)
        .join(select_filter_keys(members_df), DOC_KEY, "left_semi")
    )
    forest_df = _build_union_find_forest(members_df, texts_df, resemblance)
    canonical_df = with_group_totals(
        materialize(with_root(distinct_sets_df, "node", forest_df)),
        ["node"],
        first=F.min("own"),
    )
    joined_df = indexed_df.join(
        canonical_df.select("digest", "first"), "digest", "left"
    )
    return joined_df.select(
        *DOC_KEY, "doc_id", "n_shingles", coalesce("first", doc_sort_key).alias("first")
    )


def _build_candidate_groups(
    nodes_df: DataFrame, resemblance: NearDedupConfig
) -> DataFrame:
    """Assign nodes to candidate groups keyed by ``hub``. Any two nodes with enough collisions share a hub."""
    postings_df = nodes_df.select("node", posexplode("signature")).select(
        "node", xxhash64("pos", "col").alias("list")
    )
    list_lengths_df = materialize(
        postings_df.groupBy("list").agg(count("*").alias("length")).where("length > 1")
    )
    n_skipped = resemblance.min_collisions - 1
    prefixes_df = materialize(
        postings_df.join(list_lengths_df.hint("shuffle_hash"), "list")
        .groupBy("node")
        .agg(
            F.sum("length").alias("company"),
            sort_array(collect_list(struct("length", "list"))).alias("lists"),
        )
        .where(size("lists") > n_skipped)
        .select(
            "node",
            "company",
            explode(F.slice("lists.list", 1, size("lists") - n_skipped)).alias("list"),
        )
    )
    with_hubs_df = with_group_totals(
        prefixes_df,
        ["list"],
        hub=max_by("node", struct("company", "node")),
        length=count("*"),
    )
    node_weights_df = nodes_df.select(
        "node", *DOC_KEY, (col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    )
    return materialize(
        with_hubs_df.where("length > 1")
        .select("hub", "node")
        .distinct()
        .join(node_weights_df, "node")
    )


def _build_union_find_forest(
    members_df: DataFrame, texts_df: DataFrame, resemblance: NearDedupConfig
) -> DataFrame:
    """Build the union-find forest of all matches within candidate groups.

    Work is split into tiles. Each tile holds one ``block`` of a hub's members, plus either the hub itself or one
    ``batch`` of the members that the first pass did not connect to the hub.
    """
    multipliers = resemblance.multipliers
    min_collisions = resemblance.min_collisions

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_links(tile, resemblance, multipliers, min_collisions)

    def find_edges(tiles_df: DataFrame) -> DataFrame:
        grouped = (
            tiles_df.join(texts_df, DOC_KEY)
            .drop(*DOC_KEY)
            .groupBy("hub", "block", "batch")
        )
        return grouped.applyInArrow(find_tile_edges, "a long, b long")

    def hash_to_bucket(count_col: str) -> Column:
        return array(pmod(xxhash64("node"), col(count_col)))

    def list_all_buckets(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    def assign_tiles(
        df: DataFrame,
        block_ids: Column,
        batch_ids: Column,
        node_col: str,
        probe_order: Column,
    ) -> DataFrame:
        df = df.withColumn("block", explode(block_ids)).withColumn(
            "batch", explode(batch_ids)
        )
        return df.select(
            "hub",
            "block",
            "batch",
            *DOC_KEY,
            col(node_col).alias("node"),
            probe_order.alias("turn"),
        )

    n_buckets = least(count("*"), ceil(F.sum("weight") / resemblance.block_shingles))
    members_df, metrics = materialize_with_metrics(
        with_group_totals(members_df, ["hub"], blocks=n_buckets), most=F.max("blocks")
    )
    is_hub = col("node") == col("hub")
    block_ids = when(is_hub, list_all_buckets("blocks")).otherwise(
        hash_to_bucket("blocks")
    )
    forest_df = union_find(
        find_edges(
            assign_tiles(members_df, block_ids, lit([0]), "node", (~is_hub).cast("int"))
        )
    )
    if (metrics["most"] or 0) <= 1:
        return forest_df

    large_groups_df = materialize(
        with_root(
            with_root(members_df.where("blocks > 1"), "node", forest_df, "root"),
            "hub",
            forest_df,
            "hub_root",
        )
    )
    unmatched_df = large_groups_df.where("root != hub_root")
    batch_counts_df = materialize(
        unmatched_df.groupBy("hub").agg(n_buckets.alias("batches"))
    )
    probes_df = assign_tiles(
        unmatched_df.join(batch_counts_df, "hub"),
        list_all_buckets("blocks"),
        hash_to_bucket("batches"),
        "root",
        lit(1),
    )
    candidates_df = assign_tiles(
        large_groups_df.join(batch_counts_df, "hub"),
        hash_to_bucket("blocks"),
        list_all_buckets("batches"),
        "root",
        lit(None),
    )
    return union_find(forest_df.union(find_edges(probes_df.union(candidates_df))))


def _build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = split_words(texts)
    word_hashes = pd.util.hash_array(
        words.distinct.to_numpy(zero_copy_only=False), categorize=False
    )[words.ids]
    shingle_sets = []
    for doc_hashes in np.split(word_hashes, np.cumsum(words.per_text)[:-1]):
        shingles = doc_hashes[: max(1, len(doc_hashes) - shingle_words + 1)]
        for offset in range(1, min(shingle_words, len(doc_hashes))):
            shingles = mix_bits(shingles) + doc_hashes[offset : offset + len(shingles)]
        shingles = np.sort(shingles)
        shingle_sets.append(
            np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )
    return shingle_sets


def _compute_minhash_signatures(
    shingle_sets: list[np.ndarray], multipliers: np.ndarray
) -> np.ndarray:
    signatures = np.full((len(shingle_sets), len(multipliers)), np.iinfo(np.uint64).max)
    for signature, shingles in zip(signatures, shingle_sets):
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            permuted = (
                multipliers[:, None] * shingles[start : start + _SHINGLES_PER_STEP]
            )
            np.minimum(signature, permuted.min(axis=1), out=signature)
    return signatures


def _minhash_batches(
    batches: Iterator[pa.RecordBatch], resemblance: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        shingle_sets = _build_shingle_sets(batch["text"], resemblance.shingle_words)
        flat_signatures = (
            _compute_minhash_signatures(shingle_sets, resemblance.multipliers)
            .view(np.int64)
            .ravel()
        )
        signatures = pa.FixedSizeListArray.from_arrays(
            flat_signatures, resemblance.coordinates
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in [*DOC_KEY, "doc_id"]},
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(
                    (
                        blake2b(shingles, digest_size=16).digest()
                        for shingles in shingle_sets
                    ),
                    pa.binary(),
                ),
                "signature": signatures.cast(pa.list_(pa.int64())),
            }
        )


def _find_spanning_links(
    tile: pa.Table,
    resemblance: NearDedupConfig,
    multipliers: np.ndarray,
    min_collisions: int,
) -> pa.Table:
    """Return the edges of a spanning forest of the matches in a tile.

    Rows are sorted by ``turn``, and each row with a non-null ``turn`` is compared with the rows after it. Rows
    with the same ``node`` are treated as already connected.
    """
    tile = tile.sort_by("turn")
    shingle_sets = _build_shingle_sets(
        tile["text"].combine_chunks(), resemblance.shingle_words
    )
    signatures = _compute_minhash_signatures(shingle_sets, multipliers)
    set_sizes = np.array([len(shingles) for shingles in shingle_sets])

    # Only shingles that occur more than once in the tile can be part of an intersection.
    _, shingle_ids, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    shared_counts = np.add.reduceat(
        is_shared, np.cumsum(set_sizes) - set_sizes, dtype=np.int64
    )
    shingle_ids = shingle_ids[is_shared]
    starts = np.cumsum(shared_counts) - shared_counts
    in_probe = np.zeros(len(counts), bool)

    def meets_threshold(
        intersection_sizes: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return intersection_sizes + _FLOAT_TOLERANCE >= resemblance.threshold * (
            set_sizes[row] + set_sizes[candidates] - intersection_sizes
        )

    nodes = tile["node"].to_numpy()
    roots = nodes.copy()
    for row in range(len(tile) - tile["turn"].null_count):
        candidates = row + np.flatnonzero(roots[row:] != roots[row])
        candidates = candidates[
            meets_threshold(
                np.minimum(shared_counts[row], shared_counts[candidates]),
                row,
                candidates,
            )
        ]
        candidates = candidates[
            np.count_nonzero(signatures[candidates] == signatures[row], axis=1)
            >= min_collisions
        ]
        if not len(candidates):
            continue
        probe_shingle_ids = shingle_ids[starts[row] : starts[row] + shared_counts[row]]
        lengths = shared_counts[candidates]
        in_probe[probe_shingle_ids] = True
        hits = in_probe[shingle_ids[concat_ranges(starts[candidates], lengths)]]
        in_probe[probe_shingle_ids] = False
        intersection_sizes = np.add.reduceat(
            hits, np.cumsum(lengths) - lengths, dtype=np.int64
        )
        roots_to_merge = np.append(
            roots[candidates[meets_threshold(intersection_sizes, row, candidates)]],
            roots[row],
        )
        roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
