"""Exact and near-duplicate line removal across a corpus, using only DataFrame functions.

1. Identical lines map to one node, identified by a 64-bit hash. Each node gets a MinHash signature of its
   character shingles and is assigned to one LSH bucket per band of the signature.
2. Each line is compared with the hub (representative line) of each of its buckets by exact Jaccard similarity.
   This resolves a near-duplicate cluster of any size with one comparison per line.
3. Lines that do not match their hub are compared, in blocks, with the other lines assigned to that hub. A bitmap
   filter prunes nearly all dissimilar pairs with no false negatives, and the rest are compared exactly.
4. Union-find computes the connected components, and the first occurrence in each component is kept.

Any two similar lines that share a bucket end up in the same component, and every edge is verified.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_union,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    encode,
    explode,
    expr,
    greatest,
    isnull,
    least,
    length,
    lit,
    pmod,
    sequence,
    size,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from wardmark.llm.documents import (
    DOC_KEY,
    bind_once,
    has_word,
    select_with_key,
    explode_parts_with_key,
    split_lines,
    pack_with_key,
    index_range,
    with_columns_computed_once,
)
from wardmark.llm.intermediate import (
    materialize,
    materialize_with_count,
    with_group_totals,
)
from wardmark.llm.union_find import union_find, with_root

# Shingles are sliced from a fixed-width encoding, so indexing a character does not require scanning the line.
# Signatures use UTF-16, where surrogate pairs count as two characters; exact comparisons use UTF-32.
_UTF16_BYTES, _UTF32_BYTES = 2, 4
# Hashing several shingles per row amortizes the cost of looking up and updating the line's minimum hashes.
_SHINGLES_PER_ROW = 16
_BITMAP_WORDS = 16
_BLOCK_LINES = 2000
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LineDedupConfig:
    """Settings for line deduplication.

    Lines match if their sets of ``shingle_chars``-character shingles have a Jaccard similarity of at least
    ``threshold``.

    Two lines with similarity s share a bucket with probability 1 - (1 - s ** band_rows) ** bands. With the
    defaults, that is 0.997 at 0.8, 0.9995 at 0.85 and 0.99997 at 0.9. Recall is lower for lines with fewer
    shingles than MinHash coordinates: at 0.8, about 0.99 for twenty shingles and 0.94 for five.
    """

    threshold: float = 0.8
    shingle_chars: int = 10
    bands: int = 8
    band_rows: int = 3

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_chars, self.bands, self.band_rows) < 1
        ):
            raise ValueError("The threshold must be in (0, 1], and the sizes positive")


def dedup_lines(
    docs: DataFrame, similarity: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Keep the first line of each cluster of similar lines, ordered by ``doc_id`` and then by position in the text.

    Returns ``doc_id``, ``n_lines`` (non-blank lines), ``n_removed`` and the remaining ``text`` for every row.

    Blank lines are always kept. A line shorter than one shingle matches only identical lines. A null text stays
    null and has no lines. Rows with the same id and text are treated as one document and get the same result.
    Rows with a null or duplicate id are ordered by a hash of their text.
    """
    deduped_df = _with_removed_lines(
        select_with_key(docs, "doc_id", "text"), docs, col("text"), similarity
    )
    n_removed = size("removed").cast("long").alias("n_removed")
    return deduped_df.select(
        "doc_id", "n_lines", n_removed, col("remaining").alias("text")
    )


def drop_repeated_lines(
    docs: DataFrame, similarity: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Apply ``dedup_lines`` to the text of ``docs``, dropping duplicate documents and those left with no words."""
    deduped_df = _with_removed_lines(
        pack_with_key(docs).dropDuplicates(DOC_KEY), docs, col("row.text"), similarity
    )
    cleaned_row = col("row").withField("text", col("remaining"))
    return (
        deduped_df.filter("n_lines > size(removed)")
        .select(cleaned_row.alias("row"))
        .select("row.*")
    )


def _with_removed_lines(
    df: DataFrame, docs: DataFrame, text: Column, similarity: LineDedupConfig
) -> DataFrame:
    """Add ``n_lines``, the ``removed`` line numbers and the ``remaining`` text."""
    removed_df = (
        _find_duplicate_line_positions(docs, similarity)
        .groupBy(*DOC_KEY)
        .agg(collect_set("number").alias("removed"))
    )
    df = df.join(materialize(removed_df).hint("shuffle_hash"), DOC_KEY, "left")
    lines = col("lines")
    remaining_lines = transform(
        array_except(index_range(size(lines)), "removed"), lambda index: lines[index]
    )
    return with_columns_computed_once(
        df, lines=split_lines(coalesce(text, lit("")))
    ).withColumns(
        {
            "n_lines": size(F.filter(lines, has_word)).cast("long"),
            "remaining": when(isnull("removed"), text).otherwise(
                array_join(remaining_lines, "\n")
            ),
            "removed": coalesce("removed", array().cast("array<int>")),
        }
    )


def _find_duplicate_line_positions(
    docs: DataFrame, similarity: LineDedupConfig
) -> DataFrame:
    """Return the document key and line ``number`` of every occurrence except the first in each cluster."""
    occurrences_df = (
        explode_parts_with_key(docs, split_lines("text"))
        .filter(has_word(col("text")))
        .select(
            xxhash64("text").alias("line"),
            "text",
            struct(*DOC_KEY, "number").alias("place"),
        )
    )
    clusters_df = _cluster_lines(occurrences_df.select("line", "text"), similarity)
    members_df = materialize(
        occurrences_df.join(clusters_df.hint("shuffle_hash"), "line").select(
            "root", "place"
        )
    )
    return (
        with_group_totals(members_df, ["root"], first=F.min("place"))
        .filter("place != first")
        .select("place.*")
    )


def _cluster_lines(lines_df: DataFrame, similarity: LineDedupConfig) -> DataFrame:
    """Return the cluster ``root`` of each ``line`` with an exact or near duplicate. Most have none and are omitted."""
    band_keys_df = materialize(_compute_band_keys(lines_df, similarity))
    forest_df = union_find(
        _find_similar_pairs(lines_df, _assign_bucket_hubs(band_keys_df), similarity)
    )
    near_duplicates_df = forest_df.select(
        explode(array("node", "root")).alias("line"), "root"
    )
    exact_duplicates_df = band_keys_df.filter("copies > 1").selectExpr(
        "line", "line AS root"
    )
    return materialize(
        near_duplicates_df.union(exact_duplicates_df)
        .groupBy("line")
        .agg(F.min("root").alias("root"))
    )


def _find_similar_pairs(
    lines_df: DataFrame, hub_pairs_df: DataFrame, similarity: LineDedupConfig
) -> DataFrame:
    """Return enough verified pairs to connect all similar lines that share a bucket."""
    # Recompute the hash after the join so that Spark can still split the skewed partition of a very frequent line.
    candidate_lines_df = lines_df.join(
        hub_pairs_df.hint("shuffle_hash"), lines_df.line == hub_pairs_df.a, "left_semi"
    )
    texts_df = materialize(
        candidate_lines_df.select("text")
        .distinct()
        .select(xxhash64("text").alias("line"), "text")
    )

    # Label each line with the highest-ranked hub it matches. Lines with the same label are already connected.
    label = coalesce(F.max(when(col("alike"), col("hub_rank")))["line"], col("a"))
    members_df = materialize(
        _verify_pairs(hub_pairs_df.filter("a != b"), texts_df, similarity)
        .groupBy("a")
        .agg(
            label.alias("label"), collect_list(struct("b", ~col("alike"))).alias("hubs")
        )
        .selectExpr("a AS line", "label", "inline(hubs) AS (hub, stray)")
    )
    hub_edges_df = members_df.filter("NOT stray").select("line", "hub")
    hub_sizes_df = members_df.groupBy("hub").agg(
        count("*").alias("size"), bool_or("stray").alias("has_strays")
    )
    unresolved_hubs_df, n_unresolved = materialize_with_count(
        hub_sizes_df.filter("has_strays AND size > 1").drop("has_strays")
    )
    if not n_unresolved:
        return hub_edges_df

    # One edge is enough to connect two labels, so verify the closest pair first and the rest only if it fails.
    candidates_df = materialize(
        _find_candidate_pairs(
            members_df.join(unresolved_hubs_df, "hub"), texts_df, similarity
        )
    )
    label_cols = ["label_a", "label_b"]
    closest_pairs_df = (
        candidates_df.groupBy(*label_cols)
        .agg(F.min(struct("distance", "a", "b")).alias("it"))
        .select(*label_cols, "it.*")
    )
    closest_edges_df = materialize(
        _verify_pairs(closest_pairs_df, texts_df, similarity).filter("alike")
    )
    fallback_edges_df = _verify_pairs(
        candidates_df.join(closest_edges_df, label_cols, "left_anti"),
        texts_df,
        similarity,
    ).filter("alike")
    return hub_edges_df.union(closest_edges_df.select("a", "b")).union(
        fallback_edges_df.select("a", "b")
    )


def _assign_bucket_hubs(band_keys_df: DataFrame) -> DataFrame:
    """Pair each line ``a`` that shares a bucket with each distinct hub ``b`` of its buckets.

    A bucket's hub is its highest-ranked line, by total size of the line's shared buckets and then by copy count.
    """
    postings_df = band_keys_df.select(
        "line", "copies", explode("buckets").alias("bucket")
    )
    shared_buckets_df = materialize(
        postings_df.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    ranked_df = materialize(
        postings_df.join(shared_buckets_df.hint("shuffle_hash"), "bucket")
        .groupBy("line", "copies")
        .agg(F.sum("size").alias("company"), collect_list("bucket").alias("buckets"))
        .select(
            struct("company", "copies", "line").alias("rank"),
            explode("buckets").alias("bucket"),
        )
    )
    with_hubs_df = with_group_totals(ranked_df, ["bucket"], hub_rank=F.max("rank"))
    return materialize(
        with_hubs_df.selectExpr(
            "rank.line AS a", "hub_rank.line AS b", "hub_rank"
        ).distinct()
    )


def _compute_band_keys(lines_df: DataFrame, similarity: LineDedupConfig) -> DataFrame:
    """Compute the LSH ``buckets`` and the number of ``copies`` of each distinct line.

    Each MinHash coordinate permutes the shingle hashes with its own XOR mask.
    """
    shingle_bytes = _UTF16_BYTES * similarity.shingle_chars
    encoded_df = lines_df.select("line", encode("text", "UTF-16BE").alias("wide"))
    encoded_df = encoded_df.withColumn(
        "last", _last_shingle_start(col("wide"), shingle_bytes)
    )
    # Referencing the encoded line in the generator makes Spark compute it before the loop over its shingles.
    starts = sequence(
        lit(1), least("last", length("wide")), lit(_UTF16_BYTES * _SHINGLES_PER_ROW)
    )
    hash_cols = {
        f"hash_{i}": F.hash(
            substring(
                "wide", least(col("start") + i * _UTF16_BYTES, "last"), shingle_bytes
            )
        )
        for i in range(_SHINGLES_PER_ROW)
    }
    shingles_df = encoded_df.withColumn("start", explode(starts)).withColumns(hash_cols)

    def compute_minhash(index: int) -> Column:
        mask = lit((index * 0x9E3779B9) % (1 << 32) - (1 << 31))
        return F.min(least(*(col(name).bitwiseXOR(mask) for name in hash_cols)))

    rows_per_band = similarity.band_rows
    band_keys = (
        xxhash64(
            lit(band),
            *(
                compute_minhash(band * rows_per_band + row)
                for row in range(rows_per_band)
            ),
        )
        for band in range(similarity.bands)
    )
    return shingles_df.groupBy("line").agg(
        array(*band_keys).alias("buckets"), expr("count_if(start = 1) AS copies")
    )


def _last_shingle_start(encoded: Column, shingle_bytes: int) -> Column:
    return greatest(lit(1), length(encoded) - shingle_bytes + 1)


def _hash_shingles(text_col: str, similarity: LineDedupConfig) -> Column:
    shingle_bytes = _UTF32_BYTES * similarity.shingle_chars

    def compute_hashes(encoded: Column) -> Column:
        starts = sequence(
            lit(1), _last_shingle_start(encoded, shingle_bytes), lit(_UTF32_BYTES)
        )
        return transform(
            starts, lambda start: xxhash64(substring(encoded, start, shingle_bytes))
        )

    return bind_once(encode(text_col, "UTF-32"), compute_hashes)


def _verify_pairs(
    pairs_df: DataFrame, texts_df: DataFrame, similarity: LineDedupConfig
) -> DataFrame:
    """Add ``alike``: whether the exact Jaccard similarity of lines ``a`` and ``b`` meets the threshold."""
    joined_df = pairs_df.join(texts_df.toDF("a", "text_a"), "a").join(
        texts_df.toDF("b", "text_b"), "b"
    )
    joined_df = with_columns_computed_once(
        joined_df,
        left=_hash_shingles("text_a", similarity),
        right=_hash_shingles("text_b", similarity),
    )
    intersection_size = size(array_intersect("left", "right"))
    union_size = size(array_union("left", "right"))
    return joined_df.select(
        *pairs_df.columns,
        (
            intersection_size + _FLOAT_TOLERANCE >= union_size * similarity.threshold
        ).alias("alike"),
    )


def _find_candidate_pairs(
    members_df: DataFrame, texts_df: DataFrame, similarity: LineDedupConfig
) -> DataFrame:
    """Pair each line that does not match its hub (``stray``) with the other lines assigned to that hub.

    Only pairs that pass the bitmap filter and are not already known to be connected are returned. Each shingle
    flips one bit of its line's bitmap, so the Hamming distance between two bitmaps is a lower bound on the size
    of the sets' symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
    """
    members_df = materialize(members_df)
    hashed_df = with_columns_computed_once(
        texts_df.join(members_df, "line", "left_semi"),
        hashes=_hash_shingles("text", similarity),
    )
    shingles_df = hashed_df.select(
        "line", explode(array_distinct("hashes")).alias("hash")
    )
    bits_df = shingles_df.selectExpr(
        "line",
        f"pmod(hash >> 6, {_BITMAP_WORDS}) AS word",
        "1L << int(hash & 63) AS bit",
    )
    bitmaps_df = bits_df.groupBy("line").agg(
        count("*").alias("shingles"),
        *(
            expr(f"bit_xor(if(word = {word}, bit, 0L)) AS bits{word}")
            for word in range(_BITMAP_WORDS)
        ),
    )
    member_bitmaps_df = materialize(members_df.join(bitmaps_df, "line"))

    def build_join_side(df: DataFrame, suffix: str, block: Column) -> DataFrame:
        suffixed_cols = (col(name).alias(f"{name}_{suffix}") for name in df.columns)
        return df.select("hub", block.alias("block"), *suffixed_cols)

    n_blocks = ceil(col("size") / _BLOCK_LINES)
    unmatched_df = build_join_side(
        member_bitmaps_df.filter("stray"), "a", explode(sequence(lit(0), n_blocks - 1))
    )
    hamming_distance = expr(
        " + ".join(
            f"bit_count(bits{word}_a ^ bits{word}_b)" for word in range(_BITMAP_WORDS)
        )
    )
    diff_lower_bound = greatest(
        hamming_distance, F.abs(col("shingles_a") - col("shingles_b"))
    )
    max_allowed_diff = (
        (col("shingles_a") + col("shingles_b"))
        * (1 - similarity.threshold)
        / (1 + similarity.threshold)
    )
    return (
        unmatched_df.join(
            build_join_side(member_bitmaps_df, "b", pmod("line", n_blocks)),
            ["hub", "block"],
        )
        .filter(
            expr("label_a != label_b AND (NOT stray_b OR line_a < line_b)")
            & (diff_lower_bound <= max_allowed_diff + _FLOAT_TOLERANCE)
        )
        .select("line_a", "line_b", "label_a", "label_b", hamming_distance)
        .toDF("a", "b", "label_a", "label_b", "distance")
        .distinct()
    )
