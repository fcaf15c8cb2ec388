"""Cluster districts by complaint distribution so that each can be compared with its peers.

Complaint types are free text and can have high cardinality, so this runs k-means on sparse vectors. Each
iteration joins and aggregates over all districts. To reduce the iteration count, clusters are initialized from
the best of many runs on a bounded sample of districts, which requires only the sample's Gram matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    count_distinct,
    count_if,
    expr,
    struct,
    upper,
    when,
    xxhash64,
)

from wardmark.models.kmeans import kmeans, squared_distances
from wardmark.operators.skew import lookup_join, spread_join
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.operators.tagging import build_membership_rows
from wardmark.scratch import checkpoint, checkpoint_with_metrics

_RESTARTS = 30
# Squared distances below this threshold are treated as floating-point error.
_ZERO_TOLERANCE = 1e-14


def cluster_districts_by_complaints(
    requests: DataFrame,
    index: PolygonIndex,
    num_clusters: int = 5,
    sample_size: int = 300,
) -> DataFrame:
    """Return each district of a layer with its ``requests`` count and ``peer_group`` (the cluster's minimum geoid).

    Clusters are initialized from at most ``sample_size`` districts, then refined over all districts until each
    is assigned to its nearest cluster.
    """
    complaints = requests.withColumn("complaint", upper("customer_ct")).where(
        "complaint IS NOT NULL"
    )
    counts = checkpoint(
        build_membership_rows(complaints, index, "complaint")
        .groupBy("geoid", "complaint")
        .agg(count_distinct("sr_number").alias("requests"))
    )
    district_totals = counts.groupBy("geoid").agg(F.sum("requests").alias("total"))
    sample = dict(district_totals.orderBy(xxhash64("geoid")).take(sample_size))
    if not sample:
        return district_totals.selectExpr(
            "geoid", "total AS requests", "geoid AS peer_group"
        )

    points = _embed_complaint_distributions(
        counts.where(col("geoid").isin(*sample)), sample
    )
    sample_labels = squared_distances(
        points, kmeans(points, np.ones(len(points)), num_clusters, _RESTARTS)
    ).argmin(axis=1)
    initial_labels = counts.sparkSession.createDataFrame(
        pa.table({"geoid": list(sample), "label": sample_labels.astype("int32")})
    )
    distributions = checkpoint(
        spread_join(counts, district_totals, ["geoid"]).withColumn(
            "share", expr("requests / total")
        )
    )
    labels = _run_lloyd(distributions, initial_labels, num_clusters)

    cluster_names = labels.groupBy("label").agg(F.min("geoid").alias("peer_group"))
    return labels.join(broadcast(cluster_names), "label").selectExpr(
        "geoid", "total AS requests", "peer_group"
    )


def _run_lloyd(
    distributions: DataFrame, labels: DataFrame, num_clusters: int
) -> DataFrame:
    """Run Lloyd's algorithm until no ``label`` changes, reseeding empty clusters with the worst-fitting district."""
    while True:
        sizes = dict(labels.groupBy("label").count().collect())
        mean_exprs = (
            F.sum(expr(f"if(label = {label}, share / {size}, 0)")).alias(f"mean{label}")
            for label, size in sizes.items()
        )
        centroids, squared_norms = checkpoint_with_metrics(
            spread_join(distributions, labels.select("geoid", "label"), ["geoid"])
            .groupBy("complaint")
            .agg(*mean_exprs),
            **{f"mean{label}": F.sum(F.pow(f"mean{label}", 2)) for label in sizes},
        )
        distances_sql = ", ".join(
            (
                f"sum(share * (share - 2 * mean{label})) + {squared_norms[f'mean{label}']}D"
                if label in sizes
                else "NULL"
            )
            for label in range(num_clusters)
        )
        labels, metrics = checkpoint_with_metrics(
            lookup_join(distributions, centroids, ["complaint"])
            .groupBy("geoid", "total")
            .agg(expr(f"array({distances_sql}) AS distances"))
            .join(labels.selectExpr("geoid", "label AS before"), "geoid", "left")
            .withColumn("least", array_min("distances"))
            .withColumn(
                "moves",
                expr(
                    f"before IS NULL OR distances[before] > least + {_ZERO_TOLERANCE}"
                ),
            )
            .withColumn(
                "label",
                expr("if(moves, int(array_position(distances, least) - 1), before)"),
            ),
            moved=count_if("moves"),
            misfit=F.max(struct("least", "geoid")),
        )
        if metrics["moved"]:
            continue
        (max_distance, farthest_geoid), empty_clusters = metrics["misfit"], set(
            range(num_clusters)
        ) - set(sizes)
        if not empty_clusters or max_distance <= _ZERO_TOLERANCE:
            return labels
        labels = labels.withColumn(
            "label",
            when(col("geoid") == farthest_geoid, min(empty_clusters)).otherwise(
                col("label")
            ),
        )


def _embed_complaint_distributions(
    counts: DataFrame, totals: dict[str, int]
) -> np.ndarray:
    """Embed each district as a dense vector, preserving pairwise distances between complaint distributions."""
    pivoted = counts.groupBy("complaint").pivot("geoid", list(totals)).sum("requests")
    count_matrix = pivoted.toDF(
        "complaint", *(f"district_{n}" for n in range(len(totals)))
    ).drop("complaint")
    gram_entries = (
        count_matrix.mapInPandas(
            _compute_partial_gram_matrix, "cell int, product double"
        )
        .groupBy("cell")
        .sum("product")
    )

    request_totals = np.array(list(totals.values()), dtype=float)
    gram = np.reshape(
        [product for _, product in sorted(gram_entries.collect())],
        (len(request_totals), -1),
    )
    gram /= np.outer(request_totals, request_totals)
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    coordinates = eigenvectors * np.sqrt(eigenvalues.clip(min=0))

    # Districts with identical distributions must map to exactly the same point despite floating-point error.
    squared_norms = gram.diagonal()
    is_same_distribution = squared_norms[:, None] + squared_norms - 2 * gram < 1e-14
    return coordinates[is_same_distribution.argmax(axis=1)]


def _compute_partial_gram_matrix(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        counts = batch.fillna(0).to_numpy(float)
        products = (counts.T @ counts).ravel()
        yield pd.DataFrame(
            {"cell": np.arange(len(products), dtype="int32"), "product": products}
        )
