"""Cluster requests into incidents: same complaint type, close in space and time.

A pairwise self-join would be quadratic in dense areas. Instead, reports are bucketed into *boxes*
small enough that all reports in a box are linked, and only the summaries of neighbouring boxes are
compared. This resolves nearly all pairs. The rest are subdivided into smaller boxes, and finally into
single points, for which the summary test is exact (cf. Gan and Tao, "DBSCAN Revisited", 2015).
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    floor,
    struct,
    upper,
    when,
)

from wardmark.functions.clock import epoch_micros, to_micros, time_bucket
from wardmark.functions.planar import (
    METRES_PER_DEGREE_EAST,
    METRES_PER_DEGREE_NORTH,
    length_m,
)
from wardmark.operators.components import with_component
from wardmark.operators.requests import make_points
from wardmark.operators.skew import spread_join
from wardmark.scratch import checkpoint, checkpoint_with_metrics

# As a fraction of the radius. Keeps a box's diagonal within the radius and linked reports at most two boxes apart.
_BOX_SIDE = 0.7
_NEIGHBOUR_RADIUS_BOXES = 2

# Block size for the neighbour join, in boxes per side and in time slots.
_BLOCK_BOXES, _BLOCK_SLOTS = 16, 4

_SPLIT_FACTOR = 4
_MAX_POINT_PAIRS = 10_000


def incident_groups(
    requests: DataFrame,
    within_m: float = 50,
    within: timedelta = timedelta(minutes=60),
    max_spot_pairs: int = _MAX_POINT_PAIRS,
) -> DataFrame:
    """Return one row per request with its incident's ID (the smallest request ID) and size.

    Two boxes are compared point by point only when that takes at most ``max_spot_pairs`` comparisons.
    This threshold affects performance only, never the result.
    """
    links = _IncidentLinker(within_m, within, max_spot_pairs).links(requests)
    return with_component(
        requests.select("sr_number").distinct(),
        "sr_number",
        links,
        "incident_id",
        "incident_size",
    )


@dataclass(frozen=True)
class _IncidentLinker:
    radius_m: float
    window: timedelta
    max_spot_pairs: int

    def links(self, requests: DataFrame) -> DataFrame:
        """Return an edge list of request IDs whose connected components are the incidents."""
        reports = checkpoint(self._reports(requests))
        boxes = checkpoint(_summarize_boxes(reports))
        representatives = boxes.filter("box.reports > 1").select("key", "box.leader")
        links = spread_join(reports, representatives, ["key"]).select(
            "sr_number", "leader"
        )

        pairs, depth = _find_neighbour_pairs(boxes), 0
        while True:
            pairs, state_counts = checkpoint_with_metrics(
                self._judge(pairs),
                light=expr("count_if(state = 'light')"),
                heavy=expr("count_if(state = 'heavy')"),
            )
            links = links.union(_select_links(pairs))
            if state_counts["light"]:
                point_pairs, _ = _split_box_pairs(
                    pairs.filter("state = 'light'"), reports, col("lon"), col("lat")
                )
                links = links.union(_select_links(self._judge(point_pairs)))
            if not state_counts["heavy"]:
                return links
            depth += 1
            unresolved_pairs = pairs.filter("state = 'heavy'").join(
                _select_links(pairs), ["from_id", "to_id"], "left_anti"
            )
            pairs, reports = _split_box_pairs(
                unresolved_pairs, reports, *self._box_at(depth)
            )
            reports = checkpoint(reports)

    def _reports(self, requests: DataFrame) -> DataFrame:
        valid_points = make_points(requests, "customer_ct", "created_date").dropna()
        column, row = self._box_at(0)
        box_key = struct(
            upper("customer_ct").alias("complaint"),
            time_bucket(col("time"), self.window).alias("slot"),
            column.alias("column"),
            row.alias("row"),
        )
        timestamped_points = valid_points.withColumn(
            "time", epoch_micros(col("created_date"))
        )
        return timestamped_points.select(
            box_key.alias("key"), "sr_number", "time", "lon", "lat"
        )

    def _box_at(self, depth: int) -> tuple[Column, Column]:
        boxes_per_m = _SPLIT_FACTOR**depth / (_BOX_SIDE * self.radius_m)
        return (
            floor(col("lon") * (METRES_PER_DEGREE_EAST * boxes_per_m)),
            floor(col("lat") * (METRES_PER_DEGREE_NORTH * boxes_per_m)),
        )

    def _judge(self, pairs: DataFrame) -> DataFrame:
        """Drop pairs that cannot be linked and classify the rest as ``linked`` or unresolved (``light`` or ``heavy``).

        Assumes box ``a`` is never in a later time slot than box ``b``.
        """
        min_distance = length_m(
            expr("greatest(0D, a.west - b.east, b.west - a.east)"),
            expr("greatest(0D, a.south - b.north, b.south - a.north)"),
        )
        sample_distance = length_m(
            expr("a.last.lon - b.first.lon"), expr("a.last.lat - b.first.lat")
        )
        state = (
            when(sample_distance <= self.radius_m, "linked")
            .when(expr("double(a.reports) * b.reports") <= self.max_spot_pairs, "light")
            .otherwise("heavy")
        )
        is_within_window = expr("b.first.time - a.last.time") <= to_micros(self.window)
        return pairs.filter(
            is_within_window & (min_distance <= self.radius_m)
        ).withColumn("state", state)


def _summarize_boxes(reports: DataFrame) -> DataFrame:
    """Aggregate one ``box`` per key: bounds, first and last report, report count and smallest request ID."""
    timestamped_point = struct("time", "lon", "lat")
    summary = struct(
        F.min("lon").alias("west"),
        F.max("lon").alias("east"),
        F.min("lat").alias("south"),
        F.max("lat").alias("north"),
        F.min(timestamped_point).alias("first"),
        F.max(timestamped_point).alias("last"),
        count("*").alias("reports"),
        F.min("sr_number").alias("leader"),
    )
    return reports.groupBy("key").agg(summary.alias("box"))


def _find_neighbour_pairs(boxes: DataFrame) -> DataFrame:
    """Return each pair of neighbouring boxes once. The block size bounds the candidate pairs per join key."""

    def explode_blocks_sql(axis: str, block_size: int, before: int, after: int) -> str:
        return f"explode(sequence(floor((key.{axis} - {before}) / {block_size}), floor((key.{axis} + {after}) / {block_size})))"

    def explode_to_blocks(alias: str, radius_boxes: int, slots_ahead: int) -> DataFrame:
        return (
            boxes.selectExpr(
                "*",
                f"{explode_blocks_sql('slot', _BLOCK_SLOTS, 0, slots_ahead)} AS block_t",
            )
            .selectExpr(
                "*",
                f"{explode_blocks_sql('column', _BLOCK_BOXES, radius_boxes, radius_boxes)} AS block_x",
            )
            .selectExpr(
                "*",
                f"{explode_blocks_sql('row', _BLOCK_BOXES, radius_boxes, radius_boxes)} AS block_y",
                "key.complaint",
            )
            .withColumnsRenamed({"key": f"{alias}_key", "box": alias})
        )

    return (
        explode_to_blocks("a", _NEIGHBOUR_RADIUS_BOXES, 1)
        .join(
            explode_to_blocks("b", 0, 0), ["block_t", "block_x", "block_y", "complaint"]
        )
        .filter(
            f"abs(a_key.column - b_key.column) <= {_NEIGHBOUR_RADIUS_BOXES} AND abs(a_key.row - b_key.row) <= {_NEIGHBOUR_RADIUS_BOXES}"
        )
        .filter("a_key < b_key")
        .selectExpr(
            "a.leader AS from_id", "b.leader AS to_id", "a_key", "a", "b_key", "b"
        )
    )


def _split_box_pairs(
    pairs: DataFrame, reports: DataFrame, column: Column, row: Column
) -> tuple[DataFrame, DataFrame]:
    """Expand each box pair into pairs of child boxes. Also return the reports, rekeyed by child box."""
    parent_keys = pairs.select(explode(array("a_key", "b_key")).alias("key")).distinct()
    child_key = struct(
        col("key").alias("whole"), column.alias("column"), row.alias("row")
    )
    rekeyed_reports = spread_join(
        reports, parent_keys, ["key"], "left_semi"
    ).withColumn("key", child_key)
    child_boxes = checkpoint(_summarize_boxes(rekeyed_reports))

    child_pairs = pairs.selectExpr(
        "from_id", "to_id", "a_key AS a_whole", "b_key AS b_whole"
    )
    for alias in "ab":
        aliased_boxes = child_boxes.selectExpr(
            f"key.whole AS {alias}_whole", f"key AS {alias}_key", f"box AS {alias}"
        )
        child_pairs = child_pairs.join(aliased_boxes, f"{alias}_whole")
    return child_pairs.drop("a_whole", "b_whole"), rekeyed_reports


def _select_links(pairs: DataFrame) -> DataFrame:
    return pairs.filter("state = 'linked'").select("from_id", "to_id").distinct()
