import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import builders as make
from tests.support.builders import to_multiset, box, request
from tests.support.geometry import covers
from wardmark.operators.layers import BID, CBD, CD
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.operators.tagging import build_membership_rows, tag_all_layers
from wardmark.sources import schemas
from wardmark.sources.dataset import Dataset

POINT_SCHEMA = "lon double, lat double"


def make_edge_case_shapes():
    """Return handwritten edge cases and random polygons, with vertices on a lattice so arithmetic is exact."""
    shapes = [
        [box(-3, -3, 3, 3), box(-2, -2, 2, 2), box(-1, -1, 1, 1)[::-1]],
        [box(-4, -4, -3, -3), box(2, 2, 4, 4)],
        [[(-3, 3), (-3, -3), (3, -3), (3, 3), (1, 3), (1, -1), (-1, -1), (-1, 3)]],
        [[(-2, -2), (2, 2), (2, -2), (-2, 2)]],
        [[(0, -3), (3, 0), (3, 0), (0, 3), (-3, 0), (0, -3)]],
        [[(-1, -1), (2, 2), (-1, -1)]],
        [[(1, 1)], []],
        [box(0, 0, 2, 2), box(0, 0, 2, 2)],
        [],
    ]
    rng = random.Random(1)

    def make_random_ring():
        return [
            (rng.randint(-8, 8) / 2, rng.randint(-8, 8) / 2)
            for _ in range(rng.randint(3, 12))
        ]

    shapes += [
        [make_random_ring() for _ in range(rng.randint(1, 3))] for _ in range(30)
    ]
    return [("ANY", str(i), rings) for i, rings in enumerate(shapes)]


def assert_matches_brute_force(spark, index, shapes):
    points = list(product(np.arange(-4.25, 4.5, 0.125).tolist(), repeat=2))
    lons, lats = np.array(points).T
    expected = [
        (*points[point_idx], layer, geoid)
        for layer, geoid, rings in shapes
        for point_idx in np.flatnonzero(covers(rings, lons, lats))
    ]
    assert to_multiset(
        index.tag(make.table(spark, POINT_SCHEMA, points))
    ) == to_multiset(expected)


@pytest.mark.parametrize("cells_per_degree", [None, 0.125, 1, 4, 16])
def test_tags_match_brute_force_at_any_grid_resolution(spark, cells_per_degree):
    shapes = make_edge_case_shapes()
    index = PolygonIndex.build(make.features(spark, shapes), cells_per_degree)
    assert index.is_broadcast
    assert_matches_brute_force(spark, index, shapes)


def test_non_broadcast_index_matches_brute_force(spark, as_if_large):
    shapes = make_edge_case_shapes()
    index = PolygonIndex.build(make.features(spark, shapes), cells_per_degree=2)
    assert not index.is_broadcast
    assert_matches_brute_force(spark, index, shapes)


def test_invalid_or_outside_points_are_unmatched_and_optionally_kept(
    spark, at_any_size
):
    index = PolygonIndex.build(make.features(spark, [("CD", "1", [box(-1, -1, 1, 1)])]))
    unmatched = [
        (None, 0.0),
        (0.0, None),
        (math.nan, 0.0),
        (0.0, math.nan),
        (math.inf, 0.0),
        (0.0, -1e300),
        (1.01, 0.0),
    ]
    points_df = make.table(spark, POINT_SCHEMA, [(0.0, 0.0), *unmatched])
    assert to_multiset(index.tag(points_df).select("geoid")) == {("1",): 1}
    assert to_multiset(index.tag(points_df, keep_unmatched=True).select("geoid")) == {
        ("1",): 1,
        (None,): len(unmatched),
    }


def test_duplicate_requests_and_features_fan_out(spark):
    index = PolygonIndex.build(
        make.features(spark, [("BID", "1", [box(0, 0, 1, 1)])] * 2)
    )
    requests_df = make.requests(spark, [request("007", make.WEST_POINT)] * 2)
    assert to_multiset(build_membership_rows(requests_df, index)) == {
        ("007", "BID", "1"): 4
    }


def test_tagging_preserves_input_cell_columns(spark, town_index):
    points_df = make.table(
        spark, f"{POINT_SCHEMA}, cell_x int, cell_y int", [(0.5, 0.5, 77, 88)]
    )
    assert to_multiset(town_index.tag(points_df)) == to_multiset(
        [(0.5, 0.5, 77, 88, "CD", "101")]
    )


def test_each_layer_uses_its_own_id_column_and_crs(spark):
    rings_deg = [box(-74, 40, -73, 41)]
    rings_ft = [box(1_018_800, 212_500, 1_018_900, 212_600)]
    layers = [
        (
            CD,
            make.table(
                spark,
                f"boro_cd double, {schemas.GEOMETRY_SCHEMA}",
                [(101.0, "EPSG:4326", rings_deg)],
            ),
        ),
        (
            CBD,
            make.table(
                spark,
                f"sdlbl string, {schemas.GEOMETRY_SCHEMA}",
                [("C3\t", "EPSG:4269", rings_deg)],
            ),
        ),
        (
            BID,
            make.table(
                spark,
                f"bidid bigint, {schemas.GEOMETRY_SCHEMA}",
                [(9, "EPSG:2263", rings_ft)],
            ),
        ),
    ]
    requests_df = make.requests(spark, [request("a", {"lon": -73.875, "lat": 40.75})])
    assert to_multiset(tag_all_layers(requests_df, layers)) == to_multiset(
        [("a", "CD", "101"), ("a", "CBD", "C3\t"), ("a", "BID", "9")]
    )


@pytest.mark.parametrize(
    ("geoid", "crs", "complaint"),
    [
        (101.5, "EPSG:4269", "not a whole number"),
        (101.0, "EPSG:3857", "Unknown coordinate system"),
    ],
)
def test_invalid_layer_raises_even_without_requests(spark, geoid, crs, complaint):
    layer_df = make.table(
        spark,
        f"boro_cd double, {schemas.GEOMETRY_SCHEMA}",
        [(geoid, crs, [box(0, 0, 1, 1)])],
    )
    with pytest.raises(Exception, match=complaint):
        tag_all_layers(make.requests(spark, []), [(CD, layer_df)])


def test_empty_layer_produces_no_tags(spark):
    index = PolygonIndex.build(make.features(spark, []))
    assert not to_multiset(
        build_membership_rows(
            make.requests(spark, [request("a", make.WEST_POINT)]), index
        )
    )


def test_tagging_plan_has_one_pruned_scan_and_no_shuffle_or_python_udf(
    spark, data_dir, town_index
):
    plan = make.get_executed_plan(
        build_membership_rows(Dataset(spark, data_dir).requests, town_index)
    )
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<sr_number:string,lat:double,lon:double>" in plan
    assert "BroadcastHashJoin" in plan
    assert not any(
        operator in plan
        for operator in (
            "Exchange hashpartitioning",
            "NestedLoop",
            "Cartesian",
            "Python",
        )
    )


def test_outlier_vertex_or_huge_feature_does_not_change_grid_resolution(
    spark, at_any_size
):
    side = 2.0**-13
    corners = [(-74 + x * side, 40 + y * side) for x, y in product(range(30), repeat=2)]
    lots = [
        ("LOT", str(n), [box(x, y, x + side, y + side)])
        for n, (x, y) in enumerate(corners)
    ]
    outlier = ("LOT", "stray", [[(-74, 40), (-74, 40 + 8 * side), (0, 0)]])
    shapes = [
        *lots,
        outlier,
        ("LOT", "city", [box(-74.5, 39.5, -74 + 10 * side, 40.5)]),
    ]
    baseline_index, index = (
        PolygonIndex.build(make.features(spark, rows)) for rows in (lots, shapes)
    )

    assert index.cells_per_degree == baseline_index.cells_per_degree
    for grid in index.grids:
        count_expr = (
            "sum(size(inside) + size(borders))" if grid.is_broadcast else "count(*)"
        )
        candidates_per_tile = [
            row[2]
            for row in grid.tiles.groupBy("tile_x", "tile_y")
            .agg(expr(count_expr))
            .collect()
        ]
        assert max(candidates_per_tile) <= 9 and len(candidates_per_tile) < 500

    lons, lats = (
        np.random.default_rng(2).uniform(-5, 35, (1000, 2)) * side + (-74, 40)
    ).T
    expected = [
        (n, geoid)
        for _, geoid, rings in shapes
        for n in np.flatnonzero(covers(rings, lons, lats))
    ]
    expected += [(n, None) for n in set(range(1000)) - dict(expected).keys()]
    tagged_df = index.tag(
        make.table(spark, POINT_SCHEMA, list(zip(lons, lats))), keep_unmatched=True
    )
    assert to_multiset(tagged_df.select("lon", "lat", "geoid")) == to_multiset(
        (lons[n], lats[n], geoid) for n, geoid in expected
    )
