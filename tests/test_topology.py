import random

import numpy as np

from tests.support import builders as make
from tests.support.builders import to_multiset, box
from tests.support.geometry import METRES_PER_DEGREE, covers
from wardmark.geography.topology import repair_layer_topology
from wardmark.geography.validation import validate_layer_geometry
from wardmark.operators import outlines
from wardmark.operators.outlines import trace_cell_outlines
from wardmark.scratch import checkpoint

ORIGIN = np.array([-74, 40.7])


def rings_m_to_degrees(rings_m):
    return [
        [tuple(ORIGIN + vertex / METRES_PER_DEGREE) for vertex in ring]
        for ring in rings_m
    ]


def repair(spark, shapes_m, **options):
    shapes = [
        (layer, geoid, rings_m_to_degrees(rings)) for layer, geoid, rings in shapes_m
    ]
    repaired_df = checkpoint(
        repair_layer_topology(make.features(spark, shapes), **options)
    )
    assert not to_multiset(
        validate_layer_geometry(repaired_df.filter("outcome != 'dropped'"))
    )
    return repaired_df.collect()


def test_repairs_each_type_of_geometry_defect(spark):
    # Each case is (rings in metres, expected outcome, expected area in square metres).
    cases = {
        "untidy": ([[(0, 0), (0, 10), (0, 10), (10, 10), (10, 0)]], "kept", 100),
        "bow tie": ([[(20, 0), (30, 10), (30, 0), (20, 10)]], "mended", 50),
        "spike": (
            [[(40, 0), (50, 0), (50, 10), (55, 15), (50, 10), (40, 10)]],
            "mended",
            100,
        ),
        "collapsed": ([[(60, 0), (65, 5), (60, 0)]], "dropped", 0),
        "no rings": ([], "dropped", 0),
        "twin a": ([box(70, 0, 80, 10)], "kept", 100),
        "twin b": ([box(70, 0, 80, 10)[::-1]], "dropped", 0),
        "host": ([box(100, 0, 120, 20)], "mended", 400 - 25 - 16),
        "intruder": ([box(115, 15, 125, 25)], "mended", 100),
        "enclave": ([box(102, 2, 106, 6)], "kept", 16),
    }
    other_layer = ("CD", "above", [box(-10, -10, 110, 5)])
    repaired = repair(
        spark,
        [*(("LOT", name, rings) for name, (rings, _, _) in cases.items()), other_layer]
        * 2,
    )
    assert {
        row.geoid: (row.outcome, round(row.area_km2 * 1e6, 3)) for row in repaired
    } == {
        "above": ("kept", 1800),
        **{name: expected[1:] for name, expected in cases.items()},
    }


def test_removes_slivers_between_adjacent_polygons(spark):
    neighbours = [box(0, 0, 10, 10), box(10.1, 0, 20, 4), box(9.95, 4.1, 20, 10)]
    repaired = repair(
        spark, [("LOT", str(i), [ring]) for i, ring in enumerate(neighbours)]
    )
    lons, lats = (
        ORIGIN
        + np.random.default_rng(11).uniform(0.3, (19.7, 9.7), (50_000, 2))
        / METRES_PER_DEGREE
    ).T
    assert (sum(covers(row.rings, lons, lats) for row in repaired) == 1).all()


def test_repaired_random_polygons_cover_same_area_without_overlap(spark):
    rng = random.Random(12)
    polygons = [
        [[(rng.uniform(0, 500), rng.uniform(0, 500)) for _ in range(6)]]
        for _ in range(8)
    ]
    repaired = repair(
        spark,
        [("LOT", str(i), rings) for i, rings in enumerate(polygons)],
        tolerance_m=0.001,
    )
    lons, lats = (
        ORIGIN
        + np.random.default_rng(12).uniform(0, 500, (20_000, 2)) / METRES_PER_DEGREE
    ).T
    covered_before = np.any(
        [covers(rings_m_to_degrees(rings), lons, lats) for rings in polygons], axis=0
    )
    assert (
        sum(covers(row.rings, lons, lats) for row in repaired) == covered_before
    ).all()


def test_outlines_cover_exactly_their_cells(spark):
    cell_geoids = np.random.default_rng(13).choice(["a", "b"], (12, 12), p=[0.7, 0.3])
    cells = [
        (x - 6, y - 6, str(cell_geoid))
        for (x, y), cell_geoid in np.ndenumerate(cell_geoids)
    ]
    cells_df = make.table(spark, "cell_x int, cell_y int, geoid string", cells)
    rings_by_geoid = dict(
        trace_cell_outlines(cells_df, ["geoid"], cells_per_degree=4).collect()
    )
    lons, lats = (np.indices(cell_geoids.shape) - 5.5) / 4
    for geoid in "ab":
        assert np.array_equal(
            covers(rings_by_geoid[geoid], lons, lats), cell_geoids == geoid
        )
        assert all(
            ring[0] == ring[-1] and len(set(ring)) == len(ring) - 1
            for ring in rings_by_geoid[geoid]
        )


def test_valid_features_skip_python_ring_assembly(spark, monkeypatch):
    monkeypatch.setattr(outlines, "_chain", None)
    unnormalized = [[(0, 0), (0, 10), (0, 10), (10, 10), (10, 0)]]
    with_hole = [box(22, 2, 24, 4), box(20, 0, 30, 10)]
    repaired = repair(
        spark, [("LOT", "untidy", unnormalized), ("LOT", "with hole", with_hole)]
    )
    assert sorted((row.outcome, round(row.area_km2 * 1e6)) for row in repaired) == [
        ("kept", 96),
        ("kept", 100),
    ]
