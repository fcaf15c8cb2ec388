import random
from collections import Counter
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest

from tests.support import builders as make
from tests.support.builders import (
    AS_OF,
    OUTSIDE_POINT,
    EAST_POINT,
    WEST_POINT,
    to_multiset,
    box,
    request,
)
from tests.support.geometry import (
    METRES_PER_DEGREE,
    brute_force_components,
    covers,
    metres_between,
    offset,
)
from wardmark.functions.planar import KM2_PER_SQUARE_DEGREE
from wardmark.geography import (
    areas,
    coordinates,
    density,
    incidents,
    lots,
    median_point,
    proximity,
    validation,
)
from wardmark.operators.layers import CD, PD
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.sources.dataset import Dataset

BOW_TIE = [(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]


def test_areas_follow_the_even_odd_rule(spark):
    cases = {
        "lake with an island": (
            [box(1, 1, 3, 3), box(0, 0, 4, 4), box(1.5, 1.5, 2.5, 2.5)[::-1]],
            13,
        ),
        "hole touching the shell": (
            [box(0, 0, 2, 2), [(0, 0), (1, 0.5), (1, 1)]],
            3.75,
        ),
        "bow tie": ([BOW_TIE], 2),
        "collapsed": ([[(0, 0), (1, 1), (0, 0)]], 0),
    }
    shapes = [("CD", name, rings) for name, (rings, _) in cases.items()]
    requests_df = make.requests(spark, [request("a", WEST_POINT)] * 2)
    actual = areas.district_request_density(
        requests_df, make.features(spark, shapes * 2)
    ).collect()
    assert {row.geoid: row[2:] for row in actual} == {
        name: pytest.approx(
            (
                area * KM2_PER_SQUARE_DEGREE,
                1,
                1 / (area * KM2_PER_SQUARE_DEGREE) if area else None,
            )
        )
        for name, (_, area) in cases.items()
    }


def test_overlap_shares_match_dense_grid_sampling(spark):
    rng = random.Random(8)

    def make_random_polygon():
        return [[(rng.random(), rng.random()) for _ in range(7)]]

    # Each district consists of two overlapping, self-intersecting features.
    shapes = [
        (layer, geoid, make_random_polygon())
        for layer in ("BID", "CD")
        for geoid in "123"
        for _ in range(2)
    ]
    x, y = np.meshgrid(*[np.linspace(0, 1, 700)] * 2)
    masks = {}
    for layer, geoid, rings in shapes:
        masks[layer, geoid] = masks.get((layer, geoid), False) | covers(rings, x, y)

    non_overlapping = [
        ("EBC", "far", [box(5, 5, 6, 6)]),
        ("EBC", "flat", [[(0, 0), (1, 1)]]),
    ]
    actual = areas.layer_overlap_areas(
        make.features(spark, shapes + non_overlapping)
    ).collect()
    assert {(row.geoid, row.cd_geoid): row.share for row in actual} == pytest.approx(
        {(a, b): masks["CD", b][masks["BID", a]].mean() for a in "123" for b in "123"},
        abs=0.002,
    )


def test_precinct_overlap_shares_sum_to_one(spark, data_dir):
    shares_df = areas.layer_overlap_areas(Dataset(spark, data_dir).features(CD, PD))
    totals = [total for _, total in shares_df.groupBy("geoid").sum("share").collect()]
    assert totals and totals == pytest.approx([1] * len(totals))


def test_validation_detects_each_geometry_error(spark):
    shapes = {
        "sound": [
            box(0, 0, 2, 2)[::-1],
            box(2, 2, 3, 3),
            [(1, 0), (1.5, 1), (0.5, 1), (1, 0)],
        ],
        "empty": [],
        "open_ring": [box(0, 0, 1, 1)[:-1]],
        "collapsed_ring": [[(0, 0), (1, 1), (0, 0)]],
        "repeated_vertex": [[(0, 0), *box(0, 0, 1, 1)]],
        "crossing": [[(1e6 + x / 1e3, 1e6 + y / 1e3) for x, y in BOW_TIE]],
    }
    errors_df = validation.validate_layer_geometry(
        make.features(spark, [("LOT", *shape) for shape in shapes.items()] * 2)
    )
    assert to_multiset(errors_df) == to_multiset(
        ("LOT", name, name, 2) for name in shapes if name != "sound"
    )


def test_boundary_edition_diff_classifies_changes(spark):
    square = box(0, 0, 1, 1)
    old = {"same": [square], "reshaped": [square], "removed": [square]}
    new = {
        "same": [box(-9e-8, 0, 1, 1)[::-1]],
        "reshaped": [[*square, (0, 2e-7)]],
        "added": [],
    }
    editions = (
        make.features(spark, [("CD", *shape) for shape in edition.items()])
        for edition in (old, new)
    )
    assert to_multiset(validation.boundary_edition_diff(*editions)) == to_multiset(
        ("CD", name, name, int(name in old), int(name in new)) for name in {*old, *new}
    )


def test_lots_to_districts_matches_all_intersection_types(spark, at_any_size):
    index = PolygonIndex.build(
        make.features(spark, [("CD", "1", [box(0, 0, 4, 4), box(1, 1, 3, 3)])])
    )
    intersecting = {
        "within": [box(0.2, 0.2, 0.4, 0.4)],
        "around": [box(-1, -1, 5, 5)],
        "across": [box(-1, 0.2, 5, 0.4)],
        "corner": [box(5, 5, 4, 4)],
        "second part": [box(8, 8, 9, 9), [(0.5, 0.5)]],
    }
    disjoint = {
        "in the hole": [box(1.5, 1.5, 2, 2)],
        "moat": [box(-2, -2, 6, 6), box(-1, -1, 5, 5)],
        "empty": [],
    }
    lots_df = make.features(
        spark, [("LOT", *shape) for shape in {**intersecting, **disjoint}.items()] * 2
    )
    assert to_multiset(lots.lots_to_districts(lots_df, index)) == to_multiset(
        (name, "CD", "1") for name in intersecting
    )


def test_long_chain_of_adjacent_lots_dissolves_into_one_block(spark, at_any_size):
    adjacent_lots = [
        ("LOT", f"{199 - n:03d}", [box(n, 0, n + 1, 1)]) for n in range(200)
    ]
    requests_df = make.requests(
        spark,
        [
            request("a", bbl="000"),
            request("a", bbl="199"),
            *[request("b", bbl="007")] * 3,
        ],
    )
    blocks_df = lots.dissolve_lots_to_blocks(
        make.features(spark, [*adjacent_lots, ("LOT", "bare", [])]), requests_df
    )
    assert to_multiset(blocks_df.drop("bbl")) == {
        ("000", 200, 2): 200,
        ("bare", 1, 0): 1,
    }


def test_nearest_district(spark, cd_index):
    boundary_point = {"lon": 1.5, "lat": 1.0}
    rows = [
        request("pier", offset(boundary_point, north_m=999)),
        request("pier", OUTSIDE_POINT),
        request("tie", offset({"lon": 1.0, "lat": 1.0}, east_m=0.1, north_m=300)),
        request("too far", offset(boundary_point, north_m=1001)),
        request("also on land", offset(boundary_point, north_m=5)),
        request("also on land", EAST_POINT),
    ]
    result_df = proximity.nearest_district(make.requests(spark, rows), cd_index)
    assert sorted(result_df.collect()) == [
        ("pier", "102", pytest.approx(999)),
        ("tie", "101", pytest.approx(300)),
        ("too far", None, None),
    ]


def test_recovers_malformed_coordinates(spark):
    index = PolygonIndex.build(
        make.features(spark, [("CD", "1", [box(-74, 40, -73, 41)])])
    )
    recoverable = {
        "unsigned": (73.875, 40.75),
        "swapped": (40.75, -73.875),
        "swapped_unsigned": (40.75, 73.875),
        "in_feet": (1_018_884.097, 212_546.598),
    }
    others = {
        "right": (-73.875, 40.75),
        "zero": (0.0, 0.0),
        "half": (73.875, None),
        "huge": (np.inf, 1e300),
    }
    rows = [
        request(name, {"lon": lon, "lat": lat})
        for name, (lon, lat) in {**recoverable, **others}.items()
    ]
    assert sorted(
        coordinates.recover_coordinates(make.requests(spark, rows * 2), index).collect()
    ) == [
        (
            name,
            *recoverable[name],
            name,
            pytest.approx(-73.875),
            pytest.approx(40.75),
            "1",
        )
        for name in sorted(recoverable)
    ]


@pytest.mark.parametrize(
    "max_spot_pairs", [10_000, 4], ids=["spot_by_spot", "by_splitting"]
)
def test_incident_groups_match_brute_force(spark, max_spot_pairs):
    rng, rows = random.Random(9), []
    for _ in range(60):
        centre = offset(WEST_POINT, rng.uniform(0, 700), rng.uniform(0, 150))
        minute = rng.randrange(300)
        for _ in range(8):
            point = offset(centre, rng.uniform(0, 12), rng.uniform(0, 12))
            created = AS_OF + timedelta(minutes=minute + rng.randrange(15))
            complaint = rng.choice(["Noise", "NOISE", "noise "])
            rows.append(
                request(
                    f"{rng.randrange(9000):04d}", point, created, customer_ct=complaint
                )
            )

    edges = [
        (a["sr_number"], b["sr_number"])
        for a, b in combinations(rows, 2)
        if a["customer_ct"].upper() == b["customer_ct"].upper()
        and abs(a["created_date"] - b["created_date"]) <= timedelta(hours=1)
        and metres_between((a["lon"], a["lat"]), (b["lon"], b["lat"])) <= 50
    ]
    rows += [
        request("no point", None, AS_OF, customer_ct="Noise"),
        request("no type", WEST_POINT, AS_OF),
    ]
    expected = brute_force_components({row["sr_number"] for row in rows}, edges)
    sizes = Counter(expected.values())

    result_df = incidents.incident_groups(
        make.requests(spark, rows), max_spot_pairs=max_spot_pairs
    )
    assert to_multiset(result_df) == to_multiset(
        (sr_number, group_id, sizes[group_id])
        for sr_number, group_id in expected.items()
    )


def test_incident_groups_avoid_pairwise_comparison_on_skewed_location(spark):
    skewed_df = spark.range(100_000, 200_000).selectExpr(
        "string(id) AS sr_number",
        "id * 1e-9 AS lon",
        "0D AS lat",
        "'Noise' AS customer_ct",
        "timestamp_ntz'2025-01-01' + make_dt_interval(0, 0, 0, id / 10) AS created_date",
    )
    assert incidents.incident_groups(skewed_df).drop(
        "sr_number"
    ).distinct().collect() == [("100000", 100_000)]


def test_heat_map_stops_splitting_at_max_depth(spark):
    rows = [request(str(number), {"lon": -0.5, "lat": 0.5}) for number in range(21)] + [
        request("lone", OUTSIDE_POINT)
    ] * 30
    assert to_multiset(
        density.adaptive_heat_map(make.requests(spark, rows))
    ) == to_multiset([(16, -32768, 32768, 21), (0, 5, 5, 1)])


def test_median_point_is_within_tolerance_of_grid_search(spark):
    rng = np.random.default_rng(10)
    offsets_m = {
        "scattered": rng.normal(0, 800, (300, 2)),
        "mostly one spot": np.vstack(
            [np.zeros((160, 2)), rng.normal(3000, 500, (150, 2))]
        ),
        "nearly half at one spot": np.vstack(
            [np.zeros((149, 2)), rng.normal(3000, 40, (151, 2))]
        ),
        "cluster and outliers": np.vstack(
            [rng.normal(0, 10, (300, 2)), rng.normal(30_000, 10, (5, 2))]
        ),
        "single": np.zeros((1, 2)),
    }
    point_sets = {
        name: (n + 0.5, 0.5) + offsets / METRES_PER_DEGREE
        for n, (name, offsets) in enumerate(offsets_m.items())
    }
    shapes = [("CD", name, [box(n, 0, n + 1, 1)]) for n, name in enumerate(point_sets)]
    rows = [
        request(str(n), {"lon": x, "lat": y})
        for points in point_sets.values()
        for n, (x, y) in enumerate(points)
    ]

    def mean_distances(points, candidates):
        return np.linalg.norm(
            (points - candidates[:, None]) * METRES_PER_DEGREE, axis=2
        ).mean(axis=1)

    index = PolygonIndex.build(make.features(spark, shapes))
    actual = median_point.district_median_point(
        make.requests(spark, rows * 2), index
    ).collect()
    assert {row.geoid: row.points for row in actual} == {
        name: len(points) for name, points in point_sets.items()
    }
    grid_steps = np.mgrid[-10:11, -10:11].reshape(2, -1).T
    for row in actual:
        points, best = point_sets[row.geoid], point_sets[row.geoid][0]
        for level in range(25):
            candidates = best + grid_steps * 0.05 / 2**level
            best = candidates[mean_distances(points, candidates).argmin()]
        best_distance, actual_distance = mean_distances(
            points, np.array([best, (row.lon, row.lat)])
        )
        assert row.mean_distance_m == pytest.approx(actual_distance, abs=1e-6)
        assert actual_distance <= best_distance * 1.001 + 0.5


def test_median_point_raises_when_tolerance_is_not_met(spark, cd_index, monkeypatch):
    monkeypatch.setattr(median_point, "ABSOLUTE_TOLERANCE_M", -1)
    with pytest.raises(ArithmeticError, match="could not be proven"):
        median_point.district_median_point(
            make.requests(spark, [request("a", make.WEST_POINT)]), cd_index
        )
