import math
import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from tests.support import builders as make
from tests.support.builders import (
    OUTSIDE_POINT,
    EAST_POINT,
    WEST_POINT,
    at,
    to_multiset,
    box,
    request,
)
from tests.support.geometry import METRES_PER_DEGREE, covers, offset
from wardmark.models import queries, service_areas
from wardmark.models.missing_district import predict_missing_district
from wardmark.models.peer_groups import cluster_districts_by_complaints
from wardmark.models.rebalancing import rebalance_districts
from wardmark.models.resolution_time import predict_resolution_time
from wardmark.models.section_boundaries import infer_section_boundaries
from wardmark.models.volume_forecast import forecast_district_volume
from wardmark.operators.layers import CD
from wardmark.operators.spatial_join import PolygonIndex
from wardmark.sources.dataset import Dataset

CUTOFF = at("2024-10-01")
BEFORE, AFTER = at("2024-06-01"), at("2024-11-01")


def test_finer_grained_features_outperform_ambiguous_zip_code(
    spark, warehouse, cd_index
):
    train_rows = [
        request(f"w{n}", WEST_POINT, BEFORE, incident_zip="1", sanitation_section="W")
        for n in range(30)
    ]
    train_rows += [
        request(f"e{n}", EAST_POINT, BEFORE, incident_zip="1", sanitation_section="E")
        for n in range(10)
    ]
    inference_rows = [
        request("east", EAST_POINT, AFTER, incident_zip="1", sanitation_section="e "),
        request(
            "misleading address",
            EAST_POINT,
            AFTER,
            incident_zip="1",
            sanitation_section="W",
        ),
        request("at sea", OUTSIDE_POINT, BEFORE, sanitation_section="E"),
        request("blank"),
    ]
    result = predict_missing_district(
        warehouse, make.requests(spark, train_rows + inference_rows), cd_index, CUTOFF
    )
    predictions = result.predictions.collect()
    assert to_multiset(row[:3] for row in predictions) == to_multiset(
        [
            ("east", "test", "102"),
            ("misleading address", "test", "101"),
            ("at sea", "unplaced", "102"),
            ("blank", "unplaced", "101"),
        ]
    )
    assert all(0 < row.confidence <= 1 for row in predictions)
    assert result.scores == {
        "test_requests": 2,
        "accuracy": 0.5,
        "zip_code_accuracy": 0.0,
    }


def test_resolution_time_trains_only_on_requests_closed_before_cutoff(
    spark, warehouse, cd_index
):
    rng = random.Random(14)

    def make_closed_request(sr_number, complaint, created, hours):
        return request(
            sr_number,
            WEST_POINT,
            created,
            created + timedelta(hours=hours),
            customer_ct=complaint,
        )

    typical_hours = {"Noise": 3, "Tree": 300}
    rows = [
        make_closed_request(f"{k}{n}", k, BEFORE, h * rng.lognormvariate(0, 0.2))
        for k, h in typical_hours.items()
        for n in range(200)
    ]
    rows += [
        make_closed_request(f"ends late {n}", "Noise", BEFORE, 5000) for n in range(200)
    ]
    rows += [
        make_closed_request("noise", "NOISE", AFTER, 3),
        make_closed_request("tree", "Tree", AFTER, 300),
        make_closed_request("odd", None, AFTER, -1),
    ]

    result = predict_resolution_time(
        warehouse, make.requests(spark, rows), cd_index, CUTOFF
    )
    noise, invalid, tree = sorted(result.predictions.collect())
    assert (noise, tree) == (
        ("noise", 3, pytest.approx(3, rel=0.1)),
        ("tree", 300, pytest.approx(300, rel=0.1)),
    )
    assert invalid.actual_hours is None and 3 < invalid.predicted_hours < 300
    assert result.scores["log_error"] < 0.1 * result.scores["median_log_error"]
    assert Path(warehouse.path("models/resolution_time")).is_dir()


def test_forecast_fits_trend_and_weekly_seasonality_despite_outlier(
    spark, warehouse, cd_index
):
    def expected_volume(day):
        return 100 * math.exp(0.005 * day) * (0.5 if day % 7 > 4 else 1)

    def run_forecast(end_day):
        counts = {
            day: round(expected_volume(day)) * (8 if day == -3 else 1)
            for day in range(-90, end_day)
        }
        rows = [
            request(f"{day} {n}", WEST_POINT, CUTOFF + timedelta(day))
            for day in counts
            for n in range(counts[day])
        ]
        return forecast_district_volume(
            warehouse, make.requests(spark, rows), cd_index, CUTOFF
        )

    with_actuals = run_forecast(end_day=14)
    without_actuals = run_forecast(end_day=0)
    forecasts = [row.forecast for row in sorted(with_actuals.predictions.collect())]
    assert forecasts == pytest.approx(
        [*map(expected_volume, range(14)), *[0] * 14], rel=0.02
    )
    assert forecasts == pytest.approx(
        [row.forecast for row in sorted(without_actuals.predictions.collect())]
    )
    assert with_actuals.scores["error"] < 0.1 * with_actuals.scores["last_week_error"]


def test_service_areas_converge_with_low_inertia(spark, warehouse, cd_index):
    points = np.vstack(
        [
            np.random.default_rng(15).uniform(0.1, 0.5, (3000, 2)),
            np.full((1000, 2), 0.3),
        ]
    )
    rows = [
        request(f"{n:04d}", {"lon": x, "lat": y}) for n, (x, y) in enumerate(points)
    ]
    requests_df = make.requests(
        spark, [*rows, *rows[:100], request("off the map", OUTSIDE_POINT)]
    )
    actual = sorted(
        service_areas.cluster_service_areas(warehouse, requests_df, cd_index).collect()
    )

    centroids = np.array([(row.lon, row.lat) for row in actual])
    squared_distances = (((points[:, None] - centroids) * METRES_PER_DEGREE) ** 2).sum(
        axis=2
    )
    labels = squared_distances.argmin(axis=1)
    assert [row.area_no for row in actual] == list(
        range(1, 13)
    ) and centroids.tolist() == sorted(centroids.tolist())
    assert [row.points for row in actual] == np.bincount(labels).tolist()
    assert all(
        np.linalg.norm(
            (points[labels == n].mean(axis=0) - centroids[n]) * METRES_PER_DEGREE
        )
        < 200
        for n in range(12)
    )
    assert (
        squared_distances.min(axis=1).sum()
        < 0.12 * (((points - points.mean(axis=0)) * METRES_PER_DEGREE) ** 2).sum()
    )
    tags_df = spark.read.parquet(warehouse.path(service_areas.AREA_TAGS_TABLE))
    assert to_multiset(tags_df) == to_multiset(
        (f"{n:04d}", "AREA", str(area + 1)) for n, area in enumerate(labels)
    )


@pytest.mark.parametrize(
    "spots", [[], [WEST_POINT], [WEST_POINT, offset(WEST_POINT, 1), EAST_POINT]]
)
def test_one_service_area_per_location_when_fewer_locations_than_clusters(
    spark, warehouse, cd_index, spots
):
    requests_df = make.requests(
        spark, [request(str(n), point) for point in spots for n in range(3)]
    )
    result_df = service_areas.cluster_service_areas(warehouse, requests_df, cd_index)
    assert to_multiset(result_df.select("area_no", "points")) == to_multiset(
        (n + 1, 3) for n in range(len(spots))
    )


def make_district_grid_index(spark, grid_size):
    shapes = [
        ("CD", f"{x}{y}", [box(x / 16, y / 16, (x + 1) / 16, (y + 1) / 16)])
        for x, y in np.ndindex(grid_size, grid_size)
    ]
    return PolygonIndex.build(make.features(spark, shapes))


@pytest.mark.parametrize(
    ("groups", "expected"),
    [
        (2, {"00": "00", "01": "00", "10": "10", "11": "10"}),
        (5, {"00": "00", "01": "00", "10": "10", "11": "11"}),
    ],
)
@pytest.mark.parametrize("seed_districts", [1, 300])
def test_peer_groups_cluster_by_complaint_distribution_regardless_of_volume(
    spark, groups, expected, seed_districts
):
    complaints = {"00": "aab", "01": "AaB" * 7, "10": "cccb", "11": "ccccb"}
    rows = [
        request(
            str(n),
            {"lon": (int(geoid[0]) + 0.5) / 16, "lat": (int(geoid[1]) + 0.5) / 16},
            customer_ct=complaint,
        )
        for geoid, complaint_types in complaints.items()
        for n, complaint in enumerate([*complaint_types, None])
    ]
    requests_df = make.requests(spark, rows)
    index = make_district_grid_index(spark, 2)
    result_df = cluster_districts_by_complaints(
        requests_df, index, groups, seed_districts
    )
    assert to_multiset(result_df) == to_multiset(
        (geoid, len(complaints[geoid]), group) for geoid, group in expected.items()
    )


def test_inferred_section_boundaries_classify_held_out_points(spark):
    rng = np.random.default_rng(16)

    def true_section(lon, lat):
        """Return the ground-truth label: one circular section surrounded by four concave ones."""
        return np.where(
            np.hypot(lon - 1.05, lat - 1.05) < 0.025, 4, (lon > 1.05) + 2 * (lat > 1.05)
        )

    training, held_out = rng.uniform(1, 1.1, (2, 2, 3000))
    labels = np.where(
        rng.random(3000) < 0.03, rng.integers(0, 5, 3000), true_section(*training)
    )
    rows = [
        request("a", {"lon": x, "lat": y}, sanitation_section=str(s))
        for x, y, s in zip(*training, labels)
    ]
    rows += [
        {**row, "lon": -row["lon"], "sanitation_section": "0"} for row in rows[:100]
    ] + [request("blank", WEST_POINT)]

    actual = sorted(infer_section_boundaries(make.requests(spark, rows)).collect())
    coverage_masks = np.array([covers(row.rings, *held_out) for row in actual])
    assert [row.geoid for row in actual] == list("01234")
    assert (coverage_masks.sum(axis=0) == 1).all()
    assert (coverage_masks.argmax(axis=0) == true_section(*held_out)).mean() > 0.95
    assert [len(row.rings) for row in actual] == [1] * 5


def test_rebalancing_reduces_load_variance_without_gaps_or_overlaps(spark):
    lons, lats = np.random.default_rng(17).beta(1.2, 2.0, (2, 8000)) * 5 / 16
    rows = [
        request(str(n), {"lon": x, "lat": y})
        for n, (x, y) in enumerate(zip(lons, lats))
    ]
    requests_df = make.requests(
        spark, [*rows, *rows[:50], request("blank"), request("at sea", OUTSIDE_POINT)]
    )
    actual = rebalance_districts(
        requests_df, make_district_grid_index(spark, 5)
    ).collect()

    counts_before = Counter(f"{int(x * 16)}{int(y * 16)}" for x, y in zip(lons, lats))
    coverage_masks = np.array([covers(row.rings, lons, lats) for row in actual])
    assert {row.geoid: row.requests_before for row in actual} == counts_before
    assert [row.requests_after for row in actual] == coverage_masks.sum(axis=1).tolist()
    assert (coverage_masks.sum(axis=0) == 1).all()
    assert all(len(row.rings) == 1 for row in actual)
    assert np.std([row.requests_after for row in actual]) < 0.7 * np.std(
        list(counts_before.values())
    )
    assert min(row.kept_share for row in actual) >= 0.5


def test_resolution_time_handles_high_cardinality_complaint_types(
    spark, warehouse, cd_index
):
    rng = random.Random(18)
    hours_by_type = [rng.lognormvariate(3, 1.2) for _ in range(5000)]
    rows = [
        request(
            f"{complaint_type} {n}",
            WEST_POINT,
            start,
            start + timedelta(hours=hours),
            customer_ct=str(complaint_type),
        )
        for complaint_type, typical_hours in enumerate(hours_by_type)
        for n, start in enumerate([BEFORE, BEFORE, BEFORE, AFTER])
        for hours in [typical_hours * rng.uniform(0.7, 1.4)]
    ]
    scores = predict_resolution_time(
        warehouse, make.requests(spark, rows), cd_index, CUTOFF
    ).scores
    assert scores["log_error"] < 0.4 * scores["median_log_error"]


def test_forecast_is_nonzero_for_district_without_recent_requests(
    spark, warehouse, cd_index
):
    rows = [
        request(
            f"{day}", EAST_POINT if day < -150 else WEST_POINT, CUTOFF + timedelta(day)
        )
        for day in range(-400, 0)
    ]
    predictions_df = forecast_district_volume(
        warehouse, make.requests(spark, rows), cd_index, CUTOFF
    ).predictions
    totals = dict(predictions_df.groupBy("geoid").sum("forecast").collect())
    assert 0 < totals["102"] < totals["101"] / 4 and sum(
        totals.values()
    ) == pytest.approx(14)


def test_peer_groups_assign_every_district_in_large_layer(spark):
    points = {(x, y): {"lon": x + 0.5, "lat": y + 0.5} for x, y in np.ndindex(40, 30)}
    shapes = [("CD", f"{x % 3} {x} {y}", [box(x, y, x + 1, y + 1)]) for x, y in points]
    rows = [
        request("a", point, customer_ct=str(x % 3)) for (x, _), point in points.items()
    ]
    index = PolygonIndex.build(make.features(spark, shapes))
    result_df = cluster_districts_by_complaints(make.requests(spark, rows), index)
    expected_groups = {"0": "0 0 0", "1": "1 1 0", "2": "2 11 0"}
    assert to_multiset(result_df) == to_multiset(
        (geoid, 1, expected_groups[geoid[0]]) for _, geoid, _ in shapes
    )


def test_section_boundaries_include_outlying_and_unlocated_sections(spark):
    rng = np.random.default_rng(19)
    points = {
        "town": rng.uniform(1, 1.05, (3000, 2)),
        "island": rng.uniform(2, 2.01, (120, 2)),
    }
    rows = [
        request("a", {"lon": x, "lat": y}, sanitation_section=section)
        for section in points
        for x, y in points[section]
    ]
    result_df = infer_section_boundaries(
        make.requests(spark, [*rows, request("a", sanitation_section="nowhere")])
    )
    outlying, unlocated, _ = sorted(result_df.collect())
    assert covers(outlying.rings, *points["island"].T).all() and (
        unlocated.spots,
        unlocated.rings,
    ) == (0, [])


@pytest.fixture(scope="module")
def city(spark, data_dir):
    """Return the sample dataset's requests and its materialized community district index."""
    dataset = Dataset(spark, data_dir)
    return dataset.requests, dataset.index(CD).materialized()


def test_models_outperform_baselines_on_sample_data(warehouse, city):
    district_scores = predict_missing_district(warehouse, *city, CUTOFF).scores
    assert district_scores["accuracy"] >= district_scores["zip_code_accuracy"] + 0.05
    resolution_scores = predict_resolution_time(warehouse, *city, CUTOFF).scores
    assert (
        resolution_scores["log_error"] <= 0.75 * resolution_scores["median_log_error"]
    )
    volume_scores = forecast_district_volume(
        warehouse, *city, queries.DEFAULT_FORECAST_START
    ).scores
    assert volume_scores["error"] <= 0.9 * volume_scores["last_week_error"]


def test_peer_groups_converge_with_low_inertia_on_sample_data(city):
    requests_df, index = city
    complaints_df = (
        index.tag(requests_df)
        .selectExpr("geoid", "upper(customer_ct) AS complaint", "sr_number")
        .dropna()
        .distinct()
    )
    counts = (
        complaints_df.toPandas()
        .groupby(["geoid", "complaint"])
        .size()
        .unstack(fill_value=0)
    )
    shares = counts.div(counts.sum(axis=1), axis=0)
    groups = (
        cluster_districts_by_complaints(*city)
        .toPandas()
        .set_index("geoid")
        .peer_group[shares.index]
    )

    centroids = shares.groupby(groups).mean()
    assigned_distances = np.linalg.norm(
        shares.to_numpy() - centroids.loc[groups].to_numpy(), axis=1
    )
    nearest_distances = np.linalg.norm(
        shares.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).min(axis=1)
    assert (
        len(centroids) == 5 and (assigned_distances <= nearest_distances + 0.001).all()
    )
    assert (assigned_distances**2).sum() <= 0.8 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()


def test_rebalancing_keeps_hotspot_and_balances_other_districts_on_sample_data(city):
    *others, busiest = sorted(
        rebalance_districts(*city).collect(), key=lambda row: row.requests_before
    )
    before, after = (
        [row[column] for row in others]
        for column in ("requests_before", "requests_after")
    )
    assert busiest.requests_before >= busiest.requests_after > 2 * max(after)
    assert np.std(after) < 0.9 * np.std(before)
    assert min(row.kept_share for row in [*others, busiest]) >= 0.5


def test_service_areas_converge_with_low_inertia_on_sample_data(warehouse, city):
    requests_df, index = city
    points_df = index.tag(requests_df).select("sr_number", "lon", "lat").distinct()
    points_m = np.array([row[1:] for row in points_df.collect()]) * METRES_PER_DEGREE
    centroids = (
        np.array(
            service_areas.cluster_service_areas(warehouse, *city)
            .select("lon", "lat")
            .collect()
        )
        * METRES_PER_DEGREE
    )
    squared_distances = ((points_m[:, None] - centroids) ** 2).sum(axis=2)
    cluster_means = [
        points_m[squared_distances.argmin(axis=1) == area].mean(axis=0)
        for area in range(12)
    ]
    assert np.linalg.norm(cluster_means - centroids, axis=1).max() < 200
    assert (
        squared_distances.min(axis=1).sum()
        < 0.12 * ((points_m - points_m.mean(axis=0)) ** 2).sum()
    )
