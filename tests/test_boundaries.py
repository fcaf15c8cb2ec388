from pathlib import Path

import pytest

from tests.support import builders as make
from tests.support.builders import AS_OF, to_multiset, request
from tests.support.shapefiles import (
    CITY_RINGS,
    NAD83_PRJ,
    STATE_PLANE_PRJ,
    WGS84_PRJ,
    write_shapefiles,
    make_edition,
    make_shapefile,
    zipped,
)
from wardmark.plans.dimensions import (
    refresh_dimensions,
    stack_dimensions,
    write_dimension,
)
from wardmark.plans.refresh import refresh_from_boundary_files
from wardmark.sources import boundaries
from wardmark.sources.boundaries import BoundaryError
from wardmark.sources.shapefile_format import (
    InvalidShapefileError,
    decode_shapefile,
    identify_crs,
)


@pytest.mark.parametrize(
    ("prj", "crs"),
    [
        (NAD83_PRJ, "EPSG:4269"),
        (WGS84_PRJ.replace(",", ",\n  "), "EPSG:4326"),
        (STATE_PLANE_PRJ, "EPSG:2263"),
        (STATE_PLANE_PRJ.replace("0.3048006096012192", "0.3048"), None),
        (STATE_PLANE_PRJ.replace("-74.0", "-74.5"), None),
        (STATE_PLANE_PRJ.replace("Lambert_Conformal_Conic", "Albers"), None),
        (NAD83_PRJ.replace("1983", "1927"), None),
        (NAD83_PRJ.replace('"Greenwich",0.0', '"Paris",2.337'), None),
        ("", None),
    ],
    ids=[
        "nad83",
        "wgs84",
        "state_plane",
        "other_foot",
        "other_meridian",
        "albers",
        "nad27",
        "paris",
        "blank",
    ],
)
def test_crs_is_identified_by_its_parameters(prj, crs):
    assert identify_crs(prj) == crs


@pytest.mark.parametrize("extension", ["shp", "dbf"])
def test_file_truncated_at_any_offset_is_rejected(extension):
    files = make_edition()["bid"]
    for length in range(len(files[extension])):
        with pytest.raises(InvalidShapefileError, match="damaged"):
            decode_shapefile({**files, extension: files[extension][:length]})


@pytest.mark.parametrize("encoding", ["utf-8", "latin-1"])
def test_undeclared_encoding_is_detected(encoding):
    files = make_shapefile([({"name": "Café"}, None)], encoding=encoding)
    del files["cpg"]
    assert decode_shapefile(files)[1] == [{"name": "Café"}]


def test_unzipped_shapefiles_are_read_with_attributes_and_geometry(spark, tmp_path):
    features_df = boundaries.scan_layer_shapefile(
        spark, write_shapefiles(tmp_path, **make_edition())
    )
    assert features_df.filter("type = 'CD'").first().rings == CITY_RINGS
    assert to_multiset(boundaries.describe_features(features_df)) == to_multiset(
        [
            (
                "BID",
                1,
                "7",
                "Café Row",
                "EPSG:2263",
                1,
                3,
                984_250,
                0,
                1_100_000,
                300_000,
            ),
            ("BID", 2, "7", "Café Row", "EPSG:2263", 0, 0, None, None, None, None),
            (
                "CBD",
                1,
                "C1\N{NO-BREAK SPACE}",
                "Core",
                "EPSG:4269",
                2,
                10,
                -74,
                40,
                -73,
                41,
            ),
            ("CD", 1, "101", None, "EPSG:4326", 2, 10, -74, 40, -73, 41),
            ("PD", 1, "9", None, "EPSG:4269", 2, 10, -74, 40, -73, 41),
        ]
    )


def test_zipped_shapefile_is_reprojected_to_degrees(spark, tmp_path):
    features_df = boundaries.scan_layer_zip(
        spark, write_shapefiles(tmp_path, **make_edition())
    )
    first_vertex, _, _, null_shape = sorted(
        boundaries.list_vertices(features_df).collect()
    )
    assert first_vertex == (
        "EBC",
        1,
        1,
        1,
        "3",
        pytest.approx(-74),
        pytest.approx(40 + 10 / 60),
    )
    assert null_shape == ("EBC", 2, 0, 0, "4", None, None)


def test_each_shapefile_is_validated_independently(spark, tmp_path):
    valid_files = make_edition()["pd"]
    # The invalid shapefiles are corrupted on purpose.
    cases = [
        ("ok", valid_files),
        ("ok", zipped(valid_files)),
        ("bad_archive", {"zip": zipped(valid_files)["zip"][:100]}),
        ("bad_archive", {"zip": b""}),
        ("incomplete", {"shx": b"index only"}),
        ("incomplete", zipped({"shp": valid_files["shp"], "prj": b"unknown"})),
        ("damaged", {**valid_files, "shp": b""}),
        (
            "damaged",
            {**valid_files, "dbf": make_edition()["bid"]["dbf"], "cpg": b"1252"},
        ),
        (
            "unknown_crs",
            make_shapefile([({"precinct": "1.5"}, CITY_RINGS)], 'LOCAL_CS["Sheet"]'),
        ),
        (
            "bad_id",
            make_shapefile(
                [({"precinct": "1"}, CITY_RINGS), ({"precinct": "1.5"}, CITY_RINGS)]
            ),
        ),
        ("bad_id", make_shapefile([({"precinct": ""}, CITY_RINGS)])),
        ("bad_id", make_shapefile([({"number": "1"}, CITY_RINGS)])),
    ]
    for index, (_, files) in enumerate(cases):
        write_shapefiles(tmp_path / f"v{index}.0", pd=files)
    assert to_multiset(
        boundaries.validate_boundary_delivery(spark, str(tmp_path))
    ) == to_multiset(
        (f"v{index}.0/pd", verdict, 1 if verdict == "ok" else None)
        for index, (verdict, _) in enumerate(cases)
    )


def test_nightly_refresh_runs_from_boundary_files(spark, warehouse, tmp_path):
    requests_df = make.requests(
        spark, [request("a", {"lon": -73.875, "lat": 40.75}, closed=AS_OF)]
    )
    result = refresh_from_boundary_files(
        warehouse,
        requests_df,
        write_shapefiles(tmp_path / "next", **make_edition()),
        AS_OF,
    )
    districts = [
        ("BID", "7"),
        ("CBD", "C1\N{NO-BREAK SPACE}"),
        ("CD", "101"),
        ("PD", "9"),
        ("EBC", "3"),
    ]
    assert (
        to_multiset(result.tags)
        == to_multiset(warehouse.membership().read())
        == to_multiset(("a", *district) for district in districts)
    )


@pytest.mark.parametrize(
    ("ebc", "complaint"),
    [({}, "No boundary files for EBC"), ({"zip": b"?"}, "bad_archive")],
)
def test_invalid_boundary_files_fail_before_any_write(
    spark, warehouse, tmp_path, ebc, complaint
):
    folder = write_shapefiles(tmp_path / "next", **make_edition(ebc=ebc))
    with pytest.raises(BoundaryError, match=complaint):
        refresh_from_boundary_files(warehouse, make.requests(spark, []), folder, AS_OF)
    assert not Path(warehouse.folder).exists()


def test_dimension_ids_are_truncated_and_trimmed(warehouse, tmp_path):
    folder = write_shapefiles(
        tmp_path / "next",
        **make_edition(
            pd=make_shapefile([({"precinct": "9.7"}, CITY_RINGS)]), ebc={"zip": b"?"}
        ),
    )
    tables = refresh_dimensions(warehouse, folder)
    assert [len(table.columns) for table in tables.values()] == [5, 2, 1, 1]
    assert to_multiset(stack_dimensions(tables)) == {
        (
            "business_improvement_district",
            "7",
            "Café Row",
            "North",
            "2010-01-01",
            None,
        ): 2,
        ("central_business_district", "C1", "Core", None, None, None): 1,
        ("community_district", "101", None, None, None, None): 1,
        ("police_precinct", "9", None, None, None, None): 1,
    }


def test_missing_id_fails_before_any_dimension_is_overwritten(warehouse, tmp_path):
    folder = write_shapefiles(
        tmp_path / "next",
        **make_edition(pd=make_shapefile([({"precinct": ""}, CITY_RINGS)])),
    )
    with pytest.raises(Exception, match="District id is missing"):
        refresh_dimensions(warehouse, folder)
    assert not Path(warehouse.folder).exists()


def test_dimension_columns_are_cast_to_string(spark, warehouse):
    df = make.table(
        spark,
        "id bigint, area double, created date",
        [(7, 1.5, AS_OF.date()), (None, None, None)],
    )
    assert to_multiset(write_dimension(warehouse, "example", df)) == to_multiset(
        [("7", "1.5", "2025-01-20"), (None, None, None)]
    )


def test_unrelated_files_are_ignored(spark, tmp_path):
    folder = write_shapefiles(tmp_path, **make_edition())
    for name in ("cd.shp.xml", "cd.sbn", "README.txt", "._cd.shp", "manual.zip"):
        (tmp_path / name).write_text("no boundaries")
    assert boundaries.scan_layer_shapefile(spark, folder).count() == 5
    assert boundaries.scan_layer_zip(spark, folder).count() == 2


def test_multiple_shapefiles_for_a_layer_fail_unless_one_is_specified(spark, tmp_path):
    folder = write_shapefiles(
        tmp_path,
        **make_edition(),
        districts_25a=make_shapefile([({"boro_cd": "205"}, CITY_RINGS)]),
    )
    write_shapefiles(tmp_path / "old", cd=make_edition()["cd"])
    with pytest.raises(
        BoundaryError, match="More than one set of boundary files for CD"
    ):
        boundaries.read_layers(spark, folder)
    features_df = boundaries.read_layers(
        spark, folder, layer_files={"CD": "districts_25a.shp"}
    )
    assert [row.geoid for row in features_df.filter("type = 'CD'").collect()] == ["205"]
