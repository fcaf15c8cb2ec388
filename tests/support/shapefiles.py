"""A minimal shapefile writer."""

import io
import struct
import zipfile
from itertools import accumulate

from tests.support.builders import box

_DEGREES = 'PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]'
NAD83_PRJ = f'GEOGCS["Any",DATUM["D_North_American_1983",SPHEROID["GRS_1980",6378137.0,298.257222101]],{_DEGREES}]'
WGS84_PRJ = f'GEOGCS["Any",DATUM["D_WGS_1984",SPHEROID["WGS_1984",6378137.0,298.257223563]],{_DEGREES}]'
STATE_PLANE_PRJ = (
    f'PROJCS["Any",{NAD83_PRJ},PROJECTION["Lambert_Conformal_Conic"],PARAMETER["False_Easting",984250.0],'
    'PARAMETER["False_Northing",0.0],PARAMETER["Central_Meridian",-74.0],'
    'PARAMETER["Standard_Parallel_1",41.03333333333333],PARAMETER["Standard_Parallel_2",40.66666666666666],'
    'PARAMETER["Latitude_Of_Origin",40.16666666666666],UNIT["Foot_US",0.3048006096012192]]'
)
_FIELD_WIDTH = 24

CITY_RINGS = [box(-74, 40, -73, 41), box(-73.5, 40.25, -73.25, 40.5)]
STATE_PLANE_RINGS = [[(984_250, 0), (1_100_000, 300_000), (984_250, 300_000)]]


def make_edition(**overrides):
    """Build shapefiles for all five boundary layers, with optional per-layer overrides."""
    bid_attributes = {
        "BIDID": "7",
        "BID": "Café Row",
        "borough": "North",
        "created": "2010-01-01",
        "modified": "",
    }
    shapefiles = {
        "bid": make_shapefile(
            [(bid_attributes, STATE_PLANE_RINGS), (bid_attributes, None)],
            STATE_PLANE_PRJ,
            encoding="1252",
        ),
        "cbd": make_shapefile(
            [({"SDNAME": "Core", "sdlbl": "C1\N{NO-BREAK SPACE}"}, CITY_RINGS)]
        ),
        "cd": make_shapefile([({"boro_cd": "  101.00000"}, CITY_RINGS)], WGS84_PRJ),
        "pd": make_shapefile([({"precinct": "9.0"}, CITY_RINGS)]),
        "ebc": zipped(
            make_shapefile(
                [({"objectid": "3"}, STATE_PLANE_RINGS), ({"objectid": "4"}, None)],
                STATE_PLANE_PRJ,
            )
        ),
    }
    return {**shapefiles, **overrides}


def make_shapefile(records, prj=NAD83_PRJ, encoding="UTF-8"):
    """Return file contents keyed by extension. Each record is (attributes, rings); rings is None for a null shape."""
    attributes, shapes = zip(*records)
    return {
        "shp": _encode_shp(shapes),
        "dbf": _encode_dbf(attributes, encoding),
        "prj": prj.encode(),
        "cpg": encoding.encode(),
    }


def zipped(files):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for extension, content in files.items():
            archive.writestr(f"export/Layer.{extension.upper()}", content)
    return {"zip": buffer.getvalue()}


def write_shapefiles(folder, **shapefiles):
    folder.mkdir(parents=True, exist_ok=True)
    for name, files in shapefiles.items():
        for extension, content in files.items():
            (folder / f"{name}.{extension}").write_bytes(content)
    return str(folder)


def _encode_shp(shapes):
    body = b""
    for record_no, rings in enumerate(shapes, start=1):
        record = struct.pack("<i", 0)
        if rings is not None:
            *ring_offsets, num_points = accumulate(map(len, rings), initial=0)
            coordinates = [
                value for ring in rings for vertex in ring for value in vertex
            ]
            record = struct.pack(
                f"<i32x{2 + len(rings)}i{2 * num_points}d",
                5,
                len(rings),
                num_points,
                *ring_offsets,
                *coordinates,
            )
        body += struct.pack(">2i", record_no, len(record) // 2) + record
    return (
        struct.pack(">i20xi", 9994, 50 + len(body) // 2)
        + struct.pack("<2i64x", 1000, 5)
        + body
    )


def _encode_dbf(records, encoding):
    names = list(records[0])
    header = struct.pack(
        "<B3xIHH20x",
        3,
        len(records),
        33 + 32 * len(names),
        1 + _FIELD_WIDTH * len(names),
    )
    fields = b"".join(
        struct.pack("<11sc4xB15x", name.encode(), b"C", _FIELD_WIDTH) for name in names
    )
    rows = (
        b"".join(record[name].encode(encoding).ljust(_FIELD_WIDTH) for name in names)
        for record in records
    )
    return header + fields + b"\r" + b"".join(b" " + row for row in rows)
