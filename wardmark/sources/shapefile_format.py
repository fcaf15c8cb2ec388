"""Decode a shapefile set from bytes into 2-D polygons, attributes and a coordinate reference system (CRS).

The binary layouts follow the ESRI Shapefile Technical Description (1998) and dBASE III.
"""

from __future__ import annotations

import io
import math
import re
import struct
import zipfile
import zlib
from collections.abc import Mapping
from pathlib import PurePosixPath

import numpy as np
import pyarrow as pa

from wardmark.functions.projection import NAD83, PROJECTED_SYSTEMS, WGS84, LambertConic

_SHP_MAGIC = 9994
_SHP_HEADER_BYTES = 100
_NULL_SHAPE, _POLYGON = 0, 5
_DBF_BLOCK_BYTES = 32
_DBF_END_OF_FIELDS = 0x0D

# Aliases that .prj files use for the two supported datums, lowercased and stripped of punctuation.
_DATUMS = {
    "dnorthamerican1983": NAD83,
    "northamericandatum1983": NAD83,
    "dwgs1984": WGS84,
    "wgs1984": WGS84,
    "dwgs84": WGS84,
    "wgs84": WGS84,
}


class InvalidShapefileError(Exception):
    """Raised when a set cannot be decoded. The message is ``bad_archive``, ``incomplete`` or ``damaged``."""


def decode_shapefile(
    files: Mapping[str, bytes],
) -> tuple[str | None, list[dict[str, str | None]], pa.Array]:
    """Return the CRS, attribute records and rings of a set, given its file contents keyed by extension."""
    if "zip" in files:
        files = {**files, **_unzip(files["zip"])}
    if not {"shp", "dbf", "prj"} <= files.keys():
        raise InvalidShapefileError("incomplete")
    try:
        shapes = _read_shapes(files["shp"])
        code_page = (
            files.get("cpg", b"").decode("utf-8-sig").strip().removeprefix("ANSI ")
        )
        records = _read_attributes(files["dbf"], code_page)
    except (ValueError, LookupError, struct.error) as error:
        raise InvalidShapefileError("damaged") from error
    if len(shapes) != len(records):
        raise InvalidShapefileError("damaged")
    return identify_crs(files["prj"].decode("latin-1")), records, shapes


def identify_crs(wkt: str) -> str | None:
    """Return the supported CRS that a .prj describes, or None. Matches on datum and parameters, not the CRS name."""
    normalized_wkt = re.sub(r'[\s_"]', "", wkt.lower())

    def extract_name(keyword: str) -> str | None:
        match = re.search(rf"[\[,]{keyword}\[(\w*)", normalized_wkt)
        return match and match[1]

    def extract_values(keyword: str) -> list[tuple[str, float]]:
        matches = re.findall(
            rf"{keyword}\[([^,]*),([-+]?\d*\.?\d+(?:e[-+]?\d+)?)", normalized_wkt
        )
        return [(name, float(value)) for name, value in matches]

    datum = _DATUMS.get(extract_name("datum"))
    units = [factor for _, factor in extract_values("unit")]
    if (
        not units
        or not _is_close(units[0], math.radians(1))
        or any(lon for _, lon in extract_values("primem"))
    ):
        return None
    if "projcs[" not in normalized_wkt:
        return datum if "geogcs[" in normalized_wkt else None
    if datum != NAD83 or not (extract_name("projection") or "").startswith(
        "lambertconformalconic"
    ):
        return None
    params = dict(extract_values("parameter"))
    return next(
        (
            crs
            for crs, projection in PROJECTED_SYSTEMS.items()
            if _matches_conic_projection(projection, params, units[-1])
        ),
        None,
    )


def _matches_conic_projection(
    projection: LambertConic, params: Mapping[str, float], unit_m: float
) -> bool:
    parallels = sorted(params.get(f"standardparallel{n}", math.inf) for n in (1, 2))
    return (
        all(map(_is_close, parallels, sorted(projection.parallels)))
        and _is_close(unit_m, projection.unit_m)
        and _is_close(params.get("latitudeoforigin", 0), projection.origin_lat)
        and _is_close(params.get("centralmeridian", 0), projection.origin_lon)
        and _is_close(params.get("falseeasting", 0), projection.false_easting)
        and _is_close(params.get("falsenorthing", 0), projection.false_northing)
        and _is_close(params.get("scalefactor", 1), 1)
    )


def _is_close(a: float, b: float) -> bool:
    return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)


def _unzip(archive: bytes) -> dict[str, bytes]:
    try:
        with zipfile.ZipFile(io.BytesIO(archive)) as zip_file:
            paths = {name: PurePosixPath(name) for name in zip_file.namelist()}
            visible_names = (
                name for name, path in paths.items() if not path.name.startswith(".")
            )
            return {
                paths[name].suffix[1:].lower(): zip_file.read(name)
                for name in visible_names
            }
    except (
        zipfile.BadZipFile,
        zlib.error,
        EOFError,
        RuntimeError,
        ValueError,
    ) as error:
        raise InvalidShapefileError("bad_archive") from error


def _decode_text(raw: bytes, code_page: str) -> str:
    """Decode bytes using the declared code page. If there is none, try UTF-8 and fall back to Latin-1."""
    if code_page:
        return raw.decode(f"cp{code_page}" if code_page.isdigit() else code_page)
    try:
        return raw.decode("utf-8")
    except UnicodeDecodeError:
        return raw.decode("latin-1")


def _read_shapes(shp: bytes) -> pa.Array:
    """Parse the rings of each .shp record. A null shape yields an empty list."""
    magic, num_words = struct.unpack_from(">i20xi", shp)
    if magic != _SHP_MAGIC or not _SHP_HEADER_BYTES <= 2 * num_words <= len(shp):
        raise ValueError("not a whole .shp file")

    body = memoryview(shp)[_SHP_HEADER_BYTES : 2 * num_words]
    coordinates, ring_offsets, record_offsets = [np.empty(0)], [0], [0]
    while body:
        record_bytes = 2 * struct.unpack_from(">4xI", body)[0]
        record = body[8 : 8 + record_bytes]
        body = body[8 + record_bytes :]
        [shape_type] = struct.unpack_from("<i", record)
        if len(record) < record_bytes or shape_type not in (_NULL_SHAPE, _POLYGON):
            raise ValueError("not a whole 2-D polygon record")
        if shape_type == _POLYGON:
            num_rings, num_points = struct.unpack_from("<36x2I", record)
            part_offsets = [
                *struct.unpack_from(f"<44x{num_rings}I", record),
                num_points,
            ]
            if part_offsets[0] != 0 or part_offsets != sorted(part_offsets):
                raise ValueError("rings out of order")
            coordinates.append(
                np.frombuffer(record, "<f8", 2 * num_points, 44 + 4 * num_rings)
            )
            ring_offsets += [ring_offsets[-1] + end for end in part_offsets[1:]]
        record_offsets.append(len(ring_offsets) - 1)

    xy = np.concatenate(coordinates)
    if not np.isfinite(xy).all():
        raise ValueError("a coordinate is not a number")
    vertices = pa.StructArray.from_arrays([xy[0::2], xy[1::2]], names=["x", "y"])
    return pa.ListArray.from_arrays(
        record_offsets, pa.ListArray.from_arrays(ring_offsets, vertices)
    )


def _read_attributes(dbf: bytes, code_page: str) -> list[dict[str, str | None]]:
    """Parse each .dbf record into strings keyed by lowercase field name. Padding is stripped and blanks become None."""
    num_records, header_bytes, record_bytes = struct.unpack_from("<4xIHH", dbf)
    field_slices, offset = {}, 1
    for start in range(_DBF_BLOCK_BYTES, header_bytes - 1, _DBF_BLOCK_BYTES):
        if dbf[start] == _DBF_END_OF_FIELDS:
            break
        name, width = struct.unpack_from("<11s5xB", dbf, start)
        field_slices[_decode_text(name.partition(b"\0")[0], code_page).lower()] = slice(
            offset, offset + width
        )
        offset += width
    end = header_bytes + num_records * record_bytes
    if header_bytes <= _DBF_BLOCK_BYTES or offset > record_bytes or end > len(dbf):
        raise ValueError("not a whole .dbf file")

    def decode_value(raw: bytes) -> str | None:
        return _decode_text(raw.rstrip(b"\0"), code_page).strip(" ") or None

    records = (
        dbf[start : start + record_bytes]
        for start in range(header_bytes, end, record_bytes)
    )
    return [
        {
            name: decode_value(record[field_slice])
            for name, field_slice in field_slices.items()
        }
        for record in records
    ]
