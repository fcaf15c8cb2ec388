"""Ingest delivered boundary files as shapefile sets, zipped or unzipped.

Files that share a path up to the extension form a set, and the file name determines the layer type:
``next/cd.shp`` belongs to set ``next/cd`` of type CD. A publisher's own names can be mapped to layers instead.
Other files, such as ``cd.shp.xml`` or a README, are ignored. Sets are decoded in parallel on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    lower,
    regexp_replace,
    substring_index,
    try_element_at,
    upper,
    when,
)

from wardmark.operators.layers import (
    DISTRICT_LAYERS,
    LayerSpec,
    reproject_layer,
    vertices,
    with_extent,
)
from wardmark.scratch import checkpoint
from wardmark.sources.folders import read_files
from wardmark.sources.schemas import RINGS_TYPE
from wardmark.sources.shapefile_format import InvalidShapefileError, decode_shapefile

_DECODED_EXTENSIONS = ("zip", "shp", "dbf", "prj", "cpg")
_SET_EXTENSION_PATTERN = rf"(?i)\.({'|'.join(_DECODED_EXTENSIONS)}|shx)$"
_RECORD_SCHEMA = (
    "set_name string, zipped boolean, fault string, crs string, record_no int, "
    f"attributes map<string, string>, rings {RINGS_TYPE}"
)
_ARROW_RINGS = pa.list_(pa.list_(pa.struct({"x": pa.float64(), "y": pa.float64()})))


class BoundaryError(ValueError):
    """Raised when a required boundary layer is missing, duplicated or invalid."""


def read_boundary_records(
    spark: SparkSession, folder: str, layer_files: Mapping[str, str] | None = None
) -> DataFrame:
    """Read one row per shapefile record under ``folder``, with its ``attributes``, ``crs`` and ``rings``.

    A set that cannot be decoded yields one row with the error code in ``fault``. ``crs`` is null if unrecognized.
    ``layer_files`` maps a layer type to a set name or one of the set's files, relative to the folder. No
    other set is then assigned that ``type``.
    """
    files = read_files(spark, folder).filter(
        col("file_name").rlike(_SET_EXTENSION_PATTERN)
    )
    extension = lower(substring_index("file_name", ".", -1))
    shapefile_sets = files.groupBy(
        regexp_replace("file_name", _SET_EXTENSION_PATTERN, "").alias("set_name")
    ).agg(
        *(
            F.max(when(extension == ext, col("content"))).alias(ext)
            for ext in _DECODED_EXTENSIONS
        )
    )
    stem = upper(substring_index("set_name", "/", -1))
    type_col = when(~stem.isin(list(layer_files or ())), stem)
    for layer_type, file in (layer_files or {}).items():
        type_col = when(
            col("set_name") == re.sub(_SET_EXTENSION_PATTERN, "", file), layer_type
        ).otherwise(type_col)
    return checkpoint(
        shapefile_sets.mapInArrow(_decode_sets, _RECORD_SCHEMA).withColumn(
            "type", type_col
        )
    )


def validate_shapefile_sets(
    records: DataFrame, specs: Sequence[LayerSpec] = DISTRICT_LAYERS
) -> DataFrame:
    """Return one row per set with its ``verdict`` and, if that is ``ok``, its count of ``features``.

    Verdicts in order of precedence: ``bad_archive``, ``incomplete``, ``damaged``,
    ``unknown_crs``, ``bad_id``, ``ok``.
    """

    def has_valid_id(spec: LayerSpec) -> Column:
        return (
            raw_id(spec) == raw_id(spec).try_cast("bigint")
            if spec.numeric_id
            else raw_id(spec).isNotNull()
        )

    verdict = coalesce(
        F.max("fault"),
        when(F.max("crs").isNull(), "unknown_crs")
        .when(
            count_if(_value_by_layer(specs, has_valid_id)) < count("record_no"),
            "bad_id",
        )
        .otherwise("ok"),
    )
    results = records.groupBy("set_name", "type").agg(
        verdict.alias("verdict"), count("record_no").cast("int").alias("features")
    )
    return results.withColumn("features", when(col("verdict") == "ok", col("features")))


def require_valid_sets(
    records: DataFrame,
    required_specs: Sequence[LayerSpec] = (),
    tolerated: Sequence[str] = (),
) -> None:
    """Raise BoundaryError unless every verdict is ``ok`` or ``tolerated`` and each required layer has exactly one set."""
    is_invalid = ~col("verdict").isin("ok", *tolerated)
    summary = (
        validate_shapefile_sets(records, [*required_specs, *DISTRICT_LAYERS])
        .agg(
            F.min(when(is_invalid, concat_ws(": ", "set_name", "verdict"))).alias(
                "first_fault"
            ),
            *(
                count_if(col("type") == spec.type).alias(spec.type)
                for spec in required_specs
            ),
        )
        .first()
    )
    if summary.first_fault:
        raise BoundaryError(f"Unusable boundary set {summary.first_fault}")
    if missing_types := [
        spec.type for spec in required_specs if not summary[spec.type]
    ]:
        raise BoundaryError(f"No boundary files for {', '.join(missing_types)}")
    if duplicate_types := [
        spec.type for spec in required_specs if summary[spec.type] > 1
    ]:
        raise BoundaryError(
            f"More than one set of boundary files for {', '.join(duplicate_types)}; name the one to use"
        )


def filter_records_by_layer(
    records: DataFrame, specs: Sequence[LayerSpec]
) -> DataFrame:
    return records.filter(col("type").isin([spec.type for spec in specs]))


def to_features(
    records: DataFrame, specs: Sequence[LayerSpec] = DISTRICT_LAYERS
) -> DataFrame:
    """Convert records to layer features, extracting ``geoid`` and ``name`` from their attributes."""
    return records.filter("record_no IS NOT NULL").select(
        "type",
        "record_no",
        _value_by_layer(specs, lambda spec: spec.geoid(raw_id(spec))).alias("geoid"),
        _value_by_layer(specs, lambda spec: get_attribute(spec.name_column)).alias(
            "name"
        ),
        "attributes",
        "crs",
        "rings",
    )


def read_layers(
    spark: SparkSession,
    folder: str,
    specs: Sequence[LayerSpec] = DISTRICT_LAYERS,
    layer_files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the features of the given layers. Raises BoundaryError if a layer is missing, duplicated or invalid."""
    records = filter_records_by_layer(
        read_boundary_records(spark, folder, layer_files), specs
    )
    require_valid_sets(records, specs)
    return to_features(records, specs)


def scan_layer_shapefile(spark: SparkSession, folder: str) -> DataFrame:
    """Read district features from the unzipped sets under ``folder``. Raises BoundaryError if a set is invalid."""
    records = filter_records_by_layer(
        read_boundary_records(spark, folder), DISTRICT_LAYERS
    ).filter("NOT zipped")
    require_valid_sets(records)
    return to_features(records)


def scan_layer_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Read district features from the zipped sets under ``folder``. Raises BoundaryError if a set is invalid."""
    records = filter_records_by_layer(
        read_boundary_records(spark, folder), DISTRICT_LAYERS
    ).filter("zipped")
    require_valid_sets(records)
    return to_features(records)


def validate_boundary_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Return the verdict for every set under ``folder``. An invalid set does not stop validation of the others."""
    return validate_shapefile_sets(read_boundary_records(spark, folder)).drop("type")


def describe_features(features: DataFrame) -> DataFrame:
    """Replace each ingested feature's geometry with its ring count, vertex count and bounding box."""
    return with_extent(features).selectExpr(
        *("type", "record_no", "geoid", "name", "crs"),
        *(
            "size(rings) AS ring_count",
            "vertex_count",
            "min_x",
            "min_y",
            "max_x",
            "max_y",
        ),
    )


def list_vertices(features: DataFrame) -> DataFrame:
    """Return one row per vertex, in degrees. A null shape yields one row with ``ring_no`` and ``vertex_no`` set to 0."""
    id_columns = ["type", "record_no", "geoid"]
    null_shapes = features.filter("size(flatten(rings)) = 0").selectExpr(
        *id_columns, "0 AS ring_no", "0 AS vertex_no"
    )
    return (
        vertices(reproject_layer(features), *id_columns)
        .unionByName(null_shapes, allowMissingColumns=True)
        .selectExpr(
            "type", "record_no", "ring_no", "vertex_no", "geoid", "x AS lon", "y AS lat"
        )
    )


def get_attribute(name: str | None) -> Column:
    """Look up a record's attribute by case-insensitive name. Returns a string, or null if it is missing."""
    return try_element_at("attributes", lower(lit(name)))


def raw_id(spec: LayerSpec) -> Column:
    id_text = get_attribute(spec.id_column)
    return id_text.try_cast("decimal(38, 18)") if spec.numeric_id else id_text


def _value_by_layer(
    specs: Sequence[LayerSpec], value_fn: Callable[[LayerSpec], Column]
) -> Column:
    return coalesce(
        *(
            when(col("type") == spec.type, value_fn(spec))
            for spec in dict.fromkeys(specs)
        )
    )


def _decode_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            files = {
                ext: row[ext] for ext in _DECODED_EXTENSIONS if row[ext] is not None
            }
            yield _decode_set(row["set_name"], files)


def _decode_set(set_name: str, files: dict[str, bytes]) -> pa.RecordBatch:
    """Decode one set into a record batch. A set with no records yields one placeholder row with null record fields."""
    error_code = crs = records = rings = None
    try:
        crs, records, rings = decode_shapefile(files)
    except InvalidShapefileError as error:
        error_code = str(error)

    record_numbers = range(1, len(records) + 1) if records else [None]
    return pa.record_batch(
        {
            "set_name": [set_name] * len(record_numbers),
            "zipped": ["zip" in files] * len(record_numbers),
            "fault": pa.array([error_code] * len(record_numbers), pa.string()),
            "crs": pa.array([crs] * len(record_numbers), pa.string()),
            "record_no": pa.array(record_numbers, pa.int32()),
            "attributes": pa.array(
                records or [None], pa.map_(pa.string(), pa.string())
            ),
            "rings": rings if records else pa.nulls(1, _ARROW_RINGS),
        }
    )
