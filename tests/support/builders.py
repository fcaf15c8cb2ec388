"""Helpers for building small test tables from plain Python values."""

from collections import Counter
from datetime import datetime

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardmark.sources import schemas

AS_OF = datetime(2025, 1, 20, 12)

at = datetime.fromisoformat


def box(west, south, east, north):
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


# Two adjacent community districts, with a programme area inside the western one.
SAMPLE_DISTRICTS = [
    ("CD", "101", [box(0, 0, 1, 1)]),
    ("CD", "102", [box(1, 0, 2, 1)]),
    ("EBC", "7", [box(0.125, 0.125, 0.375, 0.375)]),
]
WEST_POINT = {"lon": 0.5, "lat": 0.5}
EAST_POINT = {"lon": 1.5, "lat": 0.5}
BORDER_POINT = {"lon": 1.0, "lat": 0.5}
PROGRAMME_POINT = {"lon": 0.25, "lat": 0.25}
OUTSIDE_POINT = {"lon": 5.0, "lat": 5.0}


def arrow_table(schema, rows):
    """Build an Arrow table from a DDL schema and tuple or dict rows. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def table(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows), StructType.fromDDL(schema))


def request(sr_number, place=None, created=None, closed=None, **columns):
    timestamps = {"created_date": created, "closed_date": closed}
    timestamps = {
        name: at(value) if isinstance(value, str) else value
        for name, value in timestamps.items()
    }
    return {"sr_number": sr_number, **(place or {}), **timestamps, **columns}


def change(change_id, sr_number, place=None, op="U", **columns):
    """Build a change record timestamped ``change_id`` minutes after midnight on a fixed date."""
    timestamp = datetime(2025, 1, 21, *divmod(change_id, 60))
    return request(
        sr_number,
        place,
        change_id=change_id,
        op=op,
        changed_at=timestamp,
        received_at=timestamp,
        **columns,
    )


def requests(spark, rows):
    return table(spark, schemas.REQUESTS_SCHEMA, rows)


def changes(spark, rows):
    return table(spark, schemas.CHANGES_SCHEMA, rows)


def tags(spark, rows):
    return table(spark, schemas.TAGS_SCHEMA, rows)


def features(spark, shapes, crs="EPSG:4269"):
    """Build a DataFrame of layer features from (type, geoid, rings) tuples."""
    rows = [(layer, geoid, None, crs, rings) for layer, geoid, rings in shapes]
    return table(
        spark,
        f"type string, geoid string, name string, {schemas.GEOMETRY_SCHEMA}",
        rows,
    )


def to_multiset(rows):
    """Convert a DataFrame or list of rows to a multiset, so comparisons ignore order but count duplicates."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
