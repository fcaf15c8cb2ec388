"""Helpers for comparing a Spark result with a DuckDB query over the same dataset."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def connect(data_dir):
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


def assert_same_rows(df, connection, query):
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual = _sort_rows(df.toArrow())
    expected = _sort_rows(connection.sql(query).to_arrow_table())
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    for name, actual_col, expected_col in zip(
        actual.schema.names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null() == expected_col.is_null(), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                atol=1e-10,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _sort_rows(table):
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])
