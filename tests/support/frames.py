"""Build small DataFrames and compare results."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

INTERACTIONS_SCHEMA = "user_id bigint, item_id bigint, score float"


def make_df(spark, rows, schema=INTERACTIONS_SCHEMA):
    """Create a DataFrame from tuples and a DDL schema string."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def read_table_rows(data_dir, name, *columns):
    """Read an input table as tuples without Spark, optionally selecting columns."""
    return as_tuples(
        pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns) or None)
    )


def as_tuples(result):
    """Convert the rows of a DataFrame, Arrow table or list to tuples, including nested values."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = result.to_pylist()
    return [_to_nested_tuples(row) for row in result]


def assert_same_rows(actual, expected, tolerance=2e-9):
    """Assert that two results have the same rows, including duplicates, ignoring order."""
    actual, expected = (
        sorted(as_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert _flatten(actual_row) == [
                _to_approx(value, tolerance) for value in _flatten(expected_row)
            ]


def get_file_mtimes(root_dir):
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*")
        if path.is_file()
    }


def _to_nested_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, list | tuple)
        else value
    )


def _flatten(value):
    if isinstance(value, tuple):
        return [len(value), *(leaf for element in value for leaf in _flatten(element))]
    return [value]


def _to_approx(value, tolerance):
    if isinstance(value, float):
        return pytest.approx(value, rel=tolerance, abs=tolerance, nan_ok=True)
    return value


def _sort_key(row):
    leaves = _flatten(row)
    non_floats = [repr(leaf) for leaf in leaves if not isinstance(leaf, float)]
    return non_floats, [leaf for leaf in leaves if isinstance(leaf, float)]
