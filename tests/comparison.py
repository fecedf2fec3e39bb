"""Helpers for comparing a DataFrame against a reference DuckDB query over the same tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tagflow import schemas


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    assert_tables_equal(actual.toArrow(), run_sql(data_dir, sql))


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual, expected = _normalize_table(actual), _normalize_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    for name in actual.column_names:
        if actual[name].equals(expected[name]):
            continue
        pairs = zip(actual[name].to_pylist(), expected[name].to_pylist(), strict=True)
        for index, (actual_value, expected_value) in enumerate(pairs):
            rows = (table.slice(index, 1).to_pylist() for table in (actual, expected))
            assert _values_match(actual_value, expected_value), "{} is not {}".format(
                *rows
            )


def _normalize_table(table: pa.Table) -> pa.Table:
    tz_naive_schema = pa.schema(
        (
            field.name,
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type,
        )
        for field in table.schema
    )
    sort_fields = sorted(
        tz_naive_schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.cast(tz_naive_schema).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def _values_match(actual: object, wanted: object) -> bool:
    if isinstance(actual, float) and isinstance(wanted, float):
        both_nan = math.isnan(actual) and math.isnan(wanted)
        return both_nan or math.isclose(actual, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return actual == wanted
