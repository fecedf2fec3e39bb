"""Helpers for building small test DataFrames and collecting results as plain Python values.

Timestamps are timezone-naive and treated as UTC, regardless of the system time zone.
"""

import io
import os
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagflow.session import settings
from tagflow.sources.database import Database

BASE_TIME = datetime(2024, 1, 1)

# Synthetic strings that exercise quoting, escaping and encoding in file formats and SQL.
EDGE_CASE_STRINGS = [
    "a,b",
    'say "hi"',
    "O'Brien",
    "two\nlines",
    "hold\r\nrelease",
    "lone\rreturn",
    "  padded  ",
    "back\\slash\\",
    "#comment\ttab",
    "NULL",
    "æøå Δ 🙂",
    "<a> & _x0041_ \x01",
]


def at(minutes: float) -> datetime:
    return BASE_TIME + timedelta(minutes=minutes)


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, in the order Spark returns them."""

    def strip_timezone(value: object) -> object:
        if isinstance(value, dict):
            return {name: strip_timezone(field) for name, field in value.items()}
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    columns = (
        map(strip_timezone, values.to_pylist()) for values in df.toArrow().columns
    )
    return list(zip(*columns, strict=True))


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, including duplicates, in any order."""
    assert sorted(collect_rows(df), key=nulls_first) == sorted(
        expected, key=nulls_first
    )


def nulls_first(row: Iterable) -> list[tuple]:
    return [(value is not None, value) for value in row]


def read_folder_contents(folder: Path) -> dict[str, bytes]:
    """Return each file's bytes by name. Raises on subdirectories, such as leftover staging output."""
    return {path.name: path.read_bytes() for path in sorted(folder.iterdir())}


def get_file_versions(folder: Path) -> dict[str, tuple[int, int]]:
    """Return each file's inode and modification time, to detect rewrites."""
    return {
        path.name: (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in folder.iterdir()
    }


def get_query_plan(df: DataFrame, executed: bool = False) -> str:
    if executed:
        df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, with AQE coalescing disabled."""
    with settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def create_in_memory_database(
    spark: SparkSession, tables: Mapping[str, Iterable[tuple]]
) -> Database:
    """Create an in-memory Derby database in the Spark JVM from table definitions and their rows."""

    def to_sql_literal(value: object) -> str:
        if isinstance(value, str | datetime):
            return "'" + str(value).replace("'", "''") + "'"
        return "NULL" if value is None else str(value)

    java = spark._jvm.java
    url = f"jdbc:derby:memory:test{uuid4().hex}"
    java.lang.System.setProperty("derby.stream.error.file", os.devnull)
    connection = java.sql.DriverManager.getConnection(f"{url};create=true")
    statement = connection.createStatement()
    for definition, rows in tables.items():
        statement.execute(f"CREATE TABLE {definition}")
        for row in rows:
            values = ", ".join(map(to_sql_literal, row))
            statement.execute(f"INSERT INTO {definition.split()[0]} VALUES ({values})")
    connection.close()
    return Database(url)
