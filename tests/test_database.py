from dataclasses import replace
from decimal import Decimal
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col
from tagflow.functions.times import HOUR, TEN_MINUTES
from tagflow.jobs.history_export import range_export
from tagflow.jobs.tables import snapshot_table
from tagflow.operators.windows import WindowGrid
from tagflow.sinks.tables import write_database_table
from tagflow.sinks.tables import read_latest_version
from tagflow.sources import database as source
from tests.helpers import (
    assert_rows_equal,
    at,
    create_in_memory_database,
    get_query_plan,
    table,
)

# Synthetic tag names that exercise SQL escaping and case- or padding-insensitive collations.
TAGS = ["a", "a ", "A", "x') OR ('1'='1", 'o\'clock, "sharp"', "long" * 50]
COLUMN_MAPPING = {"tag": "Sensor name", "ts": "TAKEN", "raw_value": "READING"}
HISTORY = [
    *((tag, at(minute), "1", "FULL") for tag in TAGS for minute in (0, 5, 10, 60, 65)),
    ("a", at(5), "chosen by the source", "CHANGES"),
]
LINKS = [
    (-(2**63) + 1, " p ", Decimal("1.10")),
    (0, None, None),
    (2**63 - 1, "", Decimal("0.01")),
]


@pytest.fixture(scope="module")
def database(spark):
    history_columns = '"Sensor name" VARCHAR(300), taken TIMESTAMP, reading VARCHAR(30), retrieval VARCHAR(9)'
    return create_in_memory_database(
        spark,
        {
            f"history ({history_columns})": HISTORY,
            "links (id BIGINT, parent VARCHAR(9), grams DECIMAL(10, 2))": LINKS,
            "nothing (id BIGINT, note VARCHAR(9))": [],
            "staged (id BIGINT, taken TIMESTAMP)": [(1, at(1))],
            "exports (kind CHAR(3), since TIMESTAMP, till TIMESTAMP)": [
                ("csv", at(60), at(120))
            ],
        },
    )


@pytest.fixture
def sent():
    """Capture the predicates passed to Spark's JDBC reader."""
    captured_predicates = []
    original_jdbc = DataFrameReader.jdbc

    def capture_predicates(reader, *args, predicates, **options):
        captured_predicates.extend(predicates)
        return original_jdbc(reader, *args, predicates=predicates, **options)

    with patch.object(DataFrameReader, "jdbc", capture_predicates):
        yield captured_predicates


def test_password_is_in_connection_properties_but_not_in_repr():
    # Dummy credentials.
    database = source.Database("jdbc:example://host", "reader", "not-a-real-password")
    assert database.properties["password"] == "not-a-real-password"
    assert "not-a-real-password" not in repr(database)


@pytest.mark.parametrize("split_by", [None, "ID", "GRAMS"])
def test_snapshot_matches_source_for_any_partition_column(
    spark, database, tmp_path, split_by
):
    for _ in range(2):
        snapshot_df = snapshot_table(
            spark, database, "links", f"{tmp_path}/copy", split_by
        )
    assert_rows_equal(snapshot_df, LINKS)


def test_snapshot_of_empty_table_preserves_schema(spark, database, tmp_path):
    snapshot_table(spark, database, "nothing", f"{tmp_path}/copy", "ID")
    assert read_latest_version(spark, f"{tmp_path}/copy").dtypes == [
        ("ID", "bigint"),
        ("NOTE", "string"),
    ]


def test_partitioned_read_pushes_down_filters(spark, database):
    df = source.scan_table(spark, database, "history", "TAKEN").where(
        col("READING") == "1"
    )
    assert "numPartitions=8" in get_query_plan(df)
    assert "*EqualTo(READING,1)" in get_query_plan(df)
    assert df.count() == 30


def test_session_statement_runs_before_query(spark):
    database = create_in_memory_database(spark, {"marks (n INT)": []})
    configured_database = replace(
        database, session_statement="INSERT INTO marks VALUES (7)"
    )
    result_df = source.scan_query(
        spark, configured_database, 'SELECT MAX(n) AS "Last mark" FROM marks'
    )
    assert result_df.columns == ["Last mark"]
    assert_rows_equal(result_df, [(7,)])


@pytest.mark.parametrize("windows_per_query", [1, 3, None])
def test_result_is_independent_of_windows_per_query(
    spark, database, sent, windows_per_query
):
    grid = WindowGrid(at(0), at(70), TEN_MINUTES)
    df = source.scan_time_windows(
        spark, database, "history", COLUMN_MAPPING, grid, "neither", windows_per_query
    )
    assert_rows_equal(
        df.where("tag = 'A'"), [("A", at(5), "1", 0), ("A", at(65), "1", 6)]
    )
    assert all(
        '"TAKEN" > {ts' in predicate and '"TAKEN" < {ts' in predicate
        for predicate in sent
    )


def test_tag_batches_match_tags_exactly_without_duplicates(spark, database, sent):
    listed_tags = sorted(set(TAGS) - {"A"})
    tags_df = table(spark, "tag string", [(tag,) for tag in [*listed_tags, "a", None]])
    grid = WindowGrid(at(0), at(65), HOUR)
    limited_database = replace(database, max_connections=2)
    with patch.object(source, "_QUERIES_PER_JOB", 3):
        df = source.scan_tag_batches(
            spark,
            limited_database,
            "history",
            COLUMN_MAPPING,
            tags_df,
            grid,
            batch_size=1,
        )
    assert_rows_equal(
        df.select("batch_no", "tag", "ts"),
        [
            (listed_tags.index(tag), tag, ts)
            for tag, ts, *_ in HISTORY
            if tag in listed_tags and ts < at(65)
        ],
    )
    assert len(sent) == 2 * len(listed_tags)


def test_empty_tag_list_issues_no_queries(spark, database, sent):
    tags_df = table(spark, "tag string", [(None,)])
    grid = WindowGrid(at(0), at(60), HOUR)
    assert source.scan_tag_batches(
        spark, database, "history", COLUMN_MAPPING, tags_df, grid
    ).isEmpty()
    assert sent == []


def test_write_database_table_overwrites_existing_rows(spark, database):
    write_database_table(
        table(spark, "ID bigint, TAKEN timestamp", [(2, at(2))]), database, "staged"
    )
    assert_rows_equal(source.scan_table(spark, database, "staged"), [(2, at(2))])
