"""Parallel JDBC reads from relational databases and historians.

Table names, queries, session statements and extra predicates are raw SQL and must be trusted,
caller-supplied input. Column names and tag names are always quoted.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from itertools import batched
from math import ceil

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    from_utc_timestamp,
    lit,
    replace,
    spark_partition_id,
)
from pyspark.sql.types import NumericType

from tagflow.functions.numbers import floor_div
from tagflow.functions.text import column
from tagflow.operators.filters import Closed, distinct_tags
from tagflow.operators.joins import broadcast_if_small
from tagflow.operators.numbering import BATCH_TAGS, batch_tags, tag_batch_lists
from tagflow.operators.windows import WindowGrid, assign_windows
from tagflow.session import new_work_folder

# Maximum number of source queries per Spark job, regardless of the tag list's length.
_QUERIES_PER_JOB = 4096


@dataclass(frozen=True)
class Database:
    """JDBC connection settings and concurrency limits for a database.

    ``session_statement`` runs on every connection before its query. ``options`` holds additional
    options for Spark's JDBC source. The last two fields describe the SQL dialect; MySQL needs a
    backtick and ``backslash_escapes``.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    session_statement: str | None = None
    fetch_size: int = 5000
    max_connections: int = 8
    identifier_quote: str = '"'
    backslash_escapes: bool = False

    @property
    def properties(self) -> dict[str, str]:
        jdbc_options = {
            "user": self.user,
            "password": self.password,
            "sessionInitStatement": self.session_statement,
            "fetchsize": str(self.fetch_size),
            **self.options,
        }
        return {
            name: value for name, value in jdbc_options.items() if value is not None
        }

    def quote(self, name: str) -> str:
        quote_char = self.identifier_quote
        return quote_char + name.replace(quote_char, quote_char * 2) + quote_char

    def reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(url=self.url, **self.properties)


def scan_table(
    spark: SparkSession, database: Database, table: str, split_by: str | None = None
) -> DataFrame:
    """Read a table with its source schema. Filters on the result are pushed down to the source.

    ``split_by`` is the partition column: a uniformly distributed numeric, date or timestamp column,
    such as a serial id. Its range is split across ``max_connections`` queries; without it the whole
    table is read over a single connection.
    """
    reader = database.reader(spark).option("dbtable", table)
    if split_by is not None:
        reader = reader.options(
            **_jdbc_partition_options(spark, database, table, split_by)
        )
    return correct_jdbc_timezone(reader.load(), from_utc_timestamp)


def scan_query(
    spark: SparkSession, database: Database, query: str, split_by: str | None = None
) -> DataFrame:
    """Read the result of a query run on the source. Omit ``ORDER BY`` and sort in Spark."""
    return scan_table(spark, database, f"({query}) source_query", split_by)


def scan_time_windows(
    spark: SparkSession,
    database: Database,
    table: str,
    columns: Mapping[str, str],
    grid: WindowGrid,
    closed: Closed = "left",
    windows_per_query: int | None = None,
) -> DataFrame:
    """Read the rows in a grid's windows and add ``window_no``. Every source query is time-bounded.

    ``columns`` maps output names, including ``ts``, to source names. Adjacent windows are grouped
    into one query, by default so that each connection runs a few queries. The grouping does not
    affect the result.
    """
    group_size = windows_per_query or _windows_per_query(
        grid.count, 4 * database.max_connections
    )
    conditions = build_time_predicates(
        database.quote(columns["ts"]), grid.parts(group_size), closed
    )
    rows = _scan_with_predicates(spark, database, table, columns, conditions)
    return assign_windows(rows, grid, closed).coalesce(database.max_connections)


def scan_tag_batches(
    spark: SparkSession,
    database: Database,
    table: str,
    columns: Mapping[str, str],
    tag_list: DataFrame,
    grid: WindowGrid,
    *,
    window_numbers: Sequence[int] | None = None,
    batch_size: int = BATCH_TAGS,
    source_filter: str | None = None,
) -> DataFrame:
    """Read the listed tags in all or selected grid windows, adding ``batch_no`` and ``window_no``.

    Each source query covers at most ``batch_size`` tags and one time range. ``columns`` maps
    output names, including ``tag`` and ``ts``, to source names. ``source_filter`` is appended to
    every query verbatim. Historians use such predicates to select a retrieval mode whose result
    depends on the query's bounds, so when it is set each window is queried separately.

    The rows are fetched eagerly into the shared work folder, so the source is never re-queried.
    """
    batches = batch_tags(distinct_tags(tag_list), batch_size)
    selected_windows = range(grid.count) if window_numbers is None else window_numbers
    group_size = (
        1
        if source_filter
        else _windows_per_query(len(selected_windows), database.max_connections)
    )
    time_predicates = build_time_predicates(
        database.quote(columns["ts"]), grid.parts(group_size, selected_windows)
    )
    filter_clause = f" AND ({source_filter})" if source_filter else ""
    predicates = (
        f"{time_predicate} AND {tag_predicate}{filter_clause}"
        for tag_predicate in _iter_tag_predicates(database, columns["tag"], batches)
        for time_predicate in time_predicates
    )

    def fetch(conditions: Sequence[str], query_offset: int) -> DataFrame:
        query_no = spark_partition_id().cast("long") + query_offset
        rows = _scan_with_predicates(spark, database, table, columns, conditions)
        return rows.withColumn(
            "batch_no", floor_div(query_no, max(len(time_predicates), 1))
        )

    staging_path = new_work_folder(spark, "fetched")
    fetched = fetch([], 0)
    for job_index, conditions in enumerate(batched(predicates, _QUERIES_PER_JOB)):
        rows = fetch(conditions, job_index * _QUERIES_PER_JOB)
        rows.coalesce(database.max_connections).write.mode("append").parquet(
            staging_path
        )
        fetched = spark.read.schema(rows.schema).parquet(staging_path)

    # Many database collations ignore case or trailing spaces, so a query can also return similar
    # tags. Keep a row only if its tag exactly matches one requested by its batch.
    requested_tags = broadcast_if_small(batches.select("batch_no", "tag"))
    return assign_windows(
        fetched.join(requested_tags, ["batch_no", "tag"], "left_semi"), grid
    )


def build_time_predicates(
    time_col: str, subgrids: Sequence[WindowGrid], closed: Closed = "left"
) -> list[str]:
    """Build one SQL predicate per group of adjacent windows, using JDBC timestamp escapes."""
    lower_op = ">=" if closed == "left" else ">"
    return [
        f"{time_col} {lower_op} {_to_timestamp_literal(subgrid.start)} AND {time_col} < {_to_timestamp_literal(subgrid.end)}"
        for subgrid in subgrids
    ]


def correct_jdbc_timezone(
    rows: DataFrame, convert: Callable[[Column, str], Column]
) -> DataFrame:
    """Use ``convert`` to undo the offset JDBC applies to timezone-naive values in a non-UTC JVM.

    Prefer running the JVMs with ``-Duser.timezone=UTC``: time filters are then pushed down to the
    source, and timestamps that fall in a daylight saving gap are read unchanged.
    """
    jvm_timezone = (
        rows.sparkSession._jvm.java.time.ZoneId.systemDefault().normalized().getId()
    )
    timestamp_cols = [
        name
        for name, dtype in rows.dtypes
        if dtype == "timestamp" and jvm_timezone != "Z"
    ]
    return rows.withColumns(
        {name: convert(column(name), jvm_timezone) for name in timestamp_cols}
    )


def _to_timestamp_literal(timestamp: datetime) -> str:
    precision = "microseconds" if timestamp.microsecond % 1000 else "milliseconds"
    return f"{{ts '{timestamp.isoformat(' ', precision)}'}}"


def _windows_per_query(windows: int, num_queries: int) -> int:
    return max(1, ceil(windows / num_queries))


def _iter_tag_predicates(
    database: Database, tag: str, batches: DataFrame
) -> Iterator[str]:
    """Yield one ``IN`` predicate per batch, in batch order, collecting one partition at a time."""
    if database.backslash_escapes:
        batches = batches.withColumn("tag", replace("tag", lit("\\"), lit("\\\\")))
    in_lists = tag_batch_lists(batches).orderBy("batch_no").select("tag_list")
    for (in_list,) in in_lists.toLocalIterator():
        yield f"{database.quote(tag)} IN ({in_list})"


def _scan_with_predicates(
    spark: SparkSession,
    database: Database,
    table: str,
    columns: Mapping[str, str],
    conditions: Sequence[str],
) -> DataFrame:
    """Read a table with one partition, and therefore one source query, per predicate."""
    rows = spark.read.jdbc(
        database.url, table, predicates=list(conditions), properties=database.properties
    )
    renamed = rows.select(
        *(column(source_name).alias(name) for name, source_name in columns.items())
    )
    return correct_jdbc_timezone(renamed, from_utc_timestamp)


def _jdbc_partition_options(
    spark: SparkSession, database: Database, table: str, split_by: str
) -> dict[str, str]:
    partition_col = database.quote(split_by)
    query = f"SELECT MIN({partition_col}) AS lowest, MAX({partition_col}) AS highest FROM {table}"
    bounds = database.reader(spark).option("query", query).load()
    if isinstance(bounds.schema[0].dataType, NumericType):
        bounds = bounds.select(*(col(name).try_cast("long") for name in bounds.columns))
    lower_bound, upper_bound = bounds.select(
        *(col(name).cast("string") for name in bounds.columns)
    ).head()
    if lower_bound is None or upper_bound is None:
        return {}
    return {
        "partitionColumn": partition_col,
        "lowerBound": lower_bound,
        "upperBound": upper_bound,
        "numPartitions": str(database.max_connections),
    }
