"""Extract related tables, each sorted and split into numbered CSV chunks."""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tagflow.functions.text import column
from tagflow.functions.times import time_literal
from tagflow.operators.joins import join_children
from tagflow.operators.numbering import CHUNK_ROWS, nulls_last
from tagflow.session import checkpoint
from tagflow.sinks.csv_files import write_chunked_csv
from tagflow.sinks.named_files import TextFormat
from tagflow.sinks.snapshots import SnapshotTable
from tagflow.sinks.tables import overwrite_table
from tagflow.sources.csv_files import Schema, read_chunked_csv
from tagflow.sources.database import Database, scan_query


@dataclass(frozen=True)
class SourceQuery:
    """A database query, read in parallel over several connections if ``split_by`` is set."""

    database: Database
    sql: str
    split_by: str | None = None


@dataclass(frozen=True)
class Extract:
    """A named dataset to export, with its schema inferred from the source.

    Rows are sorted by ``order_by``, nulls last; end the list with a unique key for deterministic
    output. The ``unwritten`` columns are used only for sorting and are excluded from the files.
    """

    name: str
    source: DataFrame | SourceQuery
    order_by: Sequence[str]
    unwritten: Sequence[str] = ()

    def rows(self, spark: SparkSession) -> DataFrame:
        if isinstance(self.source, DataFrame):
            return self.source
        # Sorting scans its input twice, so checkpoint to query the live database only once.
        query = self.source
        return checkpoint(scan_query(spark, query.database, query.sql, query.split_by))


def run_chunked_extract(
    spark: SparkSession,
    extracts: Sequence[Extract],
    folder: str,
    *,
    run_date: date | None = None,
    chunk_size: int = CHUNK_ROWS,
    concurrency: int = 4,
    text_format: TextFormat = TextFormat(),
) -> DataFrame:
    """Write each extract to ``<ddMMyy>_<name>_<n>.csv``, running up to ``concurrency`` in parallel.

    Only an extract's first file has a header, and an empty extract produces no files. Returns a
    manifest with one row per file: ``file_name``, ``extract_name``, ``chunk_no``, ``has_header``,
    ``row_count`` and, if the leading sort column is a timestamp or date, its minimum and maximum
    as ``first_time`` and ``last_time``.
    """
    if not extracts or len({extract.name for extract in extracts}) < len(extracts):
        raise ValueError("Give one or more extracts with different names")
    run_date = run_date or date.today()

    def write_extract(extract: Extract) -> DataFrame:
        df = extract.rows(spark)
        first_sort_col = extract.order_by[0]
        is_temporal = dict(df.dtypes).get(first_sort_col) in ("timestamp", "date")
        sort_ts = (column(first_sort_col) if is_temporal else lit(None)).cast(
            "timestamp"
        )
        return write_chunked_csv(
            df,
            nulls_last(*extract.order_by),
            folder,
            extract.name,
            run_date,
            columns=[name for name in df.columns if name not in extract.unwritten],
            chunk_size=chunk_size,
            summaries=[
                F.min(sort_ts).alias("first_time"),
                F.max(sort_ts).alias("last_time"),
            ],
            text_format=text_format,
        ).select(
            "file_name",
            lit(extract.name).alias("extract_name"),
            "chunk_no",
            (col("chunk_no") == 1).alias("has_header"),
            "row_count",
            "first_time",
            "last_time",
        )

    with ThreadPoolExecutor(concurrency) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_extract), e)
            for e in extracts
        ]
    return reduce(
        lambda left, right: left.unionByName(right), (f.result() for f in futures)
    )


def run_incremental_extract(
    spark: SparkSession,
    extract: Extract,
    key: str,
    created_col: str,
    folder: str,
    progress_path: str,
    *,
    run_date: date,
    chunk_size: int = CHUNK_ROWS,
) -> int:
    """Extract rows not exported by a previous run and return the number of files written.

    A row is eligible if ``created_col`` is null or before the run date. Extracted keys are tracked
    at ``progress_path``, so late-arriving rows are still picked up. The keys are committed after
    the files are written, so retry an interrupted run with the same date. Rerunning a completed
    date is a no-op.
    """
    df = extract.rows(spark)
    extracted_keys = SnapshotTable(spark, progress_path, df.select(column(key)).schema)
    if extracted_keys.has_reached(run_date.toordinal()):
        return 0
    is_due = column(created_col).isNull() | (
        column(created_col) < time_literal(run_date.isoformat())
    )
    pending_df = checkpoint(
        df.where(is_due).join(extracted_keys.read(), key, "left_anti")
    )
    delta = replace(extract, source=pending_df.select(*map(column, df.columns)))
    manifest = run_chunked_extract(
        spark, [delta], folder, run_date=run_date, chunk_size=chunk_size
    )
    extracted_keys.append(pending_df, run_date.toordinal())
    return manifest.count()


def reload_chunks(
    spark: SparkSession,
    folder: str,
    name: str,
    run_date: date,
    schema: Schema,
    table: str,
) -> DataFrame:
    """Overwrite ``table`` with the records of one extract, including their ``chunk_no``.

    The table is left unchanged if a chunk is missing or the header does not match the schema.
    """
    records = read_chunked_csv(spark, folder, name, run_date, schema).drop(
        "file_name", "row_no"
    )
    return overwrite_table(records, table)


@dataclass(frozen=True)
class Department:
    """Builds a department's laboratory extracts. Regular sample IDs start with a prefix."""

    name: str
    sample_prefix: str = "S"

    def wanted_samples(self, samples: DataFrame) -> DataFrame:
        has_prefix = col("sample_id").startswith(self.sample_prefix)
        return samples.where((col("department") == self.name) & has_prefix)

    def requests(self, requests: DataFrame) -> Extract:
        dept_requests = requests.where(col("department") == self.name)
        return Extract("lab_requests", dept_requests, ["created", "request_id"])

    def samples(self, samples: DataFrame) -> Extract:
        return Extract(
            "lab_samples", self.wanted_samples(samples), ["created", "sample_id"]
        )

    def items(self, items: DataFrame, samples: DataFrame) -> Extract:
        dept_items = join_children(
            items, self.wanted_samples(samples), "sample_id", "sample_id"
        )
        return Extract("lab_items", dept_items, ["created", "item_id"])

    def children(self, links: DataFrame, samples: DataFrame) -> Extract:
        """Build the links extract. Links have no timestamp, so sort by the parent sample's."""
        parents = self.wanted_samples(samples)
        joined = join_children(
            links, parents, "sample_id", "sample_id", sample_created="created"
        )
        return Extract(
            "lab_children", joined, ["sample_created", "link_id"], ["sample_created"]
        )
