"""Writers for tables that are overwritten in full."""

import logging
import re
from collections.abc import Iterable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_utc_timestamp

from tagflow.functions.text import column
from tagflow.sources.database import Database, correct_jdbc_timezone
from tagflow.storage import SUPERSEDED, Folder

_log = logging.getLogger(__name__)

# Matches the files that Spark writes to a table folder and its partition folders.
_SPARK_OUTPUT_PATTERN = re.compile(r"([^/]+=[^/]*/)*\.?(part-[^/]+|_SUCCESS(\.crc)?)")
_SUCCESS_MARKER = "_SUCCESS"
_PUBLISHED_SUFFIX = ".published"


def safe_overwrite(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Write to ``path``, replacing only the previous Spark output.

    Spark's overwrite mode deletes the whole folder first, so a failed job or a mistyped path
    loses data. This function stages the new files first, archives the old ones instead of
    deleting them, and leaves unrelated files untouched. It is intended for plain folders read by
    external consumers: ``_SUCCESS`` is absent while tasks are moving files.
    """
    folder = Folder.at(spark, path)
    if not folder.exists():
        writer.save(path)
        return
    old_files = list(
        filter(_SPARK_OUTPUT_PATTERN.fullmatch, folder.file_names(recursive=True))
    )
    superseded = folder / f"{SUPERSEDED}/{uuid4().hex[:12]}"
    with folder.staging() as staging:
        writer.mode("append").save(f"{path}/{staging.name}")
        superseded.make()
        _move_if_present(folder, _SUCCESS_MARKER, superseded)
        _move_files_distributed(spark, folder, old_files, superseded)
        new_files = [
            name
            for name in staging.file_names(recursive=True)
            if name != _SUCCESS_MARKER
        ]
        _move_files_distributed(spark, staging, new_files, folder)
        _move_if_present(staging, _SUCCESS_MARKER, folder)


def overwrite_table(
    df: DataFrame, path: str, partition_by: Iterable[str] = ()
) -> DataFrame:
    """Atomically overwrite the Parquet table at ``path`` and return the new version.

    Each version is written to its own folder and published by creating an empty marker file named
    after it. No files are moved, and :func:`read_latest_version` returns the complete previous
    version until the marker exists.
    """
    spark = df.sparkSession
    folder = Folder.at(spark, path)
    latest_version = _get_latest_version(folder)
    version_number = int(latest_version.partition("-")[0]) + 1 if latest_version else 1
    version = f"{version_number:010d}-{uuid4().hex[:12]}"
    df.write.partitionBy(*partition_by).parquet(f"{path}/{version}")
    folder.create(version + _PUBLISHED_SUFFIX).close()
    published_df = spark.read.schema(df.schema).parquet(f"{path}/{version}")
    return published_df.select(*map(column, df.columns))


def read_latest_version(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version published by :func:`overwrite_table` or :func:`report_rejected`."""
    version = _get_latest_version(Folder.at(spark, path))
    if version is None:
        raise FileNotFoundError(f"No table has been published at {path}")
    return spark.read.parquet(f"{path}/{version}")


def write_database_table(
    df: DataFrame, database: Database, table: str, mode: str = "overwrite"
) -> None:
    """Write to a JDBC table. Overwrite mode truncates where possible, keeping its definition."""
    adjusted_df = correct_jdbc_timezone(df, to_utc_timestamp)
    writer = adjusted_df.write.options(
        truncate=True, numPartitions=database.max_connections
    )
    writer.jdbc(database.url, table, mode=mode, properties=database.properties)


def report_rejected(rejected_df: DataFrame, folder: str | None, name: str) -> None:
    """Write rejected rows to ``<folder>/<name>`` if ``folder`` is set, and warn if any exist."""
    if folder is None:
        count = rejected_df.count()
    else:
        observation = Observation()
        overwrite_table(
            rejected_df.observe(observation, F.count("*").alias("rows")),
            f"{folder}/{name}",
        )
        count = observation.get["rows"]
    if count:
        _log.warning(
            "%s: %d%s", name, count, f" (listed in {folder}/{name})" if folder else ""
        )


def _get_latest_version(folder: Folder) -> str | None:
    markers = (name for name in folder.file_names() if name.endswith(_PUBLISHED_SUFFIX))
    return max((name.removesuffix(_PUBLISHED_SUFFIX) for name in markers), default=None)


def _move_files_distributed(
    spark: SparkSession, source: Folder, names: list[str], target: Folder
) -> None:
    def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["name"].to_pylist():
                _move_if_present(source, name, target)
            yield batch

    files_df = spark.createDataFrame(pa.table({"name": pa.array(names, pa.string())}))
    files_df.mapInArrow(move_files, files_df.schema).write.format("noop").mode(
        "append"
    ).save()


def _move_if_present(source: Folder, name: str, target: Folder) -> None:
    """Move a file if it exists. A retried task may have already moved some of its files."""
    if source.size_of(name) is not None:
        source.move(name, target, name)
