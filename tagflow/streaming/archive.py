"""Streaming jobs that ingest an archive folder.

Files may arrive in any order and each is processed exactly once. Both jobs store their tables and
checkpoint under a single ``path``.
"""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tagflow.sinks.snapshots import SnapshotTable
from tagflow.sources import archive
from tagflow.sources.tables import read_parquet
from tagflow.storage import Folder
from tagflow.streaming.runner import (
    is_batch_pending,
    run_foreach_batch,
    read_parquet_stream,
)

_ARRIVAL_SCHEMA = "file_name string"


class _ArchiveIngestJob(ABC):
    """Passes valid lines from new files to ``_store`` and writes the rest to ``quarantine``."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._checkpoint = f"{path}/checkpoint"
        self._arrivals = f"{path}/arrivals"
        self.table = SnapshotTable(spark, f"{path}/table", schema)
        self.quarantine = SnapshotTable(
            spark,
            f"{path}/quarantine",
            "file_name string, verdict string, bad_line string",
        )

    def run(
        self,
        folder: str,
        trigger_interval: timedelta | None = None,
        quoting: archive.QuotingMode = "auto",
    ) -> StreamingQuery:
        def process_batch(files: DataFrame, batch_id: int) -> None:
            lines = archive.scan_csv_folder(self._spark, folder, files, quoting)
            if is_batch_pending(self.quarantine, batch_id):
                self.quarantine.append(archive.invalid_lines(lines), batch_id)
            if is_batch_pending(self.table, batch_id):
                self._store(archive.valid_lines(lines), batch_id)
            if trigger_interval is not None:
                self._announce(folder)

        self._announce(folder)
        arrivals = read_parquet_stream(self._spark, self._arrivals, _ARRIVAL_SCHEMA)
        return run_foreach_batch(
            arrivals, process_batch, self._checkpoint, trigger_interval
        )

    def _announce(self, folder: str) -> None:
        """Append the names of new files to the arrivals table, which is the stream's source.

        Streaming the folder directly would miss names that start with a dot or an underscore. Even
        an empty append triggers a micro-batch, so a running job keeps polling.
        """
        Folder.at(self._spark, self._arrivals).make()
        known_files = read_parquet(self._spark, self._arrivals, _ARRIVAL_SCHEMA)
        new_files = archive.list_csv_files(self._spark, folder).join(
            known_files, "file_name", "left_anti"
        )
        new_files.write.mode("append").parquet(self._arrivals)

    @abstractmethod
    def _store(self, readings: DataFrame, batch_id: int) -> None:
        """Apply one batch of readings to the table."""


class ArchiveLoader(_ArchiveIngestJob):
    """Incrementally loads the archive into a typed table. Reruns ingest only new files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(
            spark, path, "file_name string, ts timestamp, num_value double, tag string"
        )

    def all_lines(self) -> DataFrame:
        """Return every ingested line with its ``verdict``, as a reading or as a ``bad_line``."""
        loaded = self.table.read().withColumn("verdict", lit(archive.STATUS_OK))
        lines = loaded.unionByName(self.quarantine.read(), allowMissingColumns=True)
        return lines.select(
            "file_name", "verdict", "ts", "num_value", "tag", "bad_line"
        )

    def _store(self, readings: DataFrame, batch_id: int) -> None:
        self.table.append(readings, batch_id)


class ArchiveRangeTracker(_ArchiveIngestJob):
    """Maintains each tag's running minimum and maximum, so normalisation needs no extra pass."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = (
            "tag string, line_count bigint, number_count bigint, "
            "min_value double, max_value double, last_ts timestamp"
        )
        super().__init__(spark, path, schema)

    def _store(self, readings: DataFrame, batch_id: int) -> None:
        row_stats = readings.select(
            "tag",
            lit(1).alias("line_count"),
            col("num_value").isNotNull().cast("int").alias("number_count"),
            col("num_value").alias("min_value"),
            col("num_value").alias("max_value"),
            col("ts").alias("last_ts"),
        )
        self.table.merge(row_stats, _merge_ranges, batch_id)


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy("tag").agg(
        F.sum("line_count").alias("line_count"),
        F.sum("number_count").alias("number_count"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.max("last_ts").alias("last_ts"),
    )
