"""Append-only log of exported windows, the only state persisted by the batch exports."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tagflow import schemas
from tagflow.functions.text import column
from tagflow.sinks.tables import write_database_table
from tagflow.sources.database import Database, scan_table
from tagflow.sources.tables import empty_table, read_parquet
from tagflow.storage import Folder

COLUMNS = ("export_type", "start_time", "end_time")


class ExportLog(ABC):
    """Log of ``export_type``, ``start_time`` and ``end_time``. Assumes one writer per type."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return all log entries."""

    @abstractmethod
    def append_rows(self, df: DataFrame) -> None:
        """Append rows that already match the log schema."""

    def append(self, export_type: str, windows: DataFrame) -> None:
        """Log each ``window_start`` and ``window_end``. Call only after the files are written."""
        entries = windows.select(lit(export_type), "window_start", "window_end").toDF(
            *COLUMNS
        )
        # There is only one row per window; write them in a single task so the append is atomic.
        self.append_rows(entries.coalesce(1))


@dataclass
class ParquetExportLog(ExportLog):
    """Export log backed by a Parquet folder. Reads as empty until the first append creates it."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        if not Folder.at(self.spark, self.path).exists():
            return empty_table(self.spark, schemas.EXPORT_LOG)
        return read_parquet(self.spark, self.path, schemas.EXPORT_LOG)

    def append_rows(self, df: DataFrame) -> None:
        df.write.mode("append").parquet(self.path)


@dataclass
class DatabaseExportLog(ExportLog):
    """Export log backed by an existing database table, with configurable column names."""

    spark: SparkSession
    database: Database
    table: str
    columns: tuple[str, str, str] = COLUMNS

    def read(self) -> DataFrame:
        df = scan_table(self.spark, self.database, self.table)
        return df.select(*map(column, self.columns)).toDF(*COLUMNS)

    def append_rows(self, df: DataFrame) -> None:
        renamed_df = df.select(*COLUMNS).toDF(*self.columns)
        write_database_table(renamed_df, self.database, self.table, mode="append")
