"""Load numbered files into a table and detect the windows whose export failed.

A failed export leaves either no file or a stale file with the previous window's rows.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, when

from tagflow.functions.file_names import NUMBERED_PREFIX, PREAMBLE, build_numbered_name
from tagflow.functions.times import TEN_MINUTES, TimeLike
from tagflow.operators.windows import WindowGrid
from tagflow.session import materialize
from tagflow.sinks.tables import overwrite_table, report_rejected
from tagflow.sources.archive import STATUS_OK, list_csv_files
from tagflow.sources.csv_files import scan_preamble_csv
from tagflow.storage import Folder


@dataclass(frozen=True)
class IntervalLoadResult:
    table: DataFrame
    """Valid records: ``file_name``, ``long_name``, ``ts`` and ``num_value``."""
    quarantine: DataFrame
    """Rejected records. ``verdict`` is ``wrong_window`` or ``unreadable`` (with ``bad_line``)."""
    failed_windows: DataFrame
    """Windows to re-export, one row per ``verdict``, including ``no_file`` and ``bad_preamble``."""


def load_interval_files(
    spark: SparkSession,
    folder: str,
    start: TimeLike,
    end: TimeLike,
    table: str,
    *,
    step: timedelta = TEN_MINUTES,
    first_index: int = 0,
    encoding: str = "utf-8",
    line_sep: str = "\n",
    report_folder: str | None = None,
) -> IntervalLoadResult:
    """Overwrite ``table`` with the records that fall within their file's window.

    Reloading is idempotent. Rejected records are reported as ``quarantine``, and the windows to
    re-export as ``failed_windows``.
    """
    grid = WindowGrid(start, end, step, clamp=False)
    file_index = regexp_extract(
        "file_name", rf"\A{re.escape(NUMBERED_PREFIX)}(\d+)\.csv\z", 1
    )
    file_window_no = file_index.try_cast("long") - first_index
    is_in_window = (
        grid.number_at(col("ts")) == file_window_no
    ) & file_window_no.between(0, grid.count - 1)
    status = when(col("bad_line").isNotNull(), "unreadable").when(
        is_in_window, STATUS_OK
    )
    scanned = scan_preamble_csv(spark, folder, encoding, line_sep)
    records = materialize(
        scanned.withColumn("verdict", status.otherwise("wrong_window"))
    )
    quarantine = records.where(col("verdict") != STATUS_OK)
    report_rejected(quarantine, report_folder, "quarantine")

    files = list_csv_files(spark, folder)
    preamble_bytes = "".join(line + line_sep for line in PREAMBLE).encode(encoding)
    find_bad_preambles = partial(
        _find_files_missing_preamble,
        folder=Folder.at(spark, folder),
        head=preamble_bytes,
    )
    file_name = build_numbered_name(col("window_no") + first_index)
    windows = grid.windows(spark).withColumn("file_name", file_name)
    file_errors = (
        quarantine.select("file_name", "verdict")
        .union(
            files.mapInArrow(find_bad_preambles, files.schema).select(
                "*", lit("bad_preamble")
            )
        )
        .union(
            windows.join(files, "file_name", "left_anti").select(
                "file_name", lit("no_file")
            )
        )
    )
    failed_windows = materialize(windows.join(file_errors.distinct(), "file_name"))
    report_rejected(failed_windows, report_folder, "failed_windows")
    valid_records = records.where(col("verdict") == STATUS_OK).drop(
        "verdict", "bad_line"
    )
    return IntervalLoadResult(
        overwrite_table(valid_records, table), quarantine, failed_windows
    )


def _find_files_missing_preamble(
    batches: Iterator[pa.RecordBatch], folder: Folder, head: bytes
) -> Iterator[pa.RecordBatch]:
    def is_missing_preamble(file_name: str) -> bool:
        with folder.open(file_name) as file:
            return file.read(len(head)) != head

    for batch in batches:
        yield batch.filter(
            pa.array(
                map(is_missing_preamble, batch["file_name"].to_pylist()), pa.bool_()
            )
        )
