"""Read folders of ``.xlsx`` workbooks on the executors, one sheet at a time."""

import posixpath
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched
from xml.etree.ElementTree import ParseError

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.pandas.types import from_arrow_schema

from tagflow.batches import iter_consecutive_groups
from tagflow.operators.joins import broadcast_if_small
from tagflow.session import checkpoint_with_metrics
from tagflow.storage import Folder
from tagflow.xlsx import WorkbookReader

MISSING_SHEET = "missing sheet"

# Errors raised by corrupt files. Storage errors are excluded so that the task fails and is retried.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    ParseError,
    LookupError,
    ValueError,
    TypeError,
)
_BATCH_ROWS = 4096
_RECORD_SCHEMA = pa.schema(
    {
        "workbook": pa.string(),
        "sheet": pa.string(),
        "row_no": pa.int64(),
        "cells": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)


@dataclass(frozen=True)
class WorkbookScanResult:
    """The rows and errors from a workbook scan.

    ``rows`` has the schema expected by :mod:`tagflow.operators.sheets`. ``problems`` holds the
    ``workbook`` and ``problem`` of each file skipped because it is corrupt or lacks the requested
    sheet.
    """

    rows: DataFrame
    problems: DataFrame


def scan_workbooks(
    spark: SparkSession, path: str, sheet: str | None = None, recursive: bool = False
) -> WorkbookScanResult:
    """Read all sheets, or only the one named ``sheet``, from a workbook or a folder of workbooks.

    A first pass reads only the sheet names. The sheets are then distributed across tasks, so the
    unit of work is bounded by the format's row limit rather than by workbook size. Files are read
    regardless of extension, and any that is not a workbook is reported in ``problems``.
    """
    folder = Folder.at(spark, path)
    if folder.is_file():
        parent, name = posixpath.split(folder.path)
        folder, file_names = Folder(folder.filesystem, parent), [name]
    elif folder.exists():
        file_names = [
            name for name in folder.file_names(recursive) if not _is_lock_file(name)
        ]
    else:
        raise FileNotFoundError(path)

    num_partitions = spark.sparkContext.defaultParallelism
    schema = from_arrow_schema(_RECORD_SCHEMA)
    records, metrics = checkpoint_with_metrics(
        spark.createDataFrame(pa.table({"workbook": pa.array(file_names, pa.string())}))
        .mapInArrow(partial(_list_sheets, folder=folder, wanted=sheet), schema)
        .repartition(num_partitions, "workbook", "sheet")
        .sortWithinPartitions("workbook")
        .mapInArrow(partial(_read_sheets, folder=folder), schema),
        problems=count("problem"),
    )
    problems = (
        records.where(col("problem").isNotNull())
        .groupBy("workbook")
        .agg(F.min("problem").alias("problem"))
    )
    rows = records.drop("problem")
    if not metrics.problems:
        return WorkbookScanResult(rows, problems.limit(0))
    skipped_workbooks = broadcast_if_small(problems.select("workbook"))
    return WorkbookScanResult(
        rows.join(skipped_workbooks, "workbook", "left_anti"), problems
    )


def _is_lock_file(name: str) -> bool:
    """Return whether this is a ``~$`` lock file, which spreadsheet apps create for open files."""
    return posixpath.basename(name).startswith("~$")


def _list_sheets(
    batches: Iterator[pa.RecordBatch], folder: Folder, wanted: str | None
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for workbook in batch["workbook"].to_pylist():
            try:
                with folder.open(workbook) as file:
                    sheet_names = [
                        s
                        for s in WorkbookReader(file).sheet_names
                        if wanted in (None, s)
                    ]
            except _CORRUPT_FILE_ERRORS as error:
                yield _make_error_batch(workbook, error)
                continue
            sheet_records = [
                {"workbook": workbook, "sheet": name} for name in sheet_names
            ]
            yield _to_record_batch(
                sheet_records or [{"workbook": workbook, "problem": MISSING_SHEET}]
            )


def _read_sheets(
    batches: Iterator[pa.RecordBatch], folder: Folder
) -> Iterator[pa.RecordBatch]:
    for workbook, chunks in iter_consecutive_groups(batches, "workbook"):
        sheet_records = [record for chunk in chunks for record in chunk.to_pylist()]
        if sheet_records[0]["problem"]:
            yield _to_record_batch(sheet_records)
            continue
        try:
            with folder.open(workbook) as file:
                reader = WorkbookReader(file)
                for sheet in sheet_records:
                    for rows in batched(reader.rows(sheet["sheet"]), _BATCH_ROWS):
                        yield _to_record_batch(
                            [sheet | {"row_no": n, "cells": cells} for n, cells in rows]
                        )
        except _CORRUPT_FILE_ERRORS as error:
            yield _make_error_batch(workbook, error)


def _make_error_batch(workbook: str, error: Exception) -> pa.RecordBatch:
    return _to_record_batch(
        [{"workbook": workbook, "problem": f"unreadable: {error!r}"}]
    )


def _to_record_batch(records: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
