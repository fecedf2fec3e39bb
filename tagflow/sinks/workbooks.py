"""Write ``.xlsx`` workbooks on the executors, publishing each file only once it is complete."""

import shutil
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    concat,
    count,
    explode,
    first,
    format_string,
    greatest,
    least,
    lit,
    regexp_replace,
    replace,
    row_number,
    sequence,
    struct,
    when,
)

from tagflow import xlsx
from tagflow.batches import iter_consecutive_groups
from tagflow.functions.numbers import floor_div
from tagflow.operators.series import Series, sum_before
from tagflow.operators.sheets import SHEET_KEYS
from tagflow.session import checkpoint, checkpoint_with_metrics, get_shuffle_partitions
from tagflow.storage import Folder

# Percent-encodings for characters that have a special meaning in output paths.
_PATH_ESCAPES = {"%": "%25", "/": "%2F", "[": "%5B", "\\": "%5C"}
_PART_SCHEMA = "workbook string, sheet string, name string, row_count bigint"
_MANIFEST_SCHEMA = "file_name string, row_count bigint"


def write_workbooks(df: DataFrame, folder: str) -> DataFrame:
    """Stream rows of ``workbook``, ``sheet``, ``row_no`` and ``cells`` to workbook files.

    ``workbook`` is a path relative to ``folder``. Returns a manifest of ``file_name`` and
    ``row_count``, the total across all sheets in the file.

    Sheets are rendered in parallel to part files in a hidden staging folder. Only zipping the
    parts of a workbook runs in a single task.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    target = Folder.at(df.sparkSession, folder)
    sorted_df = _sort_sheet_rows(df.repartition(num_partitions, *SHEET_KEYS))
    with target.staging() as staging:
        parts_df = sorted_df.mapInArrow(
            partial(_render_sheets, staging=staging), _PART_SCHEMA
        )
        grouped_df = parts_df.repartition(
            num_partitions, "workbook"
        ).sortWithinPartitions(*SHEET_KEYS)
        write_fn = partial(_zip_sheet_parts, staging=staging, target=target)
        return checkpoint(grouped_df.mapInArrow(write_fn, _MANIFEST_SCHEMA))


def write_sheet_workbooks(
    headers_df: DataFrame,
    rows_df: DataFrame,
    order_by: Sequence[str],
    folder: str,
    rows_per_workbook: int = xlsx.MAX_ROWS - 1,
    continue_long_sheets: bool = True,
) -> DataFrame:
    """Write each sheet to ``<workbook>/<sheet>.xlsx``: its ``header``, then its rows' ``cells``.

    ``order_by`` must uniquely identify the rows within a sheet. An empty sheet is written with
    only its header. A sheet that exceeds ``rows_per_workbook`` continues in ``<sheet> [2].xlsx``
    and so on; if ``continue_long_sheets`` is false, it raises an error before anything is written.

    Returns one row per file: ``workbook``, ``sheet``, ``file_name``, ``row_count`` (excluding the
    header) and ``rows_before`` (the file's row offset within the sheet).
    """
    rows_df = checkpoint(
        rows_df.select(*SHEET_KEYS, *order_by, "cells", lit(True).alias("is_data"))
    )
    sheets_df, metrics = checkpoint_with_metrics(
        rows_df.unionByName(
            headers_df.select(*SHEET_KEYS, "header"), allowMissingColumns=True
        )
        .groupBy(*SHEET_KEYS)
        .agg(F.max("header").alias("cells"), count("is_data").alias("rows")),
        longest=F.max(struct("rows", *SHEET_KEYS)),
        files=F.sum(_last_part_index(rows_per_workbook) + 1),
    )
    longest = metrics.longest
    if longest is None or longest.rows <= rows_per_workbook:
        rows_df = rows_df.withColumn("part", lit(0))
    elif continue_long_sheets:
        rows_df = _assign_parts(rows_df, order_by, rows_per_workbook)
    else:
        raise ValueError(
            f"{longest.sheet} of {longest.workbook} has over {rows_per_workbook} rows"
        )

    part_indices = sequence(lit(0), _last_part_index(rows_per_workbook))
    files_df = sheets_df.withColumn("part", explode(part_indices))
    header_first_window = Window.partitionBy(*SHEET_KEYS).orderBy(
        asc_nulls_first("is_data"), *order_by
    )
    num_partitions = min(
        metrics.files or 1, get_shuffle_partitions(rows_df.sparkSession)
    )
    _write_prepartitioned(
        rows_df.unionByName(files_df, allowMissingColumns=True)
        .withColumn("workbook", _file_name())
        .repartition(num_partitions, "workbook")
        .withColumn("row_no", row_number().over(header_first_window)),
        folder,
    )
    rows_before = col("part") * rows_per_workbook
    return files_df.select(
        *SHEET_KEYS,
        _file_name().alias("file_name"),
        least(col("rows") - rows_before, lit(rows_per_workbook)).alias("row_count"),
        rows_before.alias("rows_before"),
    )


def _write_prepartitioned(df: DataFrame, folder: str) -> DataFrame:
    """Like :func:`write_workbooks`, for input that is already partitioned by workbook."""
    target = Folder.at(df.sparkSession, folder)
    with target.staging() as staging:
        write_fn = partial(_write_partition, staging=staging, target=target)
        return checkpoint(_sort_sheet_rows(df).mapInArrow(write_fn, _MANIFEST_SCHEMA))


def _sort_sheet_rows(df: DataFrame) -> DataFrame:
    return df.select(*SHEET_KEYS, "row_no", "cells").sortWithinPartitions(
        *SHEET_KEYS, "row_no"
    )


def _assign_parts(
    df: DataFrame, order_by: Sequence[str], rows_per_part: int
) -> DataFrame:
    """Add each row's ``part`` index without shuffling a large sheet into a single partition."""
    series = Series.of(
        df, SHEET_KEYS, order_by, cells=first("cells"), is_data=first("is_data")
    )
    indexed_df = series.scan(place=sum_before(lit(1))).rows
    return indexed_df.select(
        *df.columns, floor_div(col("place"), rows_per_part).alias("part")
    )


def _last_part_index(rows_per_part: int) -> Column:
    return floor_div(greatest(col("rows") - 1, lit(0)), rows_per_part)


def _file_name() -> Column:
    part = col("part")
    stem = regexp_replace("workbook", r"(?i)\.xlsx\z", "")
    suffix = when(part > 0, format_string(" [%d]", part + 1)).otherwise("")
    return concat(
        _escape_path_segment(stem),
        lit("/"),
        _escape_path_segment(col("sheet")),
        suffix,
        lit(".xlsx"),
    )


def _escape_path_segment(name: Column) -> Column:
    """Escape a value for use as a single path segment. Distinct values never collide."""
    for character, escape in _PATH_ESCAPES.items():
        name = replace(name, lit(character), lit(escape))
    return regexp_replace(name, r"\A\.", "%2E")


def _write_partition(
    batches: Iterator[pa.RecordBatch], staging: Folder, target: Folder
) -> Iterator[pa.RecordBatch]:
    for workbook, workbook_batches in iter_consecutive_groups(batches, "workbook"):
        sheets = (
            (name, _iter_sheet_rows(group))
            for name, group in iter_consecutive_groups(workbook_batches, "sheet")
        )
        yield _publish(workbook, sheets, xlsx.write_sheet, staging, target)


def _render_sheets(
    batches: Iterator[pa.RecordBatch], staging: Folder
) -> Iterator[pa.RecordBatch]:
    for workbook, workbook_batches in iter_consecutive_groups(batches, "workbook"):
        for sheet, sheet_batches in iter_consecutive_groups(workbook_batches, "sheet"):
            name = uuid4().hex
            with staging.create(name) as file, pa.CompressedOutputStream(
                file, "zstd"
            ) as stream:
                row_count = xlsx.write_sheet(stream, _iter_sheet_rows(sheet_batches))
            yield pa.record_batch(
                {
                    "workbook": [workbook],
                    "sheet": [sheet],
                    "name": [name],
                    "row_count": [row_count],
                }
            )


def _zip_sheet_parts(
    batches: Iterator[pa.RecordBatch], staging: Folder, target: Folder
) -> Iterator[pa.RecordBatch]:
    def copy_part(output: BinaryIO, part: dict) -> int:
        with staging.open(part["name"]) as file, pa.CompressedInputStream(
            file, "zstd"
        ) as source:
            shutil.copyfileobj(source, output)
        return part["row_count"]

    for workbook, workbook_batches in iter_consecutive_groups(batches, "workbook"):
        sheets = (
            (part["sheet"], part)
            for batch in workbook_batches
            for part in batch.to_pylist()
        )
        yield _publish(workbook, sheets, copy_part, staging, target)


def _publish(
    workbook: str,
    sheets: Iterable[tuple],
    write_sheet: Callable,
    staging: Folder,
    target: Folder,
) -> pa.RecordBatch:
    temp_name = uuid4().hex
    with staging.create(temp_name) as file:
        row_count = xlsx.write_workbook(file, sheets, write_sheet)
    staging.move(temp_name, target, workbook)
    return pa.record_batch({"file_name": [workbook], "row_count": [row_count]})


def _iter_sheet_rows(batches: Iterator[pa.RecordBatch]) -> xlsx.Rows:
    for batch in batches:
        yield from zip(
            batch["row_no"].to_pylist(), batch["cells"].to_pylist(), strict=True
        )
