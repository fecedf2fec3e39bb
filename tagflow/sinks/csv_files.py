"""Writers for each CSV layout. Fields are quoted as needed and timestamps keep fractional seconds.

Sinks that name their files return a manifest with each file's ``file_name`` and ``row_count``.
Pass ``order_by=None`` to skip the sort when the rows are already in file and line order.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, when

from tagflow.functions import file_names
from tagflow.functions.file_names import PREAMBLE
from tagflow.functions.text import column, csv_header, csv_record
from tagflow.functions.times import SQL_TIME_FORMATS
from tagflow.operators.numbering import CHUNK_ROWS, Order, chunk_rows
from tagflow.operators.windows import WindowGrid
from tagflow.sinks.named_files import TextFormat, write_named_files
from tagflow.sinks.tables import safe_overwrite
from tagflow.storage import Folder


def write_csv(rows: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a folder of CSV part files, each with a header."""
    writer = rows.write.format("csv").options(
        header=True,
        escape='"',
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat=SQL_TIME_FORMATS["microsecond"],
    )
    safe_overwrite(rows.sparkSession, writer, path)


def write_single_csv(
    rows: DataFrame, path: str, order_by: Order, text_format: TextFormat = TextFormat()
) -> DataFrame:
    """Write a single sorted CSV file with a header, for consumers that cannot read a folder."""
    folder, _, file_name = str(path).rpartition("/")
    header = rows.sparkSession.range(1).select(csv_header(rows.columns)).head()[0]
    return write_named_files(
        rows.withColumn("_file", lit(file_name)),
        folder or ".",
        key="_file",
        file_name=col("_file"),
        line=csv_record(rows, rows.columns, text_format.time_format),
        order_by=order_by,
        all_keys=rows.sparkSession.range(1).select(lit(file_name).alias("_file")),
        text_format=replace(text_format, preamble=[header]),
    ).drop("_file")


def write_end_stamped_csv(
    rows: DataFrame,
    grid: WindowGrid,
    folder: str,
    columns: Sequence[str],
    order_by: Order | None,
    *,
    prefix: str = file_names.STAMPED_PREFIX,
    text_format: TextFormat = TextFormat(),
) -> DataFrame:
    """Write one headerless file per ``window_no`` in ``rows``, named by the window's end time.

    Empty windows in the grid also get a file.
    """
    last_window_duration = grid.last_end - grid.start - (grid.count - 1) * grid.step
    _require_distinct_stamps(last_window_duration if grid.count > 1 else grid.step)
    file_name = file_names.build_end_stamped_name(grid.end_of(col("window_no")), prefix)
    line = csv_record(rows, columns, text_format.time_format)
    return _write_windows(
        rows, grid, None, folder, file_name, line, order_by, text_format
    )


def write_range_stamped_csv(
    rows: DataFrame,
    grid: WindowGrid,
    folder: str,
    columns: Sequence[str],
    order_by: Order | None,
    *,
    windows: DataFrame | None = None,
    prefix: str = file_names.STAMPED_PREFIX,
    text_format: TextFormat = TextFormat(),
) -> DataFrame:
    """Write one headerless file per window, named by the window's start and end times.

    ``windows`` lists the ``window_no`` values that get a file even if they have no rows. It
    defaults to every window in the grid.
    """
    _require_distinct_stamps(grid.step)
    window_no = col("window_no")
    file_name = file_names.build_range_stamped_name(
        grid.start_of(window_no), grid.end_of(window_no), prefix
    )
    line = csv_record(rows, columns, text_format.time_format)
    return _write_windows(
        rows, grid, windows, folder, file_name, line, order_by, text_format
    )


def write_preamble_csv(
    rows: DataFrame,
    grid: WindowGrid,
    folder: str,
    columns: Sequence[str],
    *,
    windows: DataFrame | None = None,
    first_index: int = 0,
    text_format: TextFormat = TextFormat(preamble=PREAMBLE),
) -> DataFrame:
    """Write one file per window, numbered from ``first_index``, with a preamble before its rows."""
    file_name = file_names.build_numbered_name(col("window_no") + first_index)
    line = csv_record(rows, columns, text_format.time_format)
    order_by = list(map(column, columns))
    return _write_windows(
        rows, grid, windows, folder, file_name, line, order_by, text_format
    )


def write_chunked_csv(
    rows: DataFrame,
    order_by: Order,
    folder: str,
    name: str,
    run_date: date,
    *,
    columns: Sequence[str] | None = None,
    chunk_size: int = CHUNK_ROWS,
    summaries: Sequence[Column] = (),
    text_format: TextFormat = TextFormat(),
) -> DataFrame:
    """Write sorted rows to ``<ddMMyy>_<name>_<n>.csv`` in chunks of ``chunk_size`` rows.

    Only the first chunk has a header, and empty input produces no files. ``columns`` selects the
    output columns; ``order_by`` may reference others. ``summaries`` are per-chunk aggregates to add
    to the manifest.

    If an earlier run for the same date wrote more chunks, the extra files are moved to
    ``_superseded`` so that readers do not mistake them for this run's output.
    """
    columns = columns or rows.columns
    prefix = file_names.build_chunk_prefix(run_date, name)
    record = csv_record(rows, columns, text_format.time_format)
    record_with_header = concat(csv_header(columns), lit(text_format.line_sep), record)
    chunked_df = chunk_rows(
        rows, order_by, chunk_size, row_no="_row_no", chunk_no="_chunk_no"
    )
    manifest_df = write_named_files(
        chunked_df,
        folder,
        key="_chunk_no",
        file_name=file_names.build_file_name(prefix, col("_chunk_no")),
        line=when(col("_row_no") == 1, record_with_header).otherwise(record),
        order_by=None,
        text_format=text_format,
    )

    target = Folder.at(rows.sparkSession, folder)
    num_chunks = manifest_df.count()
    chunk_no_by_file = {
        file: file_names.parse_chunk_number(file, prefix)
        for file in target.file_names()
    }
    target.set_aside(
        file
        for file, chunk_no in chunk_no_by_file.items()
        if chunk_no and chunk_no > num_chunks
    )

    if summaries:
        manifest_df = manifest_df.join(
            chunked_df.groupBy("_chunk_no").agg(*summaries), "_chunk_no", "left"
        )
    return manifest_df.withColumnRenamed("_chunk_no", "chunk_no")


def _write_windows(
    rows: DataFrame,
    grid: WindowGrid,
    windows: DataFrame | None,
    folder: str,
    name: Column,
    line: Column,
    order_by: Order | None,
    text_format: TextFormat,
) -> DataFrame:
    manifest_df = write_named_files(
        rows,
        folder,
        key="window_no",
        file_name=name,
        line=line,
        order_by=order_by,
        all_keys=grid.windows(rows.sparkSession) if windows is None else windows,
        text_format=text_format,
    )
    return grid.with_bounds(manifest_df)


def _require_distinct_stamps(min_window_duration: timedelta) -> None:
    if min_window_duration < timedelta(seconds=1):
        raise ValueError(
            "Stamps have whole seconds, so shorter windows could share a file name"
        )
