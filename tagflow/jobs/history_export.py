"""Export the text historian to timestamped files, tracking progress in the export log.

Files are written before they are logged, and file names are deterministic per window. An
interrupted run is therefore safe to retry: unlogged files are overwritten and logged ones are
skipped. Each batch of ``windows_per_commit`` windows is exported by one Spark job and logged
together, which limits the work lost on failure.
"""

import logging
from datetime import timedelta
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, unix_micros, when

from tagflow.export_log import ExportLog
from tagflow.functions.file_names import build_range_stamped_name
from tagflow.functions.numbers import try_float
from tagflow.functions.text import csv_record
from tagflow.functions.times import HOUR, TimeLike, from_micros
from tagflow.operators.changes import changes_only
from tagflow.operators.filters import filter_tags
from tagflow.operators.joins import broadcast_if_small
from tagflow.operators.numbering import HISTORY_ORDER
from tagflow.operators.windows import (
    WindowGrid,
    join_windows,
    logged_windows,
    next_backfill_window,
    pending_windows,
)
from tagflow.session import checkpoint
from tagflow.sinks.csv_files import write_end_stamped_csv, write_range_stamped_csv
from tagflow.sinks.named_files import TextFormat, write_named_files
from tagflow.sinks.tables import report_rejected
from tagflow.sources.history import History
from tagflow.sources.tables import empty_table
from tagflow.storage import Folder

_log = logging.getLogger(__name__)

WINDOWS_PER_COMMIT = 168

# Record schemas of the end-stamped and range-stamped files, respectively.
RAW_RECORD_SCHEMA = "ts timestamp, raw_value string, tag string"
NUMERIC_RECORD_SCHEMA = "ts timestamp, num_value double, tag string"
_RAW_COLUMNS = ["ts", "raw_value", "tag"]
_NUMERIC_COLUMNS = ["ts", "num_value", "tag"]


def backfill_export(
    history: History,
    log: ExportLog,
    export_type: str,
    folder: str,
    *,
    step: timedelta = HOUR,
    now: TimeLike | None = None,
    until: TimeLike | None = None,
    windows_per_commit: int = WINDOWS_PER_COMMIT,
    text_format: TextFormat = TextFormat(),
) -> DataFrame:
    """Export the window before the earliest logged one, as raw values sorted by tag and time.

    If nothing is logged, the window ends at ``now`` (default: the current time). With ``until``,
    the backfill continues in reverse chronological order until a window starts at or before it.
    Returns ``window_start``, ``window_end``, ``file_name`` and ``row_count`` of each new file.
    """
    next_window = next_backfill_window(log.read(), export_type, step, now)
    end = from_micros(next_window.select(unix_micros("window_end")).head()[0])
    window_count = 1 if until is None else WindowGrid(until, end, step).count
    Folder.at(next_window.sparkSession, folder).make()
    manifests = []
    full_grid = WindowGrid(end - window_count * step, end, step)
    history = history.prepared_for(full_grid, range(window_count), windows_per_commit)
    for batch in reversed(list(batched(range(window_count), windows_per_commit))):
        batch_grid = full_grid.part(batch[0], len(batch))
        batch_window_no = col("window_no") - batch[0]
        changes = history.changes(full_grid, batch).withColumn(
            "window_no", batch_window_no
        )
        manifest = write_end_stamped_csv(
            changes,
            batch_grid,
            folder,
            _RAW_COLUMNS,
            order_by=None,
            text_format=text_format,
        )
        log.append(export_type, manifest)
        manifests.append(manifest)
    return _union_manifests(next_window.sparkSession, manifests)


def range_export(
    history: History,
    log: ExportLog,
    export_type: str,
    start: TimeLike,
    end: TimeLike,
    folder: str,
    *,
    step: timedelta = HOUR,
    windows_per_commit: int = WINDOWS_PER_COMMIT,
    text_format: TextFormat = TextFormat(),
) -> DataFrame:
    """Export numeric values for each window in a range that no single log entry covers.

    Changes are detected on the raw text, and non-numeric values are written as empty fields.
    Returns every window in the range with its ``status`` (``exported`` or ``skipped``), plus
    ``file_name`` and ``row_count`` for exported windows.
    """
    grid = WindowGrid(start, end, step)
    pending = pending_windows(grid, log.read(), export_type)
    spark = pending.sparkSession
    # Safe to collect: at most one row per requested window, regardless of history or log size.
    window_numbers = sorted(
        row.window_no for row in pending.select("window_no").collect()
    )
    _log.info(
        "Exporting %d windows and skipping %d",
        len(window_numbers),
        grid.count - len(window_numbers),
    )
    Folder.at(spark, folder).make()
    manifests = []
    history = history.prepared_for(grid, window_numbers, windows_per_commit)
    for batch in batched(window_numbers, windows_per_commit):
        changes = _with_numeric_value(history.changes(grid, batch))
        manifest = write_range_stamped_csv(
            changes,
            grid,
            folder,
            _NUMERIC_COLUMNS,
            order_by=None,
            windows=grid.windows(spark).where(col("window_no").isin(*batch)),
            text_format=text_format,
        )
        log.append(export_type, manifest)
        manifests.append(manifest)

    status = when(col("file_name").isNull(), "skipped").otherwise("exported")
    window_keys = ["window_start", "window_end"]
    windows = grid.windows(spark).join(
        _union_manifests(spark, manifests), window_keys, "left"
    )
    return windows.select(
        *window_keys, status.alias("status"), "file_name", "row_count"
    )


def reexport_late_windows(
    history: DataFrame,
    tag_list: DataFrame,
    log: DataFrame,
    export_type: str,
    folder: str,
    text_format: TextFormat = TextFormat(),
    report_folder: str | None = None,
) -> DataFrame:
    """Fully re-export every logged window with late-arriving readings (stored after its end).

    Regular exports never revisit a logged window. This overwrites only the affected files and
    does not modify the log. Returns one row per window: ``file_name``, ``start_time``,
    ``end_time``, its ``late_rows`` and the ``row_count`` written.

    Windows that differ only by fractions of a second share a file, in which their readings are
    deduplicated. These file name collisions are reported as ``shared_files``.
    """
    window_keys = ["start_time", "end_time"]
    windowed = join_windows(
        filter_tags(history, tag_list), logged_windows(log, export_type)
    )
    late_windows = checkpoint(
        windowed.where(col("stored_at") > col("end_time"))
        .groupBy(*window_keys)
        .agg(count("*").alias("late_rows"))
        .select(
            build_range_stamped_name(col("start_time"), col("end_time")).alias(
                "file_name"
            ),
            "*",
        )
    )
    to_reexport = windowed.join(
        broadcast_if_small(late_windows.drop("late_rows")), window_keys
    )
    changes = _with_numeric_value(
        checkpoint(
            changes_only(to_reexport, ["file_name", *window_keys, "tag"], sort=True)
        )
    )
    shared_files = checkpoint(
        late_windows.groupBy("file_name").count().where(col("count") > 1)
    )
    report_rejected(shared_files, report_folder, "shared_files")
    records, sort_order = changes, None
    if not shared_files.isEmpty():
        records = changes.drop(*window_keys).distinct()
        sort_order = HISTORY_ORDER
    write_named_files(
        records,
        folder,
        key="file_name",
        file_name=col("file_name"),
        line=csv_record(changes, _NUMERIC_COLUMNS, text_format.time_format),
        order_by=sort_order,
        text_format=text_format,
    )
    row_counts = changes.groupBy(*window_keys).agg(count("*").alias("row_count"))
    return late_windows.join(row_counts, window_keys).select(
        *late_windows.columns, "row_count"
    )


def _with_numeric_value(df: DataFrame) -> DataFrame:
    return df.withColumn("num_value", try_float(col("raw_value")))


def _union_manifests(spark: SparkSession, manifests: list[DataFrame]) -> DataFrame:
    schema = "window_start timestamp, window_end timestamp, file_name string, row_count bigint"
    if not manifests:
        return empty_table(spark, schema)
    combined = reduce(lambda left, right: left.unionByName(right), manifests)
    return combined.select("window_start", "window_end", "file_name", "row_count")
