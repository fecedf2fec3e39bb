"""Reconciliation checks between the export log, the archive and the historian.

``lines`` arguments are archive lines parsed by :mod:`tagflow.sources.archive`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tagflow.functions.file_names import (
    build_end_stamped_name,
    file_window,
    build_range_stamped_name,
)
from tagflow.functions.numbers import try_float
from tagflow.functions.times import seconds_between
from tagflow.operators.joins import broadcast_if_small
from tagflow.operators.spans import merge_spans
from tagflow.operators.windows import logged_windows
from tagflow.sources.archive import STATUS_OK, is_csv, valid_lines


def compute_log_coverage(log: DataFrame) -> DataFrame:
    """Return the intervals covered by the log and the gaps between them, per export type."""
    spans = log.where(
        col("export_type").isNotNull() & (col("start_time") < col("end_time"))
    )
    merged_spans = merge_spans(
        spans.select("export_type", "start_time", "end_time", lit(1)).toDF(
            "export_type", "first_ts", "last_ts", "row_count"
        ),
        ["export_type"],
    )
    covered = _coverage_interval("first_ts", "last_ts", True, col("row_count"))
    preceding_gap = _coverage_interval(
        "previous_end", "first_ts", False, lit(0).cast("long")
    )
    intervals = merged_spans.select(
        "export_type", inline(array(preceding_gap, covered))
    )
    return intervals.where(col("start_time").isNotNull())


def audit_logged_files(log: DataFrame, export_type: str, lines: DataFrame) -> DataFrame:
    """Match logged windows to archive files by name as ``ok``, ``no_file`` or ``not_logged``."""
    start = col("start_time")
    end = col("end_time")
    expected_names = array(
        build_end_stamped_name(end), build_range_stamped_name(start, end)
    )
    windows = logged_windows(log, export_type)
    files = (
        lines.where(is_csv(col("file_name")))
        .groupBy("file_name")
        .agg(count("*").alias("line_count"))
    )
    matched = files.join(
        windows.withColumn("file_name", explode(expected_names)), "file_name", "left"
    )
    finding = (
        when(col("file_name").isNull(), "no_file")
        .when(start.isNull(), "not_logged")
        .otherwise("ok")
    )
    return matched.join(windows, ["start_time", "end_time"], "full").select(
        finding.alias("finding"), "start_time", "end_time", "file_name", "line_count"
    )


def add_file_stats(files: DataFrame, records: DataFrame) -> DataFrame:
    """Add each file's ``row_count``, ``first_ts`` and ``last_ts``, joining on ``file_name``."""
    file_stats = records.groupBy("file_name").agg(
        count("*").alias("rows"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    return files.join(file_stats, "file_name", "left").select(
        *files.columns, zeroifnull("rows").alias("row_count"), "first_ts", "last_ts"
    )


def build_file_catalog(lines: DataFrame, file_names: DataFrame) -> DataFrame:
    """Return the layout and window parsed from each file's name, with its actual time range.

    File names truncate timestamps to seconds, so a line is only past the window if it is at least
    one second after the end.
    """
    file_windows = file_names.distinct().select(
        "file_name", inline(array(file_window(col("file_name"))))
    )
    start = col("window_start")
    end = col("window_end")
    valid_ts = when(col("verdict") == STATUS_OK, col("ts"))
    is_outside_window = (valid_ts < start) | (seconds_between(end, valid_ts) >= 1)
    return (
        lines.join(broadcast_if_small(file_windows), "file_name")
        .groupBy(*file_windows.columns)
        .agg(
            count("*").alias("line_count"),
            count(valid_ts).alias("valid_lines"),
            F.min(valid_ts).alias("first_ts"),
            F.max(valid_ts).alias("last_ts"),
            when(end.isNotNull(), count_if(is_outside_window)).alias("outside_lines"),
        )
    )


def reconcile_with_history(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Count archived readings per tag that match, differ from or are missing from the historian.

    Two values match if they are numerically equal or both non-numeric. The inputs are unioned and
    aggregated instead of joined, so duplicates on either side cannot cause join fan-out.
    """
    archive_rows = valid_lines(lines).select(
        "tag", "ts", "num_value", lit(True).alias("archived")
    )
    history_rows = history.select("tag", "ts", try_float(col("raw_value")), lit(False))
    by_value = (
        archive_rows.union(history_rows)
        .groupBy("tag", "ts", "num_value")
        .agg(
            count_if("archived").alias("lines"),
            bool_or(~col("archived")).alias("known"),
        )
    )
    line_count = col("lines")
    in_history = col("known")
    match_count = col("agreeing")
    by_time = by_value.groupBy("tag", "ts").agg(
        F.sum(line_count).alias("lines"),
        _sum_where(in_history, line_count).alias("agreeing"),
        bool_or(in_history).alias("known"),
    )
    return (
        by_time.where(line_count > 0)
        .groupBy("tag")
        .agg(
            F.sum(line_count).alias("line_count"),
            F.sum(match_count).alias("agreeing"),
            _sum_where(in_history, line_count - match_count).alias("differing"),
            _sum_where(~in_history, line_count).alias("unknown_lines"),
            F.min(when(line_count > match_count, col("ts"))).alias("first_problem"),
        )
    )


def _sum_where(condition: Column, value: Column) -> Column:
    return F.sum(when(condition, value).otherwise(0))


def _coverage_interval(
    start_col: str, end_col: str, covered: bool, log_rows: Column
) -> Column:
    return struct(
        col(start_col).alias("start_time"),
        col(end_col).alias("end_time"),
        lit(covered).alias("covered"),
        log_rows.alias("log_rows"),
    )
