"""Jobs that process an archive of exported CSV files without modifying the source folder."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tagflow.functions.file_names import build_range_stamped_name
from tagflow.functions.text import csv_record
from tagflow.functions.times import DAY, HOUR, TimeLike, period_index, period_start
from tagflow.operators.filters import Tags, in_time_range, mark_listed
from tagflow.operators.normalize import build_chart_points, normalize_min_max
from tagflow.session import checkpoint
from tagflow.sinks.csv_files import write_csv, write_single_csv
from tagflow.sinks.named_files import write_named_files
from tagflow.sinks.tables import report_rejected
from tagflow.sources import archive
from tagflow.storage import Folder

# CSV header shared by the filtered and normalised outputs.
RESULT_HEADER = ("timestamp", "value", "tag")


def filter_and_normalize(
    spark: SparkSession,
    folder: str,
    start: TimeLike,
    end: TimeLike,
    tags: Tags,
    output: str,
    normalized_output: str | None = None,
    series_output: str | None = None,
    *,
    prune: archive.PruneMode = "overlap",
    file_span: timedelta = HOUR,
    quoting: archive.QuotingMode = "auto",
    keep_text: bool = False,
    single_file: bool = False,
    report_folder: str | None = None,
) -> DataFrame:
    """Filter an archive to the readings of ``tags`` between ``start`` and ``end``, inclusive.

    Files are pruned by the timestamps in their names and pruned files are never opened; see
    :func:`tagflow.sources.archive.file_in_range`. Readings are written to ``output`` and, scaled to
    [0, 1] per tag, to ``normalized_output``; each is a folder of part files unless ``single_file``
    is set. With ``keep_text``, ``output`` holds the raw values, preserving states and messages.
    ``series_output`` receives each tag's original and normalised series, in plotting order.

    CSV files with no timestamp in their name are reported as ``skipped_files``, and malformed
    lines as ``quarantine``. Returns ``file_name``, ``ts``, ``tag``, ``num_value`` and, if
    ``normalized_output`` is set, ``normalized``.
    """
    if not Folder.at(spark, folder).exists():
        raise FileNotFoundError(folder)
    files = archive.list_csv_files(spark, folder)
    has_no_timestamp = archive.file_in_range(start, end, prune, file_span).isNull()
    report_rejected(files.where(has_no_timestamp), report_folder, "skipped_files")

    # Parse the files once, checkpointing only the data needed for the outputs and the quarantine.
    files_in_range = archive.prune_files_by_name(files, start, end, prune, file_span)
    lines = mark_listed(
        archive.scan_csv_folder(spark, folder, files_in_range, quoting), tags
    )
    is_invalid = col("verdict") != archive.STATUS_OK
    matches_filter = col("listed") & in_time_range(col("ts"), start, end, "both")
    parsed_df = checkpoint(
        lines.where(is_invalid | matches_filter)
        .withColumn("line_text", when(is_invalid, col("line_text")))
        .withColumn("raw_value", when(lit(keep_text), col("raw_value")))
        .drop("listed")
    )
    report_rejected(archive.invalid_lines(parsed_df), report_folder, "quarantine")

    valid_df = archive.valid_lines(parsed_df)
    _write_result(
        valid_df, "raw_value" if keep_text else "num_value", output, single_file
    )
    readings = valid_df.select("file_name", "ts", "tag", "num_value")
    if series_output is not None:
        points = build_chart_points(readings)
        sort_columns = ["series_label", "point_no"]
        if single_file:
            write_single_csv(points, series_output, sort_columns)
        else:
            write_csv(points.orderBy(*sort_columns), series_output)
    if normalized_output is not None:
        readings = normalize_min_max(readings)
        _write_result(readings, "normalized", normalized_output, single_file)
    return readings


def compact_archive(
    spark: SparkSession,
    folder: str,
    target: str,
    report_folder: str | None = None,
    quoting: archive.QuotingMode = "auto",
) -> DataFrame:
    """Compact small, overlapping files into one deduplicated, range-stamped file per day.

    Lines are sorted by tag, timestamp and value, and keep the archive's ``quoting``, so compaction
    is idempotent. Malformed lines are reported as ``quarantine``. Returns the ``file_name`` and
    ``row_count`` of each file in ``target``.
    """
    if Folder.at(spark, folder) == Folder.at(spark, target):
        raise ValueError("The compacted files need a folder of their own")
    parsed_df = archive.scan_csv_folder(spark, folder, quoting=quoting)
    report_rejected(archive.invalid_lines(parsed_df), report_folder, "quarantine")

    columns = ["ts", "raw_value", "tag"]
    deduplicated_df = archive.valid_lines(parsed_df).select(*columns).distinct()
    day = col("day")
    return write_named_files(
        deduplicated_df.withColumn("day", period_index(col("ts"), DAY)),
        target,
        key="day",
        file_name=build_range_stamped_name(
            period_start(day, DAY), period_start(day + 1, DAY)
        ),
        line=csv_record(deduplicated_df, columns, quoted=quoting != "none"),
        order_by=["tag", "ts", "raw_value"],
    ).drop("day")


def _write_result(
    readings: DataFrame, value_col: str, path: str, single_file: bool
) -> None:
    result = readings.select("ts", value_col, "tag").toDF(*RESULT_HEADER)
    if single_file:
        write_single_csv(result, path, ["timestamp", "tag", "value"])
    else:
        write_csv(result, path)
