"""Plans for the plant's archive. These take a folder of CSV files instead of a table folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tagflow.functions.file_names import stamp_from_file_name
from tagflow.functions.text import blank_to_null
from tagflow.functions.times import time_literal
from tagflow.jobs.archive import compact_archive, filter_and_normalize
from tagflow.jobs.gap_fill import fill_gaps
from tagflow.jobs.history_export import RAW_RECORD_SCHEMA
from tagflow.jobs.interval_load import load_interval_files
from tagflow.operators.filters import mark_listed
from tagflow.plans.plant import (
    CHART_END,
    CHART_START,
    EXPORT_TYPE,
    WEEK_END,
    WEEK_START,
)
from tagflow.session import new_work_folder
from tagflow.sources.archive import (
    STATUS_OK,
    PruneMode,
    QuotingMode,
    list_csv_files,
    prune_files_by_name,
    scan_csv_folder,
)
from tagflow.sources.csv_files import number_records, read_csv, read_numbered_csv
from tagflow.sources.tables import read_tables


def read_chart_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of files whose name timestamp is in the chart range, opening no other files."""
    selected_files = prune_files_by_name(
        list_csv_files(spark, folder), CHART_START, CHART_END, "stamp"
    )
    return scan_csv_folder(spark, folder, selected_files, "none").select(
        "file_name", "line_text"
    )


def read_chart_readings(
    spark: SparkSession, folder: str, tag_list: DataFrame
) -> DataFrame:
    """Read and normalise the listed tags' chart-range readings, pruning files by name timestamp."""
    work_dir = new_work_folder(spark, "filter")
    return _run_filter_job(
        folder, tag_list, work_dir, f"{work_dir}/normalized", "stamp"
    ).drop("file_name")


def read_overlapping_readings(
    spark: SparkSession, folder: str, tag_list: DataFrame
) -> DataFrame:
    """Read the listed tags' chart-range readings from every file that overlaps the range.

    ``recovered`` flags the readings that pruning by file name timestamp alone would miss.
    """
    readings = _run_filter_job(
        folder, tag_list, new_work_folder(spark, "filter"), None, "overlap"
    )
    ends_after_range = stamp_from_file_name(col("file_name")) > time_literal(CHART_END)
    return readings.withColumn("recovered", ends_after_range)


def export_normalized_csv(
    spark: SparkSession, folder: str, tag_list: DataFrame
) -> DataFrame:
    """Run the filter job on the overlapping files and read back its normalised CSV output."""
    work_dir = new_work_folder(spark, "filter")
    schema = "timestamp timestamp, value double, tag string"
    _run_filter_job(folder, tag_list, work_dir, f"{work_dir}/normalized", "overlap")
    records = read_csv(
        spark, f"{work_dir}/normalized", schema, header=True, multi_line=False
    )
    return records.drop("file_name")


def compact_and_read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the archive into one file per day and read back its numbered lines."""
    work_dir = new_work_folder(spark, "compact")
    compact_archive(spark, folder, f"{work_dir}/days", work_dir, "none")
    raw_value = blank_to_null(col("raw_value")).alias("raw_value")
    lines = scan_csv_folder(spark, f"{work_dir}/days", quoting="none")
    return number_records(lines.select("file_name", "ts", raw_value, "tag"))


def export_chart_series(
    spark: SparkSession, folder: str, tag_list: DataFrame
) -> DataFrame:
    """Run the filter job and read back the original and normalised chart series it writes."""
    work_dir = new_work_folder(spark, "filter")
    _run_filter_job(
        folder,
        tag_list,
        work_dir,
        f"{work_dir}/normalized",
        "stamp",
        series=f"{work_dir}/series",
    )
    schema = "series_label string, point_no bigint, tag string, ts timestamp, point_value double"
    return read_csv(spark, f"{work_dir}/series", schema, header=True).drop("file_name")


def export_chart_raw_values(
    spark: SparkSession, folder: str, tag_list: DataFrame
) -> DataFrame:
    """Filter quoted and unquoted files and read back the output, preserving the raw value text."""
    work_dir = new_work_folder(spark, "filter")
    schema = "timestamp timestamp, value string, tag string"
    _run_filter_job(
        folder,
        tag_list,
        work_dir,
        f"{work_dir}/normalized",
        "stamp",
        quoting="auto",
        keep_text=True,
    )
    records = read_csv(spark, f"{work_dir}/filtered", schema, header=True)
    return records.drop("file_name").toDF("ts", "raw_value", "tag")


def backfill_archive_gaps(spark: SparkSession, folder: str, data_dir: str) -> DataFrame:
    """Export and read back logged changes missing from the archive, flagging tags new to it."""
    work_dir = new_work_folder(spark, "gap-fill")
    tables = read_tables(spark, data_dir, "tag_history", "export_tags", "export_log")
    output_dir = f"{work_dir}/files"
    result = fill_gaps(
        *tables, EXPORT_TYPE, folder, output_dir, quoting="none", report_folder=work_dir
    )
    flagged_df = mark_listed(
        read_numbered_csv(spark, output_dir, RAW_RECORD_SCHEMA), result.archived_tags
    )
    return flagged_df.select(
        "ts", "raw_value", "tag", (~col("listed")).alias("new_tag")
    )


def loaded_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Load the week's numbered files and return each record and missing file with its status."""
    work_dir = new_work_folder(spark, "interval-load")
    result = load_interval_files(
        spark,
        folder,
        WEEK_START,
        WEEK_END,
        f"{work_dir}/table",
        encoding="cp1252",
        report_folder=work_dir,
    )
    missing_files_df = result.failed_windows.where(col("verdict") == "no_file")
    return (
        result.table.withColumn("verdict", lit(STATUS_OK))
        .unionByName(result.quarantine, allowMissingColumns=True)
        .unionByName(missing_files_df, allowMissingColumns=True)
        .select("file_name", "verdict", "long_name", "ts", "num_value")
    )


def _run_filter_job(
    folder: str,
    tag_list: DataFrame,
    work_dir: str,
    normalized_path: str | None,
    prune: PruneMode,
    series: str | None = None,
    quoting: QuotingMode = "none",
    keep_text: bool = False,
) -> DataFrame:
    """Run the filter job over the chart range.

    Quoting is off by default: the plant's archive is unquoted, so a leading quote is literal text.
    """
    return filter_and_normalize(
        tag_list.sparkSession,
        folder,
        CHART_START,
        CHART_END,
        tag_list,
        f"{work_dir}/filtered",
        normalized_path,
        series,
        prune=prune,
        quoting=quoting,
        keep_text=keep_text,
        report_folder=work_dir,
    )
