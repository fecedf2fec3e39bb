"""Round-trip plans that write and read back each output format. Windowed formats cover one week."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, size, zeroifnull

from tagflow import schemas
from tagflow.functions.numbers import finite
from tagflow.jobs.history_export import NUMERIC_RECORD_SCHEMA, RAW_RECORD_SCHEMA
from tagflow.operators.filters import filter_tags
from tagflow.operators.numbering import HISTORY_ORDER
from tagflow.operators.sheets import (
    SHEET_KEYS,
    extract_data_rows,
    extract_sheet_headers,
)
from tagflow.operators.windows import assign_windows, pending_windows
from tagflow.plans import plant, sql
from tagflow.plans.exports import working_log
from tagflow.session import checkpoint, new_work_folder
from tagflow.sinks import csv_files, tables
from tagflow.sinks.workbooks import write_sheet_workbooks
from tagflow.sources.csv_files import (
    has_line_breaks,
    read_chunked_csv,
    read_csv,
    read_numbered_csv,
    read_preamble_csv,
)
from tagflow.sources.tables import read_table, read_tables
from tagflow.sources.workbooks import scan_workbooks


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lab requests as CSV with a header."""
    path = new_work_folder(spark, "csv")
    csv_files.write_csv(read_table(spark, data_dir, "lab_requests"), path)
    return read_csv(spark, path, schemas.LAB_REQUESTS, header=True).drop("file_name")


WRITE_CSV_SQL = """
SELECT request_id, nullif(department, '') AS department, created,
       nullif(request_status, '') AS request_status, urgency, nullif(note, '') AS note
FROM lab_requests"""


def write_end_stamped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the week's raw history as hourly CSV files named by window end time."""
    folder = new_work_folder(spark, "end-stamped")
    history = assign_windows(read_table(spark, data_dir, "tag_history"), plant.HOURS)
    columns = ["ts", "raw_value", "tag"]
    csv_files.write_end_stamped_csv(
        history, plant.HOURS, folder, columns, HISTORY_ORDER
    )
    return read_numbered_csv(spark, folder, RAW_RECORD_SCHEMA).drop("row_no")


_HOUR = "date_trunc('hour', ts)"
WRITE_END_STAMPED_CSV_SQL = f"""
SELECT {sql.end_stamped_file_name(f"{_HOUR} + INTERVAL 1 HOUR")} AS file_name,
       ts, nullif(raw_value, '') AS raw_value, tag
FROM tag_history WHERE {sql.IN_WEEK}"""


def write_range_stamped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the week's readings as hourly CSV files named by window start and end time."""
    folder = new_work_folder(spark, "range-stamped")
    columns = ["ts", "num_value", "tag"]
    readings = _read_hourly_readings(spark, data_dir)
    csv_files.write_range_stamped_csv(
        readings, plant.HOURS, folder, columns, order_by=columns
    )
    return read_numbered_csv(spark, folder, NUMERIC_RECORD_SCHEMA).drop("row_no")


_WEEK_OF_READINGS = f"""
SELECT tag, ts, {sql.finite("num_value")} AS num_value FROM process_values WHERE {sql.IN_WEEK}"""
WRITE_RANGE_STAMPED_CSV_SQL = f"""
SELECT {sql.range_stamped_file_name(_HOUR, f"{_HOUR} + INTERVAL 1 HOUR")} AS file_name, ts, num_value, tag
FROM ({_WEEK_OF_READINGS})"""


def write_preamble_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the week's readings as numbered hourly CSV files, using short tag names."""
    folder = new_work_folder(spark, "numbered")
    readings = _read_hourly_readings(spark, data_dir)
    csv_files.write_preamble_csv(
        readings, plant.HOURS, folder, ["tag", "ts", "num_value"]
    )
    records = read_preamble_csv(
        spark, folder, multi_line=has_line_breaks(readings, "tag")
    )
    return records.withColumnRenamed("long_name", "tag")


WRITE_PREAMBLE_CSV_SQL = f"""
SELECT printf('dataset_%08d.csv', {sql.window_no(60)}) AS file_name,
       nullif(tag, '') AS tag, ts, num_value
FROM ({_WEEK_OF_READINGS})"""


def write_chunked_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all parent-child sample links as numbered CSV chunks."""
    folder = new_work_folder(spark, "chunks")
    links = read_table(spark, data_dir, "lab_children")
    csv_files.write_chunked_csv(links, ["link_id"], folder, "links", plant.RUN_DATE)
    records = read_chunked_csv(spark, folder, "links", plant.RUN_DATE, links.schema)
    return records.select("file_name", "row_no", *links.columns)


WRITE_CHUNKED_CSV_SQL = sql.chunked_rows(
    "FROM lab_children", "link_id", "120624_links_", "sample_id", "child_sample_id"
)


def write_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each sheet to its own workbook, and count the non-empty rows and cells read back."""
    rows = read_table(spark, data_dir, "sheet_rows")
    folder = new_work_folder(spark, "workbooks")
    manifest = write_sheet_workbooks(
        extract_sheet_headers(rows), extract_data_rows(rows), ["row_no"], folder
    )
    written_rows = scan_workbooks(spark, folder, recursive=True).rows.where(
        col("row_no") > 1
    )
    non_empty_count = size(F.filter("cells", lambda cell: cell != ""))
    file_counts = written_rows.groupBy(col("workbook").alias("file_name")).agg(
        count_if(non_empty_count > 0).alias("filled_rows"),
        F.sum(non_empty_count).alias("filled_cells"),
    )
    agg_exprs = (
        zeroifnull(F.sum(name)).alias(name) for name in ("filled_rows", "filled_cells")
    )
    return (
        manifest.join(file_counts, "file_name", "left")
        .groupBy(*SHEET_KEYS)
        .agg(*agg_exprs)
    )


WRITE_WORKBOOKS_SQL = f"""
SELECT workbook, sheet, count(*) FILTER (filled > 0) AS filled_rows,
       CAST(sum(filled) AS BIGINT) AS filled_cells
FROM (SELECT *, if(row_no > header_no, len([part FOR part IN cells IF part <> '']), 0) AS filled
      FROM sheet_rows JOIN ({sql.SHEET_HEADERS}) USING (workbook, sheet))
GROUP BY ALL"""


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full history to a table, then overwrite it with only the allow-listed tags."""
    path = new_work_folder(spark, "table")
    history, allow_list = read_tables(spark, data_dir, "tag_history", "export_tags")
    tables.overwrite_table(history, path)
    return tables.overwrite_table(filter_tags(history, allow_list), path)


OVERWRITE_TABLE_SQL = f"SELECT * FROM tag_history WHERE {sql.IS_LISTED}"


def append_export_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending hourly windows to a copy of the export log."""
    log = working_log(spark, data_dir, new_work_folder(spark, "log"))
    pending = checkpoint(
        pending_windows(plant.DUE_HOURS, log.read(), plant.EXPORT_TYPE)
    )
    log.append(plant.EXPORT_TYPE, pending)
    return log.read()


APPEND_EXPORT_LOG_SQL = f"""
SELECT * FROM export_log
UNION ALL SELECT 'csv', window_start, window_end FROM ({sql.PENDING_HOURS})"""


def _read_hourly_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    readings = assign_windows(
        read_table(spark, data_dir, "process_values"), plant.HOURS
    )
    return readings.withColumn("num_value", finite(col("num_value")))
