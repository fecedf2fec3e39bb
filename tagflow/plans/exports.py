"""Plans for historian file exports, export log audits and archive reconciliation."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from tagflow.analysis.exports import (
    build_file_catalog,
    compute_log_coverage,
    audit_logged_files,
    reconcile_with_history,
)
from tagflow.export_log import ParquetExportLog
from tagflow.functions.file_names import build_end_stamped_name
from tagflow.functions.times import TEN_MINUTES, floor_time, time_literal
from tagflow.jobs import history_export
from tagflow.jobs import interval_export as interval_job
from tagflow.jobs.archive import filter_and_normalize
from tagflow.jobs.history_export import NUMERIC_RECORD_SCHEMA, RAW_RECORD_SCHEMA
from tagflow.jobs.tables import refresh_staging_table
from tagflow.operators.windows import assign_windows
from tagflow.plans import plant, sql
from tagflow.session import checkpoint, new_work_folder
from tagflow.sinks.csv_files import PREAMBLE
from tagflow.sinks.named_files import TextFormat
from tagflow.sinks.tables import overwrite_table
from tagflow.sources.archive import is_csv, parse_lines
from tagflow.sources.csv_files import (
    has_line_breaks,
    read_csv,
    read_numbered_csv,
    read_preamble_csv,
)
from tagflow.sources.history import TableHistory
from tagflow.sources.tables import read_table, read_tables


def listed_history(
    spark: SparkSession, data_dir: str, repeat_listed: bool = False
) -> TableHistory:
    """Return the text historian source, filtered by the tag allow-list."""
    history, allow_list = read_tables(spark, data_dir, "tag_history", "export_tags")
    return TableHistory(history, allow_list, repeat_listed)


def working_log(spark: SparkSession, data_dir: str, work: str) -> ParquetExportLog:
    """Create a working copy of the export log so that appends do not modify the original."""
    log = ParquetExportLog(spark, f"{work}/log")
    log.append_rows(read_table(spark, data_dir, "export_log"))
    return log


def numbered_records(
    spark: SparkSession, data_dir: str, folder: str, encoding: str = "utf-8"
) -> DataFrame:
    """Read a folder of numbered CSV files that were exported using the tag dictionary."""
    multi_line = has_line_breaks(
        read_table(spark, data_dir, "tag_dictionary"), "formula"
    )
    return read_preamble_csv(spark, folder, encoding, multi_line=multi_line)


def interval_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the week as numbered files for a legacy importer: cp1252, exclusive window bounds."""
    work_dir = new_work_folder(spark, "interval-export")
    interval_job.interval_export(
        *read_tables(spark, data_dir, "process_values", "tag_dictionary"),
        plant.WEEK_START,
        plant.WEEK_END,
        f"{work_dir}/files",
        closed="neither",
        text_format=TextFormat("cp1252", preamble=PREAMBLE),
        report_folder=work_dir,
    )
    return numbered_records(spark, data_dir, f"{work_dir}/files", "cp1252")


_CODE_PAGE = bytes(range(128, 256)).decode("cp1252", "ignore")
INTERVAL_EXPORT_SQL = rf"""
SELECT printf('dataset_%08d.csv', window_no) AS file_name,
       regexp_replace(long_name, '[^\x00-\x7f{_CODE_PAGE}]', '?', 'g') AS long_name, ts, num_value
FROM ({sql.INTERVAL_RECORDS}) WHERE NOT on_boundary"""


def interval_export_gapless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export numbered files including window boundary readings, and count each file's rows."""
    work_dir = new_work_folder(spark, "interval-export")
    manifest = interval_job.interval_export(
        *read_tables(spark, data_dir, "process_values", "tag_dictionary"),
        plant.WEEK_START,
        datetime(2024, 6, 9, 23, 45),
        f"{work_dir}/files",
        report_folder=work_dir,
    )
    on_boundary = col("ts") == floor_time(col("ts"), TEN_MINUTES)
    counts = (
        numbered_records(spark, data_dir, f"{work_dir}/files")
        .groupBy("file_name")
        .agg(
            count("*").alias("row_count"), count_if(on_boundary).alias("boundary_rows")
        )
    )
    files = manifest.select("file_name", "window_start", "window_end")
    return files.join(counts, "file_name", "left").fillna(0)


INTERVAL_EXPORT_GAPLESS_SQL = f"""
SELECT printf('dataset_%08d.csv', window_no) AS file_name, window_start, window_end,
       count(ts) AS row_count, count(*) FILTER (on_boundary) AS boundary_rows
FROM ({sql.windows("2024-06-03", "2024-06-09 23:50:00", "10 MINUTE")})
LEFT JOIN ({sql.INTERVAL_RECORDS}) USING (window_no) GROUP BY ALL"""


def backfill_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the hour before the earliest logged export, repeating rows per allow-list entry."""
    work_dir = new_work_folder(spark, "backfill")
    history_export.backfill_export(
        listed_history(spark, data_dir, repeat_listed=True),
        working_log(spark, data_dir, work_dir),
        plant.EXPORT_TYPE,
        f"{work_dir}/files",
        now=plant.WEEK_END,
    )
    return read_numbered_csv(spark, f"{work_dir}/files", RAW_RECORD_SCHEMA)


_BACKFILL_FIELDS = f"""{sql.end_stamped_file_name("window_end")} AS file_name,
row_number() OVER (PARTITION BY window_end ORDER BY tag, {sql.HISTORY_ORDER}) AS row_no,
ts, nullif(raw_value, '') AS raw_value, tag"""
BACKFILL_EXPORT_SQL = f"""
WITH due AS (SELECT ({sql.BACKFILL_END}) AS window_end),
windows AS (SELECT window_end - INTERVAL 1 HOUR AS window_start, window_end FROM due)
SELECT {_BACKFILL_FIELDS}
FROM ({sql.window_changes("FROM windows")}) JOIN export_tags USING (tag)"""


def backfill_first_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three backfills with no existing log, and return the new log with per-file counts."""
    work_dir = new_work_folder(spark, "backfill")
    log = ParquetExportLog(spark, f"{work_dir}/log")
    for _ in range(3):
        history_export.backfill_export(
            listed_history(spark, data_dir),
            log,
            plant.EXPORT_TYPE,
            f"{work_dir}/files",
            now="2024-06-09 12:34:56.789",
        )
    counts = (
        read_numbered_csv(spark, f"{work_dir}/files", RAW_RECORD_SCHEMA)
        .groupBy("file_name")
        .agg(count("*").alias("row_count"), count_distinct("tag").alias("tag_count"))
    )
    runs = log.read().withColumn("file_name", build_end_stamped_name(col("end_time")))
    runs_with_counts = runs.join(counts, "file_name", "left").fillna(0)
    return runs_with_counts.select(*runs.columns, "row_count", "tag_count")


BACKFILL_FIRST_RUN_SQL = f"""
WITH windows AS ({sql.windows("2024-06-09 09:34:56.789", "2024-06-09 12:34:56.789", "1 HOUR")})
SELECT 'csv' AS export_type, window_start AS start_time, window_end AS end_time,
       {sql.end_stamped_file_name("window_end")} AS file_name,
       count(tag) AS row_count, count(DISTINCT tag) AS tag_count
FROM windows LEFT JOIN ({sql.window_changes("FROM windows")}) USING (window_start, window_end)
GROUP BY ALL"""


def backfill_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every hour from the earliest logged export back to the start of the week."""
    work_dir = new_work_folder(spark, "backfill")
    history_export.backfill_export(
        listed_history(spark, data_dir),
        working_log(spark, data_dir, work_dir),
        plant.EXPORT_TYPE,
        f"{work_dir}/files",
        now=plant.WEEK_END,
        until=plant.WEEK_START,
    )
    return read_numbered_csv(spark, f"{work_dir}/files", RAW_RECORD_SCHEMA)


BACKFILL_CATCH_UP_SQL = f"""
WITH ends AS (
    SELECT unnest(range(({sql.BACKFILL_END}), TIMESTAMP '2024-06-03', -INTERVAL 1 HOUR))
        AS window_end),
windows AS (SELECT window_end - INTERVAL 1 HOUR AS window_start, window_end FROM ends)
SELECT {_BACKFILL_FIELDS} FROM ({sql.window_changes("FROM windows")})"""


def range_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export value changes, cast to numeric, for each hour of the week not yet in the log."""
    work_dir = new_work_folder(spark, "range-export")
    history = listed_history(spark, data_dir)
    windows = history_export.range_export(
        history,
        working_log(spark, data_dir, work_dir),
        plant.EXPORT_TYPE,
        plant.WEEK_START,
        plant.EXPORT_END,
        f"{work_dir}/files",
    )
    windows.write.parquet(f"{work_dir}/windows")
    multi_line = has_line_breaks(history.tag_list, "tag")
    return read_csv(
        spark, f"{work_dir}/files", NUMERIC_RECORD_SCHEMA, multi_line=multi_line
    )


RANGE_EXPORT_SQL = f"""
SELECT {sql.range_stamped_file_name("window_start", "window_end")} AS file_name,
       ts, {sql.parse_number("raw_value")} AS num_value, tag
FROM ({sql.window_changes(sql.PENDING_HOURS)})"""


def late_rows_reexport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-export the logged windows that received late-arriving readings."""
    return history_export.reexport_late_windows(
        *read_tables(spark, data_dir, "tag_history", "export_tags", "export_log"),
        plant.EXPORT_TYPE,
        new_work_folder(spark, "reexport"),
    )


LATE_ROWS_REEXPORT_SQL = f"""
SELECT {sql.range_stamped_file_name("window_start", "window_end")} AS file_name,
       window_start AS start_time, window_end AS end_time,
       count(*) FILTER (stored_at > window_end) AS late_rows, count(*) FILTER (kept) AS row_count
FROM (SELECT *, {sql.is_change("tag, window_start, window_end")} AS kept
      FROM ({sql.LOGGED_WINDOWS}) JOIN tag_history ON ts >= window_start AND ts < window_end
      WHERE {sql.IS_LISTED})
GROUP BY ALL HAVING late_rows > 0"""


def export_then_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the week as hourly files, then filter and normalise them for charting."""
    work_dir = new_work_folder(spark, "export-and-normalize")
    history = listed_history(spark, data_dir)
    history_export.range_export(
        history,
        ParquetExportLog(spark, f"{work_dir}/log"),
        plant.EXPORT_TYPE,
        plant.WEEK_START,
        plant.WEEK_END,
        f"{work_dir}/files",
    )
    return filter_and_normalize(
        spark,
        f"{work_dir}/files",
        plant.CHART_START,
        plant.CHART_END,
        history.tag_list,
        f"{work_dir}/filtered",
        f"{work_dir}/normalized",
        prune="stamp",
    ).drop("file_name")


EXPORT_THEN_NORMALIZE_SQL = f"""
SELECT *, {sql.normalized("num_value")} AS normalized
FROM (SELECT ts, tag, {sql.parse_number("raw_value")} AS num_value
      FROM ({sql.window_changes(sql.windows("2024-06-03", "2024-06-10", "1 HOUR"))})
      WHERE ts {sql.IN_CHART_RANGE} AND window_end {sql.IN_CHART_RANGE})"""


def staging_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the same staging table for each day of the week, and summarise each load by tag."""
    history, allow_list = read_tables(spark, data_dir, "tag_history", "export_tags")
    staging_path = new_work_folder(spark, "staging")
    windowed = assign_windows(history, plant.DAYS)
    partitioned = overwrite_table(
        windowed, new_work_folder(spark, "days"), ["window_no"]
    )
    summaries = []
    for window_no, day in enumerate(plant.DAYS.parts(1)):
        day_rows = partitioned.where(col("window_no") == window_no)
        staged = refresh_staging_table(
            day_rows, allow_list, day.start, day.end, staging_path
        )
        summary = staged.groupBy(
            time_literal(day.start).alias("window_start"), "tag"
        ).agg(
            count("*").alias("row_count"),
            count_if(col("raw_value").isNull()).alias("null_values"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        summaries.append(checkpoint(summary))
    return reduce(lambda left, right: left.union(right), summaries)


STAGING_TABLE_REFRESH_SQL = f"""
SELECT time_bucket(INTERVAL 1 DAY, ts) AS window_start, tag, count(*) AS row_count,
       count(*) - count(raw_value) AS null_values, min(ts) AS first_ts, max(ts) AS last_ts
FROM tag_history JOIN export_tags USING (tag) WHERE {sql.IN_WEEK} GROUP BY ALL"""


def export_log_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the covered time intervals and the gaps between them for each export type."""
    return compute_log_coverage(read_table(spark, data_dir, "export_log"))


EXPORT_LOG_COVERAGE_SQL = """
WITH spans AS (FROM export_log WHERE export_type IS NOT NULL AND start_time < end_time),
openings AS (
    SELECT DISTINCT export_type, start_time AS opening FROM spans s
    WHERE NOT EXISTS (FROM spans o WHERE o.export_type = s.export_type
                      AND o.start_time < s.start_time AND o.end_time >= s.start_time)),
stretches AS (
    SELECT s.export_type, opening, max(end_time) AS closing, count(*) AS log_rows
    FROM spans s ASOF JOIN openings o ON s.export_type = o.export_type AND start_time >= opening
    GROUP BY ALL)
SELECT export_type, opening AS start_time, closing AS end_time, true AS covered, log_rows
FROM stretches
UNION ALL
SELECT export_type, lag(closing) OVER (PARTITION BY export_type ORDER BY opening) AS hole_start,
       opening, false, 0
FROM stretches QUALIFY hole_start IS NOT NULL"""


def export_log_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the export log with the archive, flagging missing and unlogged files."""
    log, lines = read_tables(spark, data_dir, "export_log", "archive_lines")
    return audit_logged_files(log, plant.EXPORT_TYPE, lines)


EXPORT_LOG_FILE_AUDIT_SQL = f"""
WITH files AS (SELECT file_name, count(*) AS line_count FROM archive_lines
               WHERE suffix(file_name, '.csv') GROUP BY ALL),
windows AS ({sql.LOGGED_WINDOWS}),
pairs AS (FROM windows JOIN files ON file_name IN (
    {sql.end_stamped_file_name("window_end")}, {sql.range_stamped_file_name("window_start", "window_end")}))
SELECT 'ok' AS finding, window_start AS start_time, window_end AS end_time, file_name, line_count
FROM pairs
UNION ALL
SELECT 'no_file', *, NULL, NULL FROM windows ANTI JOIN pairs USING (window_start, window_end)
UNION ALL
SELECT 'not_logged', NULL, NULL, * FROM files ANTI JOIN pairs USING (file_name)"""


def archive_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archive file's window from its name, and check its timestamps against it."""
    lines = read_table(spark, data_dir, "archive_lines")
    return build_file_catalog(parse_lines(lines), lines.select("file_name"))


ARCHIVE_FILE_CATALOG_SQL = f"""
SELECT file_name, layout, window_start, window_end, count(*) AS line_count,
       count(valid_ts) AS valid_lines, min(valid_ts) AS first_ts, max(valid_ts) AS last_ts,
       CASE WHEN layout <> 'other' THEN count(*) FILTER (
           valid_ts < window_start OR valid_ts >= window_end + INTERVAL 1 SECOND)
           END AS outside_lines
FROM (SELECT file_name, CASE verdict WHEN 'ok' THEN ts END AS valid_ts FROM ({sql.ARCHIVE_LINES}))
JOIN ({sql.FILE_WINDOWS}) USING (file_name) GROUP BY file_name, layout, window_start, window_end"""


def archive_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived readings per tag that match, differ from or are missing in the historian."""
    lines, history = read_tables(spark, data_dir, "archive_lines", "tag_history")
    return reconcile_with_history(
        parse_lines(lines.where(is_csv(col("file_name")))), history
    )


ARCHIVE_HISTORY_RECONCILE_SQL = f"""
WITH recorded AS (SELECT tag, ts, {sql.parse_number("raw_value")} AS num_value FROM tag_history)
SELECT tag, count(*) AS line_count, count(*) FILTER (agrees) AS agreeing,
       count(*) FILTER (known AND NOT agrees) AS differing,
       count(*) FILTER (NOT known) AS unknown_lines, min(ts) FILTER (NOT agrees) AS first_problem
FROM (SELECT tag, ts, EXISTS (FROM recorded r WHERE r.tag = l.tag AND r.ts = l.ts) AS known,
             EXISTS (FROM recorded r WHERE r.tag = l.tag AND r.ts = l.ts
                     AND r.num_value IS NOT DISTINCT FROM l.num_value) AS agrees
      FROM ({sql.VALID_LINES}) l)
GROUP BY tag"""
