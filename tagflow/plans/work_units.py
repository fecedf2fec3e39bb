"""Queries that split exports into units of work: time windows, tag batches and chunks."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tagflow.functions.times import HOUR
from tagflow.operators import numbering, windows
from tagflow.operators.windows import WindowGrid
from tagflow.plans import plant, sql
from tagflow.sources.tables import read_table


def window_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tag history rows in each hourly window due for export, including empty windows."""
    history_df = windows.assign_windows(
        read_table(spark, data_dir, "tag_history"), plant.DUE_HOURS
    )
    counts_df = history_df.groupBy("window_no").agg(count("*").alias("row_count"))
    return plant.DUE_HOURS.windows(spark).join(counts_df, "window_no", "left").fillna(0)


WINDOW_GRID_SQL = f"""
SELECT window_no, window_start, window_end, count(ts) AS row_count
FROM ({sql.windows("2024-06-03", "2024-06-09 23:30:00", "1 HOUR")})
LEFT JOIN tag_history ON ts >= window_start AND ts < window_end GROUP BY ALL"""


def assign_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row of the week's tag history to its ten-minute window."""
    return windows.assign_windows(
        read_table(spark, data_dir, "tag_history"), plant.INTERVALS
    )


ASSIGN_WINDOWS_SQL = f"""
SELECT *, {sql.window_no(10)} AS window_no FROM tag_history WHERE {sql.IN_WEEK}"""


def pending_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly windows that are due but not yet logged by the CSV export."""
    log_df = read_table(spark, data_dir, "export_log")
    return windows.pending_windows(plant.DUE_HOURS, log_df, plant.EXPORT_TYPE).drop(
        "export_type"
    )


PENDING_WINDOWS_SQL = sql.PENDING_HOURS


def pending_export_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending year-to-date hourly windows for each export type."""
    year_to_date_grid = WindowGrid(datetime(2024, 1, 1), plant.EXPORT_END, HOUR)
    return windows.pending_windows(
        year_to_date_grid, read_table(spark, data_dir, "export_log")
    )


PENDING_EXPORT_WINDOWS_SQL = f"""
SELECT * FROM (
    SELECT unnest((SELECT list(DISTINCT export_type) FROM export_log)) AS export_type, *
    FROM ({sql.windows("2024-01-01", "2024-06-09 23:30:00", "1 HOUR")})) w
WHERE export_type IS NOT NULL AND NOT EXISTS (
    FROM export_log l
    WHERE l.export_type = w.export_type
      AND start_time <= window_start AND end_time >= window_end)"""


def earliest_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest start time logged by the CSV export."""
    return windows.earliest_export(
        read_table(spark, data_dir, "export_log"), plant.EXPORT_TYPE
    )


EARLIEST_EXPORT_SQL = """
SELECT min(start_time) AS start_time FROM export_log WHERE export_type = 'csv'"""


def next_backfill_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly window that the next backfill run will export."""
    log_df = read_table(spark, data_dir, "export_log")
    return windows.next_backfill_window(log_df, plant.EXPORT_TYPE, now=plant.WEEK_END)


NEXT_BACKFILL_WINDOW_SQL = f"""
SELECT window_end - INTERVAL 1 HOUR AS window_start, window_end
FROM (SELECT ({sql.BACKFILL_END}) AS window_end)"""


def number_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a row number to the allow-list, ordered by tag name."""
    return numbering.number_tags(read_table(spark, data_dir, "export_tags"))


NUMBER_TAGS_SQL = """
SELECT tag, row_number() OVER (ORDER BY tag NULLS FIRST) AS tag_no FROM export_tags"""


def max_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest row number in the allow-list, or null if the list is empty."""
    return number_tags(spark, data_dir).agg(F.max("tag_no").alias("last_no"))


MAX_ROW_NUMBER_SQL = "SELECT nullif(count(*), 0) AS last_no FROM export_tags"


def filter_row_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second page of the numbered allow-list: the tags for the second source query."""
    first_tag_no = numbering.BATCH_TAGS + 1
    in_page = col("tag_no").between(
        first_tag_no, first_tag_no + numbering.BATCH_TAGS - 1
    )
    return number_tags(spark, data_dir).where(in_page)


FILTER_ROW_RANGE_SQL = (
    f"SELECT * FROM ({NUMBER_TAGS_SQL}) WHERE tag_no BETWEEN 51 AND 100"
)


def batch_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the allow-listed tags and assign them to batches of 50."""
    return numbering.batch_tags(read_table(spark, data_dir, "export_tags"))


BATCH_TAGS_SQL = f"SELECT *, (tag_no - 1) // 50 AS batch_no FROM ({NUMBER_TAGS_SQL})"


def tag_batch_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each allow-list batch as the quoted SQL ``IN`` list for its source query."""
    return numbering.tag_batch_lists(batch_tags(spark, data_dir))


TAG_BATCH_LISTS_SQL = f"""
SELECT batch_no, min(tag_no) AS first_no, max(tag_no) AS last_no, count(tag) AS tag_count,
       string_agg('''' || replace(tag, '''', '''''') || '''', ',' ORDER BY tag_no) AS tag_list
FROM ({BATCH_TAGS_SQL}) GROUP BY batch_no"""


def chunk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all samples by creation time and assign them to chunks of 5,000 rows."""
    samples_df = read_table(spark, data_dir, "lab_samples")
    return numbering.chunk_rows(
        samples_df, numbering.nulls_last("created", "sample_id")
    )


CHUNK_ROWS_SQL = """
SELECT *, (row_no - 1) // 5000 + 1 AS chunk_no
FROM (SELECT *, row_number() OVER (ORDER BY created NULLS LAST, sample_id) AS row_no
      FROM lab_samples)"""
