"""Plans that return the jobs' name, number and timestamp conversions alongside their inputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit, substring_index, timestamp_add

from tagflow.functions import file_names, numbers, text, times
from tagflow.functions.times import HOUR, floor_time, time_literal
from tagflow.operators.windows import assign_windows
from tagflow.plans import plant, sql
from tagflow.sources.tables import read_table


def tag_from_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the long name from each dictionary formula; null if the formula is too short."""
    dictionary = read_table(spark, data_dir, "tag_dictionary")
    return dictionary.withColumn("long_name", text.tag_from_formula(col("formula")))


TAG_FROM_FORMULA_SQL = f"""
SELECT *, CASE WHEN {sql.FORMULA_LENGTH} >= 10 THEN {sql.LONG_NAME} END AS long_name
FROM tag_dictionary"""


def try_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw value into the numeric value used for export."""
    history = read_table(spark, data_dir, "tag_history")
    return history.withColumn("num_value", numbers.try_float(col("raw_value")))


TRY_FLOAT_SQL = (
    f"SELECT *, {sql.parse_number('raw_value')} AS num_value FROM tag_history"
)


def quote_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote each listed tag as a SQL string literal for use in source queries."""
    tag_list = read_table(spark, data_dir, "export_tags")
    return tag_list.withColumn("literal", text.quote_literal(col("tag")))


QUOTE_LITERAL_SQL = """
SELECT tag, '''' || replace(tag, '''', '''''') || '''' AS literal FROM export_tags"""


def build_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the end-stamped and range-stamped file names for each hour with history."""
    start = col("hour_start")
    end = col("hour_start") + lit(HOUR)
    return _count_history_by_hour(spark, data_dir).withColumns(
        {
            "end_stamped": file_names.build_end_stamped_name(end),
            "range_stamped": file_names.build_range_stamped_name(start, end),
        }
    )


_HISTORY_HOURS = """
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS row_count FROM tag_history GROUP BY ALL"""
BUILD_FILE_NAME_SQL = f"""
SELECT *, {sql.end_stamped_file_name("hour_start + INTERVAL 1 HOUR")} AS end_stamped,
       {sql.range_stamped_file_name("hour_start", "hour_start + INTERVAL 1 HOUR")} AS range_stamped
FROM ({_HISTORY_HOURS})"""


def format_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each hour with history as a file name timestamp and as a run date."""
    start = col("hour_start")
    return _count_history_by_hour(spark, data_dir).withColumns(
        {
            "stamp": times.format_stamp(start),
            "run_date": times.format_stamp(start, "ddMMyy"),
        }
    )


FORMAT_STAMP_SQL = f"""
SELECT *, {sql.stamp("hour_start")} AS stamp, strftime(hour_start, '%d%m%y') AS run_date
FROM ({_HISTORY_HOURS})"""


def zero_pad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zero-padded file counter for each ten-minute window that has readings."""
    readings = assign_windows(
        read_table(spark, data_dir, "process_values"), plant.INTERVALS
    )
    window_counts_df = readings.groupBy("window_no").agg(count("*").alias("row_count"))
    return window_counts_df.withColumn("counter", text.zero_pad(col("window_no")))


ZERO_PAD_SQL = f"""
SELECT *, printf('%08d', window_no) AS counter
FROM (SELECT {sql.window_no(10)} AS window_no, count(*) AS row_count
      FROM process_values WHERE {sql.IN_WEEK} GROUP BY ALL)"""


def stamp_from_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp from each archive file name; null if it has none."""
    file_names_df = (
        read_table(spark, data_dir, "archive_lines").select("file_name").distinct()
    )
    return file_names_df.withColumn(
        "stamp", file_names.stamp_from_file_name(col("file_name"))
    )


STAMP_FROM_FILE_NAME_SQL = f"""
SELECT DISTINCT file_name, {sql.LAST_STAMP} AS stamp FROM archive_lines"""


def format_sql_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each reading's timestamp as SQL text at day, second and millisecond precision."""
    formatted_cols = {
        f"{precision}_text": times.format_sql_time(col("ts"), precision)
        for precision in ("day", "second", "millisecond")
    }
    return (
        read_table(spark, data_dir, "process_values")
        .select("tag", "ts")
        .withColumns(formatted_cols)
    )


FORMAT_SQL_TIME_SQL = """
SELECT tag, ts, strftime(ts, '%Y-%m-%d') AS day_text,
       strftime(ts, '%Y-%m-%d %H:%M:%S') AS second_text,
       strftime(ts, '%Y-%m-%d %H:%M:%S.%g') AS millisecond_text
FROM process_values"""


def parse_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp at the start of each archive line; null if it is invalid."""
    ts = times.parse_time(substring_index("line_text", ",", 1))
    lines = read_table(spark, data_dir, "archive_lines")
    return lines.select("file_name", "line_no", ts.alias("ts"))


PARSE_TIME_SQL = f"SELECT file_name, line_no, ts FROM ({sql.ARCHIVE_LINES})"


def add_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sample's lookback start for process readings and its result due time."""
    return read_table(spark, data_dir, "lab_samples").select(
        "sample_id",
        timestamp_add("MINUTE", lit(-60), "created").alias("readings_from"),
        timestamp_add("HOUR", lit(24), "created").alias("result_due"),
    )


ADD_TIME_SQL = """
SELECT sample_id, created - INTERVAL 60 MINUTE AS readings_from,
       created + INTERVAL 24 HOUR AS result_due
FROM lab_samples"""


def time_or_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result's entry time, filling nulls with ``now`` fixed at the end of the week."""
    entered = times.time_or_now(col("created"), now=plant.WEEK_END)
    return read_table(spark, data_dir, "lab_items").select(
        "item_id", entered.alias("entered")
    )


TIME_OR_NOW_SQL = """
SELECT item_id, coalesce(created, TIMESTAMP '2024-06-10') AS entered FROM lab_items"""


def clamp_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours with history that are due for export, clamping the last to the range end."""
    export_end = time_literal(plant.EXPORT_END)
    due_hours_df = _count_history_by_hour(spark, data_dir).where(
        col("hour_start") < export_end
    )
    return due_hours_df.select(
        "hour_start", least(col("hour_start") + lit(HOUR), export_end).alias("hour_end")
    )


CLAMP_TIME_SQL = f"""
SELECT hour_start, least(hour_start + INTERVAL 1 HOUR, TIMESTAMP '2024-06-09 23:30:00') AS hour_end
FROM ({_HISTORY_HOURS}) WHERE hour_start < '2024-06-09 23:30:00'"""


def _count_history_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    history = read_table(spark, data_dir, "tag_history")
    hour_start = floor_time(col("ts"), HOUR).alias("hour_start")
    return history.groupBy(hour_start).agg(count("*").alias("row_count"))
