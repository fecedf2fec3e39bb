"""Plans for the text historian: change detection, derived tables and tag audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tagflow.analysis import summaries, tags
from tagflow.jobs.tables import write_sorted_history, write_unified_series
from tagflow.jobs.upserts import CurrentHistory, split_daily_loads, merge_loads
from tagflow.operators import changes, resample
from tagflow.operators.filters import filter_tags
from tagflow.plans import plant, sql
from tagflow.session import new_work_folder
from tagflow.sources.tables import read_table, read_tables


def changes_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's first row and every row whose value differs from the previous one."""
    return changes.changes_only(read_table(spark, data_dir, "tag_history"))


CHANGES_ONLY_SQL = f"SELECT * FROM tag_history QUALIFY {sql.is_change('tag')}"


def history_changes_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's value changes with a sequence number and run length."""
    return changes.history_changes(read_table(spark, data_dir, "tag_history"))


_HISTORY_RUNS = f"""
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY tag ORDER BY {sql.HISTORY_ORDER}) AS place
    FROM tag_history),
islands AS (
    SELECT *, place - row_number() OVER (PARTITION BY tag, raw_value ORDER BY place) AS island
    FROM placed)
SELECT tag, raw_value, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS run_rows,
       row_number() OVER (PARTITION BY tag ORDER BY min(place)) AS run_no
FROM islands GROUP BY tag, raw_value, island"""
HISTORY_CHANGES_ONLY_SQL = f"""
SELECT tag, run_no AS change_no, first_ts AS ts, raw_value, run_rows FROM ({_HISTORY_RUNS})"""


def state_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often and how long each tag was in each non-numeric state."""
    return changes.state_durations(read_table(spark, data_dir, "tag_history"))


STATE_DURATIONS_SQL = f"""
SELECT tag, raw_value AS state_text, count(*) AS runs,
       sum(micros) / 1e6 AS total_seconds, max(micros) / 1e6 AS longest_seconds
FROM (SELECT *, epoch_us(lead(first_ts, 1, last_ts) OVER (PARTITION BY tag ORDER BY run_no))
                - epoch_us(first_ts) AS micros
      FROM ({_HISTORY_RUNS}))
WHERE raw_value IS NOT NULL AND {sql.parse_number("raw_value")} IS NULL GROUP BY ALL"""


def history_sorted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full history sorted by tag and timestamp, with consecutive row numbers."""
    history = read_table(spark, data_dir, "tag_history")
    return write_sorted_history(history, new_work_folder(spark, "sorted-history"))


HISTORY_SORTED_TABLE_SQL = f"""
SELECT row_number() OVER (ORDER BY tag, {sql.HISTORY_ORDER}) AS row_no, * FROM tag_history"""


def history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily loads by tag and timestamp, replay the first load, and return the table."""
    loads = split_daily_loads(
        read_table(spark, data_dir, "tag_history"), col("stored_at")
    )
    table = CurrentHistory(spark, new_work_folder(spark, "current-history"))
    merge_loads(table, loads)
    if loads:
        table.upsert(loads[min(loads)])
    return table.read()


HISTORY_UPSERT_SQL = f"""
SELECT *, min(stored_at) OVER (PARTITION BY tag, ts) AS first_stored_at FROM tag_history
QUALIFY row_number() OVER (PARTITION BY tag, ts ORDER BY {sql.NEWEST_FIRST}) = 1"""


def history_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise which raw values can and cannot be cast to numeric for each tag."""
    return tags.audit_values(read_table(spark, data_dir, "tag_history"))


HISTORY_VALUE_AUDIT_SQL = f"""
WITH parsed AS (SELECT *, {sql.parse_number("raw_value")} AS num_value FROM tag_history),
texts AS (
    SELECT tag, raw_value AS top_text FROM parsed WHERE raw_value IS NOT NULL AND num_value IS NULL
    GROUP BY tag, raw_value
    QUALIFY row_number() OVER (PARTITION BY tag ORDER BY count(*) DESC, raw_value) = 1)
SELECT tag, count(*) AS row_count, count(*) - count(raw_value) AS null_rows,
       count(num_value) AS number_rows, count(raw_value) - count(num_value) AS text_rows,
       min(num_value) AS min_value, max(num_value) AS max_value, top_text
FROM parsed LEFT JOIN texts USING (tag) GROUP BY tag, top_text"""


def allow_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the allow-list for duplicates, tags without readings, unlisted tags and typos."""
    return tags.audit_allow_list(
        *read_tables(spark, data_dir, "export_tags", "tag_history")
    )


ALLOW_LIST_AUDIT_SQL = f"""
WITH recorded AS (SELECT tag, count(*) AS n, max(ts) AS last_ts FROM tag_history GROUP BY tag),
listed AS (SELECT tag, count(*) AS n FROM export_tags WHERE tag IS NOT NULL GROUP BY tag)
SELECT tag, coalesce(l.n, 0) AS times_listed, coalesce(r.n, 0) AS row_count, last_ts,
       (SELECT min(o.tag) FROM recorded o
        WHERE r.n IS NULL AND {sql.normalize_text("o.tag")} = {sql.normalize_text("l.tag")}) AS likely_tag
FROM listed l FULL JOIN recorded r USING (tag)"""


def unified_series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both historians' exportable readings into one table, using their export tag names."""
    work_dir = new_work_folder(spark, "unified-series")
    table_names = ("process_values", "tag_dictionary", "tag_history", "export_tags")
    return write_unified_series(
        *read_tables(spark, data_dir, *table_names), f"{work_dir}/series", work_dir
    )


UNIFIED_SERIES_TABLE_SQL = f"""
SELECT 'numeric' AS historian, {sql.LONG_NAME} AS tag, ts, {sql.finite("num_value")} AS num_value
FROM process_values JOIN tag_dictionary USING (tag)
WHERE for_export = 1 AND {sql.FORMULA_LENGTH} > 10
UNION ALL
SELECT 'text', tag, ts, {sql.parse_number("raw_value")} FROM tag_history WHERE {sql.IS_LISTED}"""


def resample_hold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the allow-listed tags to the week's hourly grid using forward fill."""
    allowed_history = filter_tags(
        *read_tables(spark, data_dir, "tag_history", "export_tags")
    )
    return resample.resample_hold(allowed_history, plant.HOURS)


RESAMPLE_HOLD_SQL = f"""
WITH readings AS (
    FROM tag_history WHERE {sql.IS_LISTED}
    QUALIFY row_number() OVER (PARTITION BY tag, ts ORDER BY {sql.NEWEST_FIRST}) = 1),
points AS (
    SELECT tag, unnest(generate_series(
        TIMESTAMP '2024-06-03', TIMESTAMP '2024-06-10', INTERVAL 1 HOUR)) AS grid_ts
    FROM (SELECT DISTINCT tag FROM readings))
SELECT p.tag, grid_ts, ts AS source_ts, raw_value
FROM points p ASOF JOIN readings r ON p.tag = r.tag AND grid_ts >= ts"""


def active_tags_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of tags and values per hour and per day."""
    return summaries.summarize_activity(read_table(spark, data_dir, "tag_history"))


def balanced_windows_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the week into 64 export windows with roughly equal counts of allow-listed rows."""
    allowed_history = filter_tags(
        *read_tables(spark, data_dir, "tag_history", "export_tags")
    )
    return summaries.compute_balanced_windows(
        allowed_history, plant.WEEK_START, plant.WEEK_END, count=64
    )
