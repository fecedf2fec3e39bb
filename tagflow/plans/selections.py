"""Individual job steps as standalone queries: filters, joins, sorts and unions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tagflow.functions.numbers import finite, try_float
from tagflow.operators import filters, joins
from tagflow.operators.numbering import nulls_last, number_rows
from tagflow.operators.sheets import SHEET_KEYS, cell, extract_data_rows
from tagflow.plans import plant, sql
from tagflow.sources.tables import read_table, read_tables

# Sentinel value that a failed sensor reports instead of a reading.
FAILURE_CODE = -9999


def project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag history with the column names and order of the output files."""
    history_df = read_table(spark, data_dir, "tag_history")
    return history_df.select(
        col("ts").alias("timestamp"), col("raw_value").alias("value"), "tag"
    )


PROJECT_SQL = 'SELECT ts AS "timestamp", raw_value AS "value", tag FROM tag_history'


def filter_time_half_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the tag history to the chart's time range, start inclusive and end exclusive."""
    return _read_chart_history(spark, data_dir, "left")


FILTER_TIME_HALF_OPEN_SQL = """
SELECT * FROM tag_history WHERE ts >= '2024-06-06' AND ts < '2024-06-09'"""


def filter_time_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the tag history to the chart's time range, excluding both bounds."""
    return _read_chart_history(spark, data_dir, "neither")


FILTER_TIME_OPEN_SQL = (
    "SELECT * FROM tag_history WHERE ts > '2024-06-06' AND ts < '2024-06-09'"
)


def filter_time_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the tag history to the chart's time range, including both bounds."""
    return _read_chart_history(spark, data_dir, "both")


FILTER_TIME_CLOSED_SQL = f"SELECT * FROM tag_history WHERE ts {sql.IN_CHART_RANGE}"


def filter_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the tag history to allow-listed tags without duplicating rows."""
    return filters.filter_tags(
        *read_tables(spark, data_dir, "tag_history", "export_tags")
    )


FILTER_TAGS_SQL = f"SELECT * FROM tag_history WHERE {sql.IS_LISTED}"


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter lab requests by an exact match on the department name."""
    requests_df = read_table(spark, data_dir, "lab_requests")
    return requests_df.where(col("department") == plant.DEPARTMENT.name)


FILTER_EQUALS_SQL = "SELECT * FROM lab_requests WHERE department = 'Cell Materials'"


def filter_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag dictionary rows that are flagged for export."""
    return filters.filter_flag(
        read_table(spark, data_dir, "tag_dictionary"), "for_export"
    )


FILTER_FLAG_SQL = "SELECT * FROM tag_dictionary WHERE for_export = 1"


def filter_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regular (non-control) samples of all departments, identified by ID prefix."""
    samples_df = read_table(spark, data_dir, "lab_samples")
    return samples_df.where(col("sample_id").startswith(plant.DEPARTMENT.sample_prefix))


FILTER_PREFIX_SQL = "SELECT * FROM lab_samples WHERE sample_id LIKE 'S%'"


def update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings with the failure code replaced by null."""
    is_failure = col("num_value") == FAILURE_CODE
    return filters.update_where(
        _read_readings(spark, data_dir), is_failure, "num_value", lit(None)
    )


UPDATE_WHERE_SQL = f"""
SELECT tag, ts, nullif({sql.finite("num_value")}, -9999) AS num_value FROM process_values"""


def join_tag_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the readings of flagged tags to their long names in the tag dictionary."""
    dictionary_df = read_table(spark, data_dir, "tag_dictionary")
    return joins.join_tag_dictionary(_read_readings(spark, data_dir), dictionary_df)


JOIN_TAG_DICTIONARY_SQL = f"""
SELECT tag, ts, {sql.finite("num_value")} AS num_value, nullif({sql.LONG_NAME}, '') AS long_name
FROM process_values JOIN tag_dictionary USING (tag)
WHERE for_export = 1 AND (formula IS NULL OR {sql.FORMULA_LENGTH} >= 10)"""


def join_tag_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the tag history to the allow-list, showing the fan-out from duplicate entries."""
    return joins.join_tag_list(
        *read_tables(spark, data_dir, "tag_history", "export_tags")
    )


JOIN_TAG_LIST_SQL = "SELECT * FROM tag_history JOIN export_tags USING (tag)"


def join_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lab results for the department's regular samples."""
    items_df, samples_df = read_tables(spark, data_dir, "lab_items", "lab_samples")
    return plant.DEPARTMENT.items(items_df, samples_df).rows(spark)


JOIN_CHILDREN_SQL = sql.DEPARTMENT_ITEMS


def join_children_parent_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the department's child links by parent creation time, then drop that column."""
    extract = plant.DEPARTMENT.children(
        *read_tables(spark, data_dir, "lab_children", "lab_samples")
    )
    return number_rows(extract.rows(spark), nulls_last(*extract.order_by)).drop(
        *extract.unwritten
    )


JOIN_CHILDREN_PARENT_ORDER_SQL = f"""
SELECT * EXCLUDE (created), row_number() OVER (ORDER BY created NULLS LAST, link_id) AS row_no
FROM ({sql.DEPARTMENT_CHILDREN})"""


def join_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all control blocks to the signals for their type, using a null-safe join key."""
    sheet_rows_df, block_types_df = read_tables(
        spark, data_dir, "sheet_rows", "block_types"
    )
    blocks_df = extract_data_rows(sheet_rows_df).select(
        *SHEET_KEYS, "row_no", cell(plant.TYPE_COLUMN).alias("block_type")
    )
    return joins.join_lookup(blocks_df, block_types_df, "block_type", "type_key")


JOIN_LOOKUP_SQL = f"""
SELECT workbook, sheet, b.row_no AS row_no_x, block_type,
       t.row_no AS row_no_y, type_key, signal_name, unit
FROM (SELECT *, {sql.cell("Block type")} AS block_type FROM ({sql.SHEET_DATA})) b
JOIN block_types t ON block_type IS NOT DISTINCT FROM type_key"""


def sort_by_tag_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the readings by tag and timestamp and add a row number."""
    return number_rows(_read_readings(spark, data_dir), ["tag", "ts", "num_value"])


SORT_BY_TAG_TIME_SQL = f"""
SELECT *, row_number() OVER (ORDER BY tag, ts, num_value NULLS FIRST) AS row_no
FROM (SELECT tag, ts, {sql.finite("num_value")} AS num_value FROM process_values)"""


def sort_by_created(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all lab results by creation time, nulls last, and add a row number."""
    return number_rows(
        read_table(spark, data_dir, "lab_items"), nulls_last("created", "item_id")
    )


SORT_BY_CREATED_SQL = """
SELECT *, row_number() OVER (ORDER BY created NULLS LAST, item_id) AS row_no FROM lab_items"""


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the readings of both historians as numeric values, keeping duplicates."""
    history_df = read_table(spark, data_dir, "tag_history")
    numeric_df = history_df.select(
        "tag", "ts", try_float(col("raw_value")).alias("num_value")
    )
    return _read_readings(spark, data_dir).unionByName(numeric_df)


UNION_ALL_SQL = f"""
SELECT tag, ts, {sql.finite("num_value")} AS num_value FROM process_values
UNION ALL SELECT tag, ts, {sql.parse_number("raw_value")} FROM tag_history"""


def _read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    readings_df = read_table(spark, data_dir, "process_values")
    return readings_df.withColumn("num_value", finite(col("num_value")))


def _read_chart_history(
    spark: SparkSession, data_dir: str, closed: filters.Closed
) -> DataFrame:
    history_df = read_table(spark, data_dir, "tag_history")
    return filters.filter_time(history_df, plant.CHART_START, plant.CHART_END, closed)
