"""Full-refresh jobs. Each table is rebuilt from its sources, so reruns are idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tagflow.functions.numbers import finite, try_float
from tagflow.functions.times import TimeLike
from tagflow.operators.filters import filter_tags, filter_time
from tagflow.operators.joins import join_tag_dictionary, join_tag_list, split_dictionary
from tagflow.operators.numbering import HISTORY_ORDER, number_rows
from tagflow.sinks.tables import overwrite_table, report_rejected
from tagflow.sources.database import Database, scan_table


def snapshot_table(
    spark: SparkSession,
    database: Database,
    table: str,
    path: str,
    split_by: str | None = None,
) -> DataFrame:
    """Copy a full database table, preserving the source schema."""
    return overwrite_table(scan_table(spark, database, table, split_by), path)


def refresh_staging_table(
    history: DataFrame, tag_list: DataFrame, start: TimeLike, end: TimeLike, path: str
) -> DataFrame:
    """Overwrite the table with one window's readings, one row per matching tag list entry."""
    window_readings = join_tag_list(filter_time(history, start, end), tag_list)
    return overwrite_table(window_readings.select("ts", "raw_value", "tag"), path)


def write_sorted_history(history: DataFrame, path: str) -> DataFrame:
    """Write the history sorted by tag and time, with a consecutive ``row_no``.

    Each file holds a contiguous range of the sort order, so queries on a few tags skip most files.
    """
    return overwrite_table(
        number_rows(history, HISTORY_ORDER).select("row_no", *history.columns), path
    )


def write_unified_series(
    readings: DataFrame,
    dictionary: DataFrame,
    history: DataFrame,
    tag_list: DataFrame,
    path: str,
    report_folder: str | None = None,
) -> DataFrame:
    """Union the exportable readings of both historians into one typed table, under public names.

    Flagged dictionary rows that yield no long name are reported as ``unusable_formulas``.
    """
    report_rejected(
        split_dictionary(dictionary, require_name=True)[1],
        report_folder,
        "unusable_formulas",
    )
    numeric_readings = join_tag_dictionary(
        readings, dictionary, require_name=True
    ).select(lit("numeric"), "long_name", "ts", finite(col("num_value")))
    text_readings = filter_tags(history, tag_list).select(
        lit("text"), "tag", "ts", try_float(col("raw_value"))
    )
    return overwrite_table(
        numeric_readings.union(text_readings).toDF(
            "historian", "tag", "ts", "num_value"
        ),
        path,
    )
