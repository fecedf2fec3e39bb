"""Backfill changes that fall in logged export windows but are missing from the archive.

This covers the history of tags added to the tag list later, and data from failed files. Regular
exports never reprocess a logged window.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tagflow.functions.file_names import build_end_stamped_name
from tagflow.functions.text import csv_record
from tagflow.functions.times import HOUR, period_index, period_start
from tagflow.operators.changes import changes_only
from tagflow.operators.filters import Tags, filter_tags
from tagflow.operators.numbering import HISTORY_ORDER
from tagflow.operators.spans import merge_spans
from tagflow.operators.windows import join_windows, logged_windows
from tagflow.session import materialize
from tagflow.sinks.named_files import write_named_files
from tagflow.sinks.tables import report_rejected
from tagflow.sources import archive
from tagflow.storage import Folder


@dataclass(frozen=True)
class GapFillResult:
    manifest: DataFrame
    """The ``file_name`` and ``row_count`` of each file written."""
    archived_tags: DataFrame
    """Each distinct ``tag`` with at least one valid line in the archive."""


def fill_gaps(
    history: DataFrame,
    tags: Tags,
    log: DataFrame,
    export_type: str,
    archive_folder: str,
    folder: str,
    *,
    quoting: archive.QuotingMode = "auto",
    report_folder: str | None = None,
) -> GapFillResult:
    """Write changes in logged windows that are missing from the archive, one file per hour.

    Changes are matched to archived lines on tag and timestamp. The archive and the log are not
    modified, and a rerun overwrites its own output. Malformed archive lines are reported as
    ``quarantine``.
    """
    spark = history.sparkSession
    if Folder.at(spark, archive_folder) == Folder.at(spark, folder):
        raise ValueError("The missing changes need a folder of their own")
    lines = archive.scan_csv_folder(spark, archive_folder, quoting=quoting)
    bad_line = when(col("verdict") != archive.STATUS_OK, col("line_text")).alias(
        "line_text"
    )
    parsed_df = materialize(lines.select("file_name", "verdict", bad_line, "tag", "ts"))
    report_rejected(archive.invalid_lines(parsed_df), report_folder, "quarantine")
    archived_keys = archive.valid_lines(parsed_df).select("tag", "ts")

    # Merge overlapping log windows first so that each change joins to at most one.
    windows = logged_windows(log, export_type).select("*", lit(1), lit(export_type))
    spans = merge_spans(
        windows.toDF("first_ts", "last_ts", "row_count", "kind"), ["kind"]
    )
    coverage = spans.select("first_ts", "last_ts").toDF("start_time", "end_time")
    changes = changes_only(filter_tags(history, tags))
    unmatched = materialize(
        changes.join(archived_keys.distinct(), ["tag", "ts"], "left_anti")
    )
    missing = join_windows(unmatched, coverage).withColumn(
        "hour", period_index(col("ts"), HOUR)
    )
    manifest = write_named_files(
        missing,
        folder,
        key="hour",
        file_name=build_end_stamped_name(period_start(col("hour") + 1, HOUR)),
        line=csv_record(missing, ["ts", "raw_value", "tag"]),
        order_by=HISTORY_ORDER,
    )
    return GapFillResult(manifest.drop("hour"), archived_keys.select("tag").distinct())
