"""Export the numeric historian to numbered files for import into another system."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tagflow.functions.file_names import build_numbered_name
from tagflow.functions.numbers import finite
from tagflow.functions.times import TEN_MINUTES, TimeLike
from tagflow.operators.filters import Closed
from tagflow.operators.joins import (
    broadcast_if_small,
    join_tag_dictionary,
    split_dictionary,
)
from tagflow.operators.windows import WindowGrid, assign_windows
from tagflow.sinks.csv_files import PREAMBLE, write_preamble_csv
from tagflow.sinks.named_files import TextFormat
from tagflow.sinks.tables import report_rejected
from tagflow.sources.archive import list_csv_files


def interval_export(
    readings: DataFrame,
    dictionary: DataFrame,
    start: TimeLike,
    end: TimeLike,
    folder: str,
    *,
    step: timedelta = TEN_MINUTES,
    first_index: int = 0,
    closed: Closed = "left",
    keep_existing: bool = False,
    text_format: TextFormat = TextFormat(preamble=PREAMBLE),
    report_folder: str | None = None,
) -> DataFrame:
    """Write the flagged tags under their long names, one ``dataset_<number>.csv`` per window.

    Each record holds the long name, timestamp and value. Empty windows also get a file. The last
    window is not truncated, so it may extend past ``end``. With ``closed="neither"``, readings
    exactly on a window boundary are excluded.

    To resume an interrupted run, either start at the first unfinished window and pass its number
    as ``first_index``, or rerun with ``keep_existing``, which writes only the missing files.

    Flagged dictionary rows whose formula is too short are reported as ``rejected_formulas``.
    Returns the manifest: ``window_no``, its bounds, ``file_name`` and ``row_count``.
    """
    spark = readings.sparkSession
    report_rejected(split_dictionary(dictionary)[1], report_folder, "rejected_formulas")

    grid = WindowGrid(start, end, step, clamp=False)
    windows = grid.windows(spark).select("window_no")
    windowed = assign_windows(readings, grid, closed)
    if keep_existing:
        file_exists = build_numbered_name(col("window_no") + first_index) == col(
            "file_name"
        )
        windows = windows.join(list_csv_files(spark, folder), file_exists, "left_anti")
        windowed = windowed.join(broadcast_if_small(windows), "window_no", "left_semi")

    records = join_tag_dictionary(windowed, dictionary).select(
        "window_no", "long_name", "ts", finite(col("num_value")).alias("num_value")
    )
    return write_preamble_csv(
        records,
        grid,
        folder,
        ["long_name", "ts", "num_value"],
        windows=windows,
        first_index=first_index,
        text_format=text_format,
    )
