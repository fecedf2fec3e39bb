"""Read folders of headerless ``time,value,tag`` files whose names encode their time window.

Legacy exports are unquoted, so a comma in a value or tag produces a malformed line. This library
quotes fields where needed. Quoting mode ``auto`` reads both formats, even within one file: a field
is treated as quoted if it starts with a quote. Mode ``none`` treats all quotes as literal text. In
both modes, malformed lines are retained for quarantine and large files are split across tasks.
"""

import re
from datetime import timedelta
from typing import Literal, get_args

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    left,
    length,
    lit,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from tagflow.functions.file_names import (
    file_window,
    source_file_name,
    stamp_from_file_name,
)
from tagflow.functions.numbers import try_float
from tagflow.functions.times import HOUR, TimeLike, parse_time, time_literal
from tagflow.sources.byte_ranges import FIELD_PATTERN, read_lines, spark_can_open
from tagflow.storage import Folder

PruneMode = Literal["overlap", "stamp"]
QuotingMode = Literal["auto", "none"]

STATUS_OK = "ok"
_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


def is_csv(file_name: Column) -> Column:
    return file_name.endswith(".csv")


def list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``file_name`` of every CSV file in the folder, including empty files."""
    names = pa.array(Folder.at(spark, folder).file_names(), pa.string())
    return spark.createDataFrame(pa.table({"file_name": names})).where(
        is_csv(col("file_name"))
    )


def scan_csv_folder(
    spark: SparkSession,
    folder: str,
    files_df: DataFrame | None = None,
    quoting: QuotingMode = "auto",
) -> DataFrame:
    """Read and parse the folder's CSV files. See :func:`parse_lines` for the output columns.

    ``files_df`` restricts the scan to a subset of the folder listing. No other files are opened.
    """
    if quoting not in get_args(QuotingMode):
        raise ValueError(
            f"quoting must be one of {get_args(QuotingMode)}, not {quoting!r}"
        )
    location = Folder.at(spark, folder)
    if not location.exists():
        raise FileNotFoundError(folder)
    if files_df is None:
        names = [name for name in location.file_names() if name.endswith(".csv")]
    else:
        names = sorted({name for (name,) in files_df.select("file_name").collect()})
    if quoting == "auto":
        lines_df = _to_lines(read_lines(spark, folder, names, join_quoted=True))
        return _validate_fields(
            lines_df.withColumn("fields", _split_quoted_fields(col("line_text")))
        )

    supported_names = filter(spark_can_open, names)
    paths = [
        folder + "/" + _GLOB_CHARACTER.sub(r"\\\g<0>", name) for name in supported_names
    ]
    raw_df = spark.read.schema("value string").text(paths, lineSep="\n")
    text_df = raw_df.select(source_file_name().alias("file_name"), "value")
    if unsupported_names := [name for name in names if not spark_can_open(name)]:
        text_df = text_df.unionByName(
            read_lines(spark, folder, unsupported_names, join_quoted=False)
        )
    return parse_lines(_to_lines(text_df))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse unquoted lines, given as ``file_name`` and ``line_text``, by splitting on commas.

    Adds the validation status ``verdict`` (the first match of ``empty``, ``field_count``,
    ``bad_time``, ``no_tag`` and ``ok``) and the parsed columns ``ts``, ``raw_value``,
    ``num_value`` and ``tag``. The parsed columns are only valid when the status is ``ok``.
    """
    return _validate_fields(lines_df.withColumn("fields", split("line_text", ",")))


def valid_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(col("verdict") == STATUS_OK).drop("verdict", "line_text")


def invalid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine: ``file_name``, ``verdict`` and the raw ``bad_line``."""
    invalid_df = parsed_df.where(~col("verdict").isin(STATUS_OK, "empty"))
    return invalid_df.select("file_name", "verdict", col("line_text").alias("bad_line"))


def file_in_range(
    start: TimeLike,
    end: TimeLike,
    prune: PruneMode = "overlap",
    file_span: timedelta = HOUR,
) -> Column:
    """Build a predicate on ``file_name`` that selects files for an inclusive time range.

    The result is null if the name has no timestamp. ``stamp`` selects files whose last timestamp
    is in the range, so it misses a file that starts inside the range and ends after it.
    ``overlap`` selects every file whose window overlaps the range; a file with a single timestamp
    is assumed to cover the preceding ``file_span``.
    """
    if prune == "stamp":
        file_start = file_end = stamp_from_file_name(col("file_name"))
    elif prune == "overlap":
        window = file_window(col("file_name"), file_span)
        file_start = window["window_start"]
        file_end = window["window_end"]
    else:
        raise ValueError(f"prune must be 'overlap' or 'stamp', not {prune!r}")
    return (file_end >= time_literal(start)) & (file_start <= time_literal(end))


def prune_files_by_name(
    files_df: DataFrame,
    start: TimeLike,
    end: TimeLike,
    prune: PruneMode = "overlap",
    file_span: timedelta = HOUR,
) -> DataFrame:
    """Filter a file listing with :func:`file_in_range`."""
    return files_df.where(file_in_range(start, end, prune, file_span))


def _to_lines(text_df: DataFrame) -> DataFrame:
    line = col("value")
    without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    return text_df.select("file_name", without_cr.alias("line_text"))


def _split_quoted_fields(line: Column) -> Column:
    """Split a line into fields, honoring quotes.

    Returns an empty array if the line contains quotes but is not a valid three-field record.
    """
    record_pattern = rf"\A({FIELD_PATTERN}),({FIELD_PATTERN}),({FIELD_PATTERN})\z"

    def unquote(field: Column) -> Column:
        inner = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), inner).otherwise(field)

    fields = array(
        *(regexp_extract(line, record_pattern, group) for group in (1, 2, 3))
    )
    return (
        when(~line.contains('"'), split(line, ","))
        .when(line.rlike(record_pattern), transform(fields, unquote))
        .otherwise(array())
    )


def _validate_fields(fields_df: DataFrame) -> DataFrame:
    time, value, tag = (get("fields", index) for index in range(3))
    parsed = struct(
        size("fields").alias("field_count"),
        parse_time(time).alias("ts"),
        value.alias("raw_value"),
        tag.alias("tag"),
    )
    status = (
        when(col("line_text") == "", "empty")
        .when(col("field_count") != 3, "field_count")
        .when(col("ts").isNull(), "bad_time")
        .when(col("tag") == "", "no_tag")
        .otherwise(STATUS_OK)
    )
    # The generator stops Spark from duplicating the split and timestamp parsing in later filters.
    return fields_df.select("file_name", "line_text", inline(array(parsed))).select(
        "file_name",
        "line_text",
        status.alias("verdict"),
        "ts",
        "raw_value",
        try_float(col("raw_value")).alias("num_value"),
        "tag",
    )
