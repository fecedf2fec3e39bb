"""Build export file names and parse timestamps from them."""

import re
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    replace,
    struct,
    substring_index,
    url_decode,
    when,
)

from tagflow.functions.text import zero_pad
from tagflow.functions.times import HOUR, format_stamp, parse_stamp

# File name prefixes for timestamped and numbered files.
STAMPED_PREFIX = "ExportData_"
NUMBERED_PREFIX = "dataset_"

# Header lines that the downstream importer expects at the start of every numbered file.
PREAMBLE = ("[Data]", "Tagname,TimeStamp,Value")


def build_file_name(prefix: str, *parts: Column, extension: str = "csv") -> Column:
    """Build ``<prefix><part>_<part>.<extension>``, skipping null parts."""
    return concat(lit(prefix), concat_ws("_", *parts), lit(f".{extension}"))


def build_end_stamped_name(end: Column, prefix: str = STAMPED_PREFIX) -> Column:
    return build_file_name(prefix, format_stamp(end))


def build_range_stamped_name(
    start: Column, end: Column, prefix: str = STAMPED_PREFIX
) -> Column:
    return build_file_name(prefix, format_stamp(start), format_stamp(end))


def build_numbered_name(number: Column, prefix: str = NUMBERED_PREFIX) -> Column:
    return build_file_name(prefix, zero_pad(number))


def build_chunk_prefix(run_date: date, name: str) -> str:
    """Build the file name prefix for an extract's chunks: ``<ddMMyy>_<name>_``."""
    return f"{run_date:%d%m%y}_{name}_"


def parse_chunk_number(file_name: str, prefix: str) -> int | None:
    """Return the chunk number, or None if the file is not a chunk with this prefix."""
    match = re.fullmatch(re.escape(prefix) + r"([1-9][0-9]*)\.csv", file_name)
    return int(match[1]) if match else None


def extract_name_suffix(file_name: Column) -> Column:
    """Extract the text after the last underscore, up to the next dot."""
    return substring_index(substring_index(file_name, "_", -1), ".", 1)


def stamp_from_file_name(path: Column) -> Column:
    """Parse the last timestamp in a file name: the window end in both timestamped layouts."""
    return parse_stamp(extract_name_suffix(substring_index(path, "/", -1)))


def file_window(
    file_name: Column, span: timedelta = HOUR, prefix: str = STAMPED_PREFIX
) -> Column:
    """Parse a file name into a struct of ``layout``, ``window_start`` and ``window_end``.

    The layout is ``range`` for two timestamps and ``end`` for one, in which case the window length
    is assumed to be ``span``. Any other name has the layout ``other`` and null bounds.
    """
    pattern = rf"\A{re.escape(prefix)}(?:(\d{{14}})_)?(\d{{14}})\.csv\z"
    start_text = regexp_extract(file_name, pattern, 1)
    start = parse_stamp(start_text)
    end = parse_stamp(regexp_extract(file_name, pattern, 2))
    null_ts = lit(None).cast("timestamp")
    return (
        when(start.isNotNull() & end.isNotNull(), _window_struct("range", start, end))
        .when(
            (start_text == "") & end.isNotNull(),
            _window_struct("end", end - lit(span), end),
        )
        .otherwise(_window_struct("other", null_ts, null_ts))
    )


def source_file_name() -> Column:
    """Return each row's source file name. Filtering on it lets Spark prune files before reading.

    Spark percent-encodes the name but leaves plus signs unescaped.
    """
    name = col("_metadata.file_name")
    decoded = url_decode(replace(name, lit("+"), lit("%2B")))
    return when(name.contains("%"), decoded).otherwise(name)


def _window_struct(layout: str, start: Column, end: Column) -> Column:
    return struct(
        lit(layout).alias("layout"),
        start.alias("window_start"),
        end.alias("window_end"),
    )
