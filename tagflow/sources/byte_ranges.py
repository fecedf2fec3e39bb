"""A distributed byte-range line reader for files that Spark's text reader cannot handle.

Spark skips file names that start with a dot or an underscore and fails on names with a colon. It
also cannot split a file that mixes quoted multiline records with records containing stray quotes.
"""

import re
from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tagflow.session import get_shuffle_partitions
from tagflow.storage import Folder

RANGE_BYTES = 16 * 2**20
# Bytes a task reads on either side of its range. Longer records may be returned as separate lines.
MAX_RECORD_BYTES = 2**20

# A field is quoted only if it starts with a quote. Quotes inside unquoted fields are literal.
FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,\n]*+'
_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?"
_RECORD_WITH_QUOTES = re.compile(
    rf'^(?=[^\n"]*+")("?)(?P<time>{_TIMESTAMP_PATTERN})\1,(?:{FIELD_PATTERN}),(?!(?:"")?\r?$)(?:{FIELD_PATTERN})\r?$'.encode(),
    re.MULTILINE,
)
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def spark_can_open(file_name: str) -> bool:
    return not file_name.startswith((".", "_")) and ":" not in file_name


def read_lines(
    spark: SparkSession,
    folder: str,
    file_names: Sequence[str],
    join_quoted: bool,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Read the given files in a folder as one ``file_name`` and ``value`` row per line.

    With ``join_quoted``, a valid ``time,value,tag`` record with line breaks in its quoted fields
    is returned as a single value. All other lines are returned individually.
    """
    location = Folder.at(spark, folder)
    files_df = spark.createDataFrame(
        pa.table({"file_name": pa.array(file_names, pa.string())})
    )
    ranges_df = files_df.mapInArrow(
        partial(_list_ranges, folder=location, range_bytes=range_bytes),
        "file_name string, start bigint, end bigint",
    )
    lines_df = ranges_df.repartition(
        get_shuffle_partitions(spark), "file_name", "start"
    ).mapInArrow(
        partial(_read_ranges, folder=location, join_quoted=join_quoted),
        "file_name string, value binary",
    )
    return lines_df.selectExpr(
        "file_name", "make_valid_utf8(CAST(value AS string)) AS value"
    )


def _list_ranges(
    batches: Iterator[pa.RecordBatch], folder: Folder, range_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ranges = [
            {"file_name": name, "start": start, "end": start + range_bytes}
            for name in batch["file_name"].to_pylist()
            for start in range(0, _get_file_size(folder, name), range_bytes)
        ]
        if ranges:
            yield pa.RecordBatch.from_pylist(ranges)


def _get_file_size(folder: Folder, name: str) -> int:
    if (size := folder.size_of(name)) is None:
        raise FileNotFoundError(f"{folder.path}/{name}")
    return size


def _read_ranges(
    batches: Iterator[pa.RecordBatch], folder: Folder, join_quoted: bool
) -> Iterator[pa.RecordBatch]:
    for byte_range in (row for batch in batches for row in batch.to_pylist()):
        offset = max(0, byte_range["start"] - MAX_RECORD_BYTES)
        with folder.open(byte_range["file_name"]) as file:
            if offset == 0 and file.read(len(_BYTE_ORDER_MARK)) == _BYTE_ORDER_MARK:
                offset = len(_BYTE_ORDER_MARK)
            file.seek(offset)
            data = file.read(byte_range["end"] - offset + MAX_RECORD_BYTES)
            while data.find(b"\n", byte_range["end"] - offset) < 0 and (
                chunk := file.read(len(data))
            ):
                data += chunk
        start, end = (
            _find_line_start(data, byte_range[bound] - offset)
            for bound in ("start", "end")
        )
        lines = pa.array(
            _split_lines_in_range(data, start, end, join_quoted), pa.binary()
        )
        file_names = pa.repeat(byte_range["file_name"], len(lines))
        yield pa.record_batch({"file_name": file_names, "value": lines})


def _find_line_start(data: bytes, position: int) -> int:
    """Return the offset of the first line that starts at or after ``position``."""
    return 0 if position <= 0 else data.find(b"\n", position - 1) + 1 or len(data)


def _split_lines_in_range(
    data: bytes, start: int, end: int, join_quoted: bool
) -> list[bytes]:
    lines = []
    for record_start, record_end in (
        _find_multiline_records(data) if join_quoted else ()
    ):
        if record_start >= end:
            break
        if record_start >= start:
            lines += [
                *data[start:record_start].split(b"\n")[:-1],
                data[record_start:record_end],
            ]
        start = max(start, record_end + 1)
    return lines + (
        data[start:end].removesuffix(b"\n").split(b"\n") if start < end else []
    )


def _find_multiline_records(data: bytes) -> Iterator[tuple[int, int]]:
    position = 0 if b'"' in data else len(data)
    while match := _RECORD_WITH_QUOTES.search(data, position):
        position = match.start() + 1
        if b"\n" in match[0] and _is_valid_timestamp(match["time"]):
            position = match.end()
            yield match.span()


def _is_valid_timestamp(text: bytes) -> bool:
    try:
        datetime.fromisoformat(text.decode())
    except ValueError:
        return False
    return True
