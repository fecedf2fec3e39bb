"""Readers for the quoted CSV files written by the sinks. Each adds a ``file_name`` column.

Quoted fields may contain line breaks, which prevents Spark from splitting files. If the data has
none, pass ``multi_line=False`` so that large files are split across tasks. Empty strings are read
back as null.
"""

import codecs
import csv
import io
import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    format_string,
    from_csv,
    input_file_block_start,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tagflow.functions.file_names import (
    PREAMBLE,
    parse_chunk_number,
    build_chunk_prefix,
    extract_name_suffix,
    source_file_name,
)
from tagflow.functions.numbers import finite
from tagflow.functions.text import column, decode_code_page
from tagflow.operators.joins import broadcast_if_small
from tagflow.operators.series import Series, sum_before
from tagflow.session import checkpoint
from tagflow.storage import Folder

Schema = StructType | str


def has_line_breaks(df: DataFrame, column_name: str) -> bool:
    """Return whether the column contains line breaks, which require ``multi_line`` to read."""
    return not df.where(column(column_name).rlike("[\r\n]")).isEmpty()


def csv_reader(
    spark: SparkSession,
    schema: Schema,
    line_sep: str | None = "\n",
    multi_line: bool = True,
) -> DataFrameReader:
    """Create an RFC 4180 reader that fails on records that do not match the schema.

    If ``line_sep`` is None it is auto-detected, which may alter line breaks inside fields.
    """
    reader = spark.read.schema(schema).options(
        multiLine=multi_line, escape='"', mode="FAILFAST"
    )
    return reader if line_sep is None else reader.option("lineSep", line_sep)


def read_csv(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: Schema,
    header: bool = False,
    line_sep: str = "\n",
    multi_line: bool = True,
) -> DataFrame:
    """Read CSV records from a file, a list of files or a folder."""
    records_df = csv_reader(spark, schema, line_sep, multi_line).csv(
        path, header=header
    )
    return records_df.select(source_file_name().alias("file_name"), "*")


def read_numbered_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read headerless CSV files of any size, adding each record's ``row_no`` within its file.

    Files are split across tasks even if fields contain line breaks. A line starts a record if and
    only if the running count of preceding quotes is even. Only multiline records then need to be
    reassembled.
    """
    text_df = spark.read.text(folder, lineSep="\n").withColumn(
        "file_name", source_file_name()
    )
    line = col("value")
    quote_count = regexp_count("value", lit('"'))
    is_record_start, is_balanced = (
        count.bitwiseAND(1) == 0 for count in (col("quotes_before"), quote_count)
    )
    lines_df = (
        Series.of(
            _add_file_position(text_df), ["file_name"], ["_block", "_place", "value"]
        )
        .scan(quotes_before=sum_before(quote_count))
        .scan(starts_before=sum_before(is_record_start.cast("long")))
        .rows.withColumn("row_no", col("starts_before") + is_record_start.cast("long"))
    )
    sorted_lines = sort_array(collect_list(struct("_block", "_place", line)))
    multiline_df = (
        lines_df.where(~(is_record_start & is_balanced))
        .groupBy("file_name", "row_no")
        .agg(array_join(sorted_lines["value"], "\n"))
    )
    records_df = (
        lines_df.where(is_record_start & is_balanced)
        .select("file_name", "row_no", line)
        .union(multiline_df)
    )
    fields = from_csv(line, schema, {"escape": '"', "mode": "FAILFAST"})
    return records_df.withColumn("fields", fields).select(
        "file_name", "row_no", "fields.*"
    )


def read_preamble_csv(
    spark: SparkSession,
    folder: str,
    encoding: str = "utf-8",
    line_sep: str = "\n",
    multi_line: bool = True,
) -> DataFrame:
    """Like :func:`scan_preamble_csv`, but fail on malformed records as the other readers do."""
    error_message = format_string(
        "%s has the unreadable record %s", "file_name", "bad_line"
    )
    is_valid = when(col("bad_line").isNull(), True).otherwise(
        raise_error(error_message)
    )
    records_df = scan_preamble_csv(spark, folder, encoding, line_sep, multi_line)
    return records_df.where(is_valid).drop("bad_line")


def scan_preamble_csv(
    spark: SparkSession,
    folder: str,
    encoding: str = "utf-8",
    line_sep: str = "\n",
    multi_line: bool = True,
) -> DataFrame:
    """Read ``long_name``, ``ts`` and ``num_value`` from numbered files, skipping their preambles.

    If a record does not have three fields and a valid timestamp, ``bad_line`` holds its text.
    """
    is_utf8 = codecs.lookup(encoding).name == "utf-8"
    schema = "name string, time string, value string, malformed string"
    raw_df = csv_reader(spark, schema, line_sep, multi_line).csv(
        folder,
        mode="PERMISSIVE",
        columnNameOfCorruptRecord="malformed",
        encoding="UTF-8" if is_utf8 else "ISO-8859-1",
    )
    name = col("name") if is_utf8 else decode_code_page(col("name"), encoding)
    line = concat_ws(",", "name", "time", "value")
    time = col("time")
    ts = when(time.rlike(r"\A\d{4}-"), time.try_cast("timestamp"))
    return raw_df.where(~line.isin(*PREAMBLE)).select(
        source_file_name().alias("file_name"),
        name.alias("long_name"),
        ts.alias("ts"),
        finite(col("value").try_cast("double")).alias("num_value"),
        coalesce("malformed", when(ts.isNull(), line)).alias("bad_line"),
    )


def read_chunked_csv(
    spark: SparkSession,
    folder: str,
    name: str,
    run_date: date,
    schema: Schema,
    line_sep: str = "\n",
) -> DataFrame:
    """Read all chunks of an extract, adding ``chunk_no`` and the ``row_no`` within each chunk.

    Fails if a chunk number is missing or the first chunk's header does not match the schema.
    Returns an empty DataFrame if the extract has no chunks.
    """
    prefix = build_chunk_prefix(run_date, name)
    location = Folder.at(spark, folder)
    chunk_numbers = {
        parse_chunk_number(file, prefix) for file in location.file_names()
    } - {None}
    if missing := sorted(set(range(1, max(chunk_numbers, default=0))) - chunk_numbers):
        raise FileNotFoundError(
            f"Chunks {missing} of {prefix}<n>.csv are missing from {folder}"
        )
    columns = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).fieldNames()
    if (
        chunk_numbers
        and (header := _read_first_record(location, f"{prefix}1.csv")) != columns
    ):
        raise ValueError(f"{prefix}1.csv has the columns {header}, not {columns}")

    def read_chunks(header: bool) -> DataFrame:
        file_name = col("file_name")
        number_pattern = "1" if header else r"([2-9]|[1-9]\d+)"
        records_df = read_csv(
            spark, folder if chunk_numbers else [], schema, header, line_sep
        )
        chunks_df = records_df.where(
            file_name.rlike(rf"\A{re.escape(prefix)}{number_pattern}\.csv\z")
        )
        return chunks_df.withColumn(
            "chunk_no", extract_name_suffix(file_name).cast("long")
        )

    # Chunk size is bounded, so one window partition per chunk is safe.
    chunk_window = Window.partitionBy("chunk_no").orderBy("_place")
    return (
        read_chunks(header=True)
        .unionByName(read_chunks(header=False))
        .withColumn("_place", monotonically_increasing_id())
        .withColumn("row_no", row_number().over(chunk_window).cast("long"))
        .select("file_name", "chunk_no", "row_no", *map(column, columns))
    )


def number_records(scan_df: DataFrame) -> DataFrame:
    """Add ``row_no``, each row's 1-based position in its file, to an unshuffled file scan.

    Scales to files of any size: offsets are computed from the row count of each input split, so
    the rows themselves do not need to be shuffled.
    """
    block_keys = ["file_name", "_block"]
    indexed_df = _add_file_position(scan_df)
    block_stats_df = indexed_df.groupBy(*block_keys).agg(
        F.count("*").alias("size"), F.max("_place").alias("last")
    )
    cumulative_rows = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("_block")
    )
    offsets_df = block_stats_df.select(
        *block_keys, (cumulative_rows - col("last")).alias("_shift")
    )
    return indexed_df.join(broadcast_if_small(offsets_df), block_keys).select(
        "file_name",
        (col("_place") + col("_shift")).alias("row_no"),
        *scan_df.drop("file_name").columns,
    )


def _add_file_position(scan_df: DataFrame) -> DataFrame:
    """Add ``_block`` and ``_place`` sort keys for file order, checkpointed to keep them stable."""
    position_cols = {
        "_block": input_file_block_start(),
        "_place": monotonically_increasing_id(),
    }
    return checkpoint(scan_df.withColumns(position_cols))


def _read_first_record(folder: Folder, file_name: str) -> list[str]:
    with io.TextIOWrapper(
        folder.open(file_name), encoding="utf-8-sig", newline=""
    ) as text:
        return next(csv.reader(text), [])
