"""String helpers for tag names, SQL literals and CSV records."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    format_string,
    lit,
    regexp_extract,
    replace,
    rtrim,
    substring,
    translate,
    trim,
    when,
)
from pyspark.sql.types import (
    BinaryType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from tagflow.functions.times import format_exact_time

# Number of characters before and after the long name in a tag dictionary formula.
FORMULA_PREFIX_LENGTH = 8
FORMULA_SUFFIX_LENGTH = 2


def column(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def blank_to_null(text: Column) -> Column:
    return when(text != "", text)


def loose_key(text: Column) -> Column:
    """Normalise a join key by trimming spaces and lowercasing ASCII letters only."""
    return translate(trim(text), string.ascii_uppercase, string.ascii_lowercase)


def long_name_length(formula: Column) -> Column:
    """Return the formula's length without its prefix and suffix; negative if it is too short."""
    return F.length(rtrim(formula)) - (FORMULA_PREFIX_LENGTH + FORMULA_SUFFIX_LENGTH)


def tag_from_formula(formula: Column) -> Column:
    """Extract the long name from a dictionary formula, replacing slashes with backslashes.

    Returns null if the formula is null or shorter than its prefix and suffix combined.
    """
    length = long_name_length(formula)
    long_name = substring(formula, FORMULA_PREFIX_LENGTH + 1, length)
    return when(length >= 0, replace(long_name, lit("/"), lit("\\")))


def unit_from_formula(formula: Column) -> Column:
    """Extract the plant unit (the path up to the last slash) from a formula; null if absent."""
    return blank_to_null(
        regexp_extract(formula, rf"(?s)\A.{{{FORMULA_PREFIX_LENGTH}}}(.*)/", 1)
    )


def quote_literal(text: Column, mark: str = "'") -> Column:
    """Quote ``text``, escaping embedded quotes by doubling them. There is no length limit."""
    return concat(lit(mark), replace(text, lit(mark), lit(mark * 2)), lit(mark))


def zero_pad(number: Column, width: int = 8) -> Column:
    """Left-pad a number with zeros to ``width``. Longer numbers are not truncated."""
    return format_string(f"%0{width}d", number)


def csv_field(text: Column) -> Column:
    """Format ``text`` as an RFC 4180 field, quoting only when needed. Null becomes empty."""
    needs_quotes = text.rlike('[",\r\n\ufeff]')
    return when(needs_quotes, quote_literal(text, '"')).otherwise(
        coalesce(text, lit(""))
    )


def csv_header(columns: Sequence[str]) -> Column:
    return concat_ws(",", *(csv_field(lit(name)) for name in columns))


def csv_record(
    df: DataFrame,
    columns: Sequence[str],
    time_format: str | None = None,
    quoted: bool = True,
) -> Column:
    """Serialise the given columns of ``df`` as one CSV record, without a line terminator.

    Timestamps keep full precision unless a ``time_format`` pattern is given. With ``quoted=False``
    text is written verbatim, for readers that split on every comma.
    """
    fields = [
        _format_csv_field(df.schema[name], time_format, quoted) for name in columns
    ]
    if len(fields) == 1:
        # Readers skip empty lines, so quote the field when it is the only one and is empty.
        return coalesce(blank_to_null(fields[0]), lit('""'))
    return concat_ws(",", *fields)


def decode_code_page(latin1_text: Column, encoding: str) -> Column:
    """Re-decode text in a single-byte code page that was read as ISO-8859-1.

    Spark's readers support only a few character sets, which exclude the Windows code pages.
    """
    char_map = {
        chr(byte): bytes([byte]).decode(encoding, "replace") for byte in range(256)
    }
    replacements = {
        source: target for source, target in char_map.items() if source != target
    }
    return translate(latin1_text, "".join(replacements), "".join(replacements.values()))


def _format_csv_field(
    field: StructField, time_format: str | None, quoted: bool
) -> Column:
    value = column(field.name)
    data_type = field.dataType
    if isinstance(data_type, TimestampType | TimestampNTZType):
        timestamp = value.cast("timestamp")
        if time_format is not None:
            return csv_field(date_format(timestamp, time_format))
        text = format_exact_time(timestamp)
    elif isinstance(data_type, BinaryType):
        text = F.hex(value)
    elif isinstance(data_type, NumericType) or not quoted:
        text = value.cast("string")
    else:
        return csv_field(value.cast("string"))
    return coalesce(text, lit(""))
