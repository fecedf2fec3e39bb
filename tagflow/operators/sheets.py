"""Operators on workbook sheets, which are stored in a single table regardless of their schemas.

The table has ``workbook``, ``sheet``, ``row_no`` and ``cells``, an array of cell text starting at
the first column. The row with the lowest ``row_no`` is the sheet's header. Empty and missing cells
are treated as null.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_repeat,
    col,
    concat,
    concat_ws,
    count,
    get,
    lit,
    min_by,
    posexplode,
    regexp_replace,
    size,
    transform,
    when,
    zeroifnull,
)

from tagflow.functions.numbers import try_float
from tagflow.functions.text import blank_to_null
from tagflow.operators.joins import SUFFIXES, broadcast_if_small, join_lookup

SHEET_KEYS = ["workbook", "sheet"]

# A flag is set if its text is 1, or 1.0 with any number of trailing zeros.
_FLAG_SET_PATTERN = r"\A1(\.0+)?\z"


def extract_sheet_headers(rows: DataFrame) -> DataFrame:
    """Return each sheet's ``header``, its row number ``header_no`` and data row count ``rows_in``."""
    return rows.groupBy(*SHEET_KEYS).agg(
        min_by("cells", "row_no").alias("header"),
        F.min("row_no").alias("header_no"),
        (count("*") - 1).alias("rows_in"),
    )


def extract_data_rows(rows: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Return the rows below the headers, each with its sheet's ``header``.

    Pass ``headers`` to reuse a join-ready result of :func:`extract_sheet_headers`.
    """
    if headers is None:
        headers = broadcast_if_small(extract_sheet_headers(rows))
    data_df = rows.join(headers, SHEET_KEYS).where(col("row_no") > col("header_no"))
    return data_df.drop("header_no", "rows_in")


def has_column(name: str) -> Column:
    return array_position("header", name) > 0


def cell(name: str) -> Column:
    """Return a data row's text in the first column whose header exactly matches ``name``."""
    return blank_to_null(get("cells", array_position("header", name).cast("int") - 1))


def unpivot_cells(rows: DataFrame) -> DataFrame:
    """Return one row per non-empty data cell, with its 1-based ``col_no`` and ``column_name``."""
    return (
        extract_data_rows(rows)
        .select("*", posexplode("cells").alias("index", "cell_text"))
        .where(col("cell_text") != "")
        .select(
            *SHEET_KEYS,
            "row_no",
            (col("index") + 1).alias("col_no"),
            blank_to_null(get("header", "index")).alias("column_name"),
            "cell_text",
        )
    )


def extract_typed_rows(
    rows: DataFrame, columns: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Cast the non-empty data rows to a schema given as ``{name: (header, type)}``.

    Missing columns and cells that cannot be cast yield null.
    """
    typed_cols = (
        _cast_cell(cell(header), data_type).alias(name)
        for name, (header, data_type) in columns.items()
    )
    non_empty_df = extract_data_rows(rows).where(concat_ws("", "cells") != "")
    return non_empty_df.select(*SHEET_KEYS, "row_no", *typed_cols)


@dataclass(frozen=True)
class LookupSheet:
    """A lookup sheet: its column names, and rows of ``lookup_no``, ``key`` and ``lookup_cells``."""

    header: tuple[str | None, ...]
    rows: DataFrame

    @classmethod
    def from_table(
        cls, table: DataFrame, columns: Mapping[str, str], key: str
    ) -> LookupSheet:
        """Build a lookup from a table with a ``row_no``. ``columns`` maps headers to its columns."""
        rows = table.select(
            col("row_no").alias("lookup_no"),
            blank_to_null(col(columns[key])).alias("key"),
            array(*columns.values()).alias("lookup_cells"),
        )
        return cls(tuple(columns), rows)

    @classmethod
    def from_sheet(cls, sheet: DataFrame, key: str) -> LookupSheet:
        """Build a lookup from the rows of a single sheet whose header contains ``key``."""
        headers = extract_sheet_headers(sheet.coalesce(1)).take(2)
        if len(headers) != 1 or key not in headers[0].header:
            raise ValueError(
                f"The lookup must be exactly one sheet with the column {key!r}"
            )
        header = tuple(headers[0].header)
        rows = sheet.where(col("row_no") > headers[0].header_no).select(
            col("row_no").alias("lookup_no"),
            blank_to_null(get("cells", header.index(key))).alias("key"),
            _pad_or_truncate(col("cells"), lit(len(header))).alias("lookup_cells"),
        )
        return cls(header, rows)


@dataclass(frozen=True)
class SheetMerge:
    """A merge rule that filters a sheet to its flagged rows and joins them to a lookup sheet."""

    lookup: LookupSheet
    flag_column: str
    key_column: str

    @property
    def accepted(self) -> Column:
        """Whether a sheet's ``header`` has the columns that the merge needs."""
        return has_column(self.flag_column) & has_column(self.key_column)

    @property
    def merged_header(self) -> Column:
        """A sheet's ``header`` followed by the lookup's, with suffixes on conflicting names."""
        left = col("header")
        right = lit(list(self.lookup.header)).cast("array<string>")
        return concat(
            _suffix_conflicting_names(left, right, SUFFIXES[0]),
            _suffix_conflicting_names(right, left, SUFFIXES[1]),
        )

    def flagged(self, rows: DataFrame, headers: DataFrame | None = None) -> DataFrame:
        """Return the flagged data rows of accepted sheets, with the join key as ``sheet_key``."""
        is_flagged = self.accepted & cell(self.flag_column).rlike(_FLAG_SET_PATTERN)
        flagged_df = extract_data_rows(rows, headers).where(is_flagged)
        return flagged_df.withColumn("sheet_key", cell(self.key_column))

    def pairs(self, rows: DataFrame, headers: DataFrame | None = None) -> DataFrame:
        """Join each flagged row to every matching lookup row and add their ``merged_cells``."""
        joined_df = join_lookup(
            self.flagged(rows, headers), self.lookup.rows, "sheet_key", "key"
        )
        sheet_cells = _pad_or_truncate(col("cells"), size("header"))
        return joined_df.withColumn("merged_cells", concat(sheet_cells, "lookup_cells"))

    def layouts(self, rows: DataFrame) -> DataFrame:
        """Summarise the merge result for each sheet without materialising the joined rows.

        Returns ``rows_in`` and ``accepted`` and, for accepted sheets, ``rows_flagged``,
        ``rows_out`` and ``merged_header``.
        """
        key_counts_df = self.lookup.rows.groupBy("key").agg(
            count("*").alias("partners")
        )
        join_condition = col("sheet_key").eqNullSafe(col("key"))
        sheet_counts_df = (
            self.flagged(rows)
            .join(broadcast_if_small(key_counts_df), join_condition, "left")
            .groupBy(*SHEET_KEYS)
            .agg(count("*").alias("rows_flagged"), F.sum("partners").alias("rows_out"))
        )
        return (
            extract_sheet_headers(rows)
            .join(sheet_counts_df, SHEET_KEYS, "left")
            .select(
                *SHEET_KEYS,
                "rows_in",
                self.accepted.alias("accepted"),
                when(self.accepted, zeroifnull("rows_flagged")).alias("rows_flagged"),
                when(self.accepted, zeroifnull("rows_out")).alias("rows_out"),
                when(self.accepted, self.merged_header).alias("merged_header"),
            )
        )


def _cast_cell(text: Column, data_type: str) -> Column:
    if data_type in ("tinyint", "smallint", "int", "bigint"):
        # Spreadsheets store integers as floats.
        return regexp_replace(text, r"\.0* *\z", "").try_cast(data_type)
    return try_float(text) if data_type == "double" else text.try_cast(data_type)


def _pad_or_truncate(cells: Column, width: Column) -> Column:
    """Truncate or null-pad ``cells`` to exactly ``width`` elements."""
    return F.slice(
        concat(cells, array_repeat(lit(None).cast("string"), width)), 1, width
    )


def _suffix_conflicting_names(
    names: Column, other_names: Column, suffix: str
) -> Column:
    def rename(name: Column) -> Column:
        has_conflict = array_contains(other_names, blank_to_null(name))
        return when(has_conflict, concat(name, lit(suffix))).otherwise(name)

    return transform(names, rename)
