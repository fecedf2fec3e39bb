"""Jobs that process engineering workbooks, whose sheets list the plant's control blocks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, get, lit, min_by, struct, when

from tagflow.operators.filters import distinct_tags
from tagflow.operators.joins import broadcast_if_small
from tagflow.operators.sheets import (
    SHEET_KEYS,
    LookupSheet,
    SheetMerge,
    cell,
    extract_sheet_headers,
    extract_typed_rows,
    unpivot_cells,
)
from tagflow.session import checkpoint
from tagflow.sinks.snapshots import SnapshotTable
from tagflow.sinks.tables import overwrite_table, report_rejected
from tagflow.sinks.workbooks import write_sheet_workbooks
from tagflow.sources.workbooks import scan_workbooks

_SKIPPED_WORKBOOKS_REPORT = "skipped_workbooks"


def workbook_merge(
    spark: SparkSession,
    workbooks: str,
    lookup_workbook: str,
    lookup_sheet: str,
    folder: str,
    *,
    flag_column: str,
    key_column: str,
    lookup_key: str,
    continue_long_sheets: bool = False,
    report_folder: str | None = None,
) -> DataFrame:
    """Filter each sheet to its flagged rows, join them to a lookup sheet, and write the results.

    ``workbooks`` is a file or a folder. Each sheet is written to ``<workbook>/<sheet>.xlsx``, with
    a header even if no row matches. Sheets missing the flag or key column are reported as
    ``rejected_sheets`` and corrupt files as ``skipped_workbooks``. Returns the manifest from
    :func:`~tagflow.sinks.workbooks.write_sheet_workbooks`.

    The job fails if a result exceeds the sheet row limit. With ``continue_long_sheets``, the extra
    rows overflow into additional workbooks, which are reported as ``continued_sheets``.
    """
    lookup = LookupSheet.from_sheet(
        scan_workbooks(spark, lookup_workbook, lookup_sheet).rows, lookup_key
    )
    merge = SheetMerge(lookup, flag_column, key_column)
    source = scan_workbooks(spark, workbooks)
    report_rejected(source.problems, report_folder, _SKIPPED_WORKBOOKS_REPORT)
    sheets = broadcast_if_small(extract_sheet_headers(source.rows))
    report_rejected(
        sheets.where(~merge.accepted).select(*SHEET_KEYS, "header"),
        report_folder,
        "rejected_sheets",
    )

    headers = sheets.where(merge.accepted).select(
        *SHEET_KEYS, merge.merged_header.alias("header")
    )
    merged_rows = merge.pairs(source.rows, sheets).withColumn(
        "cells", col("merged_cells")
    )
    manifest = write_sheet_workbooks(
        headers,
        merged_rows,
        ["row_no", "lookup_no"],
        folder,
        continue_long_sheets=continue_long_sheets,
    )
    if continue_long_sheets:
        report_rejected(
            manifest.where(col("rows_before") > 0), report_folder, "continued_sheets"
        )
    return manifest


def load_cells(
    spark: SparkSession, workbooks: str, table: str, report_folder: str | None = None
) -> DataFrame:
    """Unpivot all sheets, regardless of schema, into one table with a row per non-empty cell."""
    source = scan_workbooks(spark, workbooks)
    report_rejected(source.problems, report_folder, _SKIPPED_WORKBOOKS_REPORT)
    return overwrite_table(unpivot_cells(source.rows), table)


def load_sheet(
    spark: SparkSession,
    workbooks: str,
    sheet: str,
    columns: Mapping[str, tuple[str, str]],
    report_folder: str | None = None,
) -> DataFrame:
    """Read the named sheet of every workbook using a ``{name: (header, type)}`` column mapping.

    Workbooks that are corrupt or missing the sheet are reported as ``skipped_workbooks``.
    """
    source = scan_workbooks(spark, workbooks, sheet)
    report_rejected(source.problems, report_folder, _SKIPPED_WORKBOOKS_REPORT)
    return extract_typed_rows(source.rows, columns).drop("sheet")


def derive_proposed_tags(
    sheet_rows: DataFrame,
    merge: SheetMerge,
    block_column: str,
    signal_column: str,
    unit_column: str,
) -> DataFrame:
    """Derive historian tags of the form ``<block>.<signal>`` from the merged sheets.

    The block name comes from the sheet; the signal and ``unit`` come from the lookup. If several
    lookup rows produce the same tag, the unit is taken from the first.
    """
    signal, unit = (
        get("lookup_cells", merge.lookup.header.index(name))
        for name in (signal_column, unit_column)
    )
    tag = concat(cell(block_column), lit("."), signal)
    tagged_rows = merge.pairs(sheet_rows).where(tag.isNotNull())
    return tagged_rows.groupBy(tag.alias("tag")).agg(
        min_by(unit, "lookup_no").alias("unit")
    )


def upsert_allow_list(
    tag_list: DataFrame, proposals: DataFrame, path: str
) -> DataFrame:
    """Upsert proposed tags and a manually maintained list into the tag/unit table at ``path``.

    Tags are never deleted. Returns the table with an ``outcome`` relative to the manual list:
    ``added`` if only proposed, ``confirmed`` if listed and proposed, or ``kept`` if not proposed.
    """
    table = SnapshotTable(tag_list.sparkSession, path, "tag string, unit string")
    listed_tags = distinct_tags(tag_list).withColumn("listed", lit(True))
    existing_tags = table.read().unionByName(listed_tags, allowMissingColumns=True)
    proposed_tags = proposals.withColumn("proposed", lit(True))
    is_proposed = count("proposed") > 0
    is_listed = count("listed") > 0
    outcome = when(~is_proposed, "kept").when(is_listed, "confirmed").otherwise("added")
    merged = checkpoint(
        existing_tags.unionByName(proposed_tags, allowMissingColumns=True)
        .groupBy("tag")
        .agg(
            outcome.alias("outcome"),
            F.max(struct("proposed", "unit"))["unit"].alias("unit"),
        )
    )
    table.replace(merged)
    return merged
