"""Queries that merge the engineering workbooks, validate the merge and derive tags from it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from tagflow import xlsx
from tagflow.analysis.tags import find_unmatched_types
from tagflow.jobs.workbooks import (
    derive_proposed_tags,
    upsert_allow_list,
    workbook_merge,
)
from tagflow.operators.joins import broadcast_if_small
from tagflow.operators.sheets import SHEET_KEYS, LookupSheet, SheetMerge, unpivot_cells
from tagflow.plans import plant, sql
from tagflow.session import new_work_folder
from tagflow.sources.tables import read_tables
from tagflow.sources.workbooks import scan_workbooks


def block_merge(block_types: DataFrame) -> SheetMerge:
    """Build the merge that joins flagged control blocks to the signals to collect for each type."""
    lookup = LookupSheet.from_table(block_types, plant.LOOKUP_COLUMNS, plant.LOOKUP_KEY)
    return SheetMerge(lookup, plant.FLAG_COLUMN, plant.TYPE_COLUMN)


def merged_cells(
    spark: SparkSession, workbooks: str, lookup_workbook: str, lookup_sheet: str
) -> DataFrame:
    """Merge a folder of workbooks and return the non-empty output cells by source workbook."""
    work_dir = new_work_folder(spark, "merge")
    manifest_df = workbook_merge(
        spark,
        workbooks,
        lookup_workbook,
        lookup_sheet,
        f"{work_dir}/merged",
        flag_column=plant.FLAG_COLUMN,
        key_column=plant.TYPE_COLUMN,
        lookup_key=plant.LOOKUP_KEY,
        continue_long_sheets=True,
        report_folder=work_dir,
    )
    merged_df = scan_workbooks(spark, f"{work_dir}/merged", recursive=True).rows
    cells_df = unpivot_cells(merged_df).withColumnRenamed("workbook", "file_name")
    sources_df = broadcast_if_small(
        manifest_df.select("file_name", "workbook", "rows_before")
    )
    return cells_df.join(sources_df, "file_name").select(
        *SHEET_KEYS,
        (col("rows_before") + col("row_no") - 1).alias("out_row"),
        col("col_no").alias("out_col"),
        "column_name",
        "cell_text",
    )


def workbook_merge_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge: report rejected sheets and the output size and header of accepted ones."""
    sheet_rows_df, block_types_df = read_tables(
        spark, data_dir, "sheet_rows", "block_types"
    )
    derived_columns = {
        "fits": col("rows_out") < xlsx.MAX_ROWS,
        "header_text": array_join("merged_header", "|", ""),
    }
    return (
        block_merge(block_types_df)
        .layouts(sheet_rows_df)
        .withColumns(derived_columns)
        .drop("merged_header")
    )


WORKBOOK_MERGE_LAYOUTS_SQL = f"""
WITH flagged AS (SELECT workbook, sheet, count(*) AS n FROM ({sql.FLAGGED_BLOCKS}) GROUP BY ALL),
paired AS (SELECT workbook, sheet, count(*) AS n FROM ({sql.BLOCK_PAIRS}) GROUP BY ALL)
SELECT workbook, sheet, rows_in, accepted,
       CASE WHEN accepted THEN coalesce(flagged.n, 0) END AS rows_flagged,
       CASE WHEN accepted THEN coalesce(paired.n, 0) END AS rows_out, rows_out < 1048576 AS fits,
       CASE WHEN accepted THEN array_to_string([coalesce(part, '') FOR part IN merged], '|') END
           AS header_text
FROM (SELECT *, {sql.MERGED_HEADER} AS merged FROM ({sql.SHEET_HEADERS}))
LEFT JOIN flagged USING (workbook, sheet) LEFT JOIN paired USING (workbook, sheet)"""


def workbook_unmatched_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the block types that the merge drops because they are not in the lookup sheet."""
    sheet_rows_df, block_types_df = read_tables(
        spark, data_dir, "sheet_rows", "block_types"
    )
    return find_unmatched_types(sheet_rows_df, block_merge(block_types_df))


WORKBOOK_UNMATCHED_TYPES_SQL = f"""
SELECT *, (SELECT min(type_key) FROM block_types
           WHERE {sql.normalize_text("type_key")} = {sql.normalize_text("block_type")}) AS likely_type
FROM (SELECT block_type, count(*) AS row_count, count(DISTINCT (workbook, sheet)) AS sheet_count
      FROM ({sql.FLAGGED_BLOCKS}) ANTI JOIN block_types ON block_type = type_key
      WHERE block_type IS NOT NULL GROUP BY block_type)"""


def workbook_tags_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow-list after upserting a tag for each signal of each flagged block."""
    sheet_rows_df, block_types_df, allow_list_df = read_tables(
        spark, data_dir, "sheet_rows", "block_types", "export_tags"
    )
    proposed_df = derive_proposed_tags(
        sheet_rows_df,
        block_merge(block_types_df),
        plant.BLOCK_COLUMN,
        plant.LOOKUP_SIGNAL,
        plant.LOOKUP_UNIT,
    )
    return upsert_allow_list(
        allow_list_df, proposed_df, new_work_folder(spark, "allow-list")
    )


WORKBOOK_TAGS_UPSERT_SQL = f"""
WITH proposed AS (
    SELECT {sql.cell("Name")} || '.' || signal_name AS tag, first(unit ORDER BY lookup_no) AS unit
    FROM ({sql.BLOCK_PAIRS}) GROUP BY tag),
listed AS (SELECT DISTINCT tag FROM export_tags)
SELECT tag, CASE WHEN listed.tag IS NULL THEN 'added' WHEN proposed.tag IS NULL THEN 'kept'
                 ELSE 'confirmed' END AS outcome, unit
FROM proposed FULL JOIN listed USING (tag) WHERE tag IS NOT NULL"""
