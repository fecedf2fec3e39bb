"""Document keys and helpers for joining per-document results back to the input rows."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64


def document_text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Build a compact struct key, ``doc``, that identifies a document and sorts in corpus order.

    The key is never null and distinguishes different texts with a duplicate or null id.
    """
    doc_id = col("doc_id").cast("long")
    return struct(
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("doc_id"),
        xxhash64(document_text()).alias("text_hash"),
    ).alias("doc")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc`` and a non-null ``text`` to avoid collisions with temporary columns."""
    return docs.select(document_key(), document_text().alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the columns returned by ``build_columns``.

    ``results`` must have at most one row per ``doc``. ``build_columns`` receives that row as a
    struct, which is null for unmatched documents.
    """
    join_key = unique_column_name(docs, "doc")
    result_column = unique_column_name(docs, "found")
    keyed_results = results.select(
        col("doc").alias(join_key), struct("*").dropFields("doc").alias(result_column)
    )
    # Compute the key before the join so that text is not shuffled unless a later step reads it.
    joined = docs.withColumn(join_key, document_key()).join(
        keyed_results, join_key, "left"
    )
    return joined.withColumns(dict(build_columns(col(result_column)))).drop(
        join_key, result_column
    )
