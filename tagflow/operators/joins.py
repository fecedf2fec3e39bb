"""Joins between a large, skewed table and a tag dictionary, tag list or parent table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tagflow.functions.text import (
    blank_to_null,
    column,
    long_name_length,
    tag_from_formula,
)
from tagflow.session import checkpoint_with_metrics

BROADCAST_LIMIT_KEY = "spark.tagflow.broadcastBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32

# Suffixes for overlapping column names on the left and lookup sides, respectively.
SUFFIXES = ("_x", "_y")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint the dimension side of a join and broadcast it if it is small enough.

    Use this for the side that grows with the number of keys rather than readings. It is computed
    once and its size estimated. Up to ``spark.tagflow.broadcastBytes`` it is broadcast, which
    avoids shuffling the large table. Anything larger uses a sort-merge join, where adaptive query
    execution splits skewed partitions. The checkpoint is needed there too, because Spark does not
    apply skew handling to a join that reads directly from an aggregation.
    """
    df, metrics = checkpoint_with_metrics(df, size=estimate_total_bytes(df))
    return broadcast_by_size(df, metrics.size)


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    row_bytes = sum(map(_estimate_field_bytes, df.schema), lit(_ROW_OVERHEAD_BYTES))
    return coalesce(F.sum(row_bytes), lit(0))


def get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_LIMIT_KEY, str(_DEFAULT_BROADCAST_LIMIT)))


def broadcast_by_size(df: DataFrame, size_bytes: int) -> DataFrame:
    """Apply the same join hint as :func:`broadcast_if_small` when the size is already known."""
    return (
        broadcast(df)
        if size_bytes <= get_broadcast_limit(df.sparkSession)
        else df.hint("merge")
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the ``on`` columns with null-safe equality, keeping the join keys from ``left``."""
    aliases = {name: f"_side_{name}" for name in on}
    conditions = [
        column(name).eqNullSafe(column(alias)) for name, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def split_dictionary(
    dictionary: DataFrame, require_name: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split the dictionary rows flagged for export into valid and rejected rows.

    A formula shorter than its wrapper is always rejected. With ``require_name``, a formula that
    is null or wraps an empty name is rejected too.
    """
    name_length = long_name_length(col("formula"))
    is_valid = coalesce(name_length, lit(0)) >= (1 if require_name else 0)
    export_df = dictionary.where(col("for_export") == 1)
    return export_df.where(is_valid), export_df.where(~is_valid)


def join_tag_dictionary(
    readings: DataFrame, dictionary: DataFrame, require_name: bool = False
) -> DataFrame:
    """Inner join readings to each valid, exported dictionary row by tag, adding ``long_name``."""
    valid_df, _ = split_dictionary(dictionary, require_name)
    long_name = blank_to_null(tag_from_formula(col("formula")))
    long_names = valid_df.select("tag", long_name.alias("long_name"))
    return readings.join(broadcast_if_small(long_names), "tag")


def join_tag_list(history: DataFrame, tag_list: DataFrame) -> DataFrame:
    """Inner join the history to the tag list. Duplicate tags in the list produce duplicate rows."""
    listed_tags = tag_list.select("tag").where(col("tag").isNotNull())
    return history.join(broadcast_if_small(listed_tags), "tag").select(*history.columns)


def join_children(
    children: DataFrame,
    parents: DataFrame,
    child_key: str,
    parent_key: str,
    **parent_cols: str,
) -> DataFrame:
    """Inner join ``children`` to ``parents``, keeping the child columns.

    Keyword arguments add parent columns under an alias, for example to use as sort keys:
    ``parent_created="created"``.
    """
    parent_lookup = parents.select(
        column(parent_key).alias("_parent_key"),
        *(column(source).alias(name) for name, source in parent_cols.items()),
    )
    join_condition = column(child_key) == col("_parent_key")
    return children.join(broadcast_if_small(parent_lookup), join_condition).drop(
        "_parent_key"
    )


def join_lookup(
    left: DataFrame, lookup: DataFrame, left_on: str, right_on: str
) -> DataFrame:
    """Enrich ``left`` from a lookup table with a null-safe inner join.

    Both join keys are kept, null keys match each other, duplicate keys multiply rows, and
    overlapping column names get the corresponding suffix from ``SUFFIXES``.
    """
    common_cols = set(left.columns) & set(lookup.columns)
    left_renames, right_renames = (
        {name: name + suffix for name in common_cols} for suffix in SUFFIXES
    )
    left_key = column(left_renames.get(left_on, left_on))
    right_key = column(right_renames.get(right_on, right_on))
    right = broadcast_if_small(lookup.withColumnsRenamed(right_renames))
    return left.withColumnsRenamed(left_renames).join(
        right, left_key.eqNullSafe(right_key)
    )


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate the in-memory size in bytes of one value of ``field``."""
    value = column(field.name)
    if isinstance(field.dataType, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(field.dataType, ArrayType | MapType | StructType):
        payload_bytes = 4 * octet_length(value.cast("string"))
    else:
        return lit(8)
    return coalesce(payload_bytes, lit(0)) + 8
