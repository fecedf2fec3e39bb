"""Row filters. They compare plain columns with literals to allow predicate pushdown."""

from collections.abc import Iterable
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tagflow.functions.numbers import is_finite
from tagflow.functions.text import column
from tagflow.functions.times import TimeLike, time_literal
from tagflow.operators.joins import broadcast_if_small

Closed = Literal["left", "right", "both", "neither"]
Tags = DataFrame | Iterable[str]


def in_time_range(
    time: Column, start: TimeLike, end: TimeLike, closed: Closed = "left"
) -> Column:
    """Return whether ``time`` is in the range. ``closed`` selects which bounds are inclusive."""
    if closed not in get_args(Closed):
        raise ValueError(f"closed must be one of {get_args(Closed)}, not {closed!r}")
    lower = time_literal(start)
    upper = time_literal(end)
    after_start = time >= lower if closed in ("left", "both") else time > lower
    before_end = time <= upper if closed in ("right", "both") else time < upper
    return after_start & before_end


def filter_time(
    df: DataFrame,
    start: TimeLike,
    end: TimeLike,
    closed: Closed = "left",
    time_col: str = "ts",
) -> DataFrame:
    return df.where(in_time_range(column(time_col), start, end, closed))


def distinct_tags(tag_list: DataFrame) -> DataFrame:
    """Deduplicate a manually maintained tag list and drop null tags."""
    return tag_list.select("tag").where(col("tag").isNotNull()).distinct()


def filter_tags(df: DataFrame, tags: Tags) -> DataFrame:
    """Keep rows whose tag exactly matches one of ``tags``: names, or a DataFrame with ``tag``."""
    if not isinstance(tags, DataFrame):
        return df.where(_tag_in(tags))
    return _join_with_tag_list(df, tags, "left_semi")


def mark_listed(df: DataFrame, tags: Tags) -> DataFrame:
    """Add a ``listed`` column that is true for the rows :func:`filter_tags` would keep."""
    if not isinstance(tags, DataFrame):
        return df.withColumn("listed", _tag_in(tags))
    joined = _join_with_tag_list(df, tags, "left")
    return joined.withColumn("listed", col("_listed").isNotNull()).drop("_listed")


def filter_flag(df: DataFrame, flag_col: str) -> DataFrame:
    """Keep rows where ``flag_col`` equals 1."""
    return df.where(column(flag_col) == 1)


def filter_finite(df: DataFrame, value_col: str = "num_value") -> DataFrame:
    """Drop rows where ``value_col`` is null, NaN or infinite."""
    return df.where(is_finite(column(value_col)))


def update_where(
    df: DataFrame, condition: Column, col_name: str, value: Column
) -> DataFrame:
    """Return a DataFrame with ``col_name`` set to ``value`` where ``condition`` is true."""
    return df.withColumn(col_name, when(condition, value).otherwise(column(col_name)))


def _tag_in(tags: Iterable[str]) -> Column:
    return col("tag").isin([tags] if isinstance(tags, str) else list(tags))


def _join_with_tag_list(df: DataFrame, tag_list: DataFrame, how: str) -> DataFrame:
    listed_tags = broadcast_if_small(distinct_tags(tag_list).toDF("_listed"))
    return df.join(listed_tags, col("tag") == col("_listed"), how)
