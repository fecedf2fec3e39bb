"""Min-max normalisation, which puts tags with different units on one scale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit

from tagflow.functions.numbers import finite, min_max_scale
from tagflow.operators.filters import distinct_tags, update_where
from tagflow.operators.joins import broadcast_if_small
from tagflow.operators.numbering import repeat_rows
from tagflow.operators.series import Series, sum_before


def tag_min_max(
    df: DataFrame, by: str = "tag", value_col: str = "num_value"
) -> DataFrame:
    """Compute each tag's finite ``min_value`` and ``max_value``; null if it has no finite values."""
    finite_value = finite(col(value_col))
    return df.groupBy(by).agg(
        F.min(finite_value).alias("min_value"), F.max(finite_value).alias("max_value")
    )


def normalize_min_max(
    df: DataFrame, by: str = "tag", value_col: str = "num_value"
) -> DataFrame:
    """Add a ``normalized`` column with the value scaled to [0, 1] within its tag.

    The result is null for a missing value or a constant tag. The ranges are aggregated and joined
    back, since a window function would shuffle all of a tag's rows to one task.
    """
    ranges = broadcast_if_small(tag_min_max(df, by, value_col))
    return df.join(ranges, by, "left").select(
        *df.columns, _scale_value(value_col).alias("normalized")
    )


def normalize_listed_tags(readings: DataFrame, tag_list: DataFrame) -> DataFrame:
    """Normalise the readings of the tags in ``tag_list``, leaving other tags unscaled.

    Returns ``tag``, ``ts``, ``flagged`` (whether the tag is listed) and ``out_value``.
    """
    listed_tags = distinct_tags(tag_list).withColumn("flagged", lit(True))
    ranges = broadcast_if_small(tag_min_max(readings).join(listed_tags, "tag"))
    joined = readings.join(ranges, "tag", "left").withColumns(
        {"flagged": col("flagged").isNotNull(), "out_value": finite(col("num_value"))}
    )
    updated = update_where(
        joined, col("flagged"), "out_value", _scale_value("num_value")
    )
    return updated.select("tag", "ts", "flagged", "out_value")


def build_comparison_series(readings: DataFrame) -> DataFrame:
    """Return two chart points per reading, labelled ``Original <tag>`` and ``Normalized <tag>``."""
    return _to_chart_points(normalize_min_max(readings), ["tag", "ts"])


def build_chart_points(readings: DataFrame) -> DataFrame:
    """Return the points of :func:`build_comparison_series` with a 1-based ``point_no``.

    Points are numbered within each series, ordered by time and then by value.
    """
    frequency = col("copies")
    series = Series.of(readings, ["tag"], ["ts", "num_value"], copies=count("*"))
    with_offsets = series.scan(earlier=sum_before(frequency)).rows
    with_ranges = with_offsets.join(
        broadcast_if_small(tag_min_max(readings)), "tag", "left"
    )
    numbered = repeat_rows(with_ranges, frequency).withColumns(
        {
            "normalized": _scale_value("num_value"),
            "point_no": col("earlier") + col("copy_no"),
        }
    )
    points = _to_chart_points(numbered, ["point_no", "tag", "ts"])
    return points.select("series_label", "point_no", "tag", "ts", "point_value")


def _to_chart_points(normalized: DataFrame, id_cols: list[str]) -> DataFrame:
    wide_df = normalized.select(
        *id_cols,
        finite(col("num_value")).alias("Original"),
        col("normalized").alias("Normalized"),
    )
    points = wide_df.unpivot(id_cols, ["Original", "Normalized"], "kind", "point_value")
    label = concat_ws(" ", "kind", "tag")
    return points.select(*id_cols, label.alias("series_label"), "point_value")


def _scale_value(value_col: str) -> Column:
    return min_max_scale(finite(col(value_col)), col("min_value"), col("max_value"))
