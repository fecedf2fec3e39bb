"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tagflow.operators.filters import filter_finite
from tagflow.operators.series import Series, series_aggregate, sum_before


def exact_median(
    df: DataFrame, by: Sequence[str], value_col: str = "num_value"
) -> DataFrame:
    """Compute each group's ``median`` and ``value_count`` over its finite values.

    For an even count, the two middle values are averaged. Spark's built-in ``median`` holds a
    group's distinct values in one task's memory; this selects the median by rank instead, splitting
    large groups into slices.
    """
    frequency = col("copies")
    count_below = col("below")
    total_count = col("value_count")
    ranked = Series.of(
        filter_finite(df, value_col), by, [value_col], copies=count("*")
    ).scan(below=sum_before(frequency), value_count=series_aggregate(F.sum, frequency))
    return (
        ranked.rows.where(
            (2 * count_below <= total_count)
            & (2 * (count_below + frequency) >= total_count)
        )
        .groupBy(*by)
        .agg(
            (F.min(value_col) / 2 + F.max(value_col) / 2).alias("median"),
            F.max(total_count).alias("value_count"),
        )
    )
