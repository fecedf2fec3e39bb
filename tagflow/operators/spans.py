"""Merge overlapping or nearby time spans into sessions (gaps and islands)."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tagflow.functions.times import micros_between, period_index, to_micros
from tagflow.operators.series import Series, max_before, sum_before


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta = timedelta(0)
) -> DataFrame:
    """Transitively merge each key's spans that overlap or are at most ``gap`` apart into sessions.

    Both input and output have ``first_ts``, ``last_ts`` and ``row_count``, which is summed. The
    output also has ``previous_end``, the end of the previous session, or null for a key's first.
    """
    series = Series.of(
        spans,
        keys,
        ["first_ts"],
        last_ts=F.max("last_ts"),
        row_count=F.sum("row_count"),
    ).scan(reach=max_before(col("last_ts")))
    gap_micros = micros_between(col("reach"), col("first_ts"))
    is_session_start = coalesce(gap_micros > to_micros(gap), lit(True))
    return (
        series.scan(opened=sum_before(is_session_start.cast("long")))
        .rows.groupBy(
            *keys, (col("opened") + is_session_start.cast("long")).alias("stretch_no")
        )
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("row_count").alias("row_count"),
            F.max(when(is_session_start, col("reach"))).alias("previous_end"),
        )
        .drop("stretch_no")
    )


def aggregate_to_spans(
    rows: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Pre-aggregate rows for :func:`merge_spans`: one span per key and bucket of length ``gap``.

    Rows in the same bucket are less than ``gap`` apart, so they always belong to the same session.
    """
    return (
        rows.groupBy(*keys, period_index(col("ts"), gap).alias("period"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("*").alias("row_count"),
        )
        .drop("period")
    )
