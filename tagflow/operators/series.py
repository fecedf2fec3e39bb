"""Skew-tolerant window functions over ordered series, for tables dominated by hot keys.

``Window.partitionBy("tag")`` sends a tag's entire history to one task. A :class:`Series` samples
its rows first, and if any key exceeds a shuffle partition it splits the large keys into contiguous
slices at sampled split points. A window function then runs twice: over the rows of each slice, and
over one summary row per slice, which supplies the contribution of the other slices. Results are
exact for any split points; the sample only affects load balancing and the number of tasks. The
task count scales with the table size, so memory use per task stays constant.

    series = Series.of(readings, keys=["tag"], order=["ts"], num_value=F.max("num_value"))
    series.scan(prev_row=lag_row("ts", "num_value"), prior_count=sum_before(F.lit(1))).rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    rand,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from tagflow.operators.filters import filter_finite
from tagflow.operators.joins import (
    broadcast_by_size,
    join_null_safe,
    estimate_total_bytes,
)
from tagflow.operators.numbering import bucketize, row_index_in_partition
from tagflow.session import (
    checkpoint_with_metrics,
    get_shuffle_partitions,
    estimate_task_count,
)

MIN_HOT_KEY_ROWS_KEY = "spark.tagflow.minHotKeyRows"
_DEFAULT_MIN_HOT_KEY_ROWS = 4096
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 32
_MIN_SAMPLES_PER_TASK = 1024

# Helper columns of a sliced series. Both are null for keys that were not split.
SLICE_COL = "_slice"
IS_SPLIT_POINT_COL = "_is_cut"


@dataclass(frozen=True)
class WindowScan:
    """A window function that can be computed per slice and then merged.

    ``look`` applies the function to a column over a window. ``summarise`` aggregates a slice's
    values, given their sort keys, into a single summary value. ``combine`` merges the result
    from a row's own slice with the result from the other slices.
    """

    value: Column
    look: Callable[[Column, WindowSpec], Column]
    summarise: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False


def lag_row(*columns: str | Column) -> WindowScan:
    """Build a scan for the previous row's columns as a struct; null on a series' first row."""
    return WindowScan(struct(*columns), lambda c, w: lag(c).over(w), max_by, coalesce)


def lead_row(*columns: str | Column) -> WindowScan:
    """Build a scan for the next row's columns as a struct; null on a series' last row."""
    return WindowScan(struct(*columns), lambda c, w: lead(c).over(w), min_by, coalesce)


def max_before(value: Column) -> WindowScan:
    """Build a scan for the maximum over preceding rows; null if they have no non-null value."""
    return _aggregate_scan(value, F.max, -1, greatest)


def sum_before(value: Column) -> WindowScan:
    """Build a scan for the sum over preceding rows; 0 if they have no non-null value."""
    return _aggregate_scan(
        value, F.sum, -1, lambda local, cross: zeroifnull(local) + zeroifnull(cross)
    )


def sum_after(value: Column) -> WindowScan:
    """Build a scan for the sum over following rows; 0 if they have no non-null value."""
    return replace(sum_before(value), backwards=True)


def series_aggregate(
    aggregate: Callable[[Column], Column], value: Column
) -> WindowScan:
    """Build a scan that adds the series-wide ``F.sum``, ``F.min`` or ``F.max`` to every row."""
    frame_end = Window.unboundedFollowing
    return _aggregate_scan(
        value, aggregate, frame_end, lambda local, overall: coalesce(overall, local)
    )


@dataclass(frozen=True)
class Series:
    """Rows in ascending order per key, nulls first. All scans share a single shuffle."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    sliced: bool = False
    cut_bytes: int = 0
    tasks: int | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        copies_may_merge: bool = False,
        **named_aggregates: Column,
    ) -> Series:
        """Build a series from the key and order columns of ``rows``, keeping duplicates by default.

        Aggregates such as ``value=F.max("value")`` merge rows that are equal in all of those
        columns. Such duplicates cannot be split across slices, so callers that have no aggregate
        and do not need them as separate rows should set ``copies_may_merge``. The ``copies`` column
        then holds the number of input rows that each row represents.
        """
        sample_df, total_rows = _sample_and_estimate_count(
            rows.select(*keys, struct(*order).alias("_at"))
        )
        series = cls(
            rows,
            tuple(keys),
            tuple(order),
            tasks=estimate_task_count(rows.sparkSession, total_rows),
        )
        if splits := _choose_split_points(series, sample_df, total_rows):
            splits_df = broadcast_by_size(splits.by_key, splits.size)
            joined_df = join_null_safe(rows, splits_df, keys, "left")
            rows = bucketize(
                joined_df, SLICE_COL, struct(*order), col("_cuts"), splits.most_per_key
            )
            series = replace(series, sliced=True, cut_bytes=splits.size)

        columns = (*series.groups, *order)
        aggregates = [
            aggregate.alias(name) for name, aggregate in named_aggregates.items()
        ]
        pre_aggregate = (
            splits and splits.heavy_ties and (aggregates or copies_may_merge)
        )
        if pre_aggregate:
            rows = rows.groupBy(*columns).agg(
                *(aggregates or [count("*").alias("copies")])
            )
        elif aggregates:
            rows = series.spread(rows).groupBy(*columns).agg(*aggregates)
        elif copies_may_merge:
            rows = rows.select(*columns, lit(1).cast("long").alias("copies"))
        else:
            rows = rows.select(*columns)
        is_shuffled = aggregates and not pre_aggregate
        if (splits or series.tasks) and not is_shuffled:
            rows = series.spread(rows)
        return replace(series, rows=_force_exchange_reuse(rows) if splits else rows)

    @property
    def groups(self) -> tuple[str, ...]:
        """The partitioning columns: the keys, plus the slice columns if the series is sliced."""
        return (*self.keys, IS_SPLIT_POINT_COL, SLICE_COL) if self.sliced else self.keys

    def spread(self, rows: DataFrame, by_range: bool = False) -> DataFrame:
        """Repartition ``rows`` by ``groups``, with a partition count scaled to the series' size."""
        repartition = rows.repartitionByRange if by_range else rows.repartition
        return (
            repartition(self.tasks, *self.groups)
            if self.tasks
            else repartition(*self.groups)
        )

    def per_slice(self, slice_df: DataFrame) -> DataFrame:
        """Broadcast a table with one row per slice if its estimated size is small enough.

        The estimate uses the measured size of the split points: there are at most two slices per
        split point, and each column value is about as large as a split point.
        """
        return broadcast_by_size(slice_df, 2 * len(slice_df.columns) * self.cut_bytes)

    def where(self, condition: Column) -> Series:
        return replace(self, rows=self.rows.where(condition))

    def scan(self, *, by_range: bool = False, **scans: WindowScan) -> Series:
        """Add one column per scan, each computed as if every key were one window partition.

        With ``by_range``, an unsliced series is range-partitioned by key. The slice summaries of
        a sliced series reuse the same shuffle as its rows.
        """
        partition_cols = self.groups
        rows = (
            self.spread(self.rows, by_range)
            if by_range and not self.sliced
            else self.rows
        )
        rows = rows.withColumns(
            {
                name: scan.look(
                    scan.value, _window_spec(partition_cols, self.order, scan.backwards)
                )
                for name, scan in scans.items()
            }
        )
        if self.sliced:
            cross_slice_df = self.per_slice(self._across_slices(scans))
            rows = join_null_safe(rows, cross_slice_df, [*self.keys, SLICE_COL], "left")
        combined_cols = {
            name: scan.combine(
                col(name), col(f"_rest_{name}") if self.sliced else lit(None)
            )
            for name, scan in scans.items()
        }
        helper_cols = (f"_rest_{name}" for name in scans)
        return replace(self, rows=rows.withColumns(combined_cols).drop(*helper_cols))

    def _across_slices(self, scans: dict[str, WindowScan]) -> DataFrame:
        """Run the scans over each split key's slice summaries, returning one row per slice."""
        sort_key = struct(*self.order)
        summaries_df = (
            self.rows.where(IS_SPLIT_POINT_COL)
            .groupBy(*self.groups)
            .agg(
                *(
                    s.summarise(s.value, sort_key).alias(name)
                    for name, s in scans.items()
                )
            )
        )
        cross_slice_cols = (
            s.look(col(name), _window_spec(self.keys, [SLICE_COL], s.backwards)).alias(
                f"_rest_{name}"
            )
            for name, s in scans.items()
        )
        return summaries_df.select(*self.keys, SLICE_COL, *cross_slice_cols)


def build_reading_series(readings: DataFrame) -> Series:
    """Build a time series of finite readings per tag, keeping the maximum value per timestamp."""
    return Series.of(
        filter_finite(readings), ["tag"], ["ts"], num_value=F.max("num_value")
    )


@dataclass(frozen=True)
class _SplitPoints:
    """The split points of large keys, stored as a sorted ``_cuts`` array per key."""

    by_key: DataFrame
    most_per_key: int
    heavy_ties: bool
    size: int


def _choose_split_points(
    series: Series, sample_df: DataFrame, total_rows: float
) -> _SplitPoints | None:
    """Choose split points that cap slices at about 1/8 of a partition; None if no key is hot."""
    spark, keys = sample_df.sparkSession, series.keys
    num_partitions = series.tasks or get_shuffle_partitions(spark)
    min_hot_key_rows = int(
        spark.conf.get(MIN_HOT_KEY_ROWS_KEY, str(_DEFAULT_MIN_HOT_KEY_ROWS))
    )
    hot_key_threshold = max(total_rows / num_partitions, min_hot_key_rows)
    if total_rows <= hot_key_threshold:
        return None

    rows_per_slice = max(hot_key_threshold / _SLICES_PER_PARTITION, 2)
    # Downsampling to this fraction makes the sample size depend only on the partition count.
    fraction = min(1.0, _SAMPLES_PER_SLICE / rows_per_slice)
    weight = 1 / least("_chance", lit(fraction))
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("_at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    splits_df = (
        sample_df.where(col("_draw") < fraction)
        .withColumn("_rank", F.sum(weight).over(running_window))
        .withColumn(SLICE_COL, floor((col("_rank") - weight) / rows_per_slice))
        .where(col(SLICE_COL) > 0)
        .groupBy(*keys, SLICE_COL)
        .agg(F.min("_at").alias("_at"), F.max("_rank").alias("_rank"))
        .groupBy(*keys)
        .agg(
            sort_array(collect_list("_at")).alias("_cuts"),
            F.max("_rank").alias("_rows"),
        )
    )
    splits_df, metrics = checkpoint_with_metrics(
        splits_df.withColumn(IS_SPLIT_POINT_COL, lit(True)),
        largest=F.max("_rows"),
        most=F.max(F.size("_cuts")),
        heavy_ties=F.max(F.size(array_distinct("_cuts")) < F.size("_cuts")),
        size=estimate_total_bytes(splits_df),
    )
    if (metrics.largest or 0) <= hot_key_threshold:
        return None
    return _SplitPoints(
        splits_df.drop("_rows"), metrics.most, metrics.heavy_ties, metrics.size
    )


def _sample_and_estimate_count(rows: DataFrame) -> tuple[DataFrame, float]:
    """Sample a table of unknown size and estimate its row count in a single pass.

    Each task keeps its first ``samples_per_task`` rows, and later rows with a probability
    (``_chance``) that decreases with the row index. Sampled rows retain their random number
    (``_draw``) so the sample can be downsampled later.
    """
    spark = rows.sparkSession
    target_samples = (
        get_shuffle_partitions(spark) * _SLICES_PER_PARTITION * _SAMPLES_PER_SLICE
    )
    samples_per_task = max(
        target_samples / spark.sparkContext.defaultParallelism, _MIN_SAMPLES_PER_TASK
    )
    probability = least(samples_per_task / (row_index_in_partition() + 1), lit(1.0))
    candidates_df = rows.withColumns({"_chance": probability, "_draw": rand(seed=0)})
    selected_df = candidates_df.where(col("_draw") < col("_chance"))
    sample_df, metrics = checkpoint_with_metrics(
        selected_df, rows=F.sum(1 / col("_chance"))
    )
    return sample_df, metrics.rows or 0


def _force_exchange_reuse(shuffled_df: DataFrame) -> DataFrame:
    """Add a no-op filter so that all branches of a query plan reuse the same shuffle.

    Spark reuses an exchange only if it is identical in each branch, which predicate pushdown and
    column pruning would prevent. A non-deterministic filter that references every column blocks
    both. This filter is always true and short-circuits before the hash is evaluated.
    """
    return shuffled_df.where(
        (spark_partition_id() >= 0) | (xxhash64(*shuffled_df.columns) == 0)
    )


def _aggregate_scan(
    value: Column,
    aggregate: Callable[[Column], Column],
    frame_end: int,
    combine: Callable[[Column, Column], Column],
) -> WindowScan:
    def apply_over_window(values: Column, window: WindowSpec) -> Column:
        return aggregate(values).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return WindowScan(
        value, apply_over_window, lambda values, _sort_key: aggregate(values), combine
    )


def _window_spec(
    partition_cols: Sequence[str], order_cols: Sequence[str], descending: bool
) -> WindowSpec:
    direction = desc if descending else asc
    return Window.partitionBy(*partition_cols).orderBy(*map(direction, order_cols))
