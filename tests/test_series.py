"""Test ordered-series operators against plain Python, with the hot key split into slices."""

import math
import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, when

from tagflow import schemas
from tagflow.functions.times import HOUR
from tagflow.operators import series as scans
from tagflow.operators.as_of import join_latest_reading, compute_trailing_mean
from tagflow.operators.medians import exact_median
from tagflow.operators.series import Series
from tagflow.operators.spans import merge_spans
from tagflow.session import ROWS_PER_TASK_KEY, settings
from tests.helpers import (
    assert_rows_equal,
    at,
    get_max_partition_fraction,
    nulls_first,
    get_query_plan,
    collect_rows,
    table,
)

pytestmark = pytest.mark.usefixtures("slice_small_keys")

TAGS = ["hot"] * 7 + ["a", "b", "c"]


def generate_random_history(seed, count=400):
    rng = random.Random(seed)
    values = [None, "", "1", "1.0", *["ON"] * 12]
    return [
        (
            rng.choice(TAGS),
            at(rng.randrange(90)),
            rng.choice(values),
            at(rng.randrange(2)),
        )
        for _ in range(count)
    ]


def generate_random_readings(seed, count=400):
    rng = random.Random(seed)
    values = [None, math.nan, math.inf, 1.0, 2.5, -3.0, *[4.0] * 15]
    return [
        (rng.choice(TAGS), at(5 * rng.randrange(200)), rng.choice(values))
        for _ in range(count)
    ]


def group_finite_values_by_tag(readings):
    """Return each tag's maximum finite value per timestamp, ordered by timestamp."""
    values_by_tag = defaultdict(dict)
    for tag, ts, value in sorted(
        r for r in readings if r[2] is not None and math.isfinite(r[2])
    ):
        values_by_tag[tag][ts] = value
    return values_by_tag


def group_history_runs(history):
    sorted_rows = sorted(
        history, key=lambda row: nulls_first((row[0], row[1], row[3], row[2]))
    )
    return [list(run) for _, run in groupby(sorted_rows, lambda row: (row[0], row[2]))]


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_scans_match_reference_implementation(spark, hot_key):
    rng = random.Random(3)
    rows = [
        (rng.choice([hot_key] * 5 + ["a", "b"]), rng.randrange(150)) for _ in range(500)
    ]
    series = Series.of(
        table(spark, "key string, n int", rows), ["key"], ["n"], copies=F.count("*")
    )
    assert series.sliced
    copies = col("copies")
    scan_specs = {
        "before": scans.lag_row("n"),
        "after": scans.lead_row("n"),
        "earlier": scans.sum_before(copies),
        "later": scans.sum_after(copies),
        "most": scans.max_before(when(copies > 3, copies)),
        "total": scans.series_aggregate(F.sum, copies),
    }
    expected = []
    for key in (hot_key, "a", "b"):
        values, counts = zip(
            *sorted(Counter(n for k, n in rows if k == key).items()), strict=True
        )
        padded = [None, *({"n": n} for n in values), None]
        for i, n in enumerate(values):
            max_count = max((count for count in counts[:i] if count > 3), default=None)
            sums = (sum(counts[:i]), sum(counts[i + 1 :]))
            expected.append(
                (key, n, padded[i], padded[i + 2], *sums, max_count, sum(counts))
            )
    assert_rows_equal(
        series.scan(**scan_specs).rows.select("key", "n", *scan_specs), expected
    )


def test_slices_stay_small_when_hot_key_rows_are_clustered(spark):
    is_hot = col("id") < 10_000
    df = spark.range(20_000).select(
        when(is_hot, -1).otherwise(floor(col("id") / 100)).alias("key"),
        when(col("id") == 0, -(10**12)).otherwise(col("id")).alias("n"),
    )
    series = Series.of(df, ["key"], ["n"])
    assert (
        series.rows.groupBy(*series.groups).count().agg(F.max("count")).head()[0]
        < 20_000 / 16
    )


def test_hot_keys_are_sliced_at_both_ends_of_large_partition(spark):
    key = (
        when(col("id") < 60_000, -1).when(col("id") >= 140_000, -2).otherwise(col("id"))
    )
    series = Series.of(
        spark.range(0, 200_000, 1, 1).withColumn("key", key), ["key"], ["id"]
    )
    assert (
        series.rows.groupBy(*series.groups).count().agg(F.max("count")).head()[0]
        < 200_000 / 24
    )


def test_query_plan_stays_small_with_thousands_of_slices(spark):
    df = spark.range(20_000).select(lit("only").alias("key"), "id")
    with settings(spark, {"spark.sql.shuffle.partitions": "2000"}):
        series = Series.of(df, ["key"], ["id"])
    scanned_df = series.scan(before=scans.sum_before(lit(1))).rows
    assert len(get_query_plan(scanned_df)) < 30_000
    assert scanned_df.select(scans.SLICE_COL).distinct().count() > 4000
    assert scanned_df.where(col("before") != col("id")).isEmpty()


def test_duplicates_that_would_fill_a_slice_are_aggregated_before_shuffle(spark):
    df = spark.range(9000).select(
        lit(1).alias("key"), greatest("id", lit(3000)).alias("n")
    )
    for kwargs in ({"copies_may_merge": True}, {"copies": F.count("*")}):
        series = Series.of(df, ["key"], ["n"], **kwargs)
        assert (
            "partial_count"
            in get_query_plan(series.rows).rsplit("Exchange hashpartitioning", 1)[1]
        )
        assert_rows_equal(series.rows.where("n = 3000").select("copies"), [(3001,)])
    assert Series.of(df, ["key"], ["n"]).rows.count() == 9000


def test_as_of_operators_ignore_future_readings(spark):
    readings = [*generate_random_readings(5), ("hot", at(-500), 1e300)]
    values_by_tag = group_finite_values_by_tag(readings)
    keys = {
        (tag, at(minute))
        for tag in ("hot", "a", "silent")
        for minute in range(-10, 1100, 35)
    }
    query_df = table(
        spark, "tag string, ts timestamp", [*keys, *keys, (None, at(0)), ("a", None)]
    )
    expected_latest, expected_means = [], []
    for tag, ts in keys:
        past = [
            (time, value) for time, value in values_by_tag[tag].items() if time <= ts
        ]
        window = [value for time, value in past if time > ts - HOUR]
        expected_latest.append((tag, ts, *(past[-1] if past else (None, None))))
        expected_means.append(
            (tag, ts, len(window), sum(window) / len(window) if window else None)
        )
    readings_df = table(spark, schemas.PROCESS_VALUES, readings)
    assert_rows_equal(join_latest_reading(query_df, readings_df), expected_latest)
    assert_rows_equal(
        compute_trailing_mean(query_df, readings_df, HOUR), expected_means
    )


@pytest.mark.parametrize("busy_rows", [0, 2000])
def test_large_input_uses_more_tasks_than_shuffle_partitions(spark, busy_rows):
    rows = [
        ("hot" if n < busy_rows else f"t{n % 600}", at(n), float(n))
        for n in range(6000)
    ]
    readings_df = table(spark, schemas.PROCESS_VALUES, rows)
    with settings(
        spark, {"spark.sql.shuffle.partitions": "2", ROWS_PER_TASK_KEY: "300"}
    ):
        latest_df = join_latest_reading(readings_df, readings_df)
        assert get_max_partition_fraction(latest_df) * len(rows) < 3 * 300
        assert_rows_equal(latest_df, [(tag, ts, ts, value) for tag, ts, value in rows])
        means = collect_rows(compute_trailing_mean(readings_df, readings_df, HOUR))
    assert_rows_equal(compute_trailing_mean(readings_df, readings_df, HOUR), means)


def test_medians_are_exact(spark):
    rng = random.Random(6)
    groups = {
        "hot": [float(rng.randrange(90)) for _ in range(300)],
        "one": [2.0],
        "two": [1.0, 4.0],
    }
    groups["ties"] = [1.0, 1.0, 5.0, 5.0, 5.0]
    rows = [
        (tag, value)
        for tag, values in groups.items()
        for value in [*values, None, math.nan]
    ]
    assert_rows_equal(
        exact_median(table(spark, "tag string, num_value double", rows), ["tag"]),
        [
            (tag, statistics.median(values), len(values))
            for tag, values in groups.items()
        ],
    )


def test_long_span_merges_overlapping_spans_across_slices(spark):
    short_spans = [("a", at(10 * n), at(10 * n + 2), 1) for n in range(100)]
    schema = "tag string, first_ts timestamp, last_ts timestamp, row_count bigint"
    df = table(
        spark, schema, [*short_spans, ("a", at(15), at(977), 5), ("b", at(0), at(0), 1)]
    )
    assert_rows_equal(
        merge_spans(df, ["tag"], timedelta(minutes=3)),
        [
            ("a", at(0), at(2), 1, None),
            ("a", at(10), at(982), 103, at(2)),
            ("a", at(990), at(992), 1, at(982)),
            ("b", at(0), at(0), 1, None),
        ],
    )
