"""Compare approximate, sketch-based plans with exact results."""

from bisect import bisect_left, bisect_right
from itertools import pairwise

import pytest

from tagflow import schemas
from tagflow.analysis import summaries
from tagflow.plans import history, plant, readings, sql
from tests.comparison import run_sql
from tests.helpers import assert_rows_equal, at, collect_rows, table


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def assert_approx_quantile(sorted_values, estimate, quantile):
    assert (
        bisect_left(sorted_values, estimate)
        <= (quantile + 0.002) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, estimate)
        >= (quantile - 0.002) * len(sorted_values) - 1
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    reference_sql = """
        SELECT tag, list(num_value) AS v FROM process_values
        WHERE isfinite(num_value) GROUP BY tag"""
    values_by_tag = {
        row["tag"]: sorted(row["v"])
        for row in run_sql(data_dir, reference_sql).to_pylist()
    }
    for tag, count, min_value, max_value, *estimates in collect_rows(
        readings.tag_quantiles_approx(spark, data_dir)
    ):
        values = values_by_tag.pop(tag)
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for estimate, quantile in zip(estimates, (0.01, 0.5, 0.99), strict=True):
            assert estimate in values
            assert_approx_quantile(values, estimate, quantile)
    assert not values_by_tag


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    reference_sql = """
        SELECT hours, time_bucket(to_hours(hours), ts), count(*), count(DISTINCT tag),
               count(DISTINCT (tag, raw_value))
        FROM (SELECT *, unnest([1, 24]) AS hours FROM tag_history) GROUP BY ALL ORDER BY ALL"""
    expected = [
        tuple(row.values()) for row in run_sql(data_dir, reference_sql).to_pylist()
    ]
    estimated = sorted(collect_rows(history.active_tags_approx(spark, data_dir)))
    for estimated_row, expected_row in zip(estimated, expected, strict=True):
        assert estimated_row[:3] == expected_row[:3]
        assert estimated_row[3:] == pytest.approx(expected_row[3:], rel=0.05, abs=2)


def test_null_and_empty_string_count_as_distinct_values(spark):
    rows = [
        ("a", at(minute), value, at(0)) for minute in (0, 1, 60) for value in (None, "")
    ]
    assert_rows_equal(
        summaries.summarize_activity(table(spark, schemas.TAG_HISTORY, rows)),
        [(1, at(0), 4, 1, 2), (1, at(60), 2, 1, 2), (24, at(0), 6, 1, 2)],
    )


def test_balanced_windows_cover_week_contiguously_with_exact_counts(spark, data_dir):
    reference_sql = f"SELECT ts FROM tag_history WHERE {sql.IS_LISTED} AND {sql.IN_WEEK} ORDER BY ts"
    timestamps = run_sql(data_dir, reference_sql)["ts"].to_pylist()
    windows = sorted(collect_rows(history.balanced_windows_approx(spark, data_dir)))
    assert (len(windows), windows[0][1], windows[-1][2]) == (
        64,
        plant.WEEK_START,
        plant.WEEK_END,
    )
    assert all(previous[2] == current[1] for previous, current in pairwise(windows))
    for window_index, start, end, count in windows:
        assert count == bisect_left(timestamps, end) - bisect_left(timestamps, start)
        assert_approx_quantile(timestamps, start, window_index / 64)


def test_duplicate_timestamps_produce_empty_windows(spark):
    df = table(spark, "ts timestamp", [(at(5),)] * 9 + [(at(10),)])
    assert_rows_equal(
        summaries.compute_balanced_windows(df, at(0), at(10), 3),
        [(0, at(0), at(5), 0), (1, at(5), at(5), 0), (2, at(5), at(10), 9)],
    )


def test_sigma_clipping_stops_at_max_passes(spark):
    values_with_outliers = [0.0] * 50 + [100.0**power for power in range(5)]
    rows = (
        [("ladder", value) for value in values_with_outliers]
        + [("flat", 1e300)] * 3
        + [("flat", None)]
    )
    clipped_df = summaries.compute_sigma_clipped_ranges(
        table(spark, "tag string, num_value double", rows), max_passes=3
    )
    assert_rows_equal(
        clipped_df, [("ladder", 55, 52, 3, 0.0, 100.0), ("flat", 3, 3, 0, 1e300, 1e300)]
    )
