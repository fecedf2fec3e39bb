import random
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagflow import schemas
from tagflow.functions.times import HOUR, TEN_MINUTES
from tagflow.operators.filters import filter_time
from tagflow.operators.windows import (
    WindowGrid,
    assign_windows,
    join_windows,
    next_backfill_window,
    pending_windows,
)
from tests.helpers import assert_rows_equal, at, get_query_plan, collect_rows, table

RUN_LOG = [
    ("csv", at(0), at(120)),
    ("csv", at(120), at(150)),
    ("csv", at(150), at(180)),
    ("other", at(180), at(240)),
    ("csv", at(240), at(300)),
    ("csv", None, at(300)),
]


@pytest.fixture
def every_five_minutes(spark):
    return table(
        spark, "ts timestamp", [(at(minute),) for minute in (0, 5, 10, 15, 20)]
    )


@pytest.mark.parametrize(
    ("closed", "minutes"),
    [("left", [0, 5]), ("right", [5, 10]), ("neither", [5]), ("both", [0, 5, 10])],
)
def test_time_filter_bounds(every_five_minutes, closed, minutes):
    assert_rows_equal(
        filter_time(every_five_minutes, at(0), at(10), closed),
        [(at(m),) for m in minutes],
    )


def test_rejects_invalid_arguments(every_five_minutes):
    with pytest.raises(ValueError, match="closed"):
        filter_time(every_five_minutes, at(0), at(10), "open")
    with pytest.raises(ValueError, match="closed"):
        assign_windows(every_five_minutes, WindowGrid(at(0), at(10), HOUR), "both")
    with pytest.raises(ValueError, match="positive"):
        WindowGrid(at(0), at(10), timedelta(0))


@pytest.mark.parametrize(("clamp", "last_end"), [(True, 35), (False, 40)])
def test_last_window_is_clamped_when_enabled(spark, clamp, last_end):
    windows = collect_rows(WindowGrid(at(0), at(35), TEN_MINUTES, clamp).windows(spark))
    assert len(windows) == 4
    assert windows[-1] == (3, at(30), at(last_end))


@pytest.mark.parametrize("end", [0, -30])
def test_empty_or_reversed_range_has_no_windows(spark, every_five_minutes, end):
    grid = WindowGrid(at(0), at(end), TEN_MINUTES)
    assert grid.windows(spark).isEmpty()
    assert assign_windows(every_five_minutes, grid).isEmpty()
    assert pending_windows(
        grid, table(spark, schemas.EXPORT_LOG, RUN_LOG), "csv"
    ).isEmpty()


@pytest.mark.parametrize(
    ("closed", "expected"),
    [("left", {0: 0, 5: 0, 10: 1, 15: 1, 20: 2}), ("neither", {5: 0, 15: 1})],
)
def test_assign_windows_handles_boundary_rows(every_five_minutes, closed, expected):
    assigned_df = assign_windows(
        every_five_minutes, WindowGrid(at(0), at(35), TEN_MINUTES), closed
    )
    assert_rows_equal(
        assigned_df, [(at(minute), index) for minute, index in expected.items()]
    )


def test_windows_align_to_grid_start_instead_of_clock_boundaries(every_five_minutes):
    assigned_df = assign_windows(
        every_five_minutes, WindowGrid(at(3), at(20), TEN_MINUTES)
    )
    assert_rows_equal(assigned_df, [(at(5), 0), (at(10), 0), (at(15), 1)])


@given(st.sets(st.integers(0, 20)), st.integers(1, 6))
def test_grid_parts_cover_exactly_the_selected_windows(window_indices, max_size):
    grid = WindowGrid(at(0), at(205), TEN_MINUTES)
    parts = grid.parts(max_size, sorted(window_indices))
    starts = [
        part.start + offset * TEN_MINUTES
        for part in parts
        for offset in range(part.count)
    ]
    assert starts == [at(10 * index) for index in sorted(window_indices)]
    assert all(part.count <= max_size and part.end <= grid.end for part in parts)


def test_window_is_pending_unless_covered_by_single_log_row_of_same_type(spark):
    log_df = table(spark, schemas.EXPORT_LOG, RUN_LOG)
    pending_df = pending_windows(WindowGrid(at(0), at(270), HOUR), log_df, "csv")
    assert_rows_equal(
        pending_df, [("csv", 2, at(120), at(180)), ("csv", 3, at(180), at(240))]
    )
    assert "Join" not in get_query_plan(pending_df)


def test_pending_windows_match_brute_force_reference(spark):
    rng = random.Random(1)
    times = [None, *(at(minute) for minute in range(-30, 140, 5))]
    log = [
        (rng.choice([None, *"abcdefghijkl"]), *rng.choices(times, k=2))
        for _ in range(60)
    ]
    grid = WindowGrid(at(0), at(95), TEN_MINUTES)
    expected = [
        (export_type, index, start, end)
        for index, start, end in collect_rows(grid.windows(spark))
        for export_type in {row[0] for row in log} - {None}
        if not any(
            t == export_type and s and e and s <= start and e >= end for t, s, e in log
        )
    ]
    assert_rows_equal(
        pending_windows(grid, table(spark, schemas.EXPORT_LOG, log)), expected
    )


def test_backfill_window_ends_at_earliest_logged_start_or_current_time(spark):
    log_df = table(spark, schemas.EXPORT_LOG, RUN_LOG)
    assert_rows_equal(
        next_backfill_window(log_df, "csv", now=at(720)), [(at(-60), at(0))]
    )
    assert_rows_equal(
        next_backfill_window(log_df, "new", now=at(720)), [(at(660), at(720))]
    )
    [(start, end)] = collect_rows(next_backfill_window(log_df, "new"))
    assert end - start == HOUR
    assert abs(datetime.now(UTC).replace(tzinfo=None) - end) < TEN_MINUTES


def test_join_windows_uses_equi_join_for_overlapping_and_very_long_windows(spark):
    windows = [
        (at(0), at(60)),
        (at(30), at(200)),
        (at(59), at(61)),
        (at(90), at(90)),
        (at(100), None),
        (datetime(1900, 1, 1), datetime(9999, 12, 31)),
    ]
    timestamps = [at(minute) for minute in (-1, 0, 30, 59, 60, 60, 90, 199, 200)]
    joined_df = join_windows(
        table(spark, "ts timestamp", [(ts,) for ts in timestamps]),
        table(spark, "start_time timestamp, end_time timestamp", windows),
    )
    assert_rows_equal(
        joined_df,
        [(ts, s, e) for ts in timestamps for s, e in windows if e and s <= ts < e],
    )
    assert "NestedLoop" not in get_query_plan(joined_df)
