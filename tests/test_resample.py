import math

import pytest

from tagflow import schemas
from tagflow.functions.times import HOUR, TEN_MINUTES
from tagflow.operators.normalize import build_comparison_series, normalize_min_max
from tagflow.operators.resample import (
    resample_hold,
    resample_linear,
    time_weighted_mean,
)
from tagflow.operators.windows import WindowGrid
from tests.helpers import assert_rows_equal, at, table


@pytest.fixture
def readings(spark):
    return lambda *rows: table(
        spark, schemas.PROCESS_VALUES, [(t, at(m), v) for t, m, v in rows]
    )


def test_resample_hold_forward_fills_old_null_and_corrected_values(spark):
    history = [
        ("a", at(-9000), "old", at(0)),
        ("a", at(60), "wrong", at(61)),
        ("a", at(60), None, at(62)),
        ("b", at(61), "x", at(61)),
        ("c", at(121), "too late", at(121)),
    ]
    resampled_df = resample_hold(
        table(spark, schemas.TAG_HISTORY, history), WindowGrid(at(0), at(130), HOUR)
    )
    assert_rows_equal(
        resampled_df,
        [
            ("a", at(0), at(-9000), "old"),
            ("a", at(60), at(60), None),
            ("a", at(120), at(60), None),
            ("b", at(120), at(61), "x"),
        ],
    )


def test_resample_linear_interpolates_gaps_up_to_one_hour(readings):
    readings_df = readings(
        ("a", -40, 0.0),
        ("a", 5, math.nan),
        ("a", 20, 1.0),
        ("a", 20, 6.0),
        ("a", 81, 9.0),
        ("b", 5, 1.0),
    )
    assert_rows_equal(
        resample_linear(readings_df, WindowGrid(at(0), at(90), TEN_MINUTES)),
        [("a", at(0), 4.0, True), ("a", at(10), 5.0, True), ("a", at(20), 6.0, False)],
    )


def test_time_weighted_mean_weights_values_by_duration(readings):
    readings_df = readings(
        ("a", -600, 2.0), ("a", 75, 6.0), ("a", 150, 100.0), ("b", 10, 1.0)
    )
    assert_rows_equal(
        time_weighted_mean(readings_df, WindowGrid(at(0), at(240), HOUR)),
        [
            ("a", at(0), 3600.0, 2.0),
            ("a", at(60), 3600.0, 5.0),
            ("a", at(120), 1800.0, 6.0),
        ],
    )


def test_non_finite_values_and_constant_tags_normalize_to_null(readings):
    readings_df = readings(
        ("a", 0, 10.0),
        ("a", 1, 15.0),
        ("a", 2, 30.0),
        ("a", 3, math.inf),
        ("b", 4, 7.0),
    )
    assert_rows_equal(
        normalize_min_max(readings_df).select("ts", "normalized"),
        [(at(0), 0.0), (at(1), 0.25), (at(2), 1.0), (at(3), None), (at(4), None)],
    )


def test_comparison_series_keeps_null_values(readings):
    assert_rows_equal(
        build_comparison_series(readings(("b", 0, 7.0))),
        [("b", at(0), "Original b", 7.0), ("b", at(0), "Normalized b", None)],
    )
