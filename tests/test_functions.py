import math
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from tagflow.functions import file_names, numbers, text, times
from tests.helpers import at, collect_rows, table


@pytest.fixture
def check(spark):
    def assert_column_results(column_fn, data_type, expected):
        input_df = table(spark, f"x {data_type}", [(value,) for value in expected])
        results = [
            result for (result,) in collect_rows(input_df.select(column_fn(col("x"))))
        ]
        assert dict(zip(expected, results, strict=True)) == expected

    return assert_column_results


def test_try_float_parses_only_finite_decimal_strings(check):
    valid_cases = {
        "1.5": 1.5,
        "-2": -2,
        "1e3": 1000,
        "+7": 7,
        ".5": 0.5,
        "5.": 5,
        "007": 7,
        " 42 ": 42,
    }
    invalid_inputs = [
        "ON",
        "1,5",
        "NaN",
        "inf",
        "1d",
        "0x1F",
        "1e999",
        "1_000",
        "",
        ".",
        "1\n",
        "\t1",
        "٣",
        None,
    ]
    check(numbers.try_float, "string", valid_cases | dict.fromkeys(invalid_inputs))


def test_nan_and_infinity_are_treated_as_missing(check):
    check(
        numbers.finite,
        "double",
        {1.5: 1.5} | dict.fromkeys([math.nan, math.inf, -math.inf, None]),
    )
    check(
        numbers.is_finite,
        "double",
        {0.0: True, math.nan: False, -math.inf: False, math.inf: False},
    )


def test_floor_and_ceil_division_are_exact(check):
    expected_floors = {-11: -2, -10: -1, 9: 0, 2**62 + 1: 2**62 // 10}
    check(lambda x: numbers.floor_div(x, 10), "bigint", expected_floors)
    check(lambda x: numbers.ceil_div(x, 10), "bigint", {-11: -1, -1: 0, 10: 1, 11: 2})


def test_min_max_scale_handles_zero_range_and_avoids_overflow(check):
    check(lambda x: numbers.min_max_scale(x, x, x), "double", {3.0: None})
    extreme_range_cases = {1.5e308: 1.0, 0.0: 0.5, None: None}
    check(
        lambda x: numbers.min_max_scale(x, lit(-1.5e308), lit(1.5e308)),
        "double",
        extreme_range_cases,
    )


def test_tag_from_formula_extracts_long_name(check):
    expected = {
        'SOURCE("plant/line/t1")': "plant\\line\\t1",
        'SOURCE("plant/🙂")   ': "plant\\🙂",
        'SOURCE("")': "",
        "short          ": None,
        None: None,
    }
    check(text.tag_from_formula, "string", expected)


def test_unit_from_formula_extracts_path_before_last_slash(check):
    expected = {'SOURCE("a/b/c")': "a/b", 'SOURCE("/c")': None, "X/2": None, None: None}
    check(text.unit_from_formula, "string", expected)


def test_quote_literal_escapes_quotes_without_truncating(check):
    check(
        text.quote_literal,
        "string",
        {"O'B": "'O''B'", "x" * 200: f"'{'x' * 200}'", None: None},
    )


def test_zero_pad_does_not_truncate(check):
    check(text.zero_pad, "bigint", {7: "00000007", 123456789: "123456789"})


def test_loose_key_only_trims_spaces_and_lowercases_ascii(check):
    check(text.loose_key, "string", {" Pump A ": "pump a", "KJØLER\t": "kjØler\t"})


def test_parse_time_accepts_only_valid_timestamps_in_strict_format(check):
    valid_cases = {
        "2024-01-01 00:30:00": at(30),
        "2024-01-01 00:30:00.000001": at(30) + timedelta(microseconds=1),
        "2024-03-31 02:30:00.5": datetime(2024, 3, 31, 2, 30, 0, 500_000),
    }
    invalid_inputs = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:60",
        "2024-01-01 00:30",
        "2024-01-01T00:30:00",
        "2024-01-01 00:30:00.",
        "2024-01-01 00:30:00.1234567",
        " 2024-01-01 00:30:00",
        "0000-01-01 00:00:00",
    ]
    check(times.parse_time, "string", valid_cases | dict.fromkeys(invalid_inputs))
    check(
        lambda x: times.parse_time(x, seconds_optional=True),
        "string",
        {"2024-01-01 00:30": at(30)},
    )


def test_format_exact_time_includes_microseconds_only_when_needed(check):
    expected = {
        at(0): "2024-01-01 00:00:00.000",
        at(0) + timedelta(microseconds=1500): "2024-01-01 00:00:00.001500",
        datetime(1969, 12, 31, 23, 59, 59, 999_000): "1969-12-31 23:59:59.999",
    }
    check(times.format_exact_time, "timestamp", expected)


def test_floor_time_rounds_down_before_and_after_epoch(check):
    expected = {
        at(59): at(0),
        datetime(1969, 12, 31, 23, 30): datetime(1969, 12, 31, 23),
    }
    check(lambda x: times.floor_time(x, times.HOUR), "timestamp", expected)


def test_python_datetime_conversions_use_utc():
    assert times.as_datetime("2024-01-01 00:30") == at(30)
    assert times.as_datetime(at(90).replace(tzinfo=timezone(times.HOUR))) == at(30)
    assert times.from_micros(times.to_micros(at(30))) == at(30)


def test_extracts_last_timestamp_from_file_name(check):
    expected = {
        "ExportData_20240101020000_20240101030000.csv": at(180),
        "/some_folder/20240101010000.old.csv": at(60),
        "ExportData_20240230000000.csv": None,
        "ExportData_20240101010000 - Copy.csv": None,
        "dataset_00000007.csv": None,
    }
    check(file_names.stamp_from_file_name, "string", expected)


def test_parses_time_window_from_file_name(check):
    def make_window(layout, start=None, end=None):
        return {"layout": layout, "window_start": start, "window_end": end}

    expected = {
        "ExportData_20240101020000_20240101023000.csv": make_window(
            "range", at(120), at(150)
        ),
        "ExportData_20240101020000.csv": make_window("end", at(60), at(120)),
        "ExportData_20241301020000_20240101023000.csv": make_window("other"),
        "ExportData_20240101020000.old.csv": make_window("other"),
    }
    check(file_names.file_window, "string", expected)


def test_parse_chunk_number_ignores_extracts_with_similar_prefix():
    prefix = file_names.build_chunk_prefix(date(2024, 6, 9), "items")
    assert file_names.parse_chunk_number("090624_items_12.csv", prefix) == 12
    assert file_names.parse_chunk_number("090624_items_2_1.csv", prefix) is None
