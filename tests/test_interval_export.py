import math

import pytest

from tagflow import schemas
from tagflow.jobs.interval_export import interval_export
from tagflow.sinks.csv_files import PREAMBLE
from tagflow.sinks.named_files import TextFormat
from tagflow.sinks.tables import read_latest_version
from tagflow.sources.csv_files import read_preamble_csv
from tests.helpers import (
    assert_rows_equal,
    at,
    read_folder_contents,
    table,
    get_file_versions,
)

FILE_HEADER = b"[Data]\nTagname,TimeStamp,Value\n"


@pytest.fixture
def inputs(spark):
    readings = [("a", at(minute), float(minute)) for minute in (0, 5, 10, 15, 20)]
    readings += [
        ("odd", at(16), math.nan),
        ("short", at(5), 1.0),
        ("unknown", at(5), 1.0),
    ]
    dictionary = [
        ("a", 'SOURCE("p/a")', 1),
        ("odd", 'SOURCE("å€,Δ🙂")', 1),
        ("short", "A+B", 1),
    ]
    return table(spark, schemas.PROCESS_VALUES, readings), table(
        spark, schemas.TAG_DICTIONARY, dictionary
    )


def test_export_writes_one_file_per_window_and_is_idempotent(spark, inputs, tmp_path):
    for _ in range(2):
        interval_export(
            *inputs, at(0), at(35), f"{tmp_path}/out", report_folder=str(tmp_path)
        )
    assert read_folder_contents(tmp_path / "out") == {
        "dataset_00000000.csv": FILE_HEADER
        + b"p\\a,2024-01-01 00:00:00.000,0.0\np\\a,2024-01-01 00:05:00.000,5.0\n",
        "dataset_00000001.csv": FILE_HEADER
        + b"p\\a,2024-01-01 00:10:00.000,10.0\np\\a,2024-01-01 00:15:00.000,15.0\n"
        + '"å€,Δ🙂",2024-01-01 00:16:00.000,\n'.encode(),
        "dataset_00000002.csv": FILE_HEADER + b"p\\a,2024-01-01 00:20:00.000,20.0\n",
        "dataset_00000003.csv": FILE_HEADER,
    }
    assert_rows_equal(
        read_latest_version(spark, f"{tmp_path}/rejected_formulas"),
        [("short", "A+B", 1)],
    )


def test_export_with_open_intervals_and_cp1252_encoding(spark, inputs, tmp_path):
    text_format = TextFormat("cp1252", "\r\n", PREAMBLE)
    interval_export(
        *inputs,
        at(10),
        at(12),
        str(tmp_path),
        closed="neither",
        text_format=text_format,
    )
    assert read_folder_contents(tmp_path)["dataset_00000000.csv"].split(b"\r\n")[
        2:
    ] == [
        b"p\\a,2024-01-01 00:15:00.000,15.0",
        b'"\xe5\x80,??",2024-01-01 00:16:00.000,',
        b"",
    ]
    round_trip_df = read_preamble_csv(spark, str(tmp_path), "cp1252", "\r\n").drop(
        "file_name"
    )
    assert_rows_equal(round_trip_df, [("p\\a", at(15), 15.0), ("å€,??", at(16), None)])


@pytest.mark.parametrize(
    ("start", "options"), [(20, {"first_index": 2}), (0, {"keep_existing": True})]
)
def test_resumed_export_matches_uninterrupted_export(inputs, tmp_path, start, options):
    interval_export(*inputs, at(0), at(40), f"{tmp_path}/unbroken")
    interval_export(*inputs, at(0), at(20), f"{tmp_path}/resumed")
    versions_before_resume = get_file_versions(tmp_path / "resumed")
    manifest_df = interval_export(
        *inputs, at(start), at(40), f"{tmp_path}/resumed", **options
    )
    assert manifest_df.count() == 2
    assert read_folder_contents(tmp_path / "resumed") == read_folder_contents(
        tmp_path / "unbroken"
    )
    assert (
        versions_before_resume.items()
        <= get_file_versions(tmp_path / "resumed").items()
    )
