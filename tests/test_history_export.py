import pytest

from tagflow import schemas
from tagflow.export_log import ParquetExportLog
from tagflow.jobs.history_export import (
    backfill_export,
    range_export,
    reexport_late_windows,
)
from tagflow.sinks.tables import read_latest_version
from tests.helpers import assert_rows_equal, at, read_folder_contents, table

HISTORY = [
    ("b", at(0), "1", at(0)),
    ("b", at(10), "1", at(10)),
    ("b", at(20), "1.0", at(20)),
    ("b", at(60), "1.0", at(60)),
    ('a,"x"', at(30), "ON", at(30)),
    ('a,"x"', at(40), "OFF", at(500)),
    ("unlisted", at(5), "9", at(500)),
    ("b", at(200), "2", at(200)),
]
FIRST_HOUR_FILENAME = "ExportData_20240101000000_20240101010000.csv"
FIRST_HOUR_NUMERIC_CSV = (
    b'2024-01-01 00:30:00.000,,"a,""x"""\n2024-01-01 00:40:00.000,,"a,""x"""\n'
    b"2024-01-01 00:00:00.000,1.0,b\n2024-01-01 00:20:00.000,1.0,b\n"
)


@pytest.fixture
def log(spark, tmp_path):
    return ParquetExportLog(spark, f"{tmp_path}/log")


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_windows_with_same_file_name_do_not_duplicate_readings(spark, tmp_path):
    history_df = table(spark, schemas.TAG_HISTORY, [("a", at(5), "1", at(90))])
    log_df = table(
        spark, schemas.EXPORT_LOG, [("csv", at(0), at(60)), ("csv", at(0.001), at(60))]
    )
    windows_df = reexport_late_windows(
        history_df,
        history_df.select("tag"),
        log_df,
        "csv",
        f"{tmp_path}/out",
        report_folder=str(tmp_path),
    )
    assert_rows_equal(windows_df.select("row_count"), [(1,), (1,)])
    assert list(read_folder_contents(tmp_path / "out").values()) == [
        b"2024-01-01 00:05:00.000,1.0,a\n"
    ]
    assert read_latest_version(spark, f"{tmp_path}/shared_files").count() == 1
