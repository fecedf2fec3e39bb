import os
from datetime import timedelta
from time import monotonic

import pytest

from tagflow import schemas
from tagflow.jobs.archive import compact_archive, filter_and_normalize
from tagflow.jobs.gap_fill import fill_gaps
from tagflow.jobs.history_export import range_export
from tagflow.jobs.interval_load import load_interval_files
from tagflow.sinks.tables import read_latest_version
from tagflow.sources import archive
from tagflow.sources.byte_ranges import read_lines
from tagflow.streaming.archive import ArchiveLoader, ArchiveRangeTracker
from tests.helpers import (
    assert_rows_equal,
    at,
    read_folder_contents,
    collect_rows,
    table,
    get_file_versions,
)

ARCHIVE_FILES = {
    "ExportData_20240101010000.csv": ["00:30:00.000,5,a"],
    "ExportData_20240101020000.csv": [
        "01:00:00.000,10,a",
        "01:15:00.000,20,a",
        "01:30:00,30,a",
        "01:45:00.000,,a",
        "01:20:00.000,7,b",
        "01:40:00.000,7,b",
        "01:50:00.000,99,c",
    ],
    "ExportData_20240101020000_20240101030000.csv": [
        "02:10:00.000,50,a",
        "02:30:00.000,40,a",
        "02:45:00.000,90,a",
    ],
    "ExportData_20240101040000.csv": ["03:10:00.000,70,a"],
    "ExportData_20240101020000 - Copy [1].csv": ["01:30:00.000,30,a"],
    "notes.txt": ["01:01:00.000,1000,a"],
}

# Synthetic malformed lines, each mapped to its expected `verdict` value.
MALFORMED_LINES = {
    "2024-01-01 01:10:00.000,12,5,a": "field_count",
    "2024-01-01 01:1": "field_count",
    "timestamp,value,tag": "bad_time",
    "2024-02-30 01:10:00,1,a": "bad_time",
    "2024-01-01 01:10:00,1,": "no_tag",
}


@pytest.fixture
def folder(tmp_path):
    path = tmp_path / "archive"
    path.mkdir()
    for name, lines in ARCHIVE_FILES.items():
        (path / name).write_bytes(
            "".join(f"2024-01-01 {line}\r\n" for line in lines).encode()
        )
    (path / "ExportData_20240101013000.csv").write_text(
        "\n".join(["", *MALFORMED_LINES])
    )
    return path


@pytest.mark.parametrize(
    ("prune", "normalized"),
    [("stamp", [0, 0.5, 1, None]), ("overlap", [0, 0.25, 0.5, None, 1, 0.75])],
)
def test_filter_and_normalize(spark, folder, tmp_path, prune, normalized):
    outputs = (f"{tmp_path}/filtered.csv", f"{tmp_path}/normalized.csv")
    options = {"prune": prune, "single_file": True, "report_folder": str(tmp_path)}
    result_df = filter_and_normalize(
        spark, str(folder), at(60), at(150), ["a", "b"], *outputs, **options
    )
    scaled = collect_rows(result_df.orderBy("tag", "ts").select("normalized"))
    assert [value for (value,) in scaled] == [*normalized, None, None]
    filtered, scaled = ((tmp_path / name).read_text().splitlines() for name in outputs)
    assert filtered[:2] == ["timestamp,value,tag", "2024-01-01 01:00:00.000,10.0,a"]
    assert scaled[:2] == ["timestamp,value,tag", "2024-01-01 01:00:00.000,0.0,a"]
    assert len(filtered) == len(scaled) == len(normalized) + 3
    assert_rows_equal(
        read_latest_version(spark, f"{tmp_path}/skipped_files"),
        [("ExportData_20240101020000 - Copy [1].csv",)],
    )
    assert_rows_equal(
        read_latest_version(spark, f"{tmp_path}/quarantine").select(
            "bad_line", "verdict"
        ),
        MALFORMED_LINES.items(),
    )


@pytest.mark.parametrize(("prune", "count"), [("stamp", 3), ("overlap", 4)])
def test_prunes_files_outside_time_range(spark, folder, prune, count):
    files = archive.prune_files_by_name(
        archive.list_csv_files(spark, str(folder)), at(60), at(150), prune
    )
    assert (
        len(archive.scan_csv_folder(spark, str(folder), files, "none").inputFiles())
        == count
    )


def test_listed_file_names_are_not_treated_as_globs(spark, folder):
    all_lines_df = archive.scan_csv_folder(
        spark, str(folder), archive.list_csv_files(spark, str(folder)), "none"
    )
    assert_rows_equal(
        all_lines_df, collect_rows(archive.scan_csv_folder(spark, str(folder)))
    )


def test_range_without_files_writes_header_only(spark, folder, tmp_path):
    result_df = filter_and_normalize(
        spark, str(folder), at(9000), at(9999), ["a"], f"{tmp_path}/out"
    )
    assert result_df.isEmpty()
    assert [part.read_text() for part in tmp_path.glob("out/*.csv")] == [
        "timestamp,value,tag\n"
    ]
    with pytest.raises(FileNotFoundError):
        filter_and_normalize(
            spark, f"{tmp_path}/typo", at(0), at(1), ["a"], f"{tmp_path}/out"
        )


def test_quoted_csv_preserves_commas_and_newlines_and_quarantines_malformed_lines(
    spark, tmp_path
):
    lines = ['2024-01-01 00:00:00,"1,5","two\nlines, ""x"""', *MALFORMED_LINES]
    (tmp_path / "quoted.csv").write_text("\n".join(lines) + "\n")
    parsed_df = archive.scan_csv_folder(spark, str(tmp_path))
    assert_rows_equal(
        archive.valid_lines(parsed_df),
        [("quoted.csv", at(0), "1,5", None, 'two\nlines, "x"')],
    )
    assert_rows_equal(
        archive.invalid_lines(parsed_df).select("bad_line", "verdict"),
        MALFORMED_LINES.items(),
    )


def test_compaction_preserves_quoting(spark, tmp_path):
    record = b'2024-01-01 00:00:00.000,1.0,"a, ""b"""\n'
    (tmp_path / "hour.csv").write_bytes(record * 2)
    compact_archive(spark, str(tmp_path), f"{tmp_path}/days")
    assert list(read_folder_contents(tmp_path / "days").values()) == [record]


def test_compaction_deduplicates_and_is_idempotent(spark, folder, tmp_path):
    (folder / "late.csv").write_text('2024-01-02 00:00:00.000001,"x,2" pipe\n')
    versions_before = get_file_versions(folder)
    manifest_df = compact_archive(
        spark, str(folder), f"{tmp_path}/once", quoting="none"
    )
    compact_archive(spark, f"{tmp_path}/once", f"{tmp_path}/twice", quoting="none")
    assert_rows_equal(
        manifest_df.select("file_name", "row_count"),
        [
            ("ExportData_20240101000000_20240102000000.csv", 12),
            ("ExportData_20240102000000_20240103000000.csv", 1),
        ],
    )
    assert read_folder_contents(tmp_path / "once") == read_folder_contents(
        tmp_path / "twice"
    )
    assert get_file_versions(folder) == versions_before
    with pytest.raises(ValueError, match="folder of their own"):
        compact_archive(spark, str(folder), f"{folder}/")


def test_streaming_jobs_process_each_file_once_regardless_of_age(
    spark, folder, tmp_path
):
    loader = ArchiveLoader(spark, f"{tmp_path}/load")
    range_tracker = ArchiveRangeTracker(spark, f"{tmp_path}/ranges")
    for job in (loader, range_tracker):
        job.run(str(folder))
    restored_file = folder / "restored.csv"
    restored_file.write_text("2000-01-01 00:00:00,-1,b\n")
    os.utime(restored_file, (1e9, 1e9))
    for job in (loader, range_tracker, loader):
        job.run(str(folder))
    assert loader.table.read().count() == 14
    assert_rows_equal(
        loader.quarantine.read().select("bad_line", "verdict"), MALFORMED_LINES.items()
    )
    assert_rows_equal(
        range_tracker.table.read(),
        [
            ("a", 10, 9, 5, 90, at(190)),
            ("b", 3, 3, -1, 7, at(100)),
            ("c", 1, 1, 99, 99, at(110)),
        ],
    )


@pytest.mark.parametrize("quoting", ["auto", "none"])
def test_reads_hidden_and_special_character_file_names_in_batch_and_streaming(
    spark, tmp_path, quoting
):
    names = ["_x.csv", ".x.csv", "a:b.csv", "plain.csv"]
    for name in names:
        (tmp_path / name).write_text("2024-01-01 00:00:00,1,a\n")
    lines_df = archive.scan_csv_folder(spark, str(tmp_path), quoting=quoting)
    assert_rows_equal(archive.valid_lines(lines_df).select("file_name"), zip(names))
    loader = ArchiveLoader(spark, f"{tmp_path}/load")
    loader.run(str(tmp_path), quoting=quoting)
    assert_rows_equal(loader.table.read().select("file_name"), zip(names))


@pytest.mark.parametrize("range_bytes", [1, 37, 1000])
def test_records_are_independent_of_byte_range_size(spark, tmp_path, range_bytes):
    timestamp = "2024-01-01 00:00:00"
    records = [
        f'{timestamp},"like a record:\n{timestamp},1,a\n",a',
        f'{timestamp},"cut off',
        "",
        f'{timestamp},2" pipe,a',
        f'{timestamp},1,"two\nlines"',
        '2024-02-30 00:00:00,"no such',
        'day",a',
    ]
    (tmp_path / "mixed.csv").write_text("\n".join(records))
    lines_df = read_lines(spark, str(tmp_path), ["mixed.csv"], True, range_bytes)
    assert_rows_equal(lines_df.select("value"), zip(records))


def test_filter_preserves_text_values_and_writes_chart_series(spark, tmp_path):
    lines = ["00:02:00.000,007,a", "00:01:00.000,RUNNING,a", "00:02:00.000,9,a"]
    text = "".join(f"2024-01-01 {line}\n" for line in lines)
    (tmp_path / "ExportData_20240101010000.csv").write_text(text)
    outputs = [tmp_path / "out" / name for name in ("filtered", "normalized", "series")]
    options = {"keep_text": True, "single_file": True}
    filter_and_normalize(
        spark, str(tmp_path), at(0), at(60), ["a"], *outputs, **options
    )
    filtered, _, series = (path.read_text().splitlines()[1:] for path in outputs)
    assert filtered == sorted(text.splitlines())
    assert [line.rpartition(",")[2] for line in series] == [
        "",
        "0.0",
        "1.0",
        "",
        "7.0",
        "9.0",
    ]
    assert series[4].startswith("Original a,2,a,")


def test_fill_gaps_writes_only_missing_changes_within_logged_ranges(
    spark, folder, tmp_path
):
    readings = [
        ("a", 30, "5"),
        ("a", 31, "5"),
        ("a", 32, "ON"),
        ("new", 1, "1"),
        ("a", 70, "6"),
    ]
    history_df = table(
        spark, schemas.TAG_HISTORY, [(t, at(m), v, at(m)) for t, m, v in readings]
    )
    export_log_df = table(
        spark, schemas.EXPORT_LOG, [("csv", at(0), at(60)), ("csv", at(20), at(40))]
    )
    for _ in range(2):
        fill_gaps(
            history_df,
            ["a", "new"],
            export_log_df,
            "csv",
            str(folder),
            f"{tmp_path}/out",
        )
    expected = b"2024-01-01 00:32:00.000,ON,a\n2024-01-01 00:01:00.000,1,new\n"
    assert read_folder_contents(tmp_path / "out") == {
        "ExportData_20240101010000.csv": expected
    }


def test_interval_load_reports_each_export_failure_type(spark, tmp_path):
    preamble = "[Data]\nTagname,TimeStamp,Value\n"
    record = "a,2024-01-01 00:05:00,1\n"
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    # These export failures are synthetic.
    for index, text in {
        5: preamble + record,
        6: preamble + record,
        8: preamble + "a,cut\n",
        9: "",
    }.items():
        (input_dir / f"dataset_{index:08d}.csv").write_text(text)
    result = load_interval_files(
        spark, str(input_dir), at(0), at(50), f"{tmp_path}/t", first_index=5
    )
    assert_rows_equal(result.table, [("dataset_00000005.csv", "a", at(5), 1.0)])
    expected_failures = [
        (1, "wrong_window"),
        (2, "no_file"),
        (3, "unreadable"),
        (4, "bad_preamble"),
    ]
    assert_rows_equal(
        result.failed_windows.select("window_no", "verdict"), expected_failures
    )


def test_running_stream_ingests_newly_arrived_file(spark, folder, tmp_path):
    loader = ArchiveLoader(spark, f"{tmp_path}/load")
    query = loader.run(str(folder), timedelta(seconds=0.2))
    try:
        (tmp_path / "draft").write_text("2024-01-01 00:00:00,1,later\n")
        (tmp_path / "draft").rename(folder / "_later.csv")
        deadline = monotonic() + 120
        while loader.table.read().where("tag = 'later'").isEmpty():
            assert not query.awaitTermination(1) and monotonic() < deadline
    finally:
        query.stop()
    assert loader.table.read().count() == 14
