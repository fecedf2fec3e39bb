import pytest

from tagflow import xlsx
from tagflow.cli import main
from tests.helpers import at, read_folder_contents, create_in_memory_database

PERIOD_ARGS = ["--start", "2024-01-01", "--end", "2024-01-01 01:00"]


@pytest.fixture(scope="module")
def jdbc(spark):
    tables = {
        "points (sensor VARCHAR(9), ts TIMESTAMP, reading DOUBLE)": [
            ("a", at(m), m // 2) for m in (0, 1, 2)
        ],
        "names (tag VARCHAR(9), formula VARCHAR(30), for_export INT)": [
            ("a", 'SOURCE("p/å")', 1)
        ],
    }
    return ["--jdbc-url", create_in_memory_database(spark, tables).url]


def run(*args):
    main([str(arg) for arg in args])


def test_interval_export_from_database(jdbc, tmp_path):
    input_args = [
        "--readings",
        "db:points:tag=SENSOR,ts=TS,num_value=READING",
        "--dictionary",
        "db:names",
    ]
    output_args = ["--out", tmp_path, "--encoding", "cp1252", "--crlf"]
    run("interval-export", *input_args, *jdbc, *PERIOD_ARGS, *output_args)
    files = read_folder_contents(tmp_path)
    assert len(files) == 6
    assert files["dataset_00000000.csv"].endswith(
        b"p\\\xe5,2024-01-01 00:02:00.000,1.0\r\n"
    )


def test_export_filter_and_compact(jdbc, tmp_path, capsys):
    archive_dir = tmp_path / "archive"
    input_args = [
        "--history",
        "db:points:tag=SENSOR,ts=TS,raw_value=READING",
        "--tags",
        "db:names",
        *jdbc,
    ]
    export_args = [
        "--log",
        tmp_path / "log",
        "--export-type",
        "csv",
        "--out",
        archive_dir,
    ]
    run("range-export", *input_args, *export_args, *PERIOD_ARGS)
    assert "exported" in capsys.readouterr().out
    run("backfill", *input_args, *export_args)
    assert "ExportData_20240101000000.csv" in read_folder_contents(archive_dir)

    output_args = [
        "--out",
        tmp_path / "a.csv",
        "--normalized-out",
        tmp_path / "b.csv",
        "--single-file",
    ]
    run("filter", "--archive", archive_dir, *PERIOD_ARGS, "--tag", "a", *output_args)
    assert (tmp_path / "b.csv").read_text().splitlines() == [
        "timestamp,value,tag",
        "2024-01-01 00:00:00.000,0.0,a",
        "2024-01-01 00:02:00.000,1.0,a",
    ]
    run("compact", "--archive", archive_dir, "--out", tmp_path / "days")
    assert list(read_folder_contents(tmp_path / "days")) == [
        "ExportData_20240101000000_20240102000000.csv"
    ]


def test_extract(jdbc, tmp_path):
    config_path = tmp_path / "extracts.toml"
    config_path.write_text(
        '[tags]\nquery = "SELECT tag FROM names"\norder_by = ["TAG"]\n'
    )
    output_args = ["--run-date", "2024-06-09", "--out", tmp_path / "out"]
    run("extract", "--extracts", config_path, *jdbc, *output_args)
    assert read_folder_contents(tmp_path / "out") == {"090624_tags_1.csv": b"TAG\na\n"}
    with pytest.raises(SystemExit, match="--jdbc-url"):
        run("extract", "--extracts", config_path, "--out", tmp_path / "out")


@pytest.mark.usefixtures("spark")
def test_merge_workbooks(tmp_path):
    workbook_path = tmp_path / "plant.xlsx"
    with workbook_path.open("wb") as file:
        xlsx.write_workbook(file, [("Kiln", [(1, ["use", "kind"]), (2, ["1", "FAN"])])])
    merge_args = [
        "--lookup-sheet=Kiln",
        "--lookup-key=kind",
        "--flag-column=use",
        "--key-column=kind",
    ]
    run(
        "merge-workbooks",
        "--workbooks",
        workbook_path,
        "--lookup",
        workbook_path,
        *merge_args,
        "--out",
        tmp_path / "out",
    )
    assert list(read_folder_contents(tmp_path / "out/plant")) == ["Kiln.xlsx"]


def test_plan(spark, data_root, tmp_path):
    run(
        "plan",
        "tag_batch_lists",
        "--data",
        f"{data_root}/sf0.001",
        "--out",
        tmp_path / "result",
    )
    assert spark.read.parquet(f"{tmp_path}/result").count() == 1
