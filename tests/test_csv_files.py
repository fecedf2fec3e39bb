import csv
import io
import math
import random
from datetime import date, timedelta
from decimal import Decimal
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tagflow.functions.text import csv_record
from tagflow.functions.times import TEN_MINUTES
from tagflow.operators.numbering import nulls_last
from tagflow.operators.windows import WindowGrid
from tagflow.session import settings
from tagflow.sinks import csv_files, named_files
from tagflow.sinks.named_files import TextFormat, write_named_files
from tagflow.sources.csv_files import (
    number_records,
    read_chunked_csv,
    read_csv,
    read_numbered_csv,
)
from tagflow.storage import Folder
from tests.helpers import (
    EDGE_CASE_STRINGS,
    assert_rows_equal,
    at,
    read_folder_contents,
    collect_rows,
    table,
)

RUN_DATE = date(2024, 6, 9)


def generate_random_strings():
    rng, alphabet = random.Random(1), '",\r\n \\#a\t\ufeffø'
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(300)]


def write_lines(df, folder, line=None, **options):
    return write_named_files(
        df,
        str(folder),
        key="name",
        file_name=col("name"),
        line=col("id").cast("string") if line is None else line,
        order_by=["id"],
        **options,
    )


def write_chunks(df, folder, **options):
    sort_order = nulls_last(*df.columns)
    return csv_files.write_chunked_csv(
        df, sort_order, str(folder), "items", RUN_DATE, **options
    )


def test_skewed_file_is_written_by_multiple_tasks_and_concatenated_in_order(
    spark, tmp_path
):
    df = spark.range(5000).withColumn(
        "name", when(col("id") < 4990, "big").otherwise("small")
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        manifest_df = write_lines(
            df, tmp_path, text_format=TextFormat(preamble=["top"])
        )
    assert_rows_equal(
        manifest_df.select("file_name", "row_count"), [("big", 4990), ("small", 10)]
    )
    assert read_folder_contents(tmp_path)["big"].decode().split() == [
        "top",
        *map(str, range(4990)),
    ]


def test_failed_write_leaves_folder_unchanged(spark, tmp_path):
    (tmp_path / "a").write_text("earlier")
    df = spark.range(100).withColumn("name", when(col("id") < 50, "a").otherwise("b"))
    line = when(col("id") == 99, raise_error(lit("made-up failure"))).otherwise("x")
    with pytest.raises(Exception, match="made-up failure"):
        write_lines(df, tmp_path, line)
    assert read_folder_contents(tmp_path) == {"a": b"earlier"}


@pytest.mark.parametrize(
    "lines", [[["1", "2"]], [["1"], ["2"]]], ids=["one piece", "two pieces"]
)
def test_task_retries_do_not_duplicate_lines(spark, tmp_path, lines):
    target = Folder.at(spark, str(tmp_path))
    with target.staging() as staging, patch.object(
        named_files, "TaskContext"
    ) as mock_context:
        mock_context.get().partitionId.return_value = 0
        writer, part_files = (
            named_files._PartFileWriter(staging, target, TextFormat()),
            [],
        )
        for task_lines in lines:
            batch = pa.record_batch(
                {"key": ["a"] * len(task_lines), "line": task_lines}
            )
            _first_result, [retry_result] = (
                list(writer.write_pieces([batch])) for _attempt in range(2)
            )
            part_files += retry_result.to_pylist()
        for _attempt in range(2):
            list(
                writer.publish(
                    [pa.record_batch({"file_name": ["a"], "pieces": [part_files]})]
                )
            )
    assert read_folder_contents(tmp_path) == {"a": b"1\n2\n"}


def test_writes_timestamps_in_custom_format(spark, tmp_path):
    df = table(spark, "n int, ts timestamp", [(1, at(5)), (2, None)])
    write_chunks(df, tmp_path, text_format=TextFormat(time_format="MMM d, yyyy"))
    assert read_folder_contents(tmp_path) == {
        "090624_items_1.csv": b'n,ts\n1,"Jan 1, 2024"\n2,\n'
    }


def test_rejects_path_traversal_in_file_name(spark, tmp_path):
    with pytest.raises(Exception, match="points outside"):
        write_lines(
            spark.range(1).withColumn("name", lit("../escaped")), tmp_path / "out"
        )
    assert not (tmp_path / "escaped").exists()


def test_records_are_numbered_across_file_splits(spark, tmp_path):
    for name in ("a b+%20.txt", "c.txt"):
        (tmp_path / name).write_text("".join(f"{number}\n" for number in range(1, 400)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        lines_df = spark.read.text(str(tmp_path)).select(
            col("_metadata.file_name"), "value"
        )
        numbered_rows = collect_rows(number_records(lines_df))
    assert len(numbered_rows) == 798
    assert all(str(row_no) == value for _, row_no, value in numbered_rows)
    file_names_df = (
        read_csv(spark, str(tmp_path), "n int").select("file_name").distinct()
    )
    assert_rows_equal(file_names_df, [("a b+%20.txt",), ("c.txt",)])


@pytest.mark.usefixtures("slice_small_keys")
def test_multiline_records_are_reassembled_across_file_splits(spark, tmp_path):
    rows = list(
        enumerate(
            [*EDGE_CASE_STRINGS, "\n\n", '"\n' * 300, *generate_random_strings()],
            start=1,
        )
    )
    df = table(spark, "id int, note string", rows).withColumn("name", lit("a.csv"))
    write_lines(df, tmp_path, csv_record(df, ["id", "note"]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        loaded_df = read_numbered_csv(spark, str(tmp_path), "id int, note string")
    assert_rows_equal(
        loaded_df, [("a.csv", number, number, text) for number, text in rows]
    )


@pytest.mark.parametrize(
    ("count", "expected"),
    [(0, []), (2, ["id\n0\n1\n"]), (5, ["id\n0\n1\n", "2\n3\n", "4\n"])],
)
def test_only_first_chunk_has_header(spark, tmp_path, count, expected):
    write_chunks(spark.range(count), tmp_path, chunk_size=2)
    expected_files = {
        f"090624_items_{n}.csv": text.encode()
        for n, text in enumerate(expected, start=1)
    }
    assert read_folder_contents(tmp_path) == expected_files


@pytest.mark.parametrize("line_sep", ["\n", "\r\n"])
def test_chunked_csv_round_trips_arbitrary_text(spark, tmp_path, line_sep):
    rows = [
        (text, index)
        for index, text in enumerate([*EDGE_CASE_STRINGS, *generate_random_strings()])
    ]
    schema = '`note, "free"` string, `a.b` int'
    df = table(spark, schema, [*rows, (None, None)])
    write_chunks(df, tmp_path, chunk_size=7, text_format=TextFormat(line_sep=line_sep))

    loaded_df = read_chunked_csv(
        spark, str(tmp_path), "items", RUN_DATE, schema, line_sep
    )
    ordered_rows = [
        row[3:] for row in collect_rows(loaded_df.orderBy("chunk_no", "row_no"))
    ]
    assert ordered_rows == [*sorted(rows), (None, None)]
    first_chunk = read_folder_contents(tmp_path)["090624_items_1.csv"].decode()
    expected = [
        ['note, "free"', "a.b"],
        *([text, str(index)] for text, index in sorted(rows)[:7]),
    ]
    assert list(csv.reader(io.StringIO(first_chunk, newline=""))) == expected


def test_chunked_csv_round_trips_typed_values(spark, tmp_path):
    schema = (
        "id bigint, ts timestamp, day date, x double, grams decimal(10,2), ok boolean"
    )
    rows = [
        (
            2**63 - 1,
            at(0) + timedelta(microseconds=7),
            None,
            0.1 + 0.2,
            Decimal("1.10"),
            True,
        ),
        (1, None, date(1999, 12, 31), None, None, None),
        (-1, at(5), None, -math.inf, None, False),
        (0, None, None, 1e21, Decimal("0.00"), None),
    ]
    write_chunks(table(spark, schema, rows), tmp_path)
    loaded_df = read_chunked_csv(spark, str(tmp_path), "items", RUN_DATE, schema)
    assert_rows_equal(loaded_df.drop("file_name", "chunk_no", "row_no"), rows)


def test_single_column_null_row_is_not_dropped_as_blank_line(spark, tmp_path):
    write_chunks(table(spark, "note string", [("a",), (None,)]), tmp_path)
    loaded_df = read_chunked_csv(spark, str(tmp_path), "items", RUN_DATE, "note string")
    assert_rows_equal(loaded_df.select("note"), [("a",), (None,)])


def test_stale_chunks_from_previous_run_are_moved_to_superseded_folder(spark, tmp_path):
    write_chunks(spark.range(5), tmp_path, chunk_size=2)
    (tmp_path / "090624_items_old_3.csv").write_text("another extract")
    write_chunks(spark.range(3), tmp_path, chunk_size=2)
    assert sorted(path.name for path in tmp_path.glob("*.csv")) == [
        "090624_items_1.csv",
        "090624_items_2.csv",
        "090624_items_old_3.csv",
    ]
    assert [path.read_text() for path in tmp_path.glob("_superseded/*/*")] == ["4\n"]
    assert (
        read_chunked_csv(spark, str(tmp_path), "items", RUN_DATE, "id bigint").count()
        == 3
    )


def test_read_fails_on_header_mismatch_or_missing_chunk(spark, tmp_path):
    (tmp_path / "090624_items_1.csv").write_text("id\n0\n")
    with pytest.raises(ValueError, match="has the columns"):
        read_chunked_csv(spark, str(tmp_path), "items", RUN_DATE, "other bigint")
    (tmp_path / "090624_items_3.csv").write_text("2\n")
    with pytest.raises(FileNotFoundError, match=r"\[2\]"):
        read_chunked_csv(spark, str(tmp_path), "items", RUN_DATE, "id bigint")


def test_csv_with_header_round_trips_as_folder_and_single_file(spark, tmp_path):
    rows = list(enumerate(EDGE_CASE_STRINGS))
    df = table(spark, "n int, note string", rows)
    csv_files.write_csv(df, f"{tmp_path}/parts")
    csv_files.write_single_csv(df, f"{tmp_path}/one.csv", ["n"])
    csv_files.write_single_csv(df.limit(0), f"{tmp_path}/none.csv", ["n"])
    for name in ("parts", "one.csv"):
        loaded_df = read_csv(spark, f"{tmp_path}/{name}", df.schema, header=True)
        assert_rows_equal(loaded_df.drop("file_name"), rows)
    assert (tmp_path / "none.csv").read_text() == "n,note\n"


def test_rejects_bom_encoding_and_colliding_file_names(spark, tmp_path):
    with pytest.raises(ValueError, match="byte order mark"):
        TextFormat("utf-16")
    grid = WindowGrid(at(0), at(10.001), TEN_MINUTES)
    with pytest.raises(ValueError, match="share a file name"):
        csv_files.write_end_stamped_csv(
            spark.range(1), grid, str(tmp_path), ["id"], ["id"]
        )
