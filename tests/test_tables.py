from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, input_file_name, lit, raise_error, when

from tagflow import schemas
from tagflow.jobs.tables import refresh_staging_table, write_sorted_history
from tagflow.jobs.upserts import (
    CurrentHistory,
    LatestResults,
    split_daily_loads,
    filter_keyed_results,
    merge_loads,
)
from tagflow.session import settings
from tagflow.sinks.csv_files import write_csv
from tagflow.sinks.snapshots import SnapshotTable
from tagflow.sinks.tables import overwrite_table, read_latest_version
from tagflow.storage import Folder
from tests.helpers import assert_rows_equal, at, collect_rows, table

MINUTES_PER_DAY = 1440
HISTORY = [
    ("a", at(0), "first", at(1)),
    ("a", at(0), None, at(MINUTES_PER_DAY)),
    ("b", at(0), "x", at(1)),
    ("b", at(0), "y", at(1)),
    ("b", at(0), None, at(1)),
    ("a", at(2 * MINUTES_PER_DAY), "new", at(2 * MINUTES_PER_DAY)),
]
EXPECTED_CURRENT_ROWS = [
    ("a", at(0), None, at(MINUTES_PER_DAY), at(1)),
    ("b", at(0), "y", at(1), at(1)),
    (
        "a",
        at(2 * MINUTES_PER_DAY),
        "new",
        at(2 * MINUTES_PER_DAY),
        at(2 * MINUTES_PER_DAY),
    ),
]


@pytest.fixture(scope="module")
def loads(spark):
    return split_daily_loads(
        table(spark, schemas.TAG_HISTORY, HISTORY), col("stored_at")
    )


def test_upsert_is_idempotent_and_order_independent(spark, loads, tmp_path):
    current = CurrentHistory(spark, str(tmp_path))
    for day in [*reversed(loads), min(loads)]:
        current.upsert(loads[day])
    assert_rows_equal(current.read(), EXPECTED_CURRENT_ROWS)


def test_merge_resumes_after_restart_and_rewrites_only_affected_days(
    spark, loads, tmp_path
):
    day_1, day_2, day_3 = loads
    merge_loads(
        CurrentHistory(spark, str(tmp_path)), {day_1: loads[day_1], day_2: loads[day_2]}
    )
    resumed = CurrentHistory(spark, str(tmp_path))
    with patch.object(resumed, "upsert") as mock_upsert:
        merge_loads(resumed, loads)
    assert [call.args[1] for call in mock_upsert.call_args_list] == [day_3]

    files_before = set(resumed.read().inputFiles())
    resumed.upsert(loads[day_3], day_3)
    assert files_before < set(resumed.read().inputFiles())
    assert_rows_equal(resumed.read(), EXPECTED_CURRENT_ROWS)


def test_merge_picks_up_backfilled_days_and_days_with_new_rows(spark, loads, tmp_path):
    day_1, day_2, day_3 = loads
    batches = [{day_3: loads[day_3]}, {day_1: loads[day_1].where("tag = 'a'")}, loads]
    for batch in batches:
        merge_loads(CurrentHistory(spark, str(tmp_path)), batch)
    assert_rows_equal(
        CurrentHistory(spark, str(tmp_path)).read(), EXPECTED_CURRENT_ROWS
    )


def test_write_csv_replaces_output_and_archives_old_part_files(spark, tmp_path):
    for value in (1, 2):
        write_csv(spark.range(value, value + 1, numPartitions=1), f"{tmp_path}/out")
    assert [part.read_text() for part in tmp_path.glob("out/*.csv")] == ["id\n2\n"]
    assert [part.read_text() for part in tmp_path.glob("out/_superseded/*/*.csv")] == [
        "id\n1\n"
    ]
    assert (tmp_path / "out/_SUCCESS").exists()


def test_failed_merge_leaves_table_unchanged(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path), "id bigint")
    assert snapshot_table.read().isEmpty()
    snapshot_table.append(spark.range(3), progress=1)

    def inject_failure(df):
        return df.select(
            when(col("id") == 2, raise_error(lit("made-up failure"))).alias("id")
        )

    with pytest.raises(Exception, match="made-up failure"):
        snapshot_table.merge(spark.range(1), inject_failure, progress=2)
    assert_rows_equal(snapshot_table.read(), [(0,), (1,), (2,)])
    assert snapshot_table.progress == 1


def test_merge_rejects_writes_to_unread_partitions(spark, tmp_path):
    snapshot_table = SnapshotTable(
        spark, str(tmp_path), "id bigint", partition=col("id")
    )
    with pytest.raises(ValueError, match="did not read"):
        snapshot_table.merge(spark.range(1), lambda df: df.withColumn("id", lit(7)))


def test_replaced_folders_stay_readable_and_are_listed_as_retired(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path), "id bigint")
    snapshot_table.replace(spark.range(2))
    previous_df = snapshot_table.read()
    snapshot_table.replace(previous_df.select((col("id") + 10).alias("id")))
    assert_rows_equal(previous_df, [(0,), (1,)])
    assert_rows_equal(snapshot_table.read(), [(10,), (11,)])
    [retired_folder] = snapshot_table.retired_folders()
    assert all(Path(retired_folder).name in file for file in previous_df.inputFiles())


@pytest.mark.parametrize("appends", [2, 3])
def test_replace_takes_effect_after_any_number_of_appends(spark, tmp_path, appends):
    snapshot_table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for i in range(appends):
        snapshot_table.append(spark.range(i, i + 1), progress=i)
    snapshot_table.replace(snapshot_table.read().select((col("id") + 10).alias("id")))
    assert_rows_equal(snapshot_table.read(), [(i + 10,) for i in range(appends)])
    assert snapshot_table.progress == appends - 1


def test_retest_supersedes_earlier_result_even_with_null_value(spark, tmp_path):
    items = [
        (1, "S", at(0), "ash", 1.0, "%", None),
        (2, "S", at(5), "ash", None, None, "pending"),
        (3, "S", None, "ash", 3.0, "%", None),
        (4, "S", None, "Ash", 4.0, "%", None),
        (5, None, at(0), "ash", 5.0, "%", None),
    ]
    latest = LatestResults(spark, f"{tmp_path}/table", first_day=at(0))
    latest.upsert(
        filter_keyed_results(table(spark, schemas.LAB_ITEMS, items), str(tmp_path))
    )
    assert_rows_equal(latest.read(), [items[1], items[3]])
    assert_rows_equal(read_latest_version(spark, f"{tmp_path}/quarantine"), [items[4]])


def test_retests_are_appended_and_rewritten_only_by_compaction(spark, tmp_path):
    def make_result(day):
        return (
            day,
            f"S{day % 2}",
            at(day * MINUTES_PER_DAY),
            "ash",
            float(day),
            "%",
            None,
        )

    delta_folders = []
    for day in (3, 0, 5, 1, 4, 5):
        latest = LatestResults(spark, str(tmp_path), first_day=at(0))
        latest.upsert(table(spark, schemas.LAB_ITEMS, [make_result(day)]), day)
        delta_folders.append({Path(file).parent for file in latest.read().inputFiles()})
    assert [len(folders) for folders in delta_folders] == [1, 2, 3, 4, 5, 6]
    assert all(delta_folders[i] < delta_folders[i + 1] for i in range(5))
    assert_rows_equal(latest.read(), [make_result(4), make_result(5)])

    latest.compact()
    assert_rows_equal(
        spark.read.parquet(*latest.read().inputFiles()),
        [make_result(4), make_result(5)],
    )
    assert_rows_equal(latest.read(), [make_result(4), make_result(5)])

    failing_col = raise_error(lit("made-up failure")).cast("string")
    with pytest.raises(Exception, match="made-up failure"):
        latest.upsert(
            table(spark, schemas.LAB_ITEMS, [make_result(6)]).withColumn(
                "remark", failing_col
            )
        )
    assert_rows_equal(latest.read(), [make_result(4), make_result(5)])


def test_overwrite_table_is_atomic_and_preserves_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not Spark's")
    path = f"{tmp_path}/t"
    df = overwrite_table(spark.range(2).withColumn("part", col("id")), path, ["part"])
    df = overwrite_table(df.withColumn("part", col("id") + 1), path, ["part"])
    failing_df = df.withColumn("id", raise_error(lit("made-up failure")).cast("long"))
    with pytest.raises(Exception, match="made-up failure"):
        overwrite_table(failing_df, path, ["part"])
    assert_rows_equal(read_latest_version(spark, path), [(0, 1), (1, 2)])
    assert len(list(tmp_path.glob("t/0000000001-*/part=*/*.parquet"))) == 2
    with patch.object(Folder, "create", side_effect=OSError), pytest.raises(OSError):
        overwrite_table(df.limit(1), path)
    assert_rows_equal(read_latest_version(spark, path), [(0, 1), (1, 2)])

    write_csv(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()
    assert read_latest_version(spark, path).count() == 2


def test_refresh_empties_staging_table_for_day_without_rows(spark, tmp_path):
    history = table(spark, schemas.TAG_HISTORY, HISTORY)
    tags = table(spark, "tag string", [("a",)])
    assert (
        refresh_staging_table(
            history, tags, at(0), at(MINUTES_PER_DAY), f"{tmp_path}/t"
        ).count()
        == 2
    )
    refresh_staging_table(
        history, tags, at(MINUTES_PER_DAY), at(2 * MINUTES_PER_DAY), f"{tmp_path}/t"
    )
    staged_df = read_latest_version(spark, f"{tmp_path}/t")
    assert staged_df.isEmpty()
    assert staged_df.columns == ["ts", "raw_value", "tag"]


def test_sorted_history_files_contain_contiguous_row_ranges(spark, tmp_path):
    history = [(f"t{n * 7 % 5}", at(n * 13 % 40), None, at(0)) for n in range(200)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sorted_df = write_sorted_history(
            table(spark, schemas.TAG_HISTORY, history), f"{tmp_path}/t"
        )
    file_bounds_df = sorted_df.groupBy(input_file_name()).agg(
        F.min("row_no"), F.max("row_no")
    )
    row_ranges = sorted(row[1:] for row in collect_rows(file_bounds_df))
    assert len(row_ranges) > 1
    assert all(curr[0] == prev[1] + 1 for prev, curr in pairwise(row_ranges))
