"""Test streaming jobs by stopping them after each input batch and replaying a completed batch."""

import csv
import os
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tagflow import schemas
from tagflow.functions.times import HOUR
from tagflow.session import ROWS_PER_TASK_KEY, settings
from tagflow.sinks.snapshots import SnapshotTable
from tagflow.streaming.history import (
    ChangeFilter,
    HistoryExport,
    LatestValues,
    TagSessions,
    WindowStats,
)
from tagflow.streaming.lab import ResultMatcher, count_dropped_late_rows
from tagflow.streaming.runner import is_batch_pending, read_parquet_stream
from tests.helpers import assert_rows_equal, at, nulls_first, table, get_file_versions

MINUTES_PER_DAY = 1440


def generate_incoming_rows():
    rng, rows = random.Random(1), []
    for _ in range(150):
        stored_minute = 10 * rng.randrange(30)
        delay = rng.choice([0, 0, 0, 10, 20, 25, 3 * MINUTES_PER_DAY, -20])
        value = rng.choice(["1", "1", "1", "2", "ON", None])
        row = (rng.choice("aaab"), at(stored_minute - delay), value, at(stored_minute))
        rows += [row] * rng.choice([1, 1, 2])
    return sorted(rows, key=lambda row: nulls_first((row[3], row[1], row[2])))


INCOMING_ROWS = generate_incoming_rows()
INCOMING_BATCHES = (INCOMING_ROWS[:101], INCOMING_ROWS[101:])


def delete_last_commit(job_path):
    """Delete the last checkpoint commit to simulate a crash after a batch wrote its output."""
    commits_dir = job_path / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, tmp_path):
    def run_batches(job, *batches):
        for rows in batches:
            table(spark, schemas.TAG_HISTORY, rows).write.mode("append").parquet(
                f"{tmp_path}/in"
            )
            job.run(read_parquet_stream(spark, f"{tmp_path}/in", schemas.TAG_HISTORY))
            delete_last_commit(tmp_path)
        return job

    return run_batches


def test_export_writes_rows_exactly_once_and_never_modifies_files(
    spark, feed, tmp_path
):
    out_dir = tmp_path / "out"
    job = feed(
        HistoryExport(spark, str(tmp_path), ["a"], str(out_dir)), INCOMING_BATCHES[0]
    )
    first_files = get_file_versions(out_dir)
    assert "ExportData_20240101000000_20240101010000.csv" in first_files
    feed(job, INCOMING_BATCHES[1])
    all_files = get_file_versions(out_dir)
    job.run(read_parquet_stream(spark, f"{tmp_path}/in", schemas.TAG_HISTORY))
    assert first_files.items() < all_files.items() == get_file_versions(out_dir).items()
    assert any(name.startswith("ExportData_late1_") for name in all_files)

    lines = [
        line for path in out_dir.iterdir() for line in path.read_text().splitlines()
    ]
    records = map(tuple, csv.reader(lines))
    formatted = {"1": "1.0", "2": "2.0"}
    expected = [
        (f"{ts}.000", formatted.get(value, ""), tag)
        for tag, ts, value, _ in INCOMING_ROWS
        if tag == "a"
    ]
    assert Counter(records) == Counter(expected)


@pytest.mark.usefixtures("slice_small_keys")
def test_change_filter_matches_row_by_row_reference(spark, feed, tmp_path):
    latest_by_tag, expected = {}, []
    for row in INCOMING_ROWS:
        tag, ts, value, _ = row
        if tag in latest_by_tag and latest_by_tag[tag][0] > ts:
            expected.append((*row, True))
            continue
        if tag not in latest_by_tag or latest_by_tag[tag][1] != value:
            expected.append((*row, False))
        latest_by_tag[tag] = ts, value
    batches = (
        INCOMING_ROWS[start:end] for start, end in pairwise([0, 1, 40, 47, 101, None])
    )
    assert_rows_equal(
        feed(ChangeFilter(spark, str(tmp_path)), *batches).table.read(), expected
    )


def test_file_with_old_mtime_arriving_after_restart_is_processed_once(
    spark, feed, tmp_path
):
    job = feed(LatestValues(spark, str(tmp_path)), [("a", at(1), "1", at(1))])
    existing_files = set(tmp_path.glob("in/*.parquet"))
    restored_df = table(spark, schemas.TAG_HISTORY, [("b", at(2), "1", at(2))])
    restored_df.write.mode("append").parquet(f"{tmp_path}/in")
    for path in set(tmp_path.glob("in/*.parquet")) - existing_files:
        os.utime(path, (1e9, 1e9))
    assert_rows_equal(
        feed(job, [], []).table.read().select("tag", "rows_seen"), [("a", 1), ("b", 1)]
    )


def test_latest_value_is_updated_by_correction_but_not_by_older_row(
    spark, feed, tmp_path
):
    first_batch = [
        ("a", at(5), "1", at(5)),
        ("b", at(5), "1", at(5)),
        ("c", at(5), "1", at(5)),
    ]
    second_batch = [("a", at(4), "older", at(9)), ("b", at(5), None, at(9))]
    assert_rows_equal(
        feed(
            LatestValues(spark, str(tmp_path)), first_batch, second_batch
        ).table.read(),
        [
            ("a", at(5), "1", at(5), 2),
            ("b", at(5), None, at(9), 2),
            ("c", at(5), "1", at(5), 1),
        ],
    )


def test_late_rows_are_counted_but_excluded_from_closed_window_stats(
    spark, feed, tmp_path
):
    on_time = defaultdict(list)
    late = defaultdict(list)
    for row in INCOMING_ROWS:
        start = row[1].replace(minute=row[1].minute // 10 * 10)
        (late if row[3] > start + timedelta(minutes=20) else on_time)[
            row[0], start
        ].append(row)
    expected = []
    for key in {*on_time, *late}:
        values = [float(row[2]) for row in on_time[key] if row[2] in ("1", "2")] or [
            None
        ]
        expected.append(
            (*key, len(on_time[key]), len(late[key]), min(values), max(values))
        )
    job = feed(WindowStats(spark, str(tmp_path)), *INCOMING_BATCHES)
    assert_rows_equal(job.table.read(), expected)
    assert_rows_equal(job.late.read(), [row for rows in late.values() for row in rows])


def test_merge_limits_rows_per_task_for_new_and_existing_windows(spark, feed, tmp_path):
    large_batch = [(f"t{n}", at(1), "1", at(1)) for n in range(3000)]
    job = WindowStats(spark, str(tmp_path))
    with settings(
        spark, {"spark.sql.shuffle.partitions": "2", ROWS_PER_TASK_KEY: "250"}
    ):
        for rows in (large_batch, [("t0", at(2), "2", at(2))]):
            task_counts_df = (
                feed(job, rows).table.read().groupBy("_metadata.file_path").count()
            )
            assert task_counts_df.agg(F.max("count")).head()[0] < 2 * 250
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
    unchanged_rows = [(tag, at(0), 1, 0, 1.0, 1.0) for tag, *_ in large_batch[1:]]
    assert_rows_equal(
        job.table.read(), [("t0", at(0), 2, 0, 1.0, 2.0), *unchanged_rows]
    )


def test_late_row_merges_sessions_ending_on_different_days(spark, feed, tmp_path):
    on_time = [0, *range(120, 3 * MINUTES_PER_DAY + 1, 60), 9 * MINUTES_PER_DAY]
    first, second = (
        [("a", at(m), None, at(0)) for m in minutes] for minutes in (on_time, [60, 60])
    )
    assert_rows_equal(
        feed(TagSessions(spark, str(tmp_path)), first, second).with_pauses(),
        [
            ("a", at(0), at(3 * MINUTES_PER_DAY), len(on_time) + 1, None),
            (
                "a",
                at(9 * MINUTES_PER_DAY),
                at(9 * MINUTES_PER_DAY),
                1,
                6 * MINUTES_PER_DAY * 60,
            ),
        ],
    )


def test_results_join_to_samples_regardless_of_arrival_order(spark, tmp_path):
    input_schemas = {
        "samples": "sample_id string, created timestamp",
        "items": (
            "item_id bigint, sample_id string, created timestamp, param string, num_value double"
        ),
    }
    matcher = ResultMatcher(spark, str(tmp_path), within=HOUR, salts=3)

    def run_matcher(**batches):
        for name, rows in batches.items():
            table(spark, input_schemas[name], rows).write.mode("append").parquet(
                f"{tmp_path}/{name}"
            )
        streams = (
            read_parquet_stream(spark, f"{tmp_path}/{name}", input_schemas[name])
            for name in input_schemas
        )
        return matcher.run(*streams)

    def make_items(*entries):
        return [
            (minute, sample_id, at(minute), "ash", 1.0) for sample_id, minute in entries
        ]

    run_matcher(
        samples=[("A", at(0)), ("none", datetime(1970, 1, 1)), ("timeless", None)],
        items=make_items(("A", -1), ("A", 0), ("A", 60), ("none", 61), ("B", 510)),
    )
    run_matcher(
        samples=[("B", at(500)), ("last", at(900))], items=make_items(("B", 520))
    )
    assert matcher.table.read().where("item_id IS NULL").count() == 1
    delete_last_commit(tmp_path)
    matcher.advance_clock()
    run_matcher()
    assert_rows_equal(
        matcher.table.read().select("sample_id", "item_id"),
        [("A", 0), ("A", 60), ("B", 510), ("B", 520), ("none", None), ("last", None)],
    )
    assert count_dropped_late_rows(run_matcher(items=make_items(("A", 5)))) == 1


def test_job_stays_active_with_trigger_interval(spark, tmp_path):
    job = WindowStats(spark, str(tmp_path))
    table(spark, schemas.TAG_HISTORY, INCOMING_ROWS[:1]).write.parquet(f"{tmp_path}/in")
    query = job.run(
        read_parquet_stream(spark, f"{tmp_path}/in", schemas.TAG_HISTORY),
        timedelta(seconds=0.2),
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert job.table.read().count() == 1


def test_rejects_table_written_from_another_checkpoint(spark, tmp_path):
    snapshot_table = SnapshotTable(spark, str(tmp_path), "id bigint")
    snapshot_table.append(spark.range(1), progress=5)
    with pytest.raises(RuntimeError, match="another checkpoint"):
        is_batch_pending(snapshot_table, 0)
