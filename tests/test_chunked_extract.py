from datetime import date, datetime
from unittest.mock import patch

import pytest

from tagflow import schemas
from tagflow.jobs.chunked_extract import (
    Department,
    Extract,
    SourceQuery,
    run_chunked_extract,
    run_incremental_extract,
    reload_chunks,
)
from tagflow.sinks.snapshots import SnapshotTable
from tests.helpers import (
    assert_rows_equal,
    at,
    read_folder_contents,
    create_in_memory_database,
    table,
    get_file_versions,
)

RUN_DATE = date(2024, 6, 9)


def test_links_are_sorted_by_parent_timestamp_without_writing_it(spark, tmp_path):
    samples_df = table(
        spark,
        "sample_id string, department string, created timestamp",
        [
            ("S1", "Lab", None),
            ("S2", "Lab", at(9)),
            ("s3", "Lab", at(1)),
            ("S4", "Lab ", at(1)),
        ],
    )
    parent_ids = ["S1", "S2", "S2", "s3", "S4", None]
    links_df = table(
        spark,
        schemas.LAB_CHILDREN,
        [(n, p, "c", None) for n, p in enumerate(parent_ids)],
    )
    extracts = [
        Department("Lab").children(links_df, samples_df),
        Department("Nobody").samples(samples_df),
    ]
    manifest_df = run_chunked_extract(
        spark, extracts, str(tmp_path), run_date=RUN_DATE, chunk_size=2
    )
    assert read_folder_contents(tmp_path) == {
        "090624_lab_children_1.csv": b"link_id,sample_id,child_sample_id,grams\n1,S2,c,\n2,S2,c,\n",
        "090624_lab_children_2.csv": b"0,S1,c,\n",
    }
    assert_rows_equal(
        manifest_df.drop("file_name", "extract_name"),
        [(1, True, 2, at(9), at(9)), (2, False, 1, None, None)],
    )


def test_query_extract_uses_query_columns_and_round_trips(spark, tmp_path):
    database = create_in_memory_database(
        spark, {"results (n INT, note VARCHAR(9))": [(2, "b"), (1, "a")]}
    )
    query = SourceQuery(
        database, 'SELECT n AS "id", note AS "Free text" FROM results', "id"
    )
    run_chunked_extract(
        spark, [Extract("results", query, ["id"])], f"{tmp_path}/out", run_date=RUN_DATE
    )
    assert read_folder_contents(tmp_path / "out") == {
        "090624_results_1.csv": b"id,Free text\n1,a\n2,b\n"
    }
    schema = "id int, `Free text` string"
    loaded_df = reload_chunks(
        spark, f"{tmp_path}/out", "results", RUN_DATE, schema, f"{tmp_path}/t"
    )
    assert_rows_equal(loaded_df, [(1, 1, "a"), (1, 2, "b")])


def test_rejects_duplicate_extract_names(spark, tmp_path):
    with pytest.raises(ValueError, match="different names"):
        run_chunked_extract(
            spark, [Extract("x", spark.range(1), ["id"])] * 2, str(tmp_path)
        )


def test_incremental_extract_writes_only_new_rows_including_backdated_ones(
    spark, tmp_path
):
    def run_extract(day, *rows):
        extract = Extract(
            "items",
            table(spark, "id int, created timestamp", rows),
            ["id"],
            ["created"],
        )
        paths = (f"{tmp_path}/out", f"{tmp_path}/progress")
        return run_incremental_extract(
            spark, extract, "id", "created", *paths, run_date=date(2024, 1, day)
        )

    initial_rows = [(1, at(0)), (2, None), (3, datetime(2024, 1, 2))]
    with patch.object(SnapshotTable, "append", side_effect=OSError), pytest.raises(
        OSError
    ):
        run_extract(2, *initial_rows)
    assert run_extract(2, *initial_rows) == 1
    versions_before = get_file_versions(tmp_path / "out")
    assert run_extract(2, *initial_rows, (4, at(1))) == 0
    assert get_file_versions(tmp_path / "out") == versions_before
    assert run_extract(3, *initial_rows, (4, at(1))) == 1
    assert run_extract(4, *initial_rows, (4, at(1))) == 0
    assert read_folder_contents(tmp_path / "out") == {
        "020124_items_1.csv": b"id\n1\n2\n",
        "030124_items_1.csv": b"id\n3\n4\n",
    }
