from unittest.mock import Mock

import pytest
from pyspark.sql.functions import count

from tagflow.session import (
    CHECKPOINT_DIR_KEY,
    checkpoint_with_metrics,
    configure,
    settings,
    get_shared_folder,
    estimate_task_count,
    new_work_folder,
)
from tagflow.storage import Folder


def create_cluster_session(conf):
    spark = Mock(conf=conf)
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_DIR_KEY) in new_work_folder(spark, "x")
    assert new_work_folder(spark, "x") != new_work_folder(spark, "x")


def test_cluster_session_requires_configured_checkpoint_dir():
    spark = create_cluster_session({CHECKPOINT_DIR_KEY: "hdfs:///shared"})
    get_shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(create_cluster_session({}))


def test_configure_overrides_only_time_zone_in_user_conf(spark):
    user_conf = {
        "spark.sql.session.timeZone": "Europe/Oslo",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, user_conf):
        configure(spark)
        assert [spark.conf.get(key) for key in user_conf] == ["UTC", "3"]


@pytest.mark.parametrize(
    ("rows", "tasks"), [(0, None), (6e6, None), (7e6, 200), (1e9, 2000)]
)
def test_task_count_scales_with_rows_and_is_at_least_shuffle_partitions(rows, tasks):
    spark = create_cluster_session({"spark.sql.shuffle.partitions": "200"})
    spark.sparkContext.defaultParallelism = 12
    assert estimate_task_count(spark, rows) == tasks


def test_path_and_uri_resolve_to_same_folder(spark, tmp_path):
    path = tmp_path / "with space, ø and %20"
    assert Folder.at(spark, str(path)) == Folder.at(spark, f"file:{path}")
    assert Folder.at(spark, str(path)).path == str(path)


@pytest.mark.parametrize(
    ("condition", "rows"), [("id < 7", 7), ("hash(id) = 0", 0), ("false", 0)]
)
def test_checkpoint_reports_metrics_even_if_plan_is_optimized_to_empty(
    spark, condition, rows
):
    joined_df = spark.range(20).where(condition).distinct().join(spark.range(30), "id")
    checkpointed_df, metrics = checkpoint_with_metrics(joined_df, rows=count("*"))
    assert metrics.rows == checkpointed_df.count() == rows
