"""Check physical plans for predicate pushdown, column pruning and minimal shuffles."""

import re

import pytest

from tagflow.plans import exports, history, plant, readings, selections
from tagflow.session import settings
from tests.helpers import get_query_plan


@pytest.fixture
def plan(spark, data_root):
    def explain(build):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            return get_query_plan(build(spark, f"{data_root}/sf0.001"))

    return explain


def find_shuffles(plan_text):
    return re.findall(r"\bExchange (\w+)", plan_text)


def test_change_detection_and_file_ordering_share_one_shuffle(plan):
    def build_changes(spark, data_dir):
        return exports.listed_history(spark, data_dir).changes(
            plant.HOURS, [*range(9), 100]
        )

    plan_text = plan(build_changes)
    assert find_shuffles(plan_text) == ["rangepartitioning"]
    assert plan_text.count("Sort [") == 1
    assert re.search(r"PushedFilters: \[.*Or\(And\(GreaterThanOrEqual\(ts,", plan_text)


@pytest.mark.parametrize(
    "build",
    [
        readings.normalize_flagged_tags,
        readings.compare_series,
        selections.filter_tags,
        selections.join_tag_dictionary,
        selections.join_children,
    ],
)
def test_join_with_small_table_does_not_shuffle_large_table(plan, build):
    assert find_shuffles(plan(build)) == []


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    assert "StringStartsWith(sample_id,S)" in plan(selections.filter_prefix)
    assert "ReadSchema: struct<tag:string,num_value:double>" in plan(
        readings.tag_min_max
    )


@pytest.mark.parametrize(
    "build", [history.resample_hold, readings.resample_linear, readings.chart_envelope]
)
def test_per_tag_window_runs_on_pre_aggregated_rows(plan, build):
    plan_text = plan(build)
    assert "partial_" in plan_text.split("Window [")[-1]
    assert "SinglePartition" not in plan_text
