import pytest
from pyspark.sql.functions import col, floor, lit, rand, when

from tagflow import schemas
from tagflow.operators import filters, joins
from tagflow.session import settings
from tests.helpers import assert_rows_equal, get_query_plan, table

TAG_DICTIONARY = [
    ("a", 'SOURCE("x/a")', 1),
    ("a", 'SOURCE("x/alias")  ', 1),
    ("b", 'SOURCE("x/b")', 0),
    ("c", None, 1),
    ("d", 'SOURCE("")', 1),
    ("e", "A+B", 1),
    (None, 'SOURCE("x/none")', 1),
]


@pytest.fixture
def hot_history(spark):
    skewed_tag = when(rand(1) < 0.5, "hot").otherwise(
        floor(rand(2) * 50).cast("string")
    )
    return spark.range(0, 40_000, 1, 16).select("id", skewed_tag.alias("tag"))


def test_table_within_broadcast_limit_uses_broadcast_join(hot_history):
    counts_df = joins.broadcast_if_small(hot_history.groupBy("tag").count())
    plan = get_query_plan(hot_history.join(counts_df, "tag"))
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan


def test_table_over_broadcast_limit_uses_skew_aware_shuffle_join(spark, hot_history):
    low_threshold_conf = {
        joins.BROADCAST_LIMIT_KEY: "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with settings(spark, low_threshold_conf):
        counts_df = joins.broadcast_if_small(hot_history.groupBy("tag").count())
        joined_df = hot_history.join(counts_df, "tag")
        plan = get_query_plan(joined_df, executed=True)
        assert joined_df.count() == 40_000
    assert "Broadcast" not in plan
    assert "skew=true" in plan


def test_dictionary_join_fans_out_and_rejects_invalid_formulas(spark):
    dictionary_df = table(spark, schemas.TAG_DICTIONARY, TAG_DICTIONARY)
    readings_df = table(spark, "tag string", [(tag,) for tag in "abcdeA"])
    named_rows = [("a", "x\\a"), ("a", "x\\alias")]
    assert_rows_equal(
        joins.join_tag_dictionary(readings_df, dictionary_df),
        [*named_rows, ("c", None), ("d", None)],
    )
    assert_rows_equal(
        joins.join_tag_dictionary(readings_df, dictionary_df, require_name=True),
        named_rows,
    )
    assert_rows_equal(joins.split_dictionary(dictionary_df)[1], [("e", "A+B", 1)])


def test_repeated_tag_duplicates_rows_in_join_but_not_in_filter(spark):
    history_df = table(spark, "n int, tag string", [(1, "a"), (2, "a "), (3, "A")])
    tags_df = table(spark, "tag string", [("a",), ("a",), (None,)])
    assert_rows_equal(joins.join_tag_list(history_df, tags_df), [(1, "a"), (1, "a")])
    for tags in (tags_df, ["a", "a"], "a"):
        assert_rows_equal(filters.filter_tags(history_df, tags), [(1, "a")])
    assert filters.filter_tags(history_df, []).isEmpty()


def test_join_children_returns_child_and_selected_parent_columns(spark):
    children_df = table(
        spark, "owner string, n int", [("p", 1), ("p", 2), ("q", 3), (None, 4)]
    )
    parents_df = table(spark, "id string, n int", [("p", 9), (None, 8)])
    joined_df = joins.join_children(
        children_df, parents_df, "owner", "id", parent_n="n"
    )
    assert joined_df.columns == ["owner", "n", "parent_n"]
    assert_rows_equal(joined_df, [("p", 1, 9), ("p", 2, 9)])


def test_lookup_join_is_null_safe_and_suffixes_overlapping_columns(spark):
    blocks_df = table(
        spark,
        "name string, `Block type` string",
        [("p", "PUMP"), ("x", "?"), ("n", None)],
    )
    lookup_df = table(
        spark,
        "`Type.:` string, name string",
        [("PUMP", "a"), ("PUMP", "b"), (None, "c")],
    )
    joined_df = joins.join_lookup(blocks_df, lookup_df, "Block type", "Type.:")
    assert joined_df.columns == ["name_x", "Block type", "Type.:", "name_y"]
    assert_rows_equal(
        joined_df,
        [
            ("p", "PUMP", "PUMP", "a"),
            ("p", "PUMP", "PUMP", "b"),
            ("n", None, None, "c"),
        ],
    )


def test_filter_and_update_support_special_characters_in_column_names(spark):
    df = table(spark, "`Use flag?` int, `a.b` int", [(1, 10), (2, 20), (None, 30)])
    assert_rows_equal(filters.filter_flag(df, "Use flag?"), [(1, 10)])
    updated_df = filters.update_where(df, col("Use flag?") == 2, "a.b", lit(0))
    assert_rows_equal(updated_df, [(1, 10), (2, 0), (None, 30)])
