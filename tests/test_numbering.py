from bisect import bisect_right

import pytest
from pyspark.sql.functions import col, lit, rand, when

from tagflow.operators import numbering
from tagflow.session import settings
from tests.helpers import (
    assert_rows_equal,
    get_max_partition_fraction,
    collect_rows,
    table,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_row_numbers_are_consecutive_across_partitions_with_nulls_last(spark):
    rows = [(None if index < 20 else index * 37 % 50, index) for index in range(300)]
    with settings(spark, NO_COALESCE_CONF):
        df = table(spark, "value int, id int", rows)
        numbered_df = numbering.number_rows(df, numbering.nulls_last("value", "id"))
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row))
    assert collect_rows(numbered_df) == [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, start=1)
    ]
    assert get_max_partition_fraction(numbered_df) < 0.25


@pytest.mark.parametrize("input_partitions", [1, 16])
def test_skewed_sort_key_is_spread_across_partitions(spark, input_partitions):
    half_null_col = when(rand(1) < 0.5, col("id")).alias("value")
    df = spark.range(0, 8000, 1, input_partitions).select(half_null_col)
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = numbering.number_rows(df, ["value"])
    assert get_max_partition_fraction(numbered_df) < 0.25
    assert [row_number for _, row_number in collect_rows(numbered_df)] == list(
        range(1, 8001)
    )


@pytest.mark.parametrize(
    ("tags", "sizes"), [(0, []), (50, [50]), (51, [50, 1]), (120, [50, 50, 20])]
)
def test_only_last_batch_can_be_partial(spark, tags, sizes):
    batches_df = numbering.batch_tags(
        table(spark, "tag string", [(f"t{n}",) for n in range(tags)])
    )
    assert_rows_equal(batches_df.groupBy("batch_no").count(), enumerate(sizes))


def test_sql_in_lists_quote_tags_and_skip_nulls(spark):
    tags_df = table(
        spark,
        "tag string",
        [("b",), (None,), ("a'1",), (None,), ("b",), ("Z",), (None,)],
    )
    assert_rows_equal(
        numbering.tag_batch_lists(numbering.batch_tags(tags_df, 2)),
        [
            (0, 1, 2, 0, None),
            (1, 3, 4, 1, "'Z'"),
            (2, 5, 6, 2, "'a''1','b'"),
            (3, 7, 7, 1, "'b'"),
        ],
    )


def test_chunk_size_must_be_positive(spark):
    with pytest.raises(ValueError, match="at least 1"):
        numbering.chunk_rows(spark.range(3), ["id"], 0)


@pytest.mark.parametrize("cuts", [[5], [2, 2, 7], list(range(0, 40, 3))])
def test_bucketize_matches_bisect_right(spark, cuts):
    bucketed_df = numbering.bucketize(
        spark.range(45), "n", col("id"), lit(cuts), len(cuts)
    )
    assert_rows_equal(
        bucketed_df, [(value, bisect_right(cuts, value)) for value in range(45)]
    )
