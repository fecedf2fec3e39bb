import pytest
from pyspark.sql.functions import col, greatest, lit, nullif

from tagflow.llm.probing import count_known_hashes, selective_join, bloom_prefilter
from tagflow.operators.joins import BROADCAST_LIMIT_KEY
from tagflow.session import settings
from tests.helpers import assert_rows_equal, get_query_plan, collect_rows


def test_bloom_prefilter_keeps_known_keys_with_few_false_positives_and_no_shuffle(
    spark,
):
    df = spark.range(-50_000, 50_000).withColumn("word", lit("extra"))
    filtered_df = bloom_prefilter(
        df, spark.range(-50_000, 50_000, 25), "id", words=1000
    )
    assert "hashpartitioning" not in get_query_plan(filtered_df)
    retained_keys = {key for key, _ in collect_rows(filtered_df)}
    assert retained_keys >= set(range(-50_000, 50_000, 25))
    assert len(retained_keys) - 4000 < 0.015 * 96_000


@pytest.mark.parametrize("max_broadcast", [2, 1000])
def test_hash_counts_are_exact_and_use_one_scan_regardless_of_broadcast_limit(
    spark, max_broadcast
):
    df = spark.range(3000).select(greatest(col("id") - 1000, lit(0)).alias("hash"))
    counts_df = count_known_hashes(
        df, spark.range(0, 5000, 10).toDF("hash"), max_broadcast
    )
    assert get_query_plan(counts_df).count("Range (0, 3000") == 1
    assert_rows_equal(
        counts_df, [(0, 1001), *((key, 1) for key in range(10, 2000, 10))]
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
@pytest.mark.parametrize("keys", [0, 40])
def test_selective_join_returns_same_rows_above_and_below_broadcast_limit(
    spark, broadcast_bytes, keys
):
    df = spark.range(100).select(nullif("id", lit(0)).alias("id"))
    lookup_df = spark.range(0, keys, 4).withColumn("twice", 2 * col("id"))
    with settings(spark, {BROADCAST_LIMIT_KEY: str(broadcast_bytes)}):
        assert_rows_equal(
            selective_join(df, lookup_df, "id"),
            [(key, 2 * key) for key in range(4, keys, 4)],
        )
