import random
import zlib
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from tagflow.llm.sharding import assign_shards, shard_documents, write_shards
from tests.helpers import assert_rows_equal, collect_rows, table
from tests.llm.corpus import create_documents_df


def brute_force_min_capacity(sizes, num_shards):
    splits = combinations(range(1, len(sizes)), min(num_shards, len(sizes)) - 1)
    return min(
        max(sum(sizes[a:b]) for a, b in pairwise([0, *boundaries, None]))
        for boundaries in splits
    )


@pytest.mark.parametrize(
    ("sizes", "shards"),
    [
        (random.Random(0).sample(range(1, 10**6), 25), 4),
        ([1, 1, 1000, 1, 1, 1], 5),
        ([7, 7], 4),
        ([3, 4, 5], 1),
    ],
)
def test_contiguous_sharding_minimizes_max_shard_size(spark, sizes, shards):
    df = table(spark, "order long, size long", enumerate(sizes)).withColumn(
        "shard", lit("old")
    )
    sharded_df = assign_shards(df, shards, col("size"), col("order"), col("order"))
    assignments = sorted(
        collect_rows(sharded_df.select("order", "shard", "slot", "size"))
    )
    shard_sizes, row_counts = Counter(), Counter()
    for _, shard, slot, size in assignments:
        assert shard >= max(shard_sizes, default=0) and slot == row_counts[shard]
        shard_sizes[shard] += size
        row_counts[shard] += 1
    assert sorted(shard_sizes) == list(range(min(shards, len(sizes))))
    assert max(shard_sizes.values()) == brute_force_min_capacity(sizes, shards)


def count_required_shards(sizes, capacity):
    count, remaining = 0, 0
    for size in sizes:
        count, remaining = (
            (count, remaining - size)
            if size <= remaining
            else (count + 1, capacity - size)
        )
    return count


@pytest.mark.parametrize(
    ("groups", "rare_size", "shards"), [(5000, 60, 500), (80_000, 1000, 200)]
)
def test_large_shard_count_is_split_optimally_with_fewer_jobs_than_shards(
    spark, groups, rare_size, shards
):
    rng = random.Random(shards)
    sizes = [
        rare_size if rng.random() < 0.01 else rng.randint(1, 30) for _ in range(groups)
    ]
    df = table(spark, "order long, size long", enumerate(sizes))
    tracker = spark.sparkContext.statusTracker()
    job_ids_before = set(tracker.getJobIdsForGroup())
    sharded_df = assign_shards(df, shards, col("size"), col("order"), col("order"))
    assert len(set(tracker.getJobIdsForGroup()) - job_ids_before) < shards
    shard_sizes = dict(collect_rows(sharded_df.groupBy("shard").sum("size")))
    assert sorted(shard_sizes) == list(range(shards)) and sum(
        shard_sizes.values()
    ) == sum(sizes)
    assert count_required_shards(sizes, max(shard_sizes.values()) - 1) > shards


def test_skewed_group_gets_its_own_shard(spark):
    df = spark.range(30_000)
    group_key = when(col("id") % 3 > 0, col("id"))
    sharded_df = assign_shards(df, 8, lit(1), group_key, col("id"))
    slot_stats_df = sharded_df.groupBy("shard").agg(
        F.count("*"), count_distinct("slot"), F.max("slot") + 1
    )
    counts = {shard: set(stats) for shard, *stats in collect_rows(slot_stats_df)}
    assert counts[0] == {10_000} and all(
        len(distinct_stats) == 1 for distinct_stats in counts.values()
    )
    assert len(counts) == 8 and max(map(max, counts.values())) == 10_000


def test_duplicates_are_colocated_and_rows_are_written_to_assigned_slots(
    spark, tmp_path
):
    rows = [
        (1, "æø"),
        (2, None),
        (3, "a longer text"),
        (4, "æø"),
        (4, "æø"),
        (5, ""),
        (None, "z"),
    ]
    docs_df = create_documents_df(spark, rows)
    manifest_df = shard_documents(docs_df, 2)
    expected = [
        *[
            (0, 0, 1, "æø"),
            (0, 1, 4, "æø"),
            (0, 2, 4, "æø"),
            (0, 3, 2, ""),
            (0, 4, 5, ""),
        ],
        *[(1, 0, 3, "a longer text"), (1, 1, None, "z")],
    ]
    assert_rows_equal(
        manifest_df.select("shard", "slot", "doc_id", "size", "text_crc32"),
        [
            (*row, len(text.encode()) + 1, zlib.crc32(text.encode()))
            for *row, text in expected
        ],
    )
    write_shards(docs_df, manifest_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows_equal(written_df.select("shard", "slot", "doc_id", "text"), expected)
