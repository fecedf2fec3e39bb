"""Approximate nearest neighbour search over tag profiles, avoiding an all-pairs comparison.

An inverted file (IVF) index assigns n profiles to about sqrt(n) cells by nearest centroid, and each
query probes only its nearest cells. The number of probes needed depends on the data, so it is
calibrated: a fixed-size sample is searched by brute force, and enough cells are probed to reach
the target recall on that sample.
"""

from collections.abc import Iterator
from math import ceil, isqrt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    lit,
    pandas_udf,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tagflow.functions.numbers import ceil_div
from tagflow.operators.joins import broadcast_if_small
from tagflow.session import checkpoint, get_shuffle_partitions
from tagflow.sources.tables import empty_table

_BLOCK_ROWS = 2048
_SENTINEL_DISTANCE = 1e6
_TILE_KEYS = ("cell", "seeker_block", "candidate_block")
_NEIGHBORS_SCHEMA = "seeker string, neighbor_tag string, cell int, distance double"


def find_nearest_profiles(
    profiles_df: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    max_cells: int = 16_384,
    sample_size: int = 256,
    tile_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Return up to ``k`` rows per ``tag`` with ``neighbor_no``, ``neighbor_tag`` and ``distance``.

    ``recall`` is the target fraction of true nearest neighbours found, measured on ``sample_size``
    tags. ``max_cells`` limits the number of centroids sent to every task. Each tile compares about
    ``tile_rows`` queries with as many candidates.
    """
    profiles_df = checkpoint(profiles_df)
    # Fetch one extra result because a query also matches its own tag. Tags with identical profiles
    # share one query, and at most `wanted` of them can ever be needed as neighbours.
    wanted = k + 1
    candidates_df = checkpoint(
        _top_n_per_group(profiles_df, "profile", ["tag"], wanted)
    )
    queries_df = candidates_df.where(col("place") == 1).select("tag", "profile")
    num_queries = queries_df.count()
    if num_queries == 0:
        hits_df = empty_table(profiles_df.sparkSession, _NEIGHBORS_SCHEMA)
    else:
        num_cells = min(isqrt(num_queries), max_cells)
        centroids, index_df = _assign_to_cells(
            candidates_df,
            _to_profile_matrix(_sample_by_hash(queries_df, num_cells, seed=0)),
        )
        sample_pdf = _sample_by_hash(queries_df, sample_size, seed=1)
        num_probes = _estimate_num_probes(
            sample_pdf, index_df, centroids, wanted, recall
        )
        query_cells_df = checkpoint(
            queries_df.withColumn("cell", _nearest_cells(centroids, num_probes))
        )
        probes_df = query_cells_df.withColumn("cell", explode("cell"))
        query_tiles, candidate_tiles = (
            df.groupBy(*_TILE_KEYS)
            for df in partition_into_tiles(probes_df, index_df, tile_rows)
        )
        cogrouped = query_tiles.cogroup(candidate_tiles)
        hits_df = cogrouped.applyInPandas(
            lambda queries_pdf, candidates_pdf: _search_tile(
                queries_pdf, candidates_pdf, wanted
            ),
            _NEIGHBORS_SCHEMA,
        )

    neighbors_df = (
        _top_n_per_group(hits_df, "seeker", ["distance", "neighbor_tag"], wanted)
        .groupBy(col("seeker").alias("tag"))
        .agg(
            sort_array(collect_list(struct("distance", "neighbor_tag"))).alias("found")
        )
        .join(queries_df, "tag")
        .drop("tag")
    )
    non_self_hits = F.slice(
        F.filter("found", lambda hit: hit["neighbor_tag"] != col("tag")), 1, k
    )
    return (
        profiles_df.join(broadcast_if_small(neighbors_df), "profile")
        .select("tag", posexplode(non_self_hits).alias("index", "hit"))
        .select(
            "tag",
            (col("index") + 1).alias("neighbor_no"),
            "hit.neighbor_tag",
            "hit.distance",
        )
    )


def partition_into_tiles(
    queries_df: DataFrame, candidates_df: DataFrame, tile_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Partition both sides into tiles of about ``tile_rows`` rows each, regardless of ``cell`` skew.

    A tile is keyed by ``cell``, ``seeker_block`` and ``candidate_block``. Each query-candidate pair
    within a cell appears in exactly one tile.
    """
    dfs_by_block_col = {"seeker_block": queries_df, "candidate_block": candidates_df}
    query_blocks_df, candidate_blocks_df = (
        df.groupBy("cell").agg(ceil_div(count("*"), tile_rows).alias(block_col))
        for block_col, df in dfs_by_block_col.items()
    )
    # Safe to broadcast: one row per cell, so at most max_cells rows.
    block_counts_df = broadcast(
        checkpoint(query_blocks_df.join(candidate_blocks_df, "cell"))
    )
    num_partitions = get_shuffle_partitions(queries_df.sparkSession)

    def salt_and_replicate(salt_col: str, replica_col: str) -> DataFrame:
        tiled_df = (
            dfs_by_block_col[salt_col]
            .join(block_counts_df, "cell")
            .withColumn(salt_col, pmod(xxhash64("tag"), salt_col))
            .withColumn(replica_col, explode(sequence(lit(0), col(replica_col) - 1)))
            .select("tag", "profile", *_TILE_KEYS)
        )
        return tiled_df.toDF(*tiled_df.columns).repartition(num_partitions, *_TILE_KEYS)

    return salt_and_replicate("seeker_block", "candidate_block"), salt_and_replicate(
        "candidate_block", "seeker_block"
    )


def _assign_to_cells(
    candidates_df: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, DataFrame]:
    """Balance cells with one k-means step, returning the new centroids and each candidate's ``cell``."""
    mean_profile = array(
        *(avg(col("profile")[index]) for index in range(centroids.shape[1]))
    )
    initial_cells_df = candidates_df.withColumn("cell", _nearest_cells(centroids, 1)[0])
    means_pdf = (
        initial_cells_df.groupBy("cell").agg(mean_profile.alias("profile")).toPandas()
    )
    centroids = _to_profile_matrix(means_pdf.sort_values("cell"))
    index_df = checkpoint(
        candidates_df.withColumn("cell", _nearest_cells(centroids, 1)[0])
    )
    non_empty_cells = [cell for (cell,) in index_df.select("cell").distinct().collect()]
    centroids[np.setdiff1d(range(len(centroids)), non_empty_cells)] = _SENTINEL_DISTANCE
    return centroids, index_df


def _estimate_num_probes(
    sample_pdf: pd.DataFrame,
    index_df: DataFrame,
    centroids: np.ndarray,
    wanted: int,
    recall: float,
) -> int:
    """Estimate how many cells must be probed to reach ``recall`` on the sample queries."""

    def search_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_search_tile(sample_pdf, batch, wanted) for batch in batches)

    hits_df = index_df.mapInPandas(search_batches, _NEIGHBORS_SCHEMA)
    ground_truth = _top_n_per_group(
        hits_df, "seeker", ["distance", "neighbor_tag"], wanted
    ).collect()
    cell_ranks = (
        _squared_distances(_to_profile_matrix(sample_pdf), centroids)
        .argsort(axis=1)
        .argsort(axis=1)
    )
    cell_ranks_by_tag = dict(zip(sample_pdf["tag"], cell_ranks, strict=True))
    required_probes = [
        cell_ranks_by_tag[hit.seeker][hit.cell] + 1
        for hit in ground_truth
        if hit.seeker != hit.neighbor_tag
    ]
    # Empty cells are probed last, so `wanted` cells always yield enough neighbours.
    return min(
        len(centroids), max(wanted, ceil(np.quantile(required_probes or [1], recall)))
    )


def _search_tile(
    queries_pdf: pd.DataFrame, candidates_pdf: pd.DataFrame, wanted: int
) -> pd.DataFrame:
    if queries_pdf.empty or candidates_pdf.empty:
        return pd.DataFrame()
    queries = _to_profile_matrix(queries_pdf)
    candidates = _to_profile_matrix(candidates_pdf)
    indices = _top_k_indices(queries, candidates, wanted)
    return pd.DataFrame(
        {
            "seeker": queries_pdf["tag"].to_numpy().repeat(indices.shape[1]),
            "neighbor_tag": candidates_pdf["tag"].to_numpy()[indices.ravel()],
            "cell": candidates_pdf["cell"].to_numpy()[indices.ravel()],
            "distance": np.linalg.norm(
                candidates[indices] - queries[:, None], axis=2
            ).ravel(),
        }
    )


def _nearest_cells(centroids: np.ndarray, k: int) -> Column:
    @pandas_udf("array<int>")
    def nearest_cells(profiles: pd.Series) -> pd.Series:
        return pd.Series(
            list(_top_k_indices(np.stack(profiles), centroids, k).astype(np.int32))
        )

    # Mark the UDF nondeterministic so Spark does not evaluate it twice just to filter empty arrays.
    return nearest_cells.asNondeterministic()("profile")


def _top_k_indices(queries: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` nearest candidates for each query, in no particular order."""
    k = min(k, len(candidates))
    batches = np.array_split(queries, ceil(len(queries) / _BLOCK_ROWS))
    batch_indices = (
        _squared_distances(batch, candidates).argpartition(k - 1, axis=1)
        for batch in batches
    )
    return np.concatenate([indices[:, :k].copy() for indices in batch_indices])


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left**2).sum(axis=1)[:, None] - 2 * left @ right.T + (right**2).sum(axis=1)


def _to_profile_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return np.stack(pdf["profile"])


def _sample_by_hash(df: DataFrame, sample_size: int, seed: int) -> pd.DataFrame:
    return df.orderBy(xxhash64(lit(seed), "tag")).limit(sample_size).toPandas()


def _top_n_per_group(
    df: DataFrame, group_col: str, order_by: list[str], n: int
) -> DataFrame:
    """Return each group's top ``n`` rows, ranked in ``place``. Spark limits groups before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("place", row_number).where(col("place") <= n)
