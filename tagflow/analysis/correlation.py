"""Pairwise correlations between the tags of each plant unit.

The output has one row per tag pair, but is computed without a self-join on readings. Each tag is
downsampled to hourly values and each unit's tags are hashed into blocks. Every pair of blocks (a
tile) is a bounded matrix computation, so even a very large unit is distributed across the cluster.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from tagflow.functions.numbers import ceil_div
from tagflow.functions.times import HOUR, period_index
from tagflow.operators.filters import filter_finite
from tagflow.operators.joins import broadcast_if_small
from tagflow.session import get_shuffle_partitions

_CORRELATION_COLUMN_TYPES = {
    "plant_unit": "string",
    "tag_a": "string",
    "tag_b": "string",
    "common_hours": "bigint",
    "correlation": "double",
}


def compute_pairwise_correlations(
    readings: DataFrame, units: DataFrame, min_hours: int = 24, block_tags: int = 128
) -> DataFrame:
    """Compute the Pearson correlation of each pair of tags in the same ``plant_unit``.

    Uses the last value in each hour. Pairs with fewer than ``min_hours`` overlapping hours are
    excluded. The correlation is null if either tag is constant over those hours.
    """
    hourly_series = (
        filter_finite(readings)
        .groupBy("tag", period_index(col("ts"), HOUR).alias("hour"))
        .agg(F.max(struct("ts", "num_value"))["num_value"].alias("value"))
        .groupBy("tag")
        .agg(collect_list(struct("hour", "value")).alias("points"))
        .where(size("points") >= min_hours)
        .select(
            "tag",
            col("points.hour").alias("hours"),
            col("points.value").alias("levels"),
        )
    )
    block_counts = units.groupBy("plant_unit").agg(
        ceil_div(count("*"), block_tags).alias("blocks")
    )
    tag_blocks = units.join(broadcast_if_small(block_counts), "plant_unit").withColumn(
        "block", pmod(xxhash64("tag"), "blocks")
    )
    tile_keys = ["plant_unit", "low_block", "high_block"]
    return (
        hourly_series.join(tag_blocks, "tag")
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {
                "low_block": least("block", "other"),
                "high_block": greatest("block", "other"),
            }
        )
        .repartition(get_shuffle_partitions(readings.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInPandas(
            lambda tile: _correlate_tile(tile, min_hours),
            ", ".join(
                f"{name} {dtype}" for name, dtype in _CORRELATION_COLUMN_TYPES.items()
            ),
        )
    )


def _correlate_tile(tile: pd.DataFrame, min_hours: int) -> pd.DataFrame:
    hours = np.unique(np.concatenate(tile["hours"].to_numpy()))
    values = np.full((len(tile), len(hours)), np.nan)
    for i, row in enumerate(tile.itertuples()):
        values[i, np.searchsorted(hours, row.hours)] = row.levels

    tags = tile["tag"].to_numpy()
    blocks = tile["block"].to_numpy()
    results = []
    for i, row in enumerate(tile.itertuples()):
        candidates = np.flatnonzero((tags > row.tag) & (blocks == row.other))
        overlap = ~np.isnan(values[candidates] * values[i])
        has_min_hours = overlap.sum(axis=1) >= min_hours
        candidates, overlap = candidates[has_min_hours], overlap[has_min_hours]
        left, right = (
            _standardize_rows(side, overlap) for side in (values[i], values[candidates])
        )
        correlations = np.clip((left * right).sum(axis=1), -1, 1)
        results.append(
            (np.full(len(candidates), i), candidates, overlap.sum(axis=1), correlations)
        )
    left_idx, right_idx, *metrics = map(np.concatenate, zip(*results, strict=True))
    columns = [
        tile["plant_unit"].to_numpy()[left_idx],
        tags[left_idx],
        tags[right_idx],
        *metrics,
    ]
    return pd.DataFrame(dict(zip(_CORRELATION_COLUMN_TYPES, columns, strict=True)))


def _standardize_rows(values: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    """Centre and L2-normalize each row's valid entries and zero the rest; constant rows are NaN."""
    masked = np.where(valid_mask, values, np.nan)
    # Subtract the row maximum first so that a constant row becomes exactly zero.
    shifted = masked - np.nanmax(masked, axis=1, keepdims=True)
    centred = np.where(
        valid_mask, shifted - np.nanmean(shifted, axis=1, keepdims=True), 0.0
    )
    with np.errstate(invalid="ignore"):
        return centred / np.linalg.norm(centred, axis=1, keepdims=True)
