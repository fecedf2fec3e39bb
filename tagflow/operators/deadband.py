"""Deadband compression: change-only retrieval for noisy numeric tags.

Whether a reading is kept depends on the last kept value, its *anchor*, so each series must be
scanned sequentially rather than with a window function. A tag too large for one task is split into
slices and processed in three phases:

1. Each slice builds a transition table: the readings that could be the first one kept, for any
   initial anchor, and the final anchor that each leads to. Noisy data yields only a few entries. A
   counter can yield one per reading, in which case the table is spilled to a shared directory.
2. Anchors are propagated through the transition tables, starting at each tag's first slice, to
   give every slice its initial anchor. This takes one row and one binary search per slice.
3. All slices are compressed in parallel.
"""

import heapq
import struct
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, lit

from tagflow.batches import iter_consecutive_groups
from tagflow.operators.series import (
    IS_SPLIT_POINT_COL,
    SLICE_COL,
    series_aggregate,
    build_reading_series,
)
from tagflow.session import new_work_folder
from tagflow.storage import Folder

Batches = Iterator[pa.RecordBatch]

# Binary layout of a transition table entry: running maximum, running minimum and final anchor.
_ENTRY = "<3d"
_INLINE_ENTRIES = 16
_RUN_READINGS = 64


def deadband_compress(readings: DataFrame, num_bands: int = 100) -> DataFrame:
    """Keep each tag's first reading and those more than one deadband from the last kept value.

    A tag's deadband is its value range divided by ``num_bands``. Returns ``tag``, ``ts`` and
    ``num_value``.
    """
    value = col("num_value")
    series = build_reading_series(readings).scan(
        low=series_aggregate(F.min, value), high=series_aggregate(F.max, value)
    )
    banded_df = series.rows.withColumns(
        {
            "band": (col("high") - col("low")) / num_bands,
            "stretch": (
                format_string("%s:%s", SLICE_COL, "tag")
                if series.sliced
                else col("tag")
            ),
        }
    )

    def partition_and_sort(df: DataFrame, *extra_cols: str) -> DataFrame:
        sorted_df = series.spread(df).sortWithinPartitions(*series.groups, "ts")
        return sorted_df.select(
            "stretch", "tag", "ts", "num_value", "band", *extra_cols
        )

    if series.sliced:
        anchors = series.per_slice(
            _compute_initial_anchors(
                partition_and_sort(banded_df.where(IS_SPLIT_POINT_COL))
            )
        )
        anchored_df = banded_df.join(anchors, "stretch", "left")
    else:
        anchored_df = banded_df.withColumn("anchor", lit(None).cast("double"))
    schema = "tag string, ts timestamp, num_value double"
    return partition_and_sort(anchored_df, "anchor").mapInArrow(
        _compress_batches, schema
    )


def hand_overs(slices: DataFrame, folder: Folder) -> DataFrame:
    """Return one small row per slice with its inline transition ``table`` or its spill ``file``."""
    schema = "stretch string, tag string, ts timestamp, band double, table binary, file string"
    return slices.mapInArrow(partial(_build_anchor_transitions, folder=folder), schema)


def _compute_initial_anchors(slices: DataFrame) -> DataFrame:
    folder = Folder.at(
        slices.sparkSession, new_work_folder(slices.sparkSession, "hand-overs")
    )
    folder.make()
    return (
        hand_overs(slices, folder)
        .repartition("tag")
        .sortWithinPartitions("tag", "ts")
        .mapInArrow(
            partial(_propagate_anchors, folder=folder), "stretch string, anchor double"
        )
    )


def _compress_batches(batches: Batches) -> Batches:
    current_slice_id, anchor = None, None
    for batch in batches:
        masks = []
        for slice_id, (rows,) in iter_consecutive_groups([batch], "stretch"):
            if slice_id != current_slice_id:
                current_slice_id = slice_id
                anchor = rows["anchor"][0].as_py()
            keep_mask, anchor = _apply_deadband(
                rows["num_value"].to_numpy(), rows["band"][0].as_py(), anchor
            )
            masks.append(keep_mask)
        yield batch.select(["tag", "ts", "num_value"]).filter(
            pa.array(np.concatenate(masks))
        )


def _apply_deadband(
    values: np.ndarray, band: float, anchor: float | None
) -> tuple[np.ndarray, float]:
    """Return a mask of the values to keep and the final anchor, skipping blocks within the band."""
    keep_mask = np.zeros(len(values), bool)
    if anchor is None:
        keep_mask[0], anchor = True, values[0].item()
    block_starts = range(0, len(values), _RUN_READINGS)
    highs, lows = (
        ufunc.reduceat(values, block_starts).tolist()
        for ufunc in (np.maximum, np.minimum)
    )
    for start, high, low in zip(block_starts, highs, lows, strict=True):
        if high - anchor > band or anchor - low > band:
            for index, value in enumerate(
                values[start : start + _RUN_READINGS].tolist(), start
            ):
                if abs(value - anchor) > band:
                    keep_mask[index], anchor = True, value
    return keep_mask, anchor


def _build_anchor_transitions(batches: Batches, folder: Folder) -> Batches:
    for _, slice_batches in iter_consecutive_groups(batches, "stretch"):
        rows = pa.concat_batches(list(slice_batches))
        values = rows["num_value"].to_numpy()
        band = rows["band"][0].as_py()
        candidates = _find_entry_candidates(values, band)
        high = np.maximum.accumulate(values[candidates])
        low = np.minimum.accumulate(values[candidates])
        final_anchors = values[
            _find_last_kept_indices(values.tolist(), band, candidates)
        ]
        table = np.column_stack([high, low, final_anchors]).astype("<f8").tobytes()
        file_name = ""
        if len(candidates) > _INLINE_ENTRIES:
            with folder.create(file_name := uuid4().hex) as file:
                file.write(table)
            table = b""
        first_row = rows.select(["stretch", "tag", "ts", "band"]).slice(0, 1)
        yield first_row.append_column("table", [table]).append_column(
            "file", [file_name]
        )


def _propagate_anchors(batches: Batches, folder: Folder) -> Batches:
    for _, tag_batches in iter_consecutive_groups(batches, "tag"):
        anchor, initial_anchors = None, {}
        for row in (
            row for batch in tag_batches for row in batch.drop_columns("ts").to_pylist()
        ):
            initial_anchors[row["stretch"]] = anchor
            with (
                folder.open(row["file"])
                if row["file"]
                else pa.BufferReader(row["table"])
            ) as file:
                anchor = _resolve_next_anchor(anchor, row["band"], file)
        anchors = pa.array(initial_anchors.values(), pa.float64())
        yield pa.record_batch({"stretch": list(initial_anchors), "anchor": anchors})


def _resolve_next_anchor(
    anchor: float | None, band: float, table: pa.NativeFile
) -> float:
    """Return a slice's final anchor given its initial one. Binary search reads only a few entries."""
    entry_size = struct.calcsize(_ENTRY)

    def read_entry(index: int) -> tuple[float, float, float]:
        return struct.unpack(_ENTRY, table.read_at(entry_size, index * entry_size))

    def exceeds_deadband(index: int) -> bool:
        high, low, _ = read_entry(index)
        return anchor is None or high - anchor > band or anchor - low > band

    last_index = table.size() // entry_size - 1
    if not exceeds_deadband(last_index):
        return anchor
    return read_entry(bisect_left(range(last_index), True, key=exceeds_deadband))[2]


def _find_entry_candidates(values: np.ndarray, band: float) -> list[int]:
    """Return the indices of the readings that could be the first one kept.

    The first reading outside a deadband is always a new running maximum or minimum. Once the
    running range is well over two bands, some reading has exceeded the deadband for any anchor.
    """
    high = np.maximum.accumulate(values)[:-1]
    low = np.minimum.accumulate(values)[:-1]
    is_new_extreme = (values[1:] > high) | (values[1:] < low)
    return [
        0,
        *(np.flatnonzero(is_new_extreme & (high - low <= 3 * band)) + 1).tolist(),
    ]


def _find_last_kept_indices(
    values: list[float], band: float, candidates: list[int]
) -> list[int]:
    """Return the last index kept when compression starts at each candidate, in a single pass."""
    start_indices, next_kept = set(candidates), {}
    min_heap, max_heap = [], []
    for index, value in enumerate(values):
        is_kept = index in start_indices
        for heap, sign in ((min_heap, 1), (max_heap, -1)):
            while heap and sign * value - heap[0][0] > band:
                is_kept |= next_kept.setdefault(heapq.heappop(heap)[1], index) == index
        if is_kept:
            heapq.heappush(min_heap, (value, index))
            heapq.heappush(max_heap, (-value, index))
    last_kept = {}
    for index in sorted(next_kept, reverse=True):
        last_kept[index] = last_kept.get(next_kept[index], next_kept[index])
    return [last_kept.get(candidate, candidate) for candidate in candidates]
