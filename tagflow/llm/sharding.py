"""Partition an ordered corpus into contiguous shards, minimizing the size of the largest shard.

Rows in the same group, such as duplicates of a text, always share a shard. The minimum feasible
capacity is found by binary search, checking each candidate by filling shards greedily. The greedy
fill at that capacity determines the shard boundaries (Pinar and Aykanat, "Fast Optimal Load
Balancing Algorithms for 1D Partitioning", 2004).
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    crc32,
    desc,
    element_at,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from tagflow.functions.numbers import ceil_div, floor_div
from tagflow.llm.documents import document_key, document_text, select_keyed_texts
from tagflow.llm.expressions import nested_literal, let
from tagflow.llm.offsets import with_block_offsets
from tagflow.operators.numbering import bucketize, number_rows
from tagflow.session import materialize

# Checking many capacities takes no more Spark jobs than checking one, so each pass evaluates every
# capacity that this many binary search steps could visit.
_BISECTIONS_PER_PASS = 8
# One job fills up to this many shards per capacity, reading two pages of groups per shard.
_SHARDS_PER_PASS = 64
_GROUPS_PER_PAGE = 128


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size_col: Column,
    group_col: Column,
    order_col: Column,
) -> DataFrame:
    """Add a zero-based ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    Groups are sorted by their minimum ``order_col``, and rows within a group by ``order_col``.
    Every row gets its own slot, including duplicates. Null is a valid group key, and null order
    values sort last. Sizes that are null or below 1 are treated as 1. No shard is empty if there
    are enough groups, and empty input returns no rows. Existing ``shard`` and ``slot`` columns are
    overwritten. All columns are shuffled twice, so drop large ones first.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, not {num_shards}")
    keyed_df = materialize(
        df.select(
            struct("*").alias("row"),
            greatest(size_col.cast("long"), lit(1)).alias("size"),
            struct(group_col.alias("value")).alias("group"),
            struct(order_col.isNull().alias("missing"), order_col.alias("value")).alias(
                "order"
            ),
        )
    )
    groups_df = _compute_group_offsets(keyed_df)
    boundaries = _find_minimax_boundaries(groups_df, num_shards)
    sharded_df = bucketize(
        groups_df,
        "shard",
        col("start"),
        nested_literal(boundaries, "array<long>"),
        len(boundaries),
    )
    row_counts = dict(sharded_df.groupBy("shard").sum("rows").collect())
    row_offsets = list(
        accumulate((row_counts.get(shard, 0) for shard in range(num_shards)), initial=0)
    )
    assigned_df = keyed_df.join(sharded_df.select("group", "start", "shard"), "group")
    numbered_df = number_rows(
        assigned_df.select("row", "start", "order", "shard"), ["start", "order"]
    )
    slot = col("row_no") - 1 - nested_literal(row_offsets, "array<long>")[col("shard")]
    row = col("row").withField("shard", col("shard")).withField("slot", slot)
    return numbered_df.select(row.alias("row")).select("row.*")


def shard_documents(docs_df: DataFrame, num_shards: int) -> DataFrame:
    """Build a shard manifest with one row per input row, keeping identical texts in one shard.

    The columns are ``doc`` (the document key), ``doc_id``, ``size``, ``text_crc32``, ``shard`` and
    ``slot``. The size is the text's length in UTF-8 bytes plus one for a separator. Null text is
    treated as empty, and the text itself is never shuffled.
    """
    text = document_text()
    manifest_df = docs_df.select(
        document_key(),
        col("doc_id").cast("long"),
        (octet_length(text).cast("long") + 1).alias("size"),
        crc32(text.cast("binary")).alias("text_crc32"),
    )
    # Group by 96 hash bits plus the length. A collision only puts different texts in one shard.
    content_key = struct("doc.text_hash", "text_crc32", "size")
    return assign_shards(manifest_df, num_shards, col("size"), content_key, col("doc"))


def write_shards(docs_df: DataFrame, manifest_df: DataFrame, path: str) -> None:
    """Write ``slot``, ``doc_id`` and ``text`` to a new ``path`` as Parquet, partitioned by shard.

    Multiple tasks write each shard. Reading its files in name order yields ascending slots.
    """
    texts_df = select_keyed_texts(docs_df).dropDuplicates(["doc"])
    sharded_df = manifest_df.join(texts_df, "doc").select(
        "shard", "slot", "doc_id", "text"
    )
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _compute_group_offsets(keyed_df: DataFrame) -> DataFrame:
    """Return each ``group`` with its row count (``rows``) and ``start`` and ``end`` offsets.

    Consecutive groups form a ``page``, and consecutive pages form a ``block``.
    """
    group_sizes_df = keyed_df.groupBy("group").agg(
        F.min("order").alias("first"),
        F.sum("size").alias("size"),
        count("*").alias("rows"),
    )
    partitioned_df = group_sizes_df.repartitionByRange("first", "group")
    blocks_df = materialize(partitioned_df.withColumn("block", spark_partition_id()))
    block_window = Window.partitionBy("block").orderBy("first", "group")
    end = col("block_offset") + F.sum("size").over(block_window)
    offsets_df = with_block_offsets(blocks_df, "size").withColumn("end", end)
    start = col("end") - col("size")
    page = floor_div(row_number().over(block_window) - 1, _GROUPS_PER_PAGE).alias(
        "page"
    )
    return materialize(
        offsets_df.select("group", "rows", start.alias("start"), "end", "block", page)
    )


def _build_page_index(groups_df: DataFrame) -> DataFrame:
    """Return each page's ``start``, ``end``, group ``starts`` and ``next_end``."""
    grouped_by_page = groups_df.repartition("block").groupBy("block", "page")
    pages_df = grouped_by_page.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        collect_list("start").alias("starts"),
    )
    next_end = lead("end").over(Window.partitionBy("block").orderBy("page"))
    return materialize(pages_df.withColumn("next_end", coalesce(next_end, "end")))


def _find_minimax_boundaries(groups_df: DataFrame, num_shards: int) -> list[int]:
    """Return the start offset of every shard except the first."""
    total_size, max_group_size = groups_df.agg(
        F.max("end"), F.max(col("end") - col("start"))
    ).first()
    if total_size is None:
        return []
    pages_df = _build_page_index(groups_df)
    avg_shard_size = -(-total_size // num_shards)
    low, high = max(avg_shard_size, max_group_size), avg_shard_size + max_group_size
    while True:
        stride = (high - low) // 2**_BISECTIONS_PER_PASS + 1
        shard_starts = _fill_greedily(
            pages_df, range(high, low - 1, -stride), num_shards, total_size
        )
        high = min(
            capacity
            for capacity, starts in shard_starts.items()
            if starts[-1] + capacity >= total_size
        )
        low = max(low, high - stride + 1)
        if low == high:
            break
    # The greedy fill may leave shards unused. In that case, the last groups get one shard each.
    last_groups = (
        groups_df.select("start").orderBy(desc("start")).limit(num_shards).collect()
    )
    max_starts = sorted(start for (start,) in last_groups)
    return [min(pair) for pair in zip(shard_starts[high], max_starts)][1:]


def _fill_greedily(
    pages_df: DataFrame, capacities: range, num_shards: int, total_size: int
) -> dict[int, list[int]]:
    """Map each capacity to the shard start offsets when every shard takes all groups that fit."""
    shard_starts = {capacity: [0] for capacity in capacities}
    while cursors := {
        cap: offsets[-1]
        for cap, offsets in shard_starts.items()
        if len(offsets) < num_shards
    }:
        num_steps = min(
            _SHARDS_PER_PASS, num_shards - min(map(len, shard_starts.values()))
        )
        lookahead_df = _select_lookahead_pages(pages_df, cursors, num_steps, total_size)
        for capacity, starts in lookahead_df.select(
            "capacity", _next_shard_starts(num_steps, total_size)
        ).collect():
            shard_starts[capacity] += starts[: num_shards - len(shard_starts[capacity])]
    return shard_starts


def _select_lookahead_pages(
    pages_df: DataFrame, cursors: dict[int, int], num_steps: int, total_size: int
) -> DataFrame:
    """Collect the ``pages`` expected to contain the next shard boundaries for each ``capacity``.

    ``cursors`` maps each capacity to its latest shard start, returned as ``reached``. Completely
    full shards would end at multiples of the capacity from there, and actual shards end slightly
    earlier, so the page at each multiple is fetched along with the preceding page.
    """
    start = col("start")
    next_end = col("next_end")

    def needs_page(cursor: Column) -> Column:
        capacity = cursor["capacity"]
        step = ceil_div(greatest(start - cursor["reached"], lit(1)), capacity)
        max_boundary = least(cursor["reached"] + step * capacity, lit(total_size - 1))
        return (step <= num_steps) & (max_boundary < next_end)

    min_offset = min(
        total_size - 1, *(offset + capacity for capacity, offset in cursors.items())
    )
    max_offset = max(
        offset + num_steps * capacity for capacity, offset in cursors.items()
    )
    cursor_array = nested_literal(
        [
            {"capacity": capacity, "reached": offset}
            for capacity, offset in cursors.items()
        ],
        "array<struct<capacity: long, reached: long>>",
    )
    return (
        pages_df.where((start <= max_offset) & (next_end > min_offset))
        .select(inline(F.filter(cursor_array, needs_page)), "start", "end", "starts")
        .groupBy("capacity", "reached")
        .agg(collect_list(struct("start", "end", "starts")).alias("pages"))
    )


def _next_shard_starts(num_steps: int, total_size: int) -> Column:
    """Return the shard starts after ``reached``: at least one, and only as far as ``pages`` covers."""

    def find_group_start(offset: Column) -> Column:
        matching_pages = F.filter(
            "pages", lambda page: offset.between(page["start"], page["end"] - 1)
        )
        preceding_starts = F.filter(
            get(matching_pages, 0)["starts"], lambda start: start <= offset
        )
        return when(offset >= total_size, total_size).otherwise(
            array_max(preceding_starts)
        )

    def append_next_start(starts: Column, _: Column) -> Column:
        overflow_offset = element_at(starts, -1) + col("capacity")
        return concat(starts, array(let(overflow_offset, find_group_start)))

    shard_starts = aggregate(
        array_repeat(lit(0), num_steps), array("reached"), append_next_start
    )
    return array_compact(F.slice(shard_starts, 2, num_steps))
