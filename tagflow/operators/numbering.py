"""Global row numbering, and the chunk and batch assignments derived from it."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    count,
    explode,
    from_json,
    get,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftright,
    sort_array,
    transform,
    when,
    xxhash64,
)

from tagflow.functions.numbers import ceil_div, floor_div
from tagflow.functions.text import column, quote_literal
from tagflow.session import checkpoint

Order = Sequence[str | Column]

CHUNK_ROWS = 5000
BATCH_TAGS = 50
_MAX_COPIES_PER_EXPLODE = 2**16

# A total order on the text historian. Rows that tie on all of these columns are exact duplicates.
HISTORY_ORDER = ("tag", "ts", "stored_at", "raw_value")

# monotonically_increasing_id() stores the row's offset within its partition in this many low bits.
_PARTITION_OFFSET_BITS = 33


def nulls_last(*col_names: str) -> list[Column]:
    """Return ascending sort expressions with nulls last, matching the laboratory extracts."""
    return [column(name).asc_nulls_last() for name in col_names]


def row_index_in_partition() -> Column:
    """Return the 0-based index of each row within its partition."""
    return monotonically_increasing_id().bitwiseAND(2**_PARTITION_OFFSET_BITS - 1)


def sort_balanced(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort globally into range partitions of similar size, even when the sort key is skewed.

    A plain sort sends all rows with equal keys to one task. Here a row's position in its input
    partition is a tiebreaker, which spreads large groups of duplicates across partitions. The
    position is assigned after a cheap local sort on the row hash, so that partitioning stays
    deterministic when a task is retried.
    """
    return (
        df.sortWithinPartitions(xxhash64(*map(column, df.columns)))
        .withColumn("_origin", monotonically_increasing_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .drop("_origin")
    )


def number_rows(
    df: DataFrame, order_by: Order, output_col: str = "row_no"
) -> DataFrame:
    """Add consecutive 1-based row numbers. The output partitions follow the same order.

    ``row_number()`` over an unpartitioned window would shuffle the table to one task. Instead, the
    sorted rows are checkpointed to fix their partitioning, and each partition offsets its local
    indices by the number of preceding rows. Only one count per partition is collected.
    """
    sorted_df = checkpoint(
        sort_balanced(df, order_by).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", _PARTITION_OFFSET_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    cumulative_sizes = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    offsets = from_json(lit(str(list(cumulative_sizes))), "array<bigint>")
    local_index = col("_place").bitwiseAND(2**_PARTITION_OFFSET_BITS - 1)
    return sorted_df.withColumn(
        output_col, offsets[partition_id] + local_index + 1
    ).drop("_place")


def chunk_rows(
    df: DataFrame,
    order_by: Order,
    chunk_size: int = CHUNK_ROWS,
    row_no: str = "row_no",
    chunk_no: str = "chunk_no",
) -> DataFrame:
    """Add 1-based row and chunk numbers. Only the last chunk can be smaller than ``chunk_size``."""
    _require_positive(chunk_size)
    numbered = number_rows(df, order_by, row_no)
    return numbered.withColumn(chunk_no, ceil_div(col(row_no), chunk_size))


def repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times, adding a 1-based ``copy_no``.

    Exploding in two stages keeps the intermediate arrays small.
    """
    block_size = lit(_MAX_COPIES_PER_EXPLODE).cast("long")
    block_start = col("copy_no")
    block_starts = sequence(lit(1), num_copies.cast("long"), block_size)
    blocks = df.where(num_copies > 0).withColumn("copy_no", explode(block_starts))
    copy_numbers = sequence(
        block_start, least(block_start + block_size - 1, num_copies)
    )
    return blocks.withColumn("copy_no", explode(copy_numbers))


def number_tags(tag_list: DataFrame) -> DataFrame:
    """Assign each tag a 1-based ``tag_no``, in code point order with nulls first."""
    return number_rows(tag_list.select("tag"), ["tag"], "tag_no")


def batch_tags(tag_list: DataFrame, batch_size: int = BATCH_TAGS) -> DataFrame:
    """Number the tags and add a 0-based ``batch_no``. Only the last batch can be partial."""
    _require_positive(batch_size)
    return number_tags(tag_list).withColumn(
        "batch_no", floor_div(col("tag_no") - 1, batch_size)
    )


def tag_batch_lists(batches: DataFrame) -> DataFrame:
    """Return one row per batch, with its tags formatted as an ``IN`` list for a source query."""
    tags = sort_array(collect_list("tag"))
    in_list = array_join(transform(tags, lambda tag: quote_literal(tag)), ",")
    return batches.groupBy("batch_no").agg(
        F.min("tag_no").alias("first_no"),
        F.max("tag_no").alias("last_no"),
        count("tag").alias("tag_count"),
        when(count("tag") > 0, in_list).alias("tag_list"),
    )


def bucketize(
    df: DataFrame, output_col: str, value: Column, splits: Column, max_splits: int
) -> DataFrame:
    """Add ``output_col``: the number of entries in the sorted array ``splits`` at most ``value``.

    The result is null where ``splits`` is null. The binary search is unrolled into one projection
    per step, so it stays in generated code and thousands of splits cost about a dozen comparisons.
    """
    bucketed = df.withColumn(output_col, array_size(splits) * 0)
    for bit in reversed(range(max_splits.bit_length())):
        stride = 2**bit
        should_advance = get(splits, col(output_col) + (stride - 1)) <= value
        bucketed = bucketed.withColumn(
            output_col, col(output_col) + when(should_advance, stride).otherwise(0)
        )
    return bucketed


def _require_positive(size: int) -> None:
    if size < 1:
        raise ValueError(f"The size must be at least 1, not {size}")
