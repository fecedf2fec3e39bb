"""The second pass of a distributed prefix sum over a table split into consecutive blocks."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tagflow.llm.expressions import nested_literal


def with_block_offsets(blocks: DataFrame, size_col: str) -> DataFrame:
    """Add ``block_offset``: the sum of ``size_col`` over all rows of preceding blocks.

    ``block`` is the row's partition id at the time ``blocks`` was materialized, so one total per
    partition is collected to the driver and the offsets are sent back as a literal. Materializing
    ensures that rows cannot change blocks between the two passes, even if an executor is lost.
    """
    totals = dict(blocks.groupBy("block").sum(size_col).collect())
    preceding_totals = (totals.get(block, 0) for block in range(max(totals, default=0)))
    offsets = nested_literal(
        list(accumulate(preceding_totals, initial=0)), "array<long>"
    )
    return blocks.withColumn("block_offset", offsets[col("block")])
