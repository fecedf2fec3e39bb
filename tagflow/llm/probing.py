"""Filter a large table to the few rows with a known key, avoiding a full shuffle.

The known keys are broadcast if they fit within the broadcast limit. Otherwise a size-bounded Bloom
filter is broadcast instead, and only the rows that pass it are shuffled for an exact join. In both
cases the large table is scanned once. The filter is register-blocked (Putze, Sanders and Singler,
WEA 2007), so it can be stored as a regular table of 64-bit words.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from tagflow.llm.documents import unique_column_name
from tagflow.operators.joins import get_broadcast_limit, estimate_total_bytes
from tagflow.session import checkpoint_with_metrics, materialize

# About 130 MB when stored in Spark's hash table for long keys.
MAX_BROADCAST_HASHES = 2**22
_BITS_PER_KEY = 3


def filter_by_known_hashes(
    df: DataFrame, known_df: DataFrame, max_broadcast: int = MAX_BROADCAST_HASHES
) -> DataFrame:
    """Return the rows of ``df`` whose 64-bit ``hash`` appears in ``known_df``.

    ``df`` is not shuffled if there are at most ``max_broadcast`` distinct known hashes.
    """
    candidates, exact_hashes = _broadcast_prefilter(df, known_df, max_broadcast)
    return (
        candidates
        if exact_hashes is None
        else candidates.join(exact_hashes, "hash", "left_semi")
    )


def count_known_hashes(
    df: DataFrame, known_df: DataFrame, max_broadcast: int = MAX_BROADCAST_HASHES
) -> DataFrame:
    """Return each ``hash`` of ``known_df`` that occurs in ``df``, with its ``count`` in ``df``.

    Counts are partially aggregated before the shuffle, so hot keys do not cause skew.
    """
    candidates, exact_hashes = _broadcast_prefilter(df, known_df, max_broadcast)
    counts = candidates.groupBy("hash").count()
    return (
        counts
        if exact_hashes is None
        else counts.join(exact_hashes, "hash", "left_semi")
    )


def selective_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Perform an inner or semi join where most rows of ``df`` have no match in ``lookup_df``."""
    lookup_df, metrics = checkpoint_with_metrics(
        lookup_df, size=estimate_total_bytes(lookup_df)
    )
    if metrics.size <= get_broadcast_limit(lookup_df.sparkSession):
        return df.join(broadcast(lookup_df), key, how)
    return bloom_prefilter(df, lookup_df, key).join(lookup_df.hint("merge"), key, how)


def bloom_prefilter(
    df: DataFrame, known_df: DataFrame, key: str, words: int = MAX_BROADCAST_HASHES
) -> DataFrame:
    """Return all rows of ``df`` whose ``key`` is in ``known_df``, plus some false positives.

    At most ``words`` 64-bit words are broadcast. The false positive rate is about 1 in 100 at four
    known keys per word and 1 in 6 at sixteen. Far beyond that, nearly every row passes, which
    affects performance but not correctness.
    """
    key_hash = xxhash64(key)
    word_index = pmod(shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY), lit(words))
    bit_positions = (
        shiftright(key_hash, 6 * index).bitwiseAND(63) for index in range(_BITS_PER_KEY)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), map(_bit_mask, bit_positions))

    index_col = unique_column_name(df, "word_no")
    word_col = unique_column_name(df, "word")
    bloom_filter = materialize(
        known_df.groupBy(word_index.alias(index_col)).agg(bit_or(mask).alias(word_col))
    )
    might_contain = (word_index == col(index_col)) & (
        bitwise_not(word_col).bitwiseAND(mask) == 0
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def _broadcast_prefilter(
    df: DataFrame, known_df: DataFrame, max_broadcast: int
) -> tuple[DataFrame, DataFrame | None]:
    """Prefilter ``df`` by broadcasting either the known hashes or their Bloom filter.

    Return the remaining rows and the hashes needed to remove false positives, or ``None`` in place
    of the hashes if the result is already exact.
    """
    hashes = materialize(known_df.select("hash").distinct())
    if hashes.count() <= max_broadcast:
        return df.join(broadcast(hashes), "hash", "left_semi"), None
    return bloom_prefilter(df, hashes, "hash", max_broadcast), hashes.hint("merge")


def _bit_mask(place: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), place.cast("int"))
