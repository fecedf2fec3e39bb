"""Near-duplicate document detection using SimHash fingerprints and multi-index hashing.

Fingerprints follow Charikar (STOC 2002). The Hamming distance search is exact and follows Norouzi,
Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (CVPR 2012).
"""

from collections.abc import Iterator
from itertools import combinations, islice, pairwise, repeat
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    greatest,
    inline,
    least,
)

from tagflow.llm.documents import document_key, select_keyed_texts, unique_column_name
from tagflow.llm.expressions import nested_literal
from tagflow.operators.graph import label_components
from tagflow.session import materialize

FINGERPRINT_BITS = 64
_HASH_BATCH_SIZE = 2**15


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash fingerprint of a text as a long.

    The text is split on ASCII whitespace, and only A to Z are lowercased. Every sequence of
    ``shingle_words`` consecutive words is a shingle, including duplicates; a shorter text is a
    single shingle. A bit is set if it is set in the XXH64 hash of more than half the shingles.
    Returns zero if the text is null or has no words.
    """

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(text.as_py() or b"", shingle_words) for text in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return simhash_udf(text.cast("binary"))


def find_near_duplicate_groups(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Fingerprints that differ in at most ``max_distance`` bits are connected. ``component_id`` is the
    minimum ID in the connected component, and is null only if all of its IDs are null. Null and
    empty texts have fingerprint zero and are matched like any other. Duplicate rows are preserved,
    and empty input returns no rows.
    """
    fingerprints_df, groups_df = _group_by_fingerprint(
        docs_df, shingle_words, max_distance
    )
    members_df = fingerprints_df.join(groups_df, "fingerprint")
    return members_df.select(
        "doc.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs_df: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the first row of each group from :func:`find_near_duplicate_groups`, with all columns.

    Ties between rows with the same ID and text are broken arbitrarily.
    """
    join_key = unique_column_name(docs_df, "doc")
    _, groups_df = _group_by_fingerprint(docs_df, shingle_words, max_distance)
    canonical_keys_df = groups_df.where("leads").select(col("first").alias(join_key))
    canonical_df = docs_df.withColumn(join_key, document_key()).join(
        canonical_keys_df, join_key, "left_semi"
    )
    return canonical_df.dropDuplicates([join_key]).drop(join_key)


def find_hamming_pairs(
    fingerprints_df: DataFrame, max_distance: int, max_bucket_size: int | None = None
) -> DataFrame:
    """Find all pairs ``low < high`` of distinct ``fingerprint`` values within ``max_distance``.

    The bits are split into enough segments that any matching pair differs by at most one bit in
    some segment. Each segment has its own hash table. A fingerprint probes the Hamming ball around
    each of its segments, and the candidates are verified against the full distance.

    A large group of near-duplicates skews a few buckets, where pairwise comparison would take
    quadratic time. Buckets larger than ``max_bucket_size`` are excluded from the tables. Their
    members still find all matches in other buckets, and find each other by probing the Hamming
    ball around the full fingerprint. The default threshold picks the cheaper of the two methods.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"max_distance must lie in 0 to {FINGERPRINT_BITS - 1}, not {max_distance}"
        )
    if max_bucket_size is None:
        max_bucket_size = sum(
            comb(FINGERPRINT_BITS, num_flips) for num_flips in range(max_distance + 1)
        )
    num_segments = max_distance // 2 + 1
    entries_df = _table(fingerprints_df, num_segments)
    bucket_sizes_df = entries_df.groupBy("segment", "bucket").count()
    hot_buckets_df = materialize(bucket_sizes_df.where(col("count") > max_bucket_size))
    index_df = entries_df.join(hot_buckets_df, ["segment", "bucket"], "left_anti")
    pairs_df = _probe_buckets(fingerprints_df, index_df, num_segments, max_distance)
    if not hot_buckets_df.isEmpty():
        hot_entries_df = entries_df.join(
            hot_buckets_df, ["segment", "bucket"], "left_semi"
        )
        hot_fingerprints_df = materialize(
            hot_entries_df.select(col("entry").alias("fingerprint")).distinct()
        )
        pairs_df = pairs_df.unionByName(
            _probe_buckets(
                hot_fingerprints_df, _table(hot_fingerprints_df, 1), 1, max_distance
            )
        )
    return pairs_df.distinct()


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        batch = hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
        bit_counts += (
            np.unpackbits(batch)
            .reshape(-1, FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()


def _group_by_fingerprint(
    docs_df: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``doc`` and ``fingerprint``, and the ``first`` doc of each fingerprint's group.

    Fingerprints are deduplicated first, so any number of exact duplicates becomes a single vertex.
    ``leads`` flags the fingerprint of the group's first document.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}")
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        select_keyed_texts(docs_df).select("doc", fingerprint)
    )
    vertices_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc").alias("doc"))
    )
    edges_df = find_hamming_pairs(vertices_df, max_distance).toDF("parent", "child")
    components_df = label_components(edges_df).withColumnRenamed("id", "fingerprint")
    labeled_df = materialize(vertices_df.join(components_df, "fingerprint"))
    first_docs_df = materialize(
        labeled_df.groupBy("name").agg(F.min("doc").alias("first"))
    )
    mapping_df = labeled_df.join(first_docs_df, "name").select("fingerprint", "first")
    first_doc = coalesce("first", "doc")
    groups_df = vertices_df.join(mapping_df, "fingerprint", "left").select(
        "fingerprint",
        first_doc.alias("first"),
        (first_doc == col("doc")).alias("leads"),
    )
    return fingerprints_df, materialize(groups_df)


def _table(fingerprints_df: DataFrame, num_segments: int) -> DataFrame:
    """Index each fingerprint as an ``entry`` in one ``bucket`` per ``segment``."""
    buckets_df = _explode_buckets(
        fingerprints_df, num_segments, radii=[0] * num_segments
    )
    return buckets_df.withColumnRenamed("fingerprint", "entry")


def _probe_buckets(
    fingerprints_df: DataFrame,
    index_df: DataFrame,
    num_segments: int,
    max_distance: int,
) -> DataFrame:
    # Pigeonhole principle: if every segment exceeded its radius, the total would exceed max_distance.
    radii = [
        (max_distance - segment) // num_segments for segment in range(num_segments)
    ]
    candidates_df = _explode_buckets(fingerprints_df, num_segments, radii).join(
        index_df, ["segment", "bucket"]
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("entry")))
    return candidates_df.where(distance.between(1, max_distance)).select(
        least("fingerprint", "entry").alias("low"),
        greatest("fingerprint", "entry").alias("high"),
    )


def _explode_buckets(
    fingerprints_df: DataFrame, num_segments: int, radii: list[int]
) -> DataFrame:
    """Explode each fingerprint into every ``bucket`` within the Hamming radius of each ``segment``."""
    segment_bounds = pairwise(
        FINGERPRINT_BITS * index // num_segments for index in range(num_segments + 1)
    )
    probes = [
        {
            "segment": segment,
            "mask": _bit_mask(range(*bounds)),
            "flips": _bit_mask(flipped_bits),
        }
        for segment, bounds in enumerate(segment_bounds)
        for flipped_bits in _iter_hamming_ball(range(*bounds), radii[segment])
    ]
    probe_cols = inline(
        nested_literal(probes, "array<struct<segment: int, mask: long, flips: long>>")
    )
    bucket = col("fingerprint").bitwiseAND(col("mask")).bitwiseXOR(col("flips"))
    probes_df = fingerprints_df.select("fingerprint", probe_cols)
    return probes_df.select("fingerprint", "segment", bucket.alias("bucket"))


def _iter_hamming_ball(bits: range, radius: int) -> Iterator[tuple[int, ...]]:
    for num_flips in range(radius + 1):
        yield from combinations(bits, num_flips)


def _bit_mask(bits: range | tuple[int, ...]) -> int:
    """Return the signed long with exactly these bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)
