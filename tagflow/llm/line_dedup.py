"""Remove exact and near-duplicate lines across a corpus, keeping the first occurrence.

Two lines are within ``k`` edits only if deleting at most ``k`` tokens from each can make them
equal (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007). Each line
therefore emits hashes of its deletion variants, which serve as the join key. Candidate pairs are
verified by edit distance, and the later line of each pair is removed.

One join handles both word and character tokens. Word-level matching finds reworded lines.
Character-level matching finds what it misses: a dropped space, or a typo in a line with few words
or in a script that is written without spaces.
"""

from collections.abc import Iterator, Sequence
from functools import lru_cache, partial, reduce
from hashlib import blake2b
from itertools import combinations
from operator import add
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    arrow_udf,
    btrim,
    col,
    collect_list,
    concat,
    explode,
    first,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tagflow.llm.documents import (
    document_text,
    select_keyed_texts,
    join_document_results,
)
from tagflow.llm.expressions import let, coalesce_array
from tagflow.llm.probing import selective_join
from tagflow.session import materialize

_VARIANTS_PER_BATCH = 100_000
_WORD_HASH_CACHE_SIZE = 2**15
_NO_GAP = -1
_WORDS_PER_EDIT = 10
_CHARS_PER_EDIT = 11


def dedup_lines(docs: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove duplicate lines from ``text`` and add their count as ``lines_removed``.

    A line is removed if any earlier line, in the same or a preceding document, is within
    ``max_edits`` insertions, deletions or substitutions of either words or characters. That earlier
    line may itself have been removed. Blank lines are preserved as formatting. A document that
    loses every line is kept with empty text. Spaces, tabs and carriage returns separate words.

    The allowed edit distance scales with the length of the removed line: ten words per word edit,
    or eleven characters per character edit. Shorter lines are removed only as exact duplicates, so
    "Step 2" is kept after "Step 1".

    A line of ``n`` tokens has about ``n ** max_edits`` variants, so values above 1 are practical
    only for short lines. Nulls, ties, duplicate rows, extra columns and empty tables follow the
    rules of :mod:`tagflow.llm`; copies of a row do not make its lines count as duplicates.
    """
    if max_edits < 0:
        raise ValueError(f"max_edits must not be negative, but is {max_edits}")
    lines = _explode_lines(docs)
    first_occurrences = materialize(_find_first_occurrences(lines, max_edits))
    retained = first_occurrences.select("place")
    if max_edits > 0:
        retained = retained.join(
            _find_near_duplicate_lines(lines, first_occurrences, max_edits),
            "place",
            "left_anti",
        )
    per_document = retained.groupBy(col("place.doc").alias("doc")).agg(
        collect_list("place.line_no").alias("line_nos")
    )
    return join_document_results(
        docs, materialize(per_document), _build_deduplicated_columns
    )


def is_within_edit_distance(
    left: Sequence[str], right: Sequence[str], bound: int
) -> bool:
    """Return whether the edit distance is at most ``bound``, in time linear in the length."""
    if left == right:
        return True
    if bound == 0 or abs(len(left) - len(right)) > bound:
        return False
    prefix_len = len(commonprefix([left, right]))
    return any(
        is_within_edit_distance(
            left[prefix_len + skip_left :], right[prefix_len + skip_right :], bound - 1
        )
        for skip_left, skip_right in ((1, 1), (1, 0), (0, 1))
    )


def _is_blank(line: Column) -> Column:
    return btrim(line, lit(" \t\r")) == ""


def _split_words(line: Column) -> Column:
    for separator in "\t\r":
        line = replace(line, lit(separator), lit(" "))
    return array_remove(split(line, " "), "")


def _tokenize_line(line: str, by_word: bool) -> Sequence[str]:
    """Tokenize a line into characters, or into the same words as :func:`_split_words`."""
    if not by_word:
        return line
    return list(filter(None, line.replace("\t", " ").replace("\r", " ").split(" ")))


def _allowed_edits(num_tokens: Column, by_word: bool, max_edits: int) -> Column:
    """Return the maximum edit distance at which a line of ``num_tokens`` tokens is a duplicate."""
    tokens_per_edit = _WORDS_PER_EDIT if by_word else _CHARS_PER_EDIT
    return least((num_tokens / tokens_per_edit).cast("int"), lit(max_edits))


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, with a ``place`` key that sorts in corpus order."""
    numbered = posexplode(split("text", "\n")).alias("line_no", "line")
    lines = (
        select_keyed_texts(docs).select("doc", numbered).where(~_is_blank(col("line")))
    )
    return lines.select(struct("doc", "line_no").alias("place"), "line")


def _find_first_occurrences(lines: DataFrame, max_edits: int) -> DataFrame:
    """Return the first ``place`` of each distinct line, keyed by a 128-bit hash.

    Partial aggregation collapses duplicates before the shuffle.
    """
    hashed = lines.withColumns(
        {"chars": length("line"), "words": _split_words(col("line"))}
    ).select(
        "place",
        xxhash64("line").alias("high"),
        xxhash64(lit(1), "line").alias("low"),
        _segment_hashes(col("line"), col("chars"), False, max_edits).alias(
            "char_segments"
        ),
        _segment_hashes(col("words"), F.size("words"), True, max_edits).alias(
            "word_segments"
        ),
    )
    first_occurrences = hashed.groupBy("high", "low").agg(
        F.min("place").alias("place"),
        first("char_segments").alias("char_segments"),
        first("word_segments").alias("word_segments"),
    )
    return first_occurrences.drop("high", "low")


def _segment_hashes(
    tokens: Column, num_tokens: Column, by_word: bool, max_edits: int
) -> Column:
    """Return blocking keys such that any two lines within the edit bound share at least one.

    If the shorter line is split into ``max_edits + 1`` segments, one of them appears unchanged in
    the longer line, shifted by no more than the surrounding edits allow (Li et al., "Pass-Join",
    VLDB 2012). The other line's length is unknown, so keys cover every possible length difference.
    Lines too short to have a near-duplicate get null.
    """
    slice_fn = F.slice if by_word else substring
    num_segments = max_edits + 1
    hashes = []
    for length_diff in range(num_segments):
        shorter_len = greatest(num_tokens - length_diff, lit(0)).cast("long")
        for index in range(num_segments):
            start, end = (
                (shorter_len * boundary / num_segments).cast("int")
                for boundary in (index, index + 1)
            )
            edits_after = max_edits - index
            min_shift = max(-index, length_diff - edits_after)
            max_shift = min(index, length_diff + edits_after)
            for shift in range(min_shift, max_shift + 1):
                segment = slice_fn(
                    tokens, greatest(start + (shift + 1), lit(1)), end - start
                )
                hashes.append(xxhash64(shorter_len, lit(index), segment))
    return when(
        _allowed_edits(num_tokens + max_edits, by_word, max_edits) > 0, array(*hashes)
    )


def _find_near_duplicate_lines(
    lines: DataFrame, first_occurrences: DataFrame, max_edits: int
) -> DataFrame:
    """Return the ``place`` of each first occurrence that is a near-duplicate of an earlier line."""
    word_edits = _allowed_edits(F.size(_split_words(col("line"))), True, max_edits)
    char_edits = _allowed_edits(length("line"), False, max_edits)
    bound = when(col("by_word"), word_edits).otherwise(char_edits)
    candidates = selective_join(
        lines, _rank_candidate_lines(first_occurrences), "place"
    )
    candidates = materialize(candidates.withColumn("bound", bound))
    gap_schema = ", ".join(f"gap_{slot} int" for slot in range(max_edits))
    variants = candidates.select("rank", "line", "by_word").mapInArrow(
        partial(_emit_variants, max_edits=max_edits),
        f"rank long, variant long, {gap_schema}",
    )
    earlier_lines = candidates.select(
        col("rank").alias("earlier"), col("line").alias("earlier_line")
    )
    pairs = (
        _join_variants(variants, max_edits)
        .join(earlier_lines, "earlier")
        .join(candidates, "rank")
    )

    @arrow_udf("boolean")
    def is_near_duplicate_udf(
        lefts: pa.Array, rights: pa.Array, by_word: pa.Array, bounds: pa.Array
    ) -> pa.Array:
        columns = (column.to_pylist() for column in (lefts, rights, by_word, bounds))
        return pa.array(map(_is_near_duplicate, *columns), pa.bool_())

    near_duplicates = pairs.where(
        is_near_duplicate_udf("line", "earlier_line", "by_word", "bound")
    )
    return materialize(near_duplicates.select("place"))


def _is_near_duplicate(left: str, right: str, by_word: bool, bound: int) -> bool:
    return bound > 0 and is_within_edit_distance(
        _tokenize_line(left, by_word), _tokenize_line(right, by_word), bound
    )


def _rank_candidate_lines(first_occurrences: DataFrame) -> DataFrame:
    """Return the lines that share a segment with another, with a ``rank`` ordered by ``place``.

    No other line can have a near-duplicate, so skipping their variants loses no matches. A line has
    one row per tokenization in which it shares a segment, distinguished by ``by_word``.
    """

    def explode_segments(column_name: str, by_word: bool) -> DataFrame:
        segment = explode(array_distinct(column_name)).alias("segment")
        return first_occurrences.select("place", lit(by_word).alias("by_word"), segment)

    segments = explode_segments("char_segments", False).union(
        explode_segments("word_segments", True)
    )
    shared_keys = (
        segments.groupBy("segment").count().where(col("count") > 1).select("segment")
    )
    candidates = selective_join(segments, shared_keys, "segment", "left_semi").select(
        "place", "by_word"
    )
    return (
        candidates.distinct()
        .orderBy("place")
        .withColumn("rank", monotonically_increasing_id())
    )


def _join_variants(variants: DataFrame, max_edits: int) -> DataFrame:
    """Return (``rank``, ``earlier``) candidate pairs, at least one per line with an earlier match.

    A shared variant alone allows up to twice the edit bound. Deletions at the same gap in both
    lines count as one substitution, and every other deletion costs one edit. Within a variant,
    lines are therefore grouped by the gaps they could share and their number of other deletions
    (``spare``). A line matches all of a group or none of it, so it is paired only with the
    earliest member.
    """
    is_shared = (F.min("rank") < F.max("rank")).alias("shared")
    shared_keys = (
        variants.groupBy("variant").agg(is_shared).where("shared").select("variant")
    )
    shared_variants = materialize(
        selective_join(variants, shared_keys, "variant", "left_semi")
    )

    gaps = [col(f"gap_{slot}") for slot in range(max_edits)]
    num_deletions = reduce(add, ((gap != _NO_GAP).cast("int") for gap in gaps))
    gap_subsets = [
        array_remove(array(lit(_NO_GAP), *subset), _NO_GAP)
        for size in range(max_edits + 1)
        for subset in combinations(gaps, size)
    ]
    alignments = shared_variants.withColumn(
        "common", explode(array_distinct(array(*gap_subsets)))
    ).select(
        "variant", "common", "rank", (num_deletions - F.size("common")).alias("spare")
    )
    groups = alignments.groupBy(
        "variant", "common", col("spare").alias("group_spare")
    ).agg(F.min("rank").alias("earlier"))
    num_edits = F.size("common") + col("spare") + col("group_spare")
    matches = alignments.join(groups, ["variant", "common"]).where(
        num_edits <= max_edits
    )
    return (
        matches.where(col("earlier") < col("rank")).select("rank", "earlier").distinct()
    )


def _emit_variants(
    batches: Iterator[pa.RecordBatch], max_edits: int
) -> Iterator[pa.RecordBatch]:
    column_names = ["rank", "variant", *(f"gap_{slot}" for slot in range(max_edits))]

    def to_record_batch(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        return pa.record_batch(
            list(map(np.concatenate, zip(*parts, strict=True))), column_names
        )

    buffer, num_rows = [], 0
    for batch in batches:
        for rank, line, by_word in zip(*batch.to_pydict().values(), strict=True):
            for hashes, gaps in _generate_deletion_variants(
                _encode_tokens(line, by_word), max_edits
            ):
                buffer.append((np.full(len(hashes), rank), hashes, *gaps))
                num_rows += len(hashes)
                if num_rows >= _VARIANTS_PER_BATCH:
                    yield to_record_batch(buffer)
                    buffer, num_rows = [], 0
    if buffer:
        yield to_record_batch(buffer)


def _encode_tokens(line: str, by_word: bool) -> np.ndarray:
    """Encode each token as a 64-bit integer: a character's code point, or a word's hash."""
    if not by_word:
        return np.frombuffer(line.encode("utf-32-le"), "<u4").astype(np.uint64)
    return np.frombuffer(
        b"".join(map(_hash_word, _tokenize_line(line, by_word))), "<u8"
    )


@lru_cache(_WORD_HASH_CACHE_SIZE)
def _hash_word(word: str) -> bytes:
    return blake2b(word.encode(), digest_size=8).digest()


def _generate_deletion_variants(
    token_ids: np.ndarray, max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hashes and gaps of all variants with up to ``max_edits`` tokens deleted.

    A gap is the position of a deletion in the shortened line. The hash is a sum over tokens and
    their positions, so with prefix sums for each possible left shift, a variant is hashed in a few
    additions without being materialized.
    """
    num_tokens = len(token_ids)
    positions = np.arange(num_tokens, dtype=np.uint64)
    shifts = np.arange(max_edits + 1, dtype=np.uint64)[:, None]
    prefix_sums = np.zeros((max_edits + 1, num_tokens + 1), np.uint64)
    np.cumsum(
        _mix_splitmix64(((positions - shifts) << 32) ^ token_ids),
        axis=1,
        out=prefix_sums[:, 1:],
    )

    yield prefix_sums[0, -1:].view(np.int64), np.full((max_edits, 1), _NO_GAP, np.int32)
    for num_leading in range(max_edits):
        for leading_indices in combinations(range(num_tokens), num_leading):
            last_indices = np.arange(max(leading_indices, default=-1) + 1, num_tokens)
            hashes = np.full(len(last_indices), prefix_sums[num_leading + 1, -1])
            gaps = np.full((max_edits, len(last_indices)), _NO_GAP, np.int32)
            for shift, deleted_index in enumerate([*leading_indices, last_indices]):
                hashes += prefix_sums[shift, deleted_index]
                hashes -= prefix_sums[shift + 1, deleted_index + 1]
                gaps[shift] = deleted_index - shift
            yield hashes.view(np.int64), gaps


def _mix_splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function."""
    values = values + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def _build_deduplicated_columns(found: Column) -> dict[str, Column]:
    retained_line_nos = coalesce_array(found["line_nos"])
    all_lines = split(document_text(), "\n")

    def rebuild_text(lines: Column) -> Column:
        blank_line_nos = array_compact(
            transform(lines, lambda line, i: when(_is_blank(line), i))
        )
        line_nos = sort_array(concat(retained_line_nos, blank_line_nos))
        return array_join(transform(line_nos, lambda i: lines[i]), "\n")

    num_non_blank = F.size(F.filter(all_lines, lambda line: ~_is_blank(line)))
    return {
        "text": let(all_lines, rebuild_text),
        "lines_removed": (num_non_blank - F.size(retained_line_nos)).cast("long"),
    }
