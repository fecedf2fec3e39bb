"""Find text spans by regex, merge them, and replace or redact them.

A span is a struct with a zero-based ``start`` and an exclusive ``end``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    get,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tagflow.llm.expressions import let

CONTEXT_CHARS = 64


def find_matches(texts_df: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Find the leftmost non-overlapping matches of each named pattern in the ``text`` column.

    The other columns must uniquely identify a text; duplicate rows count once. These key columns
    are returned with the pattern name as ``kind``, the matched ``value``, its ``start`` and ``end``
    in code points, and the context ``before`` and ``after`` it. Context stops at ``CONTEXT_CHARS``
    characters or the adjacent match of the same kind. Patterns must not match the empty string.

    Spark returns matched values but not their offsets, so offsets are computed as running sums of
    the match and gap lengths. Only the matches are shuffled for this.
    """
    key_cols = [name for name in texts_df.columns if name != "text"]
    all_matches = concat(
        *(_extract_matches(kind, pattern) for kind, pattern in patterns.items())
    )
    matches_df = texts_df.select(*key_cols, inline(all_matches)).distinct()
    running_window = Window.partitionBy(*key_cols, "kind").orderBy("match_no")
    end = F.sum(col("gap") + length("value")).over(running_window)
    return matches_df.withColumn("end", end).select(
        *key_cols,
        "kind",
        "value",
        (col("end") - length("value")).alias("start"),
        "end",
        "before",
        "after",
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order.

    With starts and ends sorted independently, a gap occurs exactly where a start is greater than
    the previous end.
    """

    def merge_sorted_bounds(bounds: Column) -> Column:
        starts, ends = bounds["start"], bounds["end"]

        def has_gap_before(index: Column) -> Column:
            return coalesce(get(starts, index) > get(ends, index - 1), lit(True))

        return zip_with(
            F.filter(starts, lambda _, index: has_gap_before(index)),
            F.filter(ends, lambda _, index: has_gap_before(index + 1)),
            _span_struct,
        )

    return let(
        _span_struct(sort_array(spans["start"]), sort_array(spans["end"])),
        merge_sorted_bounds,
    )


def replace_spans(parts: Column, spans: Column, replacement: str) -> Column:
    """Concatenate a string array, substituting ``replacement`` for each merged span of indices."""

    def join_with_replacement(array: Column, merged_spans: Column) -> Column:
        def join_slice(start: Column, end: Column) -> Column:
            segment = F.slice(array, (start + 1).cast("int"), (end - start).cast("int"))
            return array_join(segment, "")

        starts = concat(F.array(lit(0)), merged_spans["end"])
        ends = concat(merged_spans["start"], F.array(size(array)))
        return array_join(zip_with(starts, ends, join_slice), replacement)

    return let(
        parts,
        lambda array: let(
            spans, lambda merged_spans: join_with_replacement(array, merged_spans)
        ),
    )


def redact(text: Column, spans: Column, replacement: str = "[REDACTED]") -> Column:
    """Replace spans of ``text`` with ``replacement``. Spans are in code points and may overlap."""
    characters = regexp_extract_all(text, lit("(?s)."), 0)
    redacted = replace_spans(characters, merge_spans(spans), replacement)
    return when(size(spans) > 0, redacted).otherwise(text)


def _span_struct(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _extract_matches(kind: str, pattern: str) -> Column:
    def to_match_structs(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, index: struct(
                lit(kind).alias("kind"),
                index.alias("match_no"),
                value.alias("value"),
                length(gaps[index]).alias("gap"),
                right(gaps[index], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[index + 1], lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        matches = let(
            split("text", pattern), lambda gaps: to_match_structs(values, gaps)
        )
        return when(size(values) > 0, matches).otherwise(F.array())

    return let(regexp_extract_all("text", lit(pattern), 0), with_gaps)
