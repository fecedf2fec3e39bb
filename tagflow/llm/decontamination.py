"""Detect and remove benchmark contamination in training documents using n-gram overlap.

A word is a run of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Each
benchmark item yields n-grams of ``ngram_size`` words; a shorter item with at least one word is a
single n-gram. The benchmark hashes are broadcast to filter document n-grams map-side, and only
the remaining candidates are joined and compared word for word.
"""

import string
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    least,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tagflow.llm.documents import (
    document_key,
    document_text,
    select_keyed_texts,
    unique_column_name,
    join_document_results,
)
from tagflow.llm.expressions import nested_literal, coalesce_array, array_sum
from tagflow.llm.probing import filter_by_known_hashes
from tagflow.llm.spans import merge_spans, replace_spans
from tagflow.llm.word_windows import explode_word_ngrams
from tagflow.operators.joins import broadcast_if_small
from tagflow.session import materialize

NGRAM_SIZE = 10

# All non-alphanumeric ASCII characters.
_SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD_PATTERN = r"[a-zA-Z0-9\x80-\x{10FFFF}]++"


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Annotate ``docs`` with their overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    Adds ``n_words``, ``hit_spans`` (merged spans of word positions covered by a matching n-gram),
    ``n_hit`` (the number of words in those spans) and ``item_ids`` (the sorted ids of matching
    items, as strings). Null text has zero words. An item with a null id still matches but is not
    listed, duplicate items count once, and an empty benchmark matches nothing. Other edge cases
    follow the conventions in :mod:`tagflow.llm`.
    """

    def build_overlap_columns(result: Column) -> dict[str, Column]:
        spans = coalesce_array(result["spans"])
        return {
            "hit_spans": spans,
            "n_hit": array_sum(
                transform(spans, lambda span: span["end"] - span["start"])
            ),
            "item_ids": coalesce_array(result["item_ids"]),
        }

    with_word_count = docs.withColumn(
        "n_words", regexp_count(document_text(), lit(_WORD_PATTERN)).cast("long")
    )
    return join_document_results(
        with_word_count,
        _find_contaminated_docs(docs, benchmark, ngram_size),
        build_overlap_columns,
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    ngram_size: int = NGRAM_SIZE,
) -> DataFrame:
    """Drop contaminated documents from ``docs``, or remove only their matching spans.

    Each word is removed along with its trailing punctuation and whitespace. Uncontaminated rows,
    including those with null text, are returned unchanged and are not deduplicated.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    contaminated = _find_contaminated_docs(docs, benchmark, ngram_size)
    if remove == "documents":
        join_key = unique_column_name(docs, "doc")
        contaminated_keys = contaminated.select(col("doc").alias(join_key))
        return (
            docs.withColumn(join_key, document_key())
            .join(contaminated_keys, join_key, "left_anti")
            .drop(join_key)
        )

    def remove_matched_spans(result: Column) -> dict[str, Column]:
        leading_separators = regexp_extract("text", rf"\A[{_SEPARATOR_CHARS}]*+", 0)
        tokens = regexp_extract_all(
            "text", lit(f"{_WORD_PATTERN}[{_SEPARATOR_CHARS}]*+"), 0
        )
        cleaned_text = concat(
            leading_separators, replace_spans(tokens, result["spans"], "")
        )
        return {"text": when(result.isNotNull(), cleaned_text).otherwise(col("text"))}

    return join_document_results(docs, contaminated, remove_matched_spans)


def _find_contaminated_docs(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int
) -> DataFrame:
    """Return one row per contaminated ``doc``, with its merged ``spans`` and ``item_ids``."""
    if ngram_size < 1:
        raise ValueError(f"A window needs at least one word, not {ngram_size}")
    items = benchmark.select(
        col("item_id").cast("string"), _tokenize_words().alias("words")
    )
    items_with_width = items.withColumn("width", least(size("words"), lit(ngram_size)))
    benchmark_ngrams = materialize(
        explode_word_ngrams(items_with_width.where(col("width") > 0))
        .groupBy("hash", "window")
        .agg(collect_set("item_id").alias("item_ids"))
    )
    # Safe to collect: there are at most ngram_size distinct widths, and usually only one.
    widths = benchmark_ngrams.agg(collect_set(size("window"))).first()[0]

    tokenized_docs = select_keyed_texts(docs).select(
        "doc", _tokenize_words().alias("words")
    )
    doc_ngrams = explode_word_ngrams(
        tokenized_docs.withColumn(
            "width", explode(nested_literal(widths, "array<int>"))
        )
    )
    candidates = filter_by_known_hashes(doc_ngrams, benchmark_ngrams)
    matches = candidates.join(broadcast_if_small(benchmark_ngrams), ["hash", "window"])
    span = struct("start", (col("start") + col("width")).alias("end"))
    matches_by_doc = matches.groupBy("doc").agg(
        collect_set(span).alias("spans"), collect_set("item_ids").alias("item_ids")
    )
    return materialize(
        matches_by_doc.select(
            "doc",
            merge_spans(col("spans")).alias("spans"),
            sort_array(array_distinct(flatten("item_ids"))).alias("item_ids"),
        )
    )


def _tokenize_words() -> Column:
    lowercase_text = translate(
        document_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0)
