"""Queries that run the operators on a corpus directory and return compact, comparable results.

The directory contains ``documents``, ``pages``, ``benchmark`` and ``labels`` as
``<table>.parquet``. Where a query can be expressed in SQL, a constant next to the function holds
the equivalent DuckDB query.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    transform,
)

from tagflow.llm.decontamination import find_contamination
from tagflow.llm.html_extraction import extract_main_text
from tagflow.llm.line_dedup import dedup_lines
from tagflow.llm.packing import pack_documents
from tagflow.llm.pii import BASE_PII_KINDS, DISCOVERED_KIND, find_personal_data
from tagflow.llm.quality import fit_quality_model, score_quality
from tagflow.llm.sharding import shard_documents
from tagflow.llm.simhash import find_near_duplicate_groups
from tagflow.session import configure

QUALITY_THRESHOLD = 0.3
NUM_SHARDS = 8
TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return true for the 20% of ids held out to evaluate the quality model."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def with_quality_score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a quality ``score`` to ``docs`` using a model trained without the held-out labels."""
    return score_quality(docs, fit_quality_model(docs, labels.where(~is_held_out())))


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and add a checksum of each segment's token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    segments = pack_documents(docs, tokenizer_path, EOS_TOKEN_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within one word or character edit of an earlier line."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return dedup_lines(docs).select("doc_id", "text", "lines_removed")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum id in its near-duplicate cluster."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize the matched items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_DECONTAMINATION_SQL = r"""
    WITH texts AS (
        SELECT true AS is_item, item_id AS id, text FROM benchmark
        UNION ALL SELECT false, doc_id, text FROM documents
    ), worded AS (
        SELECT is_item, id, regexp_extract_all(
            translate(coalesce(text, ''),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM texts
    ), placed AS (
        SELECT is_item, id, least(len(words), 10) AS width,
               unnest(words) AS word, unnest(range(len(words))) AS place
        FROM worded
    ), ahead AS (
        SELECT *, list(word) OVER (
            PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
        FROM placed
    ), known AS (
        FROM ahead WHERE is_item AND len(run) = width
    ), scanned AS (
        SELECT id, place, run[:widths.width] AS run
        FROM ahead, (SELECT DISTINCT width FROM known) widths WHERE NOT is_item
    ), hit AS (
        SELECT s.id, k.id::VARCHAR AS item_id, unnest(range(s.place, s.place + k.width)) AS place
        FROM scanned s JOIN known k USING (run)
    ), summed AS (
        SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
        FROM hit GROUP BY id
    )
    SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
           coalesce(len(items), 0) AS n_items,
           sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
           n_hit IS NOT NULL AS contaminated
    FROM worded LEFT JOIN summed USING (id) WHERE NOT is_item"""


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return with_quality_score(docs, labels).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the base kinds."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        spans = F.filter("pii_spans", lambda span: span["kind"] == kind)
        return size(spans).cast("long").alias(f"n_{kind}")

    base_spans = F.filter("pii_spans", lambda span: span["kind"] != DISCOVERED_KIND)
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, BASE_PII_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by size in bytes.

    ``grown_shard`` is null because balanced sharding does not guarantee stable assignments when a
    shard is added.
    """
    manifest = shard_documents(
        read_corpus_table(spark, data_dir, "documents"), NUM_SHARDS
    )
    return manifest.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences and return the boundary records."""
    return pack_with_checksums(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )
