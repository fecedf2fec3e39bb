"""Test the LLM queries against the stored tables and empty tables with the same schemas."""

import re
import zlib
from html import unescape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tagflow.llm import queries
from tests.comparison import assert_tables_equal
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpus import read_stored_rows

TABLES = ("documents", "pages", "benchmark", "labels")
EXPECTED_SCHEMAS = {
    queries.line_dedup: "doc_id bigint, text string, lines_removed bigint",
    queries.html_extraction: "page_id bigint, url string, text string, n_chars bigint",
    queries.simhash_near_dedup: "doc_id bigint, fingerprint string, component_id bigint",
    queries.benchmark_decontamination: (
        "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, "
        "contaminated boolean"
    ),
    queries.quality_classifier: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.personal_data: (
        "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, "
        "base_sha256 string, spans string"
    ),
    queries.sharding: (
        "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
        "grown_shard int"
    ),
    queries.packing: (
        "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
        "sequence_id bigint, offset bigint"
    ),
}


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def empty_dir(data_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        schema = pq.read_schema(f"{data_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_empty_input_returns_expected_schema_and_no_rows(spark, empty_dir, query):
    result_df = query(spark, empty_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)) == EXPECTED_SCHEMAS[query]
    assert result_df.collect() == []


def test_decontamination_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(
            queries.BENCHMARK_DECONTAMINATION_SQL
        ).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(
        queries.benchmark_decontamination(spark, data_dir).toArrow(), expected
    )


def test_html_extraction_returns_article_text_for_every_page(spark, data_dir):
    def extract_article(html):
        blocks = re.split("<.*?>", re.search("(?s)<article>(.*)</article>", html)[1])
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = read_stored_rows(data_dir, "pages", "page_id", "html")
    extracted_df = queries.html_extraction(spark, data_dir).select("page_id", "text")
    assert_rows_equal(
        extracted_df, [(page_id, extract_article(html)) for page_id, html in pages]
    )


def test_quality_classifier_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels = dict(read_stored_rows(data_dir, "labels", "doc_id", "quality"))
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    scored_rows = collect_rows(queries.quality_classifier(spark, data_dir))
    predictions = {
        doc_id: predicted
        for doc_id, is_held_out, _, predicted in scored_rows
        if is_held_out and doc_id in labels
    }
    assert set(predictions) == held_out_ids
    assert sum(
        labels[doc_id] == predictions[doc_id] for doc_id in held_out_ids
    ) >= 0.97 * len(held_out_ids)

    flipped_labels = [
        quality ^ (doc_id in held_out_ids) for doc_id, quality in labels.items()
    ]
    flipped_table = pa.table({"doc_id": list(labels), "quality": flipped_labels})
    pq.write_table(flipped_table, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    assert_rows_equal(queries.quality_classifier(spark, str(tmp_path)), scored_rows)
