"""End-to-end tests for the CLI commands. All text, email addresses and keys are synthetic."""

import os
import random
import string
from uuid import uuid4

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from tagflow.llm.cli import main
from tagflow.llm.model_files import load_secret_model
from tagflow.llm.quality import fit_quality_model, score_quality
from tests.helpers import assert_rows_equal, collect_rows, table
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    generate_sentence,
)

ONE, TWO, THREE = (generate_sentence(random.Random(seed), 40) for seed in range(3))


@pytest.fixture
def stored(tmp_path):
    def write_parquet(df):
        path = str(tmp_path / uuid4().hex)
        df.write.parquet(path)
        return path

    return write_parquet


@pytest.fixture
def run(spark, stored, tmp_path):
    def run_command(command, source_df, *options):
        output_path = str(tmp_path / uuid4().hex)
        main([command, stored(source_df), output_path, *options])
        return spark.read.parquet(output_path)

    return run_command


def test_html_pages_are_deduplicated_sharded_and_packed(spark, run, stored):
    articles = [
        f"{ONE}<p>Thanks!",
        f"{ONE}<p>Thanks!",
        f"{TWO}<p>Thanks.<p>Thanks!",
        THREE,
    ]
    pages = [
        (page_id, f"<nav>Home</nav><article><p>{html}")
        for page_id, html in enumerate(articles)
    ]
    benchmark_path = stored(table(spark, "item_id long, text string", [(1, THREE)]))
    docs_df = run("extract-html", table(spark, "page_id long, html string", pages))
    docs_df = run("dedup-lines", run("dedup-documents", docs_df))
    docs_df = run("decontaminate", docs_df, "--benchmark", benchmark_path)
    expected = [(0, f"{ONE}\nThanks!"), (2, f"{TWO}\nThanks.")]
    assert_rows_equal(
        docs_df.select("doc_id", "text", "n_chars"),
        [(*row, len(row[1])) for row in expected],
    )

    shards_df = run("shard", docs_df, "--shards", "2")
    assert_rows_equal(
        shards_df.select("shard", "doc_id", "text"),
        [(0, *expected[0]), (1, *expected[1])],
    )
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed_df = run(
        "pack",
        docs_df,
        "--tokenizer",
        tokenizer_path,
        "--end-id",
        "50256",
        "--tokens",
        "32",
    )
    *full_sequences, last_sequence = sorted(
        collect_rows(packed_df.select("sequence_id", "n_tokens"))
    )
    assert full_sequences and full_sequences == [
        (sequence_id, 32) for sequence_id in range(last_sequence[0])
    ]


def test_saved_quality_model_matches_in_memory_scores(spark, run, stored, tmp_path):
    good_texts = [generate_sentence(random.Random(seed), 25) for seed in range(20)]
    docs_df = create_documents_df(
        spark,
        enumerate(
            good_texts + [text.upper().replace(" ", "!! ") for text in good_texts]
        ),
    )
    labels_df = table(
        spark,
        "doc_id long, quality int",
        [(doc_id, int(doc_id < 20)) for doc_id in range(40)],
    )
    model_path = str(tmp_path / "model")
    main(["fit-quality", stored(docs_df), model_path, "--labels", stored(labels_df)])
    filtered_df = run("filter-quality", docs_df, "--model", model_path)
    expected_df = score_quality(docs_df, fit_quality_model(docs_df, labels_df)).where(
        "doc_id < 20"
    )
    scores, expected = (
        dict(collect_rows(df.select("doc_id", "score")))
        for df in (filtered_df, expected_df)
    )
    assert scores == pytest.approx(expected)
    with pytest.raises(ValueError, match="not a SecretModel"):
        load_secret_model(spark, model_path)


def test_model_trained_on_labelled_candidates_masks_only_secrets(
    spark, run, stored, tmp_path
):
    rng = random.Random(0)
    keys = ["".join(rng.choices(string.ascii_letters, k=24)) + "7" for _ in range(61)]
    texts = [f"token = {key}" for key in keys[1:]] + [
        f"token = your_key_{n}" for n in range(60)
    ]
    candidates_df = run(
        "secret-candidates", create_documents_df(spark, enumerate(texts))
    )
    model_path = str(tmp_path / "model")
    main(
        [
            "fit-secrets",
            stored(candidates_df.withColumn("is_secret", col("doc_id") < 60)),
            model_path,
        ]
    )

    clean_rows = [(2, "token = your_key_99"), (3, None), (None, "")]
    docs_df = create_documents_df(
        spark, [*[(1, f"🙂 token = {keys[0]} ok")] * 2, *clean_rows]
    )
    report_df = run("scan-secrets", docs_df, "--model", model_path)
    assert_rows_equal(report_df.select("doc_id", "is_secret"), [(1, True), (2, False)])
    masked_df = run("mask-secrets", docs_df, "--model", model_path)
    assert_columns_preserved(masked_df)
    assert_rows_equal(
        masked_df.select("doc_id", "text"),
        [*[(1, "🙂 token = [REDACTED] ok")] * 2, *clean_rows],
    )


def test_masks_pii_and_leaves_other_rows_unchanged(spark, run):
    clean_rows = [(2, ONE), (3, None), (None, "")]
    masked_df = run(
        "mask-personal-data",
        create_documents_df(spark, [*[(1, "To a@b.example!")] * 2, *clean_rows]),
    )
    assert_columns_preserved(masked_df)
    assert_rows_equal(
        masked_df.select("doc_id", "text"), [*[(1, "To [REDACTED]!")] * 2, *clean_rows]
    )


def test_locates_edits_between_fingerprint_snapshots(spark, run):
    unchanged_rows = [(1, ONE), (None, None)]
    old_df = run(
        "fingerprint",
        create_documents_df(
            spark, [*unchanged_rows, (2, "Stays\nOld"), (3, "Gone"), (3, "Gone")]
        ),
    )
    new_df = run(
        "fingerprint",
        create_documents_df(spark, [*unchanged_rows, (2, "Stays\nNewer"), (4, "Hi")]),
    )
    old_path = os.path.dirname(old_df.inputFiles()[0])
    edits_df = run("locate-edits", new_df, "--since", old_path).select(
        "doc_id", "change", "start", "end"
    )
    expected = [
        (2, "removed", 6, 9),
        (2, "added", 6, 11),
        (3, "removed", 0, 4),
        (4, "added", 0, 2),
    ]
    assert_rows_equal(edits_df, expected)


def test_does_not_overwrite_existing_output(spark, stored):
    source_path = stored(create_documents_df(spark, [(1, ONE)]))
    with pytest.raises(AnalysisException, match="already exists"):
        main(["fingerprint", source_path, source_path])
    assert_rows_equal(spark.read.parquet(source_path).select("text"), [(ONE,)])
