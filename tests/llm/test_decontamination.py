import random
import re

from pyspark.sql.functions import lit

from tagflow.llm.decontamination import decontaminate, find_contamination
from tagflow.llm.probing import filter_by_known_hashes
from tests.helpers import assert_rows_equal, get_query_plan, table
from tests.llm.corpus import assert_columns_preserved, create_documents_df

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def get_ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def brute_force_contamination(text, items, ngram_size):
    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        if n := min(ngram_size, len(tokenize(item_text))):
            item_ngrams = set(get_ngrams(tokenize(item_text), n))
            for start in (
                start
                for start, ngram in enumerate(get_ngrams(words, n))
                if ngram in item_ngrams
            ):
                matched_positions.update(range(start, start + n))
                item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, item_ids - {None}))


def test_find_contamination_matches_brute_force(spark):
    rng = random.Random(0)

    def generate_text(num_words):
        vocabulary = ["a", "A", "é", "É", "b7", "🙂", "x y"]
        separators = [" ", ", ", "_", "\n", "\0"]
        return "".join(
            rng.choice(vocabulary) + rng.choice(separators) for _ in range(num_words)
        )

    items = [
        (item_id, generate_text(size))
        for item_id, size in enumerate([2, 3, 4, 4, 5, 9, 30] * 2)
    ]
    items += [items[3], (20, None), (21, "?!"), (None, "nameless"), (22, items[4][1])]
    rows = [(doc_id, generate_text(rng.randint(0, 60))) for doc_id in range(60)]
    rows += [
        rows[1],
        (None, "a Nameless one"),
        (2, "other text"),
        (70, None),
        (71, generate_text(20_000)),
    ]
    result_df = find_contamination(
        create_documents_df(spark, rows), table(spark, BENCHMARK_SCHEMA, items), 4
    )
    assert_columns_preserved(result_df)
    expected = [
        (doc_id, *brute_force_contamination(text, items, 4)) for doc_id, text in rows
    ]
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_removes_contaminated_documents_or_spans(spark):
    benchmark_df = table(
        spark, BENCHMARK_SCHEMA, [(1, "What is the capital of Norway?"), (2, "Oslo")]
    )
    clean_rows = [
        (3, "the capital, idea"),
        (3, "the capital, idea"),
        (None, None),
        (5, ""),
    ]
    contaminated_rows = [
        (1, "- Quiz: what IS the capital? Say: OSLO. Fine"),
        (2, "oslo"),
    ]
    docs_df = create_documents_df(spark, contaminated_rows + clean_rows)
    docs_removed_df = decontaminate(docs_df, benchmark_df, "documents", 3)
    spans_removed_df = decontaminate(docs_df, benchmark_df, "spans", 3)
    assert docs_removed_df.columns == spans_removed_df.columns == docs_df.columns
    assert_rows_equal(docs_removed_df.select("doc_id", "text"), clean_rows)
    assert_rows_equal(
        spans_removed_df.select("doc_id", "text"),
        [(1, "- Quiz: Say: Fine"), (2, ""), *clean_rows],
    )


def test_handles_very_long_text_and_empty_benchmark(spark):
    docs_df = create_documents_df(spark, [(1, "filler " * 400_000 + "the end")])
    for items, expected_hits in [([(1, "The end")], 2), ([], 0)]:
        result_df = find_contamination(docs_df, table(spark, BENCHMARK_SCHEMA, items))
        assert_rows_equal(
            result_df.select("n_words", "n_hit"), [(400_002, expected_hits)]
        )


def test_hash_filter_is_correct_above_broadcast_limit(spark):
    hashes_df = spark.range(-50, 50).toDF("hash")
    known_hashes_df = spark.range(-30, 300, 7).toDF("hash")
    assert "hashpartitioning" not in get_query_plan(
        filter_by_known_hashes(hashes_df, known_hashes_df)
    )
    filtered_df = filter_by_known_hashes(
        hashes_df.withColumn("other", lit(1)), known_hashes_df, max_broadcast=20
    )
    assert_rows_equal(filtered_df, [(value, 1) for value in range(-30, 50, 7)])
