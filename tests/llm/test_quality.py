import random
from itertools import pairwise, product

import numpy as np
import pytest

from tagflow.llm import crf
from tagflow.llm.quality import fit_quality_model, score_quality
from tests.helpers import assert_rows_equal, get_query_plan, collect_rows, table
from tests.llm.corpus import (
    assert_columns_preserved,
    create_documents_df,
    generate_sentence,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_lines(rng, count, is_good):
    """Generate synthetic sentences, corrupting them if `is_good` is false."""
    lines = [generate_sentence(rng, rng.randint(8, 30)) for _ in range(count)]
    return lines if is_good else [line.upper().replace(" ", "!! ") for line in lines]


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(150)]
    rows = [
        (doc_id, "\n".join(generate_lines(rng, rng.randint(1, 6), is_good)))
        for doc_id, is_good in labels
    ]
    return create_documents_df(spark, rows), labels


@pytest.fixture(scope="module")
def model(spark, labelled):
    docs_df, labels = labelled
    return fit_quality_model(docs_df, table(spark, LABELS_SCHEMA, labels))


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([1, 0, 5, 2, 7])
    scores = rng.normal(0, 2, lengths.sum())
    transitions = rng.normal(0, 1, (2, 2))
    marginals = []
    pair_counts = np.zeros((2, 2))
    log_partition = 0
    for chain in np.split(scores, lengths.cumsum()[:-1]):
        paths = list(product([0, 1], repeat=len(chain)))
        transition_scores = [
            sum(transitions[pair] for pair in pairwise(path)) for path in paths
        ]
        weights = np.exp(np.array(paths) @ chain + transition_scores)
        log_partition += np.log(weights.sum())
        marginals.extend(weights @ np.array(paths) / weights.sum())
        for path, weight in zip(paths, weights / weights.sum()):
            for pair in pairwise(path):
                pair_counts[pair] += weight
    posterior = crf.forward_backward(scores, transitions, lengths)
    assert posterior.good == pytest.approx(marginals)
    assert posterior.pair_counts == pytest.approx(pair_counts)
    assert posterior.log_partition == pytest.approx(log_partition)


def test_forward_backward_is_numerically_stable_on_long_chain_with_extreme_scores():
    scores = np.tile([900.0, -900.0], 50_000)
    posterior = crf.forward_backward(
        scores, np.array([[9, -9], [-9, 9]]), np.array([len(scores)])
    )
    assert np.array_equal(posterior.good, scores > 0)
    assert np.isfinite(posterior.log_partition)


def test_mixed_document_is_scored_per_line_and_weighted_by_line_length(spark, model):
    rng = random.Random(1)
    mixed_lines = [
        *generate_lines(rng, 4, True),
        "",
        *generate_lines(rng, 3, False),
        *generate_lines(rng, 4, True),
    ]
    scored_df = score_quality(
        create_documents_df(spark, [(1, "\n".join(mixed_lines))]), model
    )
    [(score, line_scores)] = collect_rows(scored_df.select("score", "line_scores"))
    assert [line["line_no"] for line in line_scores if line["good"] < 0.5] == [5, 6, 7]
    weights = [len(line) for line in mixed_lines if line]
    marginals = [line["good"] for line in line_scores]
    assert score == pytest.approx(np.average(marginals, weights=weights))


def test_scores_edge_case_rows(spark, model):
    rng = random.Random(2)
    good_text = generate_sentence(rng, 30)
    corrupted_tail_text = "\n".join(
        generate_lines(rng, 1000, True) + generate_lines(rng, 9000, False)
    )
    rows = [
        (1, None),
        (2, ""),
        (3, " \n \n"),
        (None, good_text),
        (None, good_text),
        (5, corrupted_tail_text),
    ]
    scored_df = score_quality(create_documents_df(spark, rows), model)
    assert_columns_preserved(scored_df, replaced=["score"])
    expected = [(1, 0), (2, 0), (3, 0), (None, 1), (None, 1), (5, 0.1)]
    assert_rows_equal(scored_df.selectExpr("doc_id", "round(score, 1)"), expected)
    assert get_query_plan(scored_df.where("score > 0.3")).count("ArrowEvalPython") == 1


def test_model_is_unaffected_by_invalid_labels_duplicates_and_partitioning(
    spark, labelled, model
):
    docs_df, labels = labelled
    noisy_docs_df = docs_df.union(docs_df).union(
        create_documents_df(spark, [(200, "Disputed."), (None, "No id.")])
    )
    noisy_labels = [
        (200, 0),
        (200, 1),
        (None, 0),
        (3, None),
        (999, 1),
        *labels,
        *labels,
    ]
    refit_model = fit_quality_model(
        noisy_docs_df.repartition(5), table(spark, LABELS_SCHEMA, noisy_labels)
    )
    assert refit_model.shape_weights == pytest.approx(model.shape_weights)


def test_model_fit_without_labels_gives_neutral_score(spark):
    docs_df = create_documents_df(spark, [(1, "Some text.\nMore text.")])
    untrained_model = fit_quality_model(docs_df, table(spark, LABELS_SCHEMA, []))
    assert_rows_equal(score_quality(docs_df, untrained_model).select("score"), [(0.5,)])
