"""Score document quality by classifying each line as good or bad.

A conditional random field (CRF) uses each line's shape and word features, along with the shape
features and labels of adjacent lines. A document's score is the length-weighted mean of its lines'
probabilities of being good.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    transform,
    try_divide,
    xxhash64,
)

from tagflow.llm import crf
from tagflow.llm.documents import document_text, select_keyed_texts
from tagflow.llm.expressions import array_sum
from tagflow.llm.line_features import NUM_FEATURES, NUM_WORD_BUCKETS, Lines
from tagflow.llm.text_batches import iter_slices_by_size
from tagflow.session import materialize

_LINE_SCORES_SCHEMA = "array<struct<line_no: int, chars: int, good: double>>"
_MAX_BATCH_BYTES = 4 * 2**20
_PARAMETER_SIZES = (4, NUM_FEATURES, NUM_WORD_BUCKETS)

# Standard deviations of the weight priors. Word features are many and sparse, so their prior is tight.
_TRANSITION_SPREAD = 3.0
_SHAPE_SPREAD = 6.0
_WORD_SPREAD = 0.4


@dataclass(frozen=True)
class QualityModel:
    transitions: np.ndarray
    shape_weights: np.ndarray
    word_weights: np.ndarray

    @classmethod
    def of(cls, weights: np.ndarray) -> "QualityModel":
        """Build a model from a flat vector of transition, shape and word weights."""
        transitions, shape_weights, word_weights = np.split(
            weights, np.cumsum(_PARAMETER_SIZES[:-1])
        )
        return cls(transitions.reshape(2, 2), shape_weights, word_weights)

    def line_scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's non-blank lines with their probabilities of being good."""
        lines = Lines.of(texts)
        scores = self.log_odds(lines, lines.with_neighbours(lines.per_text))
        good_probs = crf.forward_backward(scores, self.transitions, lines.per_text).good
        fields = [
            lines.numbers.astype(np.int32),
            lines.chars.astype(np.int32),
            good_probs,
        ]
        structs = pa.StructArray.from_arrays(fields, ["line_no", "chars", "good"])
        offsets = np.concatenate([[0], np.cumsum(lines.per_text)]).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, structs)

    def log_odds(self, lines: Lines, features: np.ndarray) -> np.ndarray:
        """Return each line's log-odds of being good, excluding transition scores."""
        return features @ self.shape_weights + lines.word_scores(self.word_weights)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_bytes: int = 12 * 2**20,
    iterations: int = 60,
) -> QualityModel:
    """Train a model on the documents whose ``quality`` in ``labels`` is 1 (good) or 0 (bad).

    The training sample has at most ``max_documents`` full texts totalling at most ``max_bytes``.
    Sampling is hash-based, so it does not depend on partitioning. Texts larger than a tenth of
    ``max_bytes`` are excluded. Labels that are null, have no id or conflict are ignored. With no
    usable labels, every line has probability 0.5.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            yield pa.record_batch(
                {"weights": [_fit_weights(pa.concat_batches(batch_list), iterations)]}
            )

    sample = _sample_training_docs(docs, labels, max_documents, max_bytes)
    # The sample size is bounded, so train in one task and collect only the weights to the driver.
    single_partition = sample.repartition(1).sortWithinPartitions("draw")
    weight_rows = single_partition.mapInArrow(
        fit_partition, "weights array<double>"
    ).collect()
    return QualityModel.of(
        np.array(weight_rows[0].weights)
        if weight_rows
        else np.zeros(sum(_PARAMETER_SIZES))
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``line_scores`` and a ``score`` from 0 (bad) to 1 (good) to ``docs``.

    Scoring uses only the text and requires no shuffle. Null, empty or blank text has no lines and
    scores 0. See :mod:`tagflow.llm` for other edge cases.
    """

    @arrow_udf(_LINE_SCORES_SCHEMA)
    def score_lines(texts: pa.Array) -> pa.Array:
        chunks = iter_slices_by_size(texts, _MAX_BATCH_BYTES)
        return pa.concat_arrays([model.line_scores(texts[chunk]) for chunk in chunks])

    # Mark the UDF nondeterministic so that a filter on the score does not evaluate it twice.
    scored = docs.withColumn(
        "line_scores", score_lines.asNondeterministic()(document_text())
    )
    return scored.withColumn("score", _weighted_mean(col("line_scores")))


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Return the ``text`` and ``quality`` of the training sample.

    Documents are selected using only their keys and sizes to avoid shuffling the corpus text.
    """
    quality = col("quality").cast("int")
    consistent_labels = (
        labels.where(quality.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(quality).alias("quality"), F.max(quality).alias("highest"))
        .where(col("quality") == col("highest"))
    )
    texts = select_keyed_texts(docs)
    sizes = texts.select(
        "doc", "doc.doc_id", octet_length("text").alias("bytes")
    ).distinct()
    candidates = (
        sizes.where(col("bytes") <= max_bytes // 10)
        .join(consistent_labels, "doc_id")
        .withColumn("draw", xxhash64("doc"))
        .orderBy("draw")
        .limit(max_documents)
    )
    with_running_total = candidates.withColumn(
        "so_far", F.sum("bytes").over(Window.orderBy("draw"))
    )
    sampled_keys = materialize(with_running_total.where(col("so_far") <= max_bytes))
    sample = texts.join(broadcast(sampled_keys), "doc").dropDuplicates(["draw"])
    return sample.select("draw", "text", "quality")


def _fit_weights(sample: pa.RecordBatch, iterations: int) -> np.ndarray:
    """Return the maximum a posteriori (MAP) estimate of the weights for the sample."""
    lines = Lines.of(sample["text"])
    line_labels = np.repeat(sample["quality"].to_numpy(), lines.per_text)
    # Lines inherit their document's label, so labels never change within a document. Concatenate
    # every fourth document with the next to give the model examples of mixed-quality text.
    sequence_lengths = np.add.reduceat(
        lines.per_text, np.flatnonzero(np.arange(len(sample)) % 4 != 1)
    )
    features = lines.with_neighbours(sequence_lengths)
    prior_stds = np.repeat(
        [_TRANSITION_SPREAD, _SHAPE_SPREAD, _WORD_SPREAD], _PARAMETER_SIZES
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = QualityModel.of(params * prior_stds)
        loss, line_grad, transition_grad = crf.negative_log_likelihood(
            model.log_odds(lines, features),
            model.transitions,
            sequence_lengths,
            line_labels,
        )
        gradients = [
            transition_grad.ravel(),
            line_grad @ features,
            lines.word_gradient(line_grad),
        ]
        return (
            loss + params @ params / 2,
            np.concatenate(gradients) * prior_stds + params,
        )

    return crf.minimize(objective, len(prior_stds), iterations) * prior_stds


def _weighted_mean(line_scores: Column) -> Column:
    weighted_sum = array_sum(
        transform(line_scores, lambda line: line["chars"] * line["good"]), "double"
    )
    return coalesce(try_divide(weighted_sum, array_sum(line_scores["chars"])), lit(0.0))
