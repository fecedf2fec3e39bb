"""A soft sensor that predicts a laboratory result from process data before it is measured.

The model is a linear regression on the sample's material and the level of the tag at its sampling
point. Tags have different units, so the level is the latest reading, centred on the tag's median
and scaled by its p10-p90 range.
"""

import logging
from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, sqrt, try_divide, when

from tagflow.analysis.lab import to_sampling_events
from tagflow.analysis.summaries import estimate_tag_quantiles
from tagflow.functions.times import TimeLike, time_literal
from tagflow.operators.as_of import join_latest_reading
from tagflow.operators.filters import filter_finite
from tagflow.operators.joins import broadcast_if_small
from tagflow.session import checkpoint
from tagflow.sinks.tables import overwrite_table

_log = logging.getLogger(__name__)

# A reading at least this many p10-p90 ranges from the tag's median is treated as a sensor fault.
_FAULT_THRESHOLD = 2.0


def fit_predict_soft_sensor(
    items: DataFrame,
    samples: DataFrame,
    readings: DataFrame,
    param: str,
    train_before: TimeLike,
    path: str,
    max_age: timedelta = timedelta(hours=2),
) -> DataFrame:
    """Fit a model for ``param`` on samples taken before ``train_before`` and predict the rest.

    A result is included only if its sample's tag had a reading at most ``max_age`` old. Three
    outputs are written under the new directory ``path``: ``model``, which is reloaded for
    prediction; ``ranges``, the per-tag quantiles; and ``errors``, the RMSE of the model and of a
    training-mean baseline. Returns ``item_id``, ``sample_id``, ``actual`` and ``predicted``, which
    is null if the training set is empty.
    """
    is_training = col("ts") < time_literal(train_before)
    quantiles = overwrite_table(
        estimate_tag_quantiles(readings.where(is_training), (10, 50, 90)),
        f"{path}/ranges",
    )
    labels = filter_finite(items.where(col("param") == param)).select(
        "item_id", "sample_id", col("num_value").alias("actual")
    )
    features = build_sample_features(samples, readings, quantiles, max_age)
    examples = checkpoint(labels.join(broadcast_if_small(features), "sample_id"))
    train_df = examples.where(is_training)
    test_df = examples.where(~is_training)

    training_mean = train_df.agg(avg("actual")).head()[0]
    if training_mean is None:
        predictions = test_df.withColumn("predicted", lit(None).cast("double"))
    else:
        _build_pipeline().fit(train_df).save(f"{path}/model")
        predictions = PipelineModel.load(f"{path}/model").transform(test_df)

    metrics = predictions.agg(
        count("*").alias("predictions"),
        sqrt(avg((col("predicted") - col("actual")) ** 2)).alias("model_rmse"),
        sqrt(avg((lit(training_mean) - col("actual")) ** 2)).alias(
            "training_mean_rmse"
        ),
    )
    _log.info(
        "Soft sensor for %s: %s",
        param,
        overwrite_table(metrics, f"{path}/errors").head(),
    )
    return predictions.select("item_id", "sample_id", "actual", "predicted")


def build_sample_features(
    samples: DataFrame, readings: DataFrame, quantiles: DataFrame, max_age: timedelta
) -> DataFrame:
    """Build point-in-time features, as of ``ts``, for each sample that has a recent reading."""
    events = to_sampling_events(samples)
    level = try_divide(col("reading_value") - col("p50"), col("p90") - col("p10"))
    levels = (
        join_latest_reading(events, readings)
        .where(col("reading_ts") >= col("ts") - lit(max_age))
        .join(broadcast_if_small(quantiles), "tag", "left")
        .select(
            "tag",
            "ts",
            when(F.abs(level) < _FAULT_THRESHOLD, level).otherwise(0.0).alias("level"),
        )
    )
    return events.join(broadcast_if_small(levels), ["tag", "ts"]).select(
        "sample_id", "ts", "material", "level"
    )


def _build_pipeline() -> Pipeline:
    # Each known material gets its own coefficient. Unseen and null materials share an extra one.
    feature_stages = [
        StringIndexer(
            inputCol="material", outputCol="material_no", handleInvalid="keep"
        ),
        OneHotEncoder(
            inputCol="material_no", outputCol="is_material", handleInvalid="keep"
        ),
        VectorAssembler(inputCols=["is_material", "level"], outputCol="features"),
    ]
    regression = LinearRegression(
        labelCol="actual", predictionCol="predicted", regParam=1e-4
    )
    return Pipeline(stages=[*feature_stages, regression])
