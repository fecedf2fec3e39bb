"""Save and load fitted models, so that later batches of a corpus need no retraining.

A model is stored as one line of JSON in a Spark output directory, on any storage Spark supports.
"""

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from tagflow.llm.forest import Forest
from tagflow.llm.quality import QualityModel
from tagflow.llm.secret_scan import SecretFeatures, SecretModel


def save_model(
    spark: SparkSession, model: QualityModel | SecretModel, path: str
) -> None:
    """Write ``model`` to a new directory. Fails without overwriting if ``path`` already exists."""
    record = json.dumps(
        {"kind": type(model).__name__, "fields": asdict(model)}, default=list
    )
    spark.range(1, numPartitions=1).select(lit(record).alias("model")).write.text(path)


def load_quality_model(spark: SparkSession, path: str) -> QualityModel:
    fields = _read_model_fields(spark, path, QualityModel)
    return QualityModel(**{name: np.array(weights) for name, weights in fields.items()})


def load_secret_model(spark: SparkSession, path: str) -> SecretModel:
    fields = _read_model_fields(spark, path, SecretModel)
    return SecretModel(SecretFeatures(**fields["features"]), Forest(**fields["forest"]))


def _read_model_fields(spark: SparkSession, path: str, model_class: type) -> dict:
    record = json.loads(spark.read.text(path).first().value)
    if record["kind"] != model_class.__name__:
        raise ValueError(
            f"{path} holds a {record['kind']}, not a {model_class.__name__}"
        )
    return record["fields"]
