"""The shape of each tag's day, and groups of tags with similar shapes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count_distinct,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from tagflow.functions.numbers import min_max_scale
from tagflow.operators.medians import exact_median
from tagflow.session import checkpoint
from tagflow.sinks.tables import overwrite_table

HOURS_PER_DAY = 24
_FLAT_TOLERANCE = 1e-9
_PROFILES_PER_TASK = 100_000
_MIN_TASKS = 8


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Each tag's ``profile``: its 24 medians by hour of day, scaled to [0, 1].

    Tags that lack an hour or whose day is flat have no shape and are left out.
    """
    by_hour = exact_median(readings.withColumn("hour", F.hour("ts")), ["tag", "hour"])
    low, high = col("low"), col("high")
    return (
        by_hour.groupBy("tag")
        .agg(
            sort_array(collect_list(struct("hour", "median")))["median"].alias(
                "medians"
            ),
            F.min("median").alias("low"),
            F.max("median").alias("high"),
        )
        .where((size("medians") == HOURS_PER_DAY) & (high - low > _FLAT_TOLERANCE))
        .select(
            "tag",
            transform("medians", lambda m: min_max_scale(m, low, high)).alias(
                "profile"
            ),
        )
    )


def cluster_profiles(
    profiles: DataFrame, centres_path: str, clusters: int = 4
) -> DataFrame:
    """Group tags by k-means, giving each a ``cluster_no`` and its ``distance`` from the mean.

    The clusters' sizes and mean profiles are saved at ``centres_path``. The profiles are laid out
    by their tags alone before training, so the same input gives the same groups on any cluster.
    """
    profiles = checkpoint(profiles).withColumn("features", array_to_vector("profile"))
    count, shapes = profiles.agg(F.count("*"), count_distinct("profile")).head()
    if shapes > 1:
        tasks = _MIN_TASKS + count // _PROFILES_PER_TASK
        kmeans = KMeans(predictionCol="cluster_no", k=clusters, seed=0)
        model = kmeans.fit(
            profiles.repartition(tasks, "tag").sortWithinPartitions("tag")
        )
        assigned = model.transform(profiles)
    else:
        assigned = profiles.withColumn("cluster_no", lit(0))

    mean = array(*(avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY)))
    centres = overwrite_table(
        assigned.groupBy("cluster_no").agg(
            F.count("*").alias("tag_count"), mean.alias("centre")
        ),
        centres_path,
    )
    # One row per cluster.
    return assigned.join(broadcast(centres), "cluster_no").select(
        "tag", "cluster_no", _euclidean_distance("profile", "centre").alias("distance")
    )


def _euclidean_distance(left: str, right: str) -> Column:
    squares = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squares, lit(0.0), lambda total, square: total + square))
