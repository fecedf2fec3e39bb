"""Machine learning plans. These are evaluated on accuracy, so they have no reference SQL."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tagflow.analysis.tags import get_plant_units
from tagflow.models import anomalies
from tagflow.models.forecast import forecast_day
from tagflow.models.neighbors import find_nearest_profiles
from tagflow.models.profiles import cluster_profiles, build_daily_profiles
from tagflow.models.soft_sensor import fit_predict_soft_sensor
from tagflow.session import new_work_folder
from tagflow.sources.tables import read_table, read_tables

TRAIN_BEFORE = datetime(2024, 6, 8)
FORECAST_DAY = datetime(2024, 6, 9)


def similar_tags_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each tag's five nearest neighbours by daily profile, as candidates to chart together."""
    return find_nearest_profiles(
        build_daily_profiles(read_table(spark, data_dir, "process_values"))
    )


def tag_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the tags into at most four clusters by daily profile."""
    profiles = build_daily_profiles(read_table(spark, data_dir, "process_values"))
    return cluster_profiles(profiles, new_work_folder(spark, "cluster-centres"))


def lab_soft_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last two days' sample densities from process data, alongside measured values."""
    tables = read_tables(spark, data_dir, "lab_items", "lab_samples", "process_values")
    return fit_predict_soft_sensor(
        *tables, "density", TRAIN_BEFORE, new_work_folder(spark, "soft-sensor")
    )


def tag_hourly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each tag's hourly values for the last day from earlier days, alongside actuals."""
    return forecast_day(read_table(spark, data_dir, "process_values"), FORECAST_DAY)


def unit_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each plant unit per hour by how far its tags deviate from their usual correlations."""
    readings, dictionary = read_tables(
        spark, data_dir, "process_values", "tag_dictionary"
    )
    return anomalies.score_unit_anomalies(
        readings, get_plant_units(dictionary), TRAIN_BEFORE
    )
