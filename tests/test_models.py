"""Validate models using brute-force references, held-out data and injected faults."""

import math
import statistics
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, lit, median, zeroifnull

from tagflow import schemas
from tagflow.analysis.correlation import compute_pairwise_correlations
from tagflow.functions.times import time_literal
from tagflow.models.anomalies import score_unit_anomalies
from tagflow.models.forecast import forecast_day
from tagflow.models.neighbors import partition_into_tiles, find_nearest_profiles
from tagflow.models.profiles import cluster_profiles, build_daily_profiles
from tagflow.models.soft_sensor import fit_predict_soft_sensor
from tagflow.plans import models
from tagflow.sinks.tables import read_latest_version
from tagflow.sources.tables import read_table, read_tables
from tests.comparison import run_sql
from tests.helpers import assert_rows_equal, at, collect_rows, table

MINUTES_PER_DAY = 1440


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def true_profiles(data_dir):
    medians_sql = """
        SELECT tag, list(m ORDER BY h) AS medians
        FROM (SELECT tag, hour(ts) AS h, median(num_value) AS m FROM process_values
              WHERE isfinite(num_value) GROUP BY ALL)
        GROUP BY tag HAVING count(*) = 24 AND max(m) - min(m) > 1e-9"""
    medians_by_tag = {
        row["tag"]: np.array(row["medians"])
        for row in run_sql(data_dir, medians_sql).to_pylist()
    }
    return {
        tag: (medians - medians.min()) / np.ptp(medians)
        for tag, medians in medians_by_tag.items()
    }


def create_profiles_df(spark, profiles):
    return table(spark, "tag string, profile array<double>", profiles.items())


def compute_neighbor_accuracy(neighbors_df, profiles):
    neighbors_by_tag = defaultdict(list)
    is_correct = []
    for tag, rank, neighbor, distance in sorted(collect_rows(neighbors_df)):
        neighbors_by_tag[tag].append((distance, neighbor))
        assert rank == len(neighbors_by_tag[tag])
        assert distance == pytest.approx(
            math.dist(profiles[tag], profiles[neighbor]), abs=1e-12
        )
    matrix = np.stack(list(profiles.values()))
    for tag, profile in profiles.items():
        neighbors = neighbors_by_tag[tag]
        assert neighbors == sorted(neighbors)
        assert len(neighbors) == min(5, len(matrix) - 1)
        assert len({neighbor for _, neighbor in neighbors} - {tag}) == len(neighbors)
        kth_distance = np.sort(np.linalg.norm(matrix - profile, axis=1))[len(neighbors)]
        is_correct += [distance <= kth_distance + 1e-9 for distance, _ in neighbors]
    return np.mean(is_correct or [1])


def test_neighbor_accuracy_on_plant_data(spark, data_dir, true_profiles):
    neighbors_df = models.similar_tags_approx(spark, data_dir)
    assert compute_neighbor_accuracy(neighbors_df, true_profiles) >= 0.9


def test_neighbor_accuracy_on_uniform_data_with_duplicate_profiles(spark):
    points = np.random.default_rng(0).random((2000, 24))
    profiles = {f"t{n}": point for n, point in enumerate([*points, *[points[0]] * 300])}
    neighbors_df = find_nearest_profiles(create_profiles_df(spark, profiles))
    assert compute_neighbor_accuracy(neighbors_df, profiles) >= 0.93


def test_large_cells_split_into_bounded_tiles_covering_each_pair_once(spark):
    rows = [(f"t{n}", [0.0], n % 3 // 2) for n in range(300)]
    indexed_df = table(spark, "tag string, profile array<double>, cell int", rows)
    queries, candidates = tile_maps = defaultdict(list), defaultdict(list)
    for tags_by_tile, tiled_df in zip(
        tile_maps, partition_into_tiles(indexed_df, indexed_df, 20), strict=True
    ):
        for tag, _, *tile in collect_rows(tiled_df):
            tags_by_tile[tuple(tile)].append(tag)
        assert max(map(len, tags_by_tile.values())) <= 40
    pairs = [
        (a, b) for tile in queries for a in queries[tile] for b in candidates[tile]
    ]
    assert sorted(pairs) == sorted(
        (a[0], b[0]) for a in rows for b in rows if a[2] == b[2]
    )


@pytest.mark.parametrize("count", [1, 3])
def test_neighbor_search_returns_all_other_tags_when_fewer_than_k(spark, count):
    profiles = {f"t{n}": np.full(24, n / 4) for n in range(count)}
    assert (
        compute_neighbor_accuracy(
            find_nearest_profiles(create_profiles_df(spark, profiles)), profiles
        )
        == 1
    )


def test_clusters_explain_most_variance_regardless_of_partitioning(
    spark, data_dir, true_profiles, tmp_path
):
    assignments = collect_rows(models.tag_profile_clusters(spark, data_dir))
    assert sorted(tag for tag, *_ in assignments) == sorted(true_profiles)
    for tag, cluster_id, distance in assignments:
        centroid = np.mean(
            [
                true_profiles[member]
                for member, label, _ in assignments
                if label == cluster_id
            ],
            axis=0,
        )
        assert distance == pytest.approx(math.dist(true_profiles[tag], centroid))
    matrix = np.stack(list(true_profiles.values()))
    total_sum_of_squares = ((matrix - matrix.mean(0)) ** 2).sum()
    assert sum(distance**2 for *_, distance in assignments) <= total_sum_of_squares / 2

    repartitioned_df = build_daily_profiles(
        read_table(spark, data_dir, "process_values")
    ).repartition(5)
    reclustered_df = cluster_profiles(repartitioned_df, f"{tmp_path}/centres")
    assert_rows_equal(reclustered_df.drop("distance"), [row[:2] for row in assignments])
    assert read_latest_version(spark, f"{tmp_path}/centres").count() == 4


def test_identical_profiles_form_one_cluster(spark, tmp_path):
    profiles_df = create_profiles_df(spark, dict.fromkeys("abc", [0.5] * 24))
    assert_rows_equal(
        cluster_profiles(profiles_df, f"{tmp_path}/centres"),
        [(tag, 0, 0.0) for tag in "abc"],
    )


def test_forecast_outperforms_training_median_baseline(spark, data_dir):
    training_stats_sql = """
        SELECT tag, median(num_value) AS middle, mad(num_value) AS spread FROM process_values
        WHERE isfinite(num_value) AND ts < '2024-06-09' GROUP BY tag HAVING count(*) >= 100"""
    stats_by_tag = {
        row["tag"]: row for row in run_sql(data_dir, training_stats_sql).to_pylist()
    }
    forecasts = collect_rows(models.tag_hourly_forecast(spark, data_dir))
    assert len(forecasts) == 24 * len(stats_by_tag)
    errors = [
        np.abs(np.array([forecast, stats_by_tag[tag]["middle"]]) - actual)
        / stats_by_tag[tag]["spread"]
        for tag, _, actual, forecast in forecasts
        if actual is not None and stats_by_tag[tag]["spread"]
    ]
    model_error, baseline_error = np.median(errors, axis=0)
    assert model_error <= 0.8 * baseline_error


def test_forecast_fills_missing_hours_and_excludes_target_day_from_training(spark):
    rows = [
        ("a", at(0), 2.0),
        ("a", at(1), 4.0),
        ("a", at(2), math.nan),
        ("b", at(0), 1.0),
    ]
    rows += [("a", at(MINUTES_PER_DAY), 1e6)]
    forecast_df = forecast_day(
        table(spark, schemas.PROCESS_VALUES, rows), at(MINUTES_PER_DAY), min_readings=2
    )
    assert_rows_equal(
        forecast_df,
        [
            ("a", at(MINUTES_PER_DAY + 60 * h), None if h else 1e6, 3.0)
            for h in range(24)
        ],
    )


def test_soft_sensor_outperforms_mean_baseline_without_label_leakage(
    spark, data_dir, tmp_path
):
    examples_sql = """
        SELECT item_id, i.num_value AS actual, s.created < '2024-06-08' AS trains
        FROM lab_items i JOIN lab_samples s USING (sample_id)
        WHERE param = 'density' AND isfinite(i.num_value) AND EXISTS (
            FROM process_values p WHERE tag = source_tag AND isfinite(p.num_value)
            AND ts BETWEEN s.created - INTERVAL 2 HOUR AND s.created) ORDER BY item_id"""
    examples_pdf = run_sql(data_dir, examples_sql).to_pandas()
    predictions_pdf = (
        models.lab_soft_sensor(spark, data_dir).orderBy("item_id").toPandas()
    )
    assert list(predictions_pdf.item_id) == list(
        examples_pdf.item_id[~examples_pdf.trains]
    )
    baseline_error = np.linalg.norm(
        predictions_pdf.actual - examples_pdf.actual[examples_pdf.trains].mean()
    )
    assert (
        np.linalg.norm(predictions_pdf.actual - predictions_pdf.predicted)
        <= 0.75 * baseline_error
    )

    items_df, samples_df, readings_df = read_tables(
        spark, data_dir, "lab_items", "lab_samples", "process_values"
    )
    holdout_df = samples_df.where(col("created") >= time_literal(models.TRAIN_BEFORE))
    perturbed_df = items_df.join(
        holdout_df.select("sample_id", lit(50.0).alias("shift")), "sample_id", "left"
    )
    perturbed_df = perturbed_df.withColumn(
        "num_value", col("num_value") + zeroifnull("shift")
    )
    refit_df = fit_predict_soft_sensor(
        perturbed_df,
        samples_df,
        readings_df,
        "density",
        models.TRAIN_BEFORE,
        str(tmp_path),
    )
    assert np.allclose(
        refit_df.orderBy("item_id").toPandas().predicted, predictions_pdf.predicted
    )
    assert read_latest_version(spark, f"{tmp_path}/errors").head().predictions == len(
        predictions_pdf
    )


@pytest.mark.parametrize(
    ("train_before", "predicted"), [(0, [None, None]), (10, [2.0])]
)
def test_soft_sensor_handles_zero_or_one_training_example(
    spark, tmp_path, train_before, predicted
):
    sample_minutes = {"first": 0, "oldest allowed": 120, "too old": 121}
    samples = [
        (sample_id, 1, None, at(minute), None, "a", None)
        for sample_id, minute in sample_minutes.items()
    ]
    items = [
        (item_id, sample_id, None, "ash", 2.0, None, None)
        for item_id, sample_id in enumerate(sample_minutes)
    ]
    predictions_df = fit_predict_soft_sensor(
        table(spark, schemas.LAB_ITEMS, items),
        table(spark, schemas.LAB_SAMPLES, samples),
        table(spark, schemas.PROCESS_VALUES, [("a", at(0), 1.0)]),
        "ash",
        at(train_before),
        str(tmp_path),
    )
    assert_rows_equal(
        predictions_df.select("predicted"), [(value,) for value in predicted]
    )


def test_hour_with_broken_correlation_has_highest_anomaly_score(spark):
    rng = np.random.default_rng(1)
    loadings = {"a": 1.0, "b": -40.0, "c": 3.0, "d": -0.5, "e": 2.0, "f": -2.0}
    rows = [("constant", at(60 * hour), 5.0) for hour in range(96)] + [
        ("a", at(1), math.nan)
    ]
    for hour in range(96):
        for tag, loading in loadings.items():
            # At hour 78, tag "c" stays within its normal range but its correlation is inverted.
            factor = math.sin(hour * math.pi / 12) * (
                -0.8 if (tag, hour) == ("c", 78) else 1
            )
            rows.append(
                (tag, at(60 * hour), 100 + loading * (factor + rng.normal(0, 0.05)))
            )
    units_df = table(
        spark,
        "tag string, plant_unit string",
        [(tag, "kiln") for tag in [*loadings, "constant"]],
    )
    scores_df = score_unit_anomalies(
        table(spark, schemas.PROCESS_VALUES, rows), units_df, at(3 * MINUTES_PER_DAY)
    )
    highest, second_highest, *rest = collect_rows(scores_df.orderBy(desc("score")))
    assert (*highest[:3], *highest[4:]) == ("kiln", at(60 * 78), 6, "c", True)
    assert highest[3] > 4 * second_highest[3]
    assert 0.5 < statistics.median(row[3] for row in rest) < 1.5


def test_anomaly_scores_detect_injected_fault_in_plant_data(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    fault_hour = "2024-06-09 12:00:00"
    # Inject a synthetic fault: half of the tags read far too high for one hour.
    fault_injection_sql = f"""
        SELECT * REPLACE (if(date_trunc('hour', ts) = '{fault_hour}' AND hash(tag) % 2 = 0,
                             3 * abs(num_value) + 100, num_value) AS num_value)
        FROM process_values"""
    for table_name, sql in {
        "process_values": fault_injection_sql,
        "tag_dictionary": "FROM tag_dictionary",
    }.items():
        pq.write_table(run_sql(data_dir, sql), tmp_path / f"{table_name}.parquet")
    scores_df = models.unit_anomaly_scores(spark, str(tmp_path)).where("held_out")
    hourly_scores_df = scores_df.groupBy(col("hour_start").cast("string")).agg(
        median("score")
    )
    assert (
        max(collect_rows(hourly_scores_df), key=lambda row: row[1] or 0)[0]
        == fault_hour
    )


def test_blockwise_correlation_returns_each_pair_once(spark):
    rng = np.random.default_rng(2)
    series = {
        f"t{n}": {h: rng.normal(1e6) for h in range(12) if rng.random() < 0.8}
        for n in range(14)
    }
    series["flat"] = dict.fromkeys(range(12), 0.1)
    rows = [
        (tag, at(60 * hour), value)
        for tag in series
        for hour, value in series[tag].items()
    ]
    units_df = table(
        spark, "tag string, plant_unit string", [(tag, "kiln") for tag in series]
    )
    correlations_df = compute_pairwise_correlations(
        table(spark, schemas.PROCESS_VALUES, rows), units_df, min_hours=8, block_tags=4
    )
    expected = []
    for a, b in combinations(sorted(series), 2):
        paired_values = [
            (series[a][hour], series[b][hour])
            for hour in series[a]
            if hour in series[b]
        ]
        if len(paired_values) >= 8:
            correlation = (
                None
                if a == "flat"
                else pytest.approx(np.corrcoef(np.transpose(paired_values))[0, 1])
            )
            expected.append(("kiln", a, b, len(paired_values), correlation))
    assert sorted(collect_rows(correlations_df)) == expected
