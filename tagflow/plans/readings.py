"""Plans for the numeric historian: normalisation, resampling, aggregation and compression."""

from pyspark.sql import DataFrame, SparkSession

from tagflow.analysis import summaries
from tagflow.analysis.correlation import compute_pairwise_correlations
from tagflow.analysis.tags import audit_dictionary, get_plant_units
from tagflow.functions.numbers import finite
from tagflow.operators import deadband, normalize, resample
from tagflow.operators.changes import stuck_runs
from tagflow.operators.filters import filter_flag, filter_tags, filter_time
from tagflow.plans import plant, sql
from tagflow.session import new_work_folder
from tagflow.sinks.tables import overwrite_table
from tagflow.sources.tables import read_table, read_tables


def tag_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum finite value for each tag."""
    return normalize.tag_min_max(read_table(spark, data_dir, "process_values"))


TAG_MIN_MAX_SQL = """
SELECT tag, min(num_value) FILTER (isfinite(num_value)) AS min_value,
       max(num_value) FILTER (isfinite(num_value)) AS max_value
FROM process_values GROUP BY tag"""


def normalize_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a value min-max scaled to [0, 1] per tag; non-finite values are null in both columns."""
    readings = read_table(spark, data_dir, "process_values")
    return normalize.normalize_min_max(
        readings.withColumn("num_value", finite(readings.num_value))
    )


NORMALIZE_MIN_MAX_SQL = f"""
SELECT *, {sql.normalized("num_value")} AS normalized
FROM (SELECT * REPLACE ({sql.finite("num_value")} AS num_value) FROM process_values)"""


def normalize_flagged_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings, normalising only the tags flagged for export."""
    readings, dictionary = read_tables(
        spark, data_dir, "process_values", "tag_dictionary"
    )
    return normalize.normalize_listed_tags(
        readings, filter_flag(dictionary, "for_export")
    )


NORMALIZE_FLAGGED_TAGS_SQL = f"""
SELECT tag, ts, flagged, CASE WHEN flagged THEN {sql.normalized("v")} ELSE v END AS out_value
FROM (SELECT *, {sql.finite("num_value")} AS v, coalesce({sql.IS_FLAGGED}, false) AS flagged
      FROM process_values)"""


def compare_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build original and normalised chart series for each tag flagged for export."""
    readings, dictionary = read_tables(
        spark, data_dir, "process_values", "tag_dictionary"
    )
    chart_readings = filter_time(readings, plant.CHART_START, plant.CHART_END, "both")
    return normalize.build_comparison_series(
        filter_tags(chart_readings, filter_flag(dictionary, "for_export"))
    )


COMPARE_SERIES_SQL = f"""
WITH taken AS (SELECT tag, ts, {sql.finite("num_value")} AS v FROM process_values
               WHERE ts {sql.IN_CHART_RANGE} AND {sql.IS_FLAGGED})
SELECT tag, ts, 'Original ' || tag AS series_label, v AS point_value FROM taken
UNION ALL
SELECT tag, ts, 'Normalized ' || tag, {sql.normalized("v")} FROM taken"""


def dictionary_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit for unknown tags, tags without readings, invalid formulas and ambiguous long names."""
    return audit_dictionary(
        *read_tables(spark, data_dir, "tag_dictionary", "process_values")
    )


DICTIONARY_VALIDATE_SQL = f"""
WITH named AS (SELECT tag, {sql.LONG_NAME} AS long_name FROM tag_dictionary
               WHERE for_export = 1 AND {sql.FORMULA_LENGTH} > 10)
SELECT tag, (SELECT count(*) FROM process_values WHERE tag = t.tag) AS readings,
       (SELECT count(*) FROM tag_dictionary WHERE tag = t.tag) AS dictionary_rows,
       (SELECT count(*) FROM tag_dictionary WHERE tag = t.tag AND for_export = 1) AS flagged_rows,
       (SELECT count(*) FROM tag_dictionary WHERE tag = t.tag AND for_export = 1
        AND coalesce({sql.FORMULA_LENGTH}, 0) <= 10) AS unusable_rows,
       (SELECT count(DISTINCT long_name) FROM named WHERE tag = t.tag) AS long_names,
       EXISTS (FROM named a JOIN named b USING (long_name) WHERE a.tag = t.tag AND b.tag <> a.tag)
           AS shared_name
FROM (SELECT tag FROM tag_dictionary UNION SELECT tag FROM process_values) t
WHERE tag IS NOT NULL"""


def resample_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tags to a ten-minute grid, linearly interpolating gaps of up to an hour."""
    return resample.resample_linear(
        read_table(spark, data_dir, "process_values"), plant.INTERVALS
    )


RESAMPLE_LINEAR_SQL = f"""
WITH segments AS (
    SELECT *, lead(ts) OVER w AS next_ts, lead(num_value) OVER w AS next_value
    FROM ({sql.READINGS}) WINDOW w AS (PARTITION BY tag ORDER BY ts)),
points AS (
    SELECT tag, unnest(generate_series(
        TIMESTAMP '2024-06-03', TIMESTAMP '2024-06-10', INTERVAL 10 MINUTE)) AS grid_ts
    FROM (SELECT DISTINCT tag FROM segments))
SELECT p.tag, grid_ts,
       CASE WHEN ts = grid_ts THEN s.num_value ELSE s.num_value + (next_value - s.num_value)
           * ((epoch_us(grid_ts) - epoch_us(ts)) / (epoch_us(next_ts) - epoch_us(ts)))
           END AS num_value,
       ts <> grid_ts AS interpolated
FROM points p ASOF JOIN segments s ON p.tag = s.tag AND grid_ts >= ts
WHERE ts = grid_ts OR next_ts <= ts + INTERVAL 1 HOUR"""


def time_weighted_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly time-weighted mean for each tag."""
    means = resample.time_weighted_mean(
        read_table(spark, data_dir, "process_values"), plant.HOURS
    )
    return means.withColumnRenamed("window_start", "hour_start")


TIME_WEIGHTED_HOURLY_SQL = f"""
SELECT tag, window_start AS hour_start, sum(held) / 1e6 AS held_seconds,
       sum(held * num_value ORDER BY ts) / sum(held) AS weighted_mean
FROM (SELECT *, epoch_us(least(next_ts, window_end)) - epoch_us(greatest(ts, window_start)) AS held
      FROM (SELECT *, lead(ts) OVER (PARTITION BY tag ORDER BY ts) AS next_ts FROM ({sql.READINGS}))
      JOIN ({sql.windows("2024-06-03", "2024-06-10", "1 HOUR")})
        ON ts < window_end AND next_ts > window_start)
GROUP BY ALL"""


def window_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ten-minute, hourly and daily rollups per tag, partitioned by window size."""
    rollups = summaries.compute_window_rollups(
        read_table(spark, data_dir, "process_values")
    )
    return overwrite_table(
        rollups, new_work_folder(spark, "rollups"), ["window_minutes"]
    )


WINDOW_ROLLUPS_SQL = """
SELECT window_minutes, tag, time_bucket(to_minutes(window_minutes), ts) AS window_start,
       count(*) AS row_count, min(num_value) AS min_value, max(num_value) AS max_value,
       avg(num_value) AS mean_value, first(num_value ORDER BY ts, num_value) AS earliest_value,
       last(num_value ORDER BY ts, num_value) AS latest_value
FROM (SELECT *, unnest([10, 60, 1440]) AS window_minutes FROM process_values)
WHERE isfinite(num_value) GROUP BY ALL"""


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of at least five identical readings that span three hours or more."""
    return stuck_runs(read_table(spark, data_dir, "process_values"))


STUCK_SENSOR_RUNS_SQL = f"""
SELECT tag, min(ts) AS first_ts, max(ts) AS last_ts, num_value, count(*) AS readings
FROM (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY ts)
                - row_number() OVER (PARTITION BY tag, num_value ORDER BY ts) AS island
      FROM ({sql.READINGS}))
GROUP BY tag, num_value, island HAVING readings >= 5 AND last_ts >= first_ts + INTERVAL 3 HOUR"""


def chart_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each series with M4, keeping the first, last, min and max points per hour."""
    return summaries.downsample_m4(read_table(spark, data_dir, "process_values"))


CHART_ENVELOPE_SQL = f"""
SELECT *, {sql.normalized("num_value")} AS normalized FROM ({sql.READINGS})
WINDOW w AS (PARTITION BY tag, date_trunc('hour', ts))
QUALIFY 1 IN (row_number() OVER (w ORDER BY ts), row_number() OVER (w ORDER BY ts DESC),
              row_number() OVER (w ORDER BY num_value, ts),
              row_number() OVER (w ORDER BY num_value DESC, ts))"""


def tag_pair_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of hourly values for each pair of tags within a plant unit."""
    readings, dictionary = read_tables(
        spark, data_dir, "process_values", "tag_dictionary"
    )
    return compute_pairwise_correlations(readings, get_plant_units(dictionary))


TAG_PAIR_CORRELATION_SQL = f"""
WITH units AS (
    SELECT tag, min(nullif(regexp_extract(formula[9:], '(?s)^(.*)/', 1), '')) AS plant_unit
    FROM tag_dictionary GROUP BY tag),
hourly AS (
    SELECT plant_unit, tag, date_trunc('hour', ts) AS hour_start, arg_max(num_value, ts) AS v
    FROM ({sql.READINGS}) JOIN units USING (tag) GROUP BY ALL)
SELECT plant_unit, a.tag AS tag_a, b.tag AS tag_b, count(*) AS common_hours,
       CASE WHEN min(a.v) < max(a.v) AND min(b.v) < max(b.v) THEN corr(a.v, b.v) END AS correlation
FROM hourly a JOIN hourly b USING (plant_unit, hour_start) WHERE a.tag < b.tag
GROUP BY ALL HAVING common_hours >= 24"""


def deadband_compress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep readings that differ from the last retained one by more than 1% of the tag's range."""
    return deadband.deadband_compress(read_table(spark, data_dir, "process_values"))


DEADBAND_COMPRESS_SQL = f"""
WITH series AS (
    SELECT tag, (max(num_value) - min(num_value)) / 100 AS band,
           list([{{'ts': ts, 'num_value': num_value}}] ORDER BY ts) AS readings
    FROM ({sql.READINGS}) GROUP BY tag)
SELECT tag, unnest(list_reduce(readings, lambda kept, reading:
    CASE WHEN abs(reading[1].num_value - kept[-1].num_value) > band THEN kept || reading
         ELSE kept END), recursive := true)
FROM series"""


def tag_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tag's 1st, 50th and 99th percentiles, as bounds robust to spikes and faults."""
    return summaries.estimate_tag_quantiles(
        read_table(spark, data_dir, "process_values")
    )


def tag_range_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's normal operating range using up to ten iterations of sigma clipping."""
    return summaries.compute_sigma_clipped_ranges(
        read_table(spark, data_dir, "process_values")
    )


TAG_RANGE_CLIPPED_SQL = """
WITH RECURSIVE remaining AS (
    SELECT tag, num_value AS v, 0 AS pass FROM process_values WHERE isfinite(num_value)
    UNION ALL
    SELECT tag, v, pass + 1 FROM remaining WHERE pass < 10 WINDOW w AS (PARTITION BY tag)
    QUALIFY abs(v - avg(v) OVER w) <= 3 * stddev_pop(v) OVER w + 1e-6)
SELECT tag, max(n) AS value_count, min(n) AS kept_count,
       CAST(count(DISTINCT n) - 1 AS INT) AS rounds,
       max(low) AS low_value, min(high) AS high_value
FROM (SELECT tag, count(*) AS n, min(v) AS low, max(v) AS high FROM remaining GROUP BY tag, pass)
GROUP BY tag"""
