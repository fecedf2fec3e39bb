"""Reports over the laboratory's requests, samples, results and sample links.

Results and links are pre-aggregated per sample before joining, so frequently measured standard
samples do not cause join skew.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from tagflow.functions.numbers import is_finite
from tagflow.functions.times import HOUR, seconds_between
from tagflow.operators.as_of import join_latest_reading, compute_trailing_mean
from tagflow.operators.joins import broadcast_if_small

NUMERIC_PARAMS = (
    "density",
    "moisture",
    "ash",
    "particle_size",
    "surface_area",
    "ph",
    "iron",
)


def find_integrity_violations(
    requests: DataFrame, samples: DataFrame, items: DataFrame, links: DataFrame
) -> DataFrame:
    """Return ``rule_name`` and ``record_id`` for rows that the extracts would drop or misassign."""
    match_flag = lit(True).alias("known")
    is_orphan = col("known").isNull()
    request_lookup = broadcast_if_small(
        requests.select("request_id", col("department").alias("owner"), match_flag)
    )
    sample_lookup = broadcast_if_small(
        samples.select("sample_id", col("created").alias("taken"), match_flag)
    )

    sample_rule = when(is_orphan, "sample_without_request").when(
        ~col("department").eqNullSafe(col("owner")), "department_differs"
    )
    item_rule = when(is_orphan, "item_without_sample").when(
        col("created") < col("taken"), "item_before_sample"
    )
    link_endpoints = links.select(
        "link_id",
        col("sample_id").alias("link_without_parent"),
        col("child_sample_id").alias("link_without_child"),
    ).unpivot("link_id", None, "rule", "sample_id")
    link_rule = when(is_orphan, col("rule"))
    return (
        _select_violations(
            samples.join(request_lookup, "request_id", "left"), sample_rule, "sample_id"
        )
        .union(
            _select_violations(
                items.join(sample_lookup, "sample_id", "left"), item_rule, "item_id"
            )
        )
        .union(
            _select_violations(
                link_endpoints.join(sample_lookup, "sample_id", "left"),
                link_rule,
                "link_id",
            )
        )
    )


def pivot_results(
    samples: DataFrame,
    items: DataFrame,
    requests: DataFrame,
    params: Sequence[str] = NUMERIC_PARAMS,
) -> DataFrame:
    """Pivot to one row per sample, with request status and latest finite result per parameter."""

    def latest_result(param: str) -> Column:
        is_eligible = (col("param") == param) & is_finite(col("num_value"))
        return max_by(
            "num_value", when(is_eligible, struct("created", "item_id"))
        ).alias(param)

    results = items.groupBy("sample_id").agg(
        count("*").alias("item_count"), *map(latest_result, params)
    )
    statuses = broadcast_if_small(requests.select("request_id", "request_status"))
    return (
        samples.join(statuses, "request_id", "left")
        .join(results, "sample_id", "left")
        .select(
            "sample_id", "created", "material", "request_status", "item_count", *params
        )
        .fillna(0, "item_count")
    )


def compute_request_turnaround(
    requests: DataFrame, samples: DataFrame, items: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute each request's sample, result and child link counts and time to its last result."""
    items_and_links = items.select(
        "sample_id", "created", lit(True).alias("is_item")
    ).unionByName(
        links.select("sample_id", lit(False).alias("is_item")), allowMissingColumns=True
    )
    per_sample = items_and_links.groupBy("sample_id").agg(
        count_if("is_item").alias("item_count"),
        count_if(~col("is_item")).alias("link_count"),
        F.max("created").alias("last_result"),
    )
    per_request = (
        samples.join(per_sample, "sample_id", "left")
        .groupBy("request_id")
        .agg(
            count("*").alias("sample_count"),
            F.sum("item_count").alias("item_count"),
            F.sum("link_count").alias("link_count"),
            F.max("last_result").alias("last_result"),
        )
    )
    return requests.join(per_request, "request_id", "left").select(
        "request_id",
        "department",
        *(
            zeroifnull(name).alias(name)
            for name in ("sample_count", "item_count", "link_count")
        ),
        "last_result",
        seconds_between(col("created"), col("last_result")).alias("turnaround_seconds"),
    )


def to_sampling_events(samples: DataFrame) -> DataFrame:
    """Rename the sampling point column to ``tag`` and the sampling time column to ``ts``."""
    return samples.withColumnsRenamed({"source_tag": "tag", "created": "ts"})


def add_process_context(
    samples: DataFrame, readings: DataFrame, lookback: timedelta = HOUR
) -> DataFrame:
    """Look up the process readings at each sample's sampling point as of its sampling time.

    Returns the latest reading regardless of age, plus the count and mean of the readings in the
    trailing ``lookback`` window.
    """
    events = to_sampling_events(samples)
    context = join_latest_reading(events, readings).join(
        compute_trailing_mean(events, readings, lookback), ["tag", "ts"]
    )
    return events.join(broadcast_if_small(context), ["tag", "ts"], "left").select(
        "sample_id",
        "reading_ts",
        "reading_value",
        zeroifnull("reading_count").alias("reading_count"),
        "mean_value",
    )


def _select_violations(df: DataFrame, rule: Column, id_col: str) -> DataFrame:
    evaluated = df.select(
        rule.alias("rule_name"), col(id_col).cast("string").alias("record_id")
    )
    return evaluated.where(col("rule_name").isNotNull())
