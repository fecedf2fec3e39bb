import math
import random
from unittest.mock import patch

import pytest

from tagflow import schemas
from tagflow.operators import deadband
from tagflow.operators.deadband import deadband_compress, hand_overs
from tagflow.session import settings
from tests.helpers import assert_rows_equal, at, table

NUM_POINTS = 1500


def generate_random_walk(seed):
    rng, value = random.Random(seed), 0.0
    return [value := value + rng.gauss(0, 1) for _ in range(NUM_POINTS)]


SIGNALS = {
    "walk": generate_random_walk(1),
    "walk under a spike": [*generate_random_walk(2), 900.0],
    "ramp": [float(step) for step in range(NUM_POINTS)],
    "ramp slower than its slices": [*map(float, range(NUM_POINTS)), 2e4],
    "whole numbers on the band's edge": [
        0.0,
        100.0,
        *(float(int(v) % 100) for v in generate_random_walk(3)),
    ],
    "wave": [math.sin(step / 90) for step in range(NUM_POINTS)],
    "constant": [7.0] * NUM_POINTS,
    "rare steps": [step // 191 + step % 2 / 1000 for step in range(NUM_POINTS)],
}


def compress(values):
    threshold = (max(values) - min(values)) / 100
    retained_points = []
    for index, value in enumerate(values):
        if not retained_points or abs(value - retained_points[-1][1]) > threshold:
            retained_points.append((at(index), value))
    return retained_points


@pytest.mark.usefixtures("slice_small_keys")
@pytest.mark.parametrize("partitions", [2, 64], ids=["whole tags", "sliced tags"])
def test_compression_matches_sequential_reference(spark, partitions):
    rows = [
        (tag, at(i), value)
        for tag, values in SIGNALS.items()
        for i, value in enumerate(values)
    ]
    edge_cases = [("wave", at(3), -5.0), ("wave", at(-1), math.nan)]
    edge_cases += [("none", at(0), None), ("one", at(0), 1.0)]
    readings_df = table(spark, schemas.PROCESS_VALUES, rows + edge_cases)
    expected = [
        (tag, *point) for tag, values in SIGNALS.items() for point in compress(values)
    ]
    small_batch_conf = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "25",
    }
    with settings(spark, small_batch_conf):
        assert_rows_equal(
            deadband_compress(readings_df), [*expected, ("one", at(0), 1.0)]
        )


def test_skewed_monotonic_tag_is_not_collected_into_one_task(spark):
    increasing_values = [float(step) for step in range(20_000)]
    rows = [
        ("counter", at(index), value) for index, value in enumerate(increasing_values)
    ]
    rows += [(f"tag {index % 400}", at(index), 1.0) for index in range(40_000)]
    with patch.object(deadband, "hand_overs", wraps=hand_overs) as hand_overs_spy:
        compressed_df = deadband_compress(table(spark, schemas.PROCESS_VALUES, rows))
    assert_rows_equal(
        compressed_df.where("tag = 'counter'").drop("tag"), compress(increasing_values)
    )
    boundary_states = (
        hand_overs(*hand_overs_spy.call_args.args).where("tag = 'counter'").toArrow()
    )
    assert 1 < len(boundary_states) < 64
    assert boundary_states.nbytes < 20_000
