"""Helpers for building complex column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, from_json, lit, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body uses it in a lambda."""
    return transform(F.array(value), lambda x: body(x))[0]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested literal from a single JSON string to avoid one Spark call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def coalesce_array(array: Column) -> Column:
    return coalesce(array, F.array())


def array_sum(array: Column, data_type: str = "long") -> Column:
    """Return the sum of an array's elements, or zero if it is empty."""
    return aggregate(array, lit(0).cast(data_type), lambda acc, x: acc + x)
