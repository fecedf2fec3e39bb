"""Registry of plans by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tagflow.plans import (
    conversions,
    exports,
    history,
    lab,
    models,
    outputs,
    readings,
    selections,
    work_units,
    workbooks,
)

Plan = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (exports, history, readings, lab, workbooks, models)
_STEP_MODULES = (work_units, selections, conversions, outputs)


def all_plans() -> dict[str, Plan]:
    """Return the plan modules' public functions with signature ``(spark, data_dir)``, by name."""
    return {
        name: function
        for module in (*_JOB_MODULES, *_STEP_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_reference_sql(plan: Plan) -> str | None:
    """Return the plan's reference SQL query, or None if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
