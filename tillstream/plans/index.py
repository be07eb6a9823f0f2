"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans import (
    behaviour,
    database,
    estimates,
    ingest,
    landing,
    live_results,
    operations,
    quality,
    reports,
    table_jobs,
)

Plan = Callable[[SparkSession, str], DataFrame]

MODULES = (
    ingest,
    database,
    landing,
    quality,
    table_jobs,
    reports,
    operations,
    live_results,
    behaviour,
    estimates,
)


def all_plans() -> dict[str, Plan]:
    """Return every public function defined in the plan modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and not name.startswith("_")
    }


def get_reference_sql(plan: Plan) -> str | None:
    """Return the plan's reference SQL query, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
