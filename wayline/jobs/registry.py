"""Job discovery and lookup by name."""

import inspect
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from wayline.jobs import (
    delays,
    forecasts,
    geography,
    observed,
    positions,
    reports,
    roads,
    schedule,
    timetable,
)

BATCH_MODULES = (
    timetable,
    schedule,
    geography,
    reports,
    positions,
    roads,
    observed,
    delays,
    forecasts,
)


def discover_jobs(modules: Sequence[ModuleType]) -> dict[str, Callable[..., DataFrame]]:
    """Return the functions defined in `modules` whose first parameter is `spark`, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and next(iter(inspect.signature(job).parameters)) == "spark"
    }
