"""Registry of ready-to-run jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from markbook.plans import (
    analyses,
    checks,
    estimates,
    history,
    intake,
    loads,
    reports,
    streams,
    upkeep,
)

Job = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is registered as a job.
JOB_MODULES = (
    loads,
    reports,
    intake,
    checks,
    history,
    upkeep,
    analyses,
    streams,
    estimates,
)

JOBS: dict[str, Job] = {
    name: function
    for module in JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
