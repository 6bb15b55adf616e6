"""Registry of the jobs exposed by the CLI."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

WAIT_TIME_PACKAGES = tuple(
    f"lanewatch.{name}"
    for name in (
        "sources",
        "operators",
        "plans",
        "streaming",
        "reports",
        "quality",
        "models",
    )
)

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data_dir, ...)`` as a job and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def discover_jobs(packages: Sequence[str] = WAIT_TIME_PACKAGES) -> dict[str, Job]:
    """Import the modules in ``packages`` and return their registered jobs, keyed by name."""
    for package in packages:
        for module in pkgutil.iter_modules(importlib.import_module(package).__path__):
            if module.name != "__main__":
                importlib.import_module(f"{package}.{module.name}")
    return {
        name: function
        for name, function in sorted(_JOBS.items())
        if function.__module__.rpartition(".")[0] in packages
    }
