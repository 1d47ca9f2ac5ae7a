"""Registry of all jobs by name, used by the CLI and for orchestration."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from slipgauge.plans import (
    calibration,
    cleaning,
    dashboard,
    dependencies,
    history,
    imports,
    merges,
    models,
    quality,
    reports,
    rollups,
    scores,
    sites,
    star,
)
from slipgauge.streaming import jobs as streams

JOB_MODULES = (
    imports,
    quality,
    cleaning,
    star,
    rollups,
    scores,
    reports,
    dashboard,
    calibration,
    merges,
    streams,
    history,
    sites,
    dependencies,
    models,
)


def discover_jobs(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in a job module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
