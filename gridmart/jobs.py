"""Discovery of the jobs that run on a data directory."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from gridmart import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    parameters = inspect.signature(member).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"]


def takes_output_dir(job: Job) -> bool:
    """Check whether the job accepts an ``output_dir`` parameter."""
    return "output_dir" in inspect.signature(job).parameters


def discover_jobs() -> dict[str, Job]:
    """Return job package functions that require only ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            members = inspect.getmembers(
                importlib.import_module(module_info.name), _is_job
            )
            jobs |= {
                name: job for name, job in members if job.__module__ == module_info.name
            }
    return jobs
