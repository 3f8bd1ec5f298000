"""Job discovery by naming convention."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from apron import plans, streaming

_JOB_PREFIX = "run_"


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all ``run_<name>`` functions in the batch and streaming packages, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if (
                    name.startswith(_JOB_PREFIX)
                    and function.__module__ == module.__name__
                ):
                    jobs[name.removeprefix(_JOB_PREFIX)] = function
    return jobs


def get_job_description(job: Callable[..., DataFrame]) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
