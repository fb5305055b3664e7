"""Registry of the jobs available on the command line.

A job is a function that takes a session and a location and returns a DataFrame. The location is a
directory of raw tables or a built warehouse. Jobs that write tables also take an output `target`.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = (
    "learning",
    "matching",
    "models",
    "plans",
    "quality",
    "reports",
    "streaming",
)
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a command-line job under its own name."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed and sorted by name."""
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
