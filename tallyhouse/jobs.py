"""Job discovery and lookup by name.

A job is a public function that takes `spark` and `source_dir` as its first two parameters
and returns a DataFrame. The first line of its docstring is used as its summary.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_PACKAGES = ("plans", "quality", "merges", "reports", "streaming", "models")

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in `JOB_PACKAGES` order."""
    jobs = {}
    for package in (import_module(f"tallyhouse.{name}") for name in JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, prefix=f"{package.__name__}."
        ):
            for name, member in vars(import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and _is_job(member)
                ):
                    jobs[name] = member
    return jobs


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _is_job(function: Callable) -> bool:
    return list(inspect.signature(function).parameters)[:2] == ["spark", "source_dir"]
