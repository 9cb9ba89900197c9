"""Job discovery: finds public functions that take ``(spark, source_dir)`` and return a DataFrame."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

JOB_PACKAGES = ("plans", "quality", "reports", "incremental", "streaming", "models")

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in (import_module(f"starloom.{name}") for name in JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(import_module(module_info.name)).items():
                is_module_function = (
                    inspect.isfunction(member) and member.__module__ == module_info.name
                )
                if is_module_function and not name.startswith("_") and _is_job(member):
                    jobs[name] = member
    return jobs


def _is_job(function: Callable[..., object]) -> bool:
    signature = inspect.signature(function, eval_str=True)
    has_job_params = list(signature.parameters)[:2] == ["spark", "source_dir"]
    return has_job_params and signature.return_annotation is DataFrame


def purpose(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
