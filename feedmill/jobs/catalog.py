"""Job discovery for the command-line interface."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from feedmill import jobs

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the jobs from every module in this package, keyed by name."""
    module_infos = pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
    return {
        name: job
        for info in module_infos
        for name, job in get_module_jobs(importlib.import_module(info.name)).items()
    }


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the module's public functions that take ``spark`` and ``data_dir`` first and return a DataFrame."""
    module_jobs = {}
    for name, function in inspect.getmembers(module, inspect.isfunction):
        signature = inspect.signature(function)
        has_job_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
        is_job = has_job_params and signature.return_annotation == "DataFrame"
        if (
            is_job
            and function.__module__ == module.__name__
            and not name.startswith("_")
        ):
            module_jobs[name] = function
    return module_jobs
