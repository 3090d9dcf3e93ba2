"""Catalog of jobs that can be run by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from logvigil import plans, streaming
from logvigil.sources.versioned import read_versioned_table

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Find all public ``(spark, source) -> DataFrame`` functions in the job packages."""
    jobs = [read_versioned_table]
    for package in (plans, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            )
            jobs += [
                job
                for _, job in members
                if job.__module__ == module_info.name and _is_job(job)
            ]
    return dict(sorted((job.__name__, job) for job in jobs))


def _is_job(func: Callable) -> bool:
    signature = inspect.signature(func)
    return (
        not func.__name__.startswith("_")
        and list(signature.parameters)[:2] == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )
