"""Discovery of runnable jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from refreshops import plans, streaming


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public ``(spark, data_dir, ...)`` functions under ``plans`` and ``streaming``."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and not name.startswith("_")
                    and _is_job(member)
                ):
                    jobs[name] = member
    return jobs


def _is_job(function: Callable) -> bool:
    return list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
