"""Built-in jobs over the tables in :mod:`kvflow.sources.catalog`.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Any files it writes go to a new
directory under ``spark.checkpoint.dir``. A ``*_SQL`` constant holds the equivalent DuckDB query;
the tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def find_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all jobs in this package, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        )
        jobs |= {name: function for name, function in functions if _is_job(function)}
    return dict(sorted(jobs.items()))


def _is_job(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    is_helper = (
        function.__name__.startswith("_")
        or function.__module__ == f"{__name__}.datasets"
    )
    return required == ["spark", "data_dir"] and not is_helper
