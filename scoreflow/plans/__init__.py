"""Built-in jobs that run on a data directory. Each takes (spark, data_dir) and returns a DataFrame.

Jobs write their outputs to `work_dir`, which defaults to a new directory. Streaming jobs read at
most `max_messages` per micro-batch and can be scheduled: rerunning with the same `work_dir`
processes only new messages.

The `.sql` files compute the expected results of some jobs in DuckDB as an independent check.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def find_jobs() -> dict[str, Job]:
    """Return all jobs in this package, keyed by name."""
    modules = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def read_sql(name: str) -> str:
    """Return the contents of the bundled `<name>.sql` file."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
