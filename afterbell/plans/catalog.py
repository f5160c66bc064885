"""Discover the built-in queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from afterbell import plans

Query = Callable[[SparkSession, str], DataFrame]


def _is_query(member: object) -> bool:
    return (
        inspect.isfunction(member)
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )


def discover_queries() -> dict[str, Query]:
    """Return this package's public functions that take ``spark`` and ``data_dir``, by name."""
    module_names = (
        info.name for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )
    modules = map(importlib.import_module, module_names)
    return dict(
        member for module in modules for member in inspect.getmembers(module, _is_query)
    )
