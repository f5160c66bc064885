"""Registry of column functions that configuration files can reference by name."""

import inspect
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column

ColumnFunction = Callable[..., Column]


class Registry:
    """Maps names to column functions, such as indicators or strategy rules."""

    def __init__(self, kind: str) -> None:
        self._kind = kind
        self._functions: dict[str, ColumnFunction] = {}

    def register(self, name: str) -> Callable[[ColumnFunction], ColumnFunction]:
        """Return a decorator that registers a function under ``name``, which must be unique."""

        def decorator(func: ColumnFunction) -> ColumnFunction:
            if name in self._functions:
                raise ValueError(f"the {self._kind} name {name!r} is already taken")
            self._functions[name] = func
            return func

        return decorator

    def names(self) -> list[str]:
        """Return all registered names in sorted order."""
        return sorted(self._functions)

    def column(self, name: str, params: Mapping[str, Any] | None = None) -> Column:
        """Call the named function; raise ``ValueError`` for an unknown name or invalid params."""
        if name not in self._functions:
            raise ValueError(
                f"unknown {self._kind} {name!r}; known: {', '.join(self.names())}"
            )
        func, params = self._functions[name], params or {}
        try:
            inspect.signature(func).bind(**params)
        except TypeError as error:
            raise ValueError(
                f"bad parameters for {self._kind} {name!r}: {error}"
            ) from error
        return func(**params)
