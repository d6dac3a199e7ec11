"""Query discovery. A query is a public function that takes `spark` and `data_dir` first and returns a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from cinderline import plans, streaming

Query = Callable[..., DataFrame]


def _is_query(name: str, function: Callable) -> bool:
    signature = inspect.signature(function)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return (
        has_query_params
        and signature.return_annotation is DataFrame
        and not name.startswith(("_", "read_"))
    )


def find_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in module order. Input readers named `read_*` are excluded."""
    queries = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and _is_query(name, member)
                ):
                    queries[name] = member
    return queries
