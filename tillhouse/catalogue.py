"""The queries by name: every public function in the ``queries`` module of a subject."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

SUBJECTS = (
    "plans",
    "cleaning",
    "warehouse",
    "reports",
    "quality",
    "analysis",
    "incremental",
    "streaming",
    "estimates",
    "models",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Each takes a session and a data folder. Those that store tables take an ``out_dir`` too."""
    modules = [import_module(f"tillhouse.{subject}.queries") for subject in SUBJECTS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
