"""Job registry and lookup of each job's equivalent SQL query."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGE = Path(__file__).resolve().parent.parent
_JOBS: dict[str, Job] = {}

# A {{name}} placeholder expands to the contents of name.sql as a subquery.
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data_dir, ...)`` as a CLI job and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name."""
    for package in ("tabfold.plans", "tabfold.streaming"):
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


def _render_sql(path: Path) -> str:
    def expand_include(match: re.Match) -> str:
        return f"(\n{_render_sql(next(_PACKAGE.rglob(f'{match[1]}.sql')))})"

    return _INCLUDE.sub(expand_include, path.read_text(encoding="utf-8"))


def sql_definition(function: Job) -> str | None:
    """Return the DuckDB query over the input tables that matches the job with default arguments, or None if absent."""
    sql_path = Path(inspect.getfile(function)).with_name(f"{function.__name__}.sql")
    return _render_sql(sql_path) if sql_path.exists() else None
