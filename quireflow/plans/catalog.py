"""Registry of jobs and their equivalent SQL queries, keyed by job name."""

import importlib
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame

Entry = TypeVar("Entry", bound=Callable[..., DataFrame])

_PLANS_DIR = Path(__file__).parent
_ENTRIES: dict[str, Callable[..., DataFrame]] = {}


def job(entry: Entry) -> Entry:
    """Register a function taking ``(spark, data_dir)`` as a job that can be run from the CLI."""
    _ENTRIES[entry.__name__] = entry
    return entry


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all plan modules and return the registered job entry points by name."""
    for module in pkgutil.walk_packages([str(_PLANS_DIR)], f"{__package__}."):
        importlib.import_module(module.name)
    return dict(sorted(_ENTRIES.items()))


def result_statements() -> dict[str, str]:
    """Return a self-contained DuckDB query for each job that has an exact SQL equivalent.

    Queries can reference the shared definitions in ``terms`` as tables; they are added as CTEs.
    """
    ctes = {
        path.stem: path.read_text("utf-8")
        for path in sorted(_PLANS_DIR.glob("terms/*.sql"))
    }

    def prepend_ctes(sql: str) -> str:
        referenced = [name for name in ctes if re.search(rf"\b{name}\b", sql)]
        if not referenced:
            return sql
        definitions = ",\n".join(
            f"{name} AS (\n{prepend_ctes(ctes[name])})" for name in referenced
        )
        return f"WITH {definitions}\nSELECT * FROM (\n{sql})\n"

    query_files = [path for path in _PLANS_DIR.rglob("*.sql") if path.stem not in ctes]
    return {
        path.stem: prepend_ctes(path.read_text("utf-8")) for path in sorted(query_files)
    }
