"""Catalog of named queries and the independent reference SQL that tests validate them against."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from plumeline.queries import (
    analyses,
    ingest,
    predictions,
    reports,
    streams,
    tables,
    transforms,
)

_SQL_DIR = files(__package__) / "sql"


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in (
            ingest,
            reports,
            tables,
            streams,
            transforms,
            analyses,
            predictions,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def crosscheck_sql() -> dict[str, str]:
    """Return reference DuckDB SQL, over views of the input tables, for each query expressible in SQL.

    The statements deliberately favor simplicity over speed. A ``{name}`` placeholder expands to ``shared/name.sql``.
    """

    def expand(sql: str) -> str:
        return re.sub(
            r"\{([a-z_]+)\}",
            lambda match: expand(_read_sql(f"shared/{match[1]}.sql")),
            sql,
        )

    filenames = sorted(
        file.name for file in _SQL_DIR.iterdir() if file.name.endswith(".sql")
    )
    return {
        filename.removesuffix(".sql"): expand(_read_sql(filename))
        for filename in filenames
    }


def _read_sql(filename: str) -> str:
    return (_SQL_DIR / filename).read_text(encoding="utf-8").strip()
