"""Look up plans and their SQL definitions by name."""

import inspect
from collections.abc import Callable
from importlib import resources
from string import Template

from pyspark.sql import DataFrame

from tillroll.plans import (
    counting,
    customers,
    products,
    quality,
    sales,
    storage,
    streams,
)

TOPIC_MODULES = (sales, products, customers, quality, storage, counting, streams)
SQL_FOLDER = resources.files(__package__) / "sql"
SHARED_CTES_FILE = "shared_terms.sql"


def get_all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the topic modules' public functions, keyed by name, in definition order."""
    return {
        name: plan
        for module in TOPIC_MODULES
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and name[0] != "_"
    }


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as ``sales``, to a DuckDB query."""
    ctes = (SQL_FOLDER / SHARED_CTES_FILE).read_text("utf-8")
    return f"{ctes}SELECT * FROM (\n{statement}\n)"


def load_sql_definitions() -> dict[str, str]:
    """Load the DuckDB reference queries for the plans that can be expressed in SQL.

    Queries read from views named after the tables. A file can include another file's statement
    as ``$name``.
    """
    statements = {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in sorted(SQL_FOLDER.iterdir(), key=lambda file: file.name)
        if file.name != SHARED_CTES_FILE
    }
    return {
        name: with_shared_ctes(Template(statement).safe_substitute(statements))
        for name, statement in statements.items()
    }
