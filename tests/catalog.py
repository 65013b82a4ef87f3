"""Reference SQL for the built-in queries, looked up by upper-cased query name."""

import importlib
import importlib.util

from wattledger.queries.catalog import QUERIES


def _find_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module) is None:
        return None
    return getattr(importlib.import_module(module), name.upper(), None)


SQL = {name: sql for name in QUERIES if (sql := _find_reference_sql(name))}
