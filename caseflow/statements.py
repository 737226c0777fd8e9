"""Load the reference ``.sql`` files, written in DuckDB's dialect and stored next to the queries they test.

A statement can include a shared subquery from ``caseflow.plans`` with a ``{{name}}`` placeholder.
"""

import re
import sys
from collections.abc import Callable
from importlib.resources import files


def get_sql_statement(query: Callable) -> str:
    """Return the reference SQL that must produce the same rows as the query function."""
    return _read(sys.modules[query.__module__].__package__, query.__name__)


def _read(package: str, name: str) -> str:
    sql = files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{_read('caseflow.plans', match[1])})", sql
    )
