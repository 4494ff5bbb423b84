"""Plain DuckDB SQL that states what each query returns, with no regard for scale. The tests compare the two.

A query's statement lies in the ``sql`` folder beside its code. The files here are named subqueries that several
statements share.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent


def sql_path(query: Callable) -> Path:
    """Where the query's statement lies, if it has one."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"


def load_sql(query: Callable) -> str:
    """The query's statement, ready to run over views named after the tables."""
    return with_shared_ctes(sql_path(query).read_text(encoding="utf-8"))


def with_shared_ctes(statement: str) -> str:
    """The statement preceded by the shared subqueries that it uses, directly or not."""
    definitions: dict[str, str] = {}

    def define_used(text: str) -> None:
        for path in sorted(_SHARED_SQL_DIR.glob("*.sql")):
            if path.stem not in definitions and re.search(rf"\b{path.stem}\b", text):
                body = path.read_text(encoding="utf-8")
                define_used(body)
                definitions[path.stem] = f"{path.stem} AS (\n{body})"

    define_used(statement)
    if not definitions:
        return statement
    return (
        "WITH " + ",\n".join(definitions.values()) + f"\nSELECT * FROM (\n{statement})"
    )
