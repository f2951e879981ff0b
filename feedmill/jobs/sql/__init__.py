"""Independent reference implementations of the jobs in DuckDB SQL. Tests compare each job against its statement.

Statements reference the input tables by name. ``{{name}}`` expands to the contents of ``shared/name.sql``,
and ``{{name:argument}}`` also replaces every ``@`` in that fragment with the argument.
"""

from __future__ import annotations

import re
from importlib import resources


def load_statement(name: str) -> str:
    return _expand(_read_sql_file(name))


def list_statement_names() -> list[str]:
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def _read_sql_file(name: str) -> str:
    return (
        resources.files(__name__)
        .joinpath(f"{name}.sql")
        .read_text(encoding="utf-8")
        .strip()
    )


def _expand(template: str) -> str:
    def expand_placeholder(match: re.Match) -> str:
        return _expand(
            _read_sql_file(f"shared/{match[1]}").replace("@", match[2] or "")
        )

    return re.sub(r"\{\{(\w+)(?::(.*?))?\}\}", expand_placeholder, template)
