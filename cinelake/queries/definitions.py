"""Reference SQL (DuckDB dialect) for independently validating query results."""

import re
from importlib import resources

_SQL_FOLDER = resources.files(__package__) / "sql"


def has_definition(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL file."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_definition(name: str) -> str:
    """Load ``sql/<name>.sql`` and expand its includes. The SQL expects views named after tables."""
    return expand_sql_template(
        (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_sql_template(sql: str) -> str:
    """Replace each ``{{name}}`` with the named query or ``sql/parts`` fragment, in parentheses.

    ``{{name argument}}`` also substitutes the given column or table for ``@`` in the fragment.
    """

    def expand_placeholder(match: re.Match) -> str:
        name, argument = match.groups()
        fragment = load_definition(
            name if has_definition(name) else f"parts/{name}"
        ).strip()
        return f"({fragment.replace('@', argument) if argument else fragment})"

    return re.sub(r"\{\{(\w+)(?: ([\w.]+))?\}\}", expand_placeholder, sql)
