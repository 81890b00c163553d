"""Reference SQL definitions of the query results, in the DuckDB dialect.

Each definition is stored in the `sql` directory next to its query. The jobs never run them; the
tests use them to verify job output. A `${name}` placeholder expands to the statement in `name.sql`.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether the named query has a reference SQL definition."""
    return name in _SQL_FILES


def sql_definition(name: str) -> str:
    """Return the named SQL statement, expanded and ready to run on views of the input tables."""
    return expand_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_references(statement: str) -> str:
    """Recursively replace each `${name}` placeholder with the named SQL statement."""
    template = Template(statement)
    return template.substitute(
        {name: sql_definition(name) for name in template.get_identifiers()}
    )
