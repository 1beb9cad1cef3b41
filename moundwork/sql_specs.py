"""Reference SQL queries for validating job output with DuckDB.

Each package stores its statements in ``sql/<name>.sql``. A statement declares its dependencies in
a ``-- uses:`` line and can then read them as CTEs. A ``${name}`` placeholder inlines another
statement as a subquery instead, so that it can reference tables in the enclosing scope.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_SUBQUERY_PATTERN = re.compile(r"\$\{(\w+)\}")


def has_sql_spec(name: str) -> bool:
    return any(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))


def load_sql_spec(name: str) -> str:
    """Load the named statement as a self-contained query over the input tables."""
    return inline_dependencies(_text(name))


def inline_dependencies(statement: str) -> str:
    """Inline all direct and transitive dependencies of ``statement``."""
    dependencies = dict.fromkeys(_resolve_dependencies(statement))
    if dependencies:
        ctes = ",\n".join(f"{name} AS (\n{_text(name)})" for name in dependencies)
        statement = f"WITH {ctes}\nSELECT * FROM (\n{statement})"
    return _SUBQUERY_PATTERN.sub(
        lambda match: f"(\n{load_sql_spec(match[1])})", statement
    )


def _resolve_dependencies(statement: str) -> list[str]:
    direct_deps = [
        name.strip()
        for line in _USES_PATTERN.findall(statement)
        for name in line.split(",")
    ]
    return [
        dep
        for name in direct_deps
        for dep in (*_resolve_dependencies(_text(name)), name)
    ]


def _text(name: str) -> str:
    paths = list(_PACKAGE_DIR.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"expected one statement named {name}, found {len(paths)}")
    return paths[0].read_text(encoding="utf-8")
