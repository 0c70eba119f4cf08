"""Reference DuckDB SQL that defines the expected result of each query.

The statements are stored in the ``sql`` folder next to the code they describe, and the tests
compare the results. A ``-- uses: a, b AS c`` directive exposes ``a.sql`` as table ``a`` and
``b.sql`` as ``c``. A statement named after an input table shadows that table in later statements.
"""

import re
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def expected_sql(name: str) -> str:
    """Return ``<name>.sql`` with its dependencies, ready to run on views of the input tables."""
    return prepend_dependency_ctes(_read_sql(name))


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend the dependencies of ``statement`` as common table expressions."""
    dependencies = _resolve_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _resolve_dependencies(statement: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for directive in _USES_DIRECTIVE.findall(statement):
        for entry in directive.split(", "):
            name, _, alias = entry.partition(" AS ")
            sql = _read_sql(name)
            dependencies |= _resolve_dependencies(sql) | {alias or name: sql}
    return dependencies


def _read_sql(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
