"""Reference DuckDB SQL for each query, used to independently validate the Spark plans.

Each statement is stored as ``sql/<name>.sql`` in its query's package. It can select from other statements
by declaring them as dependencies in a line such as ``-- uses: letter_grades, quiz_rows``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str) -> str:
    """Load the named SQL statement with all of its dependencies."""
    return prepend_ctes(_SQL_FILES[name].read_text(encoding="utf-8"))


def prepend_ctes(sql: str) -> str:
    """Prepend the dependencies of ``sql`` as common table expressions."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(sql, dependencies)
    if not dependencies:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})"


def _collect_dependencies(sql: str, dependencies: dict[str, str]) -> None:
    for line in _USES_PATTERN.findall(sql):
        for name in line.split(", "):
            if name not in dependencies:
                body = _SQL_FILES[name].read_text(encoding="utf-8")
                _collect_dependencies(body, dependencies)
                dependencies[name] = body
