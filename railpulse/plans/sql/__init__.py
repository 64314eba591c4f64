"""Reference implementations of each query in plain DuckDB SQL, using the default settings.

The statements favour clarity over performance; the tests compare query results against them.
`common` holds shared CTEs, which are included when a statement references them by name. `exact`
holds the ground-truth queries used to evaluate the estimates and models.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_statements(folder: Path = SQL_DIR) -> dict[str, str]:
    """Load a folder's SQL statements, keyed by file stem, with their shared CTEs prepended."""
    return {
        path.stem: prepend_ctes(path.read_text())
        for path in sorted(folder.glob("*.sql"))
    }


def prepend_ctes(statement: str) -> str:
    """Prepend the definitions of the shared CTEs that a statement references."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in dict(_resolve_ctes(statement)).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_ctes(statement: str) -> Iterator[tuple[str, str]]:
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", statement):
        path = SQL_DIR / "common" / f"{name}.sql"
        if path.exists():
            yield from _resolve_ctes(path.read_text())
            yield name, path.read_text()
