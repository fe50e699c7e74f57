"""Loader for the ``.sql`` files next to the queries, which are independent reference implementations in DuckDB SQL.

A file may declare dependencies with ``-- uses: a, b`` on its first line and then reference those results by name.
"""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


class PlainSql:
    """Registry of the SQL statements in this package and in any ``extra_folders``."""

    def __init__(self, extra_folders: Iterable[Path] = ()) -> None:
        folders = [Path(__file__).parent, *extra_folders]
        self._texts = {
            path.stem: path.read_text(encoding="utf-8")
            for folder in folders
            for path in folder.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def steps(self, name: str) -> dict[str, str]:
        """Return the SQL for ``name`` and its transitive dependencies, in topological order."""
        sql = self._texts[name]
        dependencies = (
            sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            if sql.startswith(_USES_DIRECTIVE)
            else []
        )
        ordered_steps: dict[str, str] = {}
        for dependency in dependencies:
            ordered_steps |= self.steps(dependency.strip())
        return ordered_steps | {name: sql}

    def statement(self, name: str) -> str:
        """Build a self-contained statement that computes ``name`` from the input tables, with one CTE per step."""
        ctes = ",\n".join(
            f"{step} AS MATERIALIZED (\n{sql})"
            for step, sql in self.steps(name).items()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"
