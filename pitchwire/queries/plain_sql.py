"""DuckDB SQL reference implementations of the queries, over views named after the input tables."""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _SQL_DIR / "shared"


def plain_sql(partial: bool = False) -> dict[str, str]:
    """Build a self-contained SQL statement for each query that has a `.sql` file.

    A file declares its dependencies in a `-- uses: a, b` line. These are other queries or definitions in
    `shared`, and are inlined as common table expressions. A file that cannot reproduce some columns, such as
    the run timestamp, lists them in a `-- leaves out: a, b` line and is included only if `partial` is true.
    """
    files = {path.stem: path for path in sorted(_SQL_DIR.glob("*/*.sql"))}
    sql_by_name = {
        name: path.read_text(encoding="utf-8") for name, path in files.items()
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in re.findall(r"^-- uses: (.+)$", sql_by_name[name], re.M)
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                resolved
                for dep in direct_deps
                for resolved in (*resolve_dependencies(dep), dep)
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in (*resolve_dependencies(name), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    query_names = (
        name for name, path in files.items() if path.parent != _SHARED_SQL_DIR
    )
    return {
        name: build_statement(name)
        for name in query_names
        if partial or "-- leaves out:" not in sql_by_name[name]
    }
