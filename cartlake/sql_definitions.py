"""Reference SQL definitions of the tables, checks and reports.

Each package stores them in ``sql/<name>.sql``, in DuckDB's dialect, written for clarity rather than
speed. A file may select from the source tables and from the dependencies listed in its ``-- uses:``
line. The tests validate the Spark code against these definitions.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_definitions(*extra_folders: Path) -> dict[str, str]:
    """Load all definitions by name, each as one query that depends only on the source tables."""
    sql_by_name = {
        file.stem: file.read_text(encoding="utf-8")
        for folder in (Path(__file__).parent, *extra_folders)
        for file in folder.glob("*/sql/*.sql")
    }
    return {name: _build_statement(name, sql_by_name) for name in sorted(sql_by_name)}


def _build_statement(name: str, sql_by_name: dict[str, str]) -> str:
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = re.findall(
            r"\w+", " ".join(_USES_PATTERN.findall(sql_by_name[current]))
        )
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = [
        f"{cte} AS (\n{sql_by_name[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
