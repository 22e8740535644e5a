"""Reference DuckDB SQL for the jobs' results, reading the sources as tables.

The queries favour clarity, using pairwise joins and correlated subqueries, and share no code with
the jobs. They document the business rules and provide an independent check of the distributed plan.
Each is stored in the `sql` folder next to its job and declares its dependencies in a `-- uses:` line.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def definition(name: str) -> str:
    """Build a self-contained query for the job or model `name`, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies = {}
    for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            dependencies |= _resolve_dependencies(dependency)
    return dependencies | {name: sql}
