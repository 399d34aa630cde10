"""Reference SQL queries that specify each job's expected output.

Each ``.sql`` file next to a job defines its result in straightforward DuckDB SQL, not optimised for
scale, and the tests compare the job's output against it. A ``-- uses: a, b`` directive makes other
files available as CTEs of the same name.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _read_sql_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in dependency order, followed by ``name``."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_read_sql_statements()[name])
        for dep in line.split(", ")
    ]
    return [
        *(resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)),
        name,
    ]


def load_spec(name: str) -> str:
    """Combine ``<name>.sql`` and its dependencies into one query over the exported tables."""
    ctes = (
        f"{cte} AS (\n{_read_sql_statements()[cte]})"
        for cte in dict.fromkeys(_resolve_dependencies(name))
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
