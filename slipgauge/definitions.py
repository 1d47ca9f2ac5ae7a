"""Reference SQL definitions of the jobs, written in DuckDB's dialect against the input tables.

They favour clarity over scale, and the tests compare each job's output with its reference query. A
statement declares its dependencies on others in a line such as ``-- uses: risk_score_v2``.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("slipgauge.plans", "slipgauge.streaming")
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    sql_files = (
        path for package in _PACKAGES for path in (files(package) / "sql").iterdir()
    )
    return {
        path.name.removesuffix(".sql"): path.read_text("utf-8") for path in sql_files
    }


def _resolve_dependencies(name: str) -> list[str]:
    deps = (
        " ".join(_USES_PATTERN.findall(_load_statements()[name]))
        .replace(",", " ")
        .split()
    )
    return list(
        dict.fromkeys([*(n for dep in deps for n in _resolve_dependencies(dep)), name])
    )


def has_definition(name: str) -> bool:
    return name in _load_statements()


def build_query(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as CTEs."""
    ctes = (
        f"{cte} AS (\n{_load_statements()[cte]})" for cte in _resolve_dependencies(name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
