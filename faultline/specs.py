"""Reference SQL that specifies each query's expected result, written for clarity rather than performance.

The statements use DuckDB's dialect and live in each package's ``sql`` folder. They run against the
tables of a data folder, registered as views, and return timezone-naive UTC timestamps. A
``-- uses: a, b`` directive makes the statements ``a.sql`` and ``b.sql`` available as CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)


def find_spec_files(*extra_roots: Path) -> dict[str, Path]:
    """Map statement names to their SQL files in this package and in the packages under ``extra_roots``."""
    return {
        path.stem: path
        for root in (Path(__file__).parent, *extra_roots)
        for path in root.glob("*/sql/*.sql")
    }


def load_sql_spec(name: str, *extra_roots: Path) -> str:
    """Return the statement ``name`` with its dependencies included as CTEs."""
    files = find_spec_files(*extra_roots)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(r"\w+", " ".join(_USES_PATTERN.findall(sql))):
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
        + f"\nSELECT * FROM {name}"
    )
