"""Reference SQL implementations of the jobs, in the DuckDB dialect.

If a job's result can be expressed in SQL, ``<job>.sql`` is stored next to its module. These queries favor
clarity over speed, and the tests compare the jobs' output against them. A ``-- uses: a, b`` line includes
the named common table expressions (CTEs) from ``plans/common_sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_COMMON_SQL_DIR = Path(__file__).parent / "plans" / "common_sql"


def get_job_sql(job: Callable) -> str | None:
    """Return a job's reference SQL with its CTEs included, or None if it has no SQL file."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return prepend_ctes(path.read_text()) if path.exists() else None


def prepend_ctes(statement: str) -> str:
    """Prepend the CTEs that ``statement`` depends on, directly or transitively."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for name in line.split(", "):
                definition = (_COMMON_SQL_DIR / f"{name}.sql").read_text()
                collect_ctes(definition)
                ctes.setdefault(name, definition)

    collect_ctes(statement)
    cte_sql = ",\n".join(
        f"{name} AS (\n{definition})" for name, definition in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement}\n)" if cte_sql else statement
