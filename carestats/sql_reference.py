"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``.sql`` file in ``carestats/operators/sql`` holds one SELECT over the
raw tables, registered as views under their own names (affilies,
accords_ald, prestations, delivrances), or over other files named in a
``-- uses:`` line. ``reference_sql(name)`` assembles one statement with those
files as common table expressions. The tests run the statements with DuckDB
and compare their rows with the Spark queries.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "operators" / "sql"


@cache
def _read(name: str) -> tuple[list[str], str]:
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses: list[str] = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses = [u.strip() for u in line[len("-- uses:"):].split(",") if u.strip()]
        elif not line.startswith("--"):
            body.append(line)
    return uses, "\n".join(body).strip()


def _dependencies(name: str, seen: list[str]) -> list[str]:
    uses, _ = _read(name)
    for dep in uses:
        if dep not in seen:
            _dependencies(dep, seen)
            seen.append(dep)
    return seen


def reference_sql(name: str) -> str:
    """One DuckDB statement computing query ``name`` from the raw tables."""
    deps = _dependencies(name, [])
    _, body = _read(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d)[1]}\n)" for d in deps)
    if body[:4].upper() == "WITH":
        # The body's own expressions follow the shared ones in one list.
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
