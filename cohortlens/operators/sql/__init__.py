"""SQL statements (DuckDB dialect) stating what each query returns.

Each ``NAME.sql`` holds one SELECT over the raw tables and over other
queries, listed on its first line as ``-- uses: a, b``. ``sql_statement``
assembles a query with everything it uses as common table expressions, so the
result runs on its own over views named after the raw tables. The test suite
compares every Spark query with its statement here.
"""

from __future__ import annotations

from functools import cache
from importlib import resources


@cache
def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    first = _text(name).splitlines()[0]
    if not first.startswith("-- uses:"):
        return []
    return [u.strip() for u in first[len("-- uses:"):].split(",") if u.strip()]


def _body(name: str) -> str:
    lines = _text(name).splitlines()
    if lines and lines[0].startswith("-- uses:"):
        lines = lines[1:]
    return "\n".join(lines).strip().rstrip(";")


def _order(name: str, seen: list[str]) -> None:
    for dep in _uses(name):
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def sql_statement(name: str) -> str:
    """The self-contained statement of query ``name``."""
    order: list[str] = []
    _order(name, order)
    deps = order[:-1]
    if not deps:
        return _body(name)
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    return f"WITH {ctes}\n{_body(name)}"
