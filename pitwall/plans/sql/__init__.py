"""Reference SQL (DuckDB dialect) stating what each deterministic job returns.

Each ``<name>.sql`` file defines one relation named by the file, reading the
raw tables by name or other relations of this folder. :func:`reference_sql`
turns one of them into a standalone query by prefixing the relations it
needs as common table expressions. Tests compare the Spark jobs with these
queries on the raw tables; they are never used to compute results.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_HERE = Path(__file__).parent


@lru_cache(maxsize=None)
def _body(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")


def available() -> list[str]:
    """Names of all reference relations."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def _deps(name: str) -> list[str]:
    text = re.sub(r"--[^\n]*", "", _body(name))
    names = set(available()) - {name}
    return [n for n in names if re.search(rf"\b{re.escape(n)}\b", text)]


def reference_sql(name: str) -> str:
    """A standalone query for relation ``name`` over the raw tables."""
    order: list[str] = []

    def visit(n: str, stack: tuple = ()):
        if n in order:
            return
        if n in stack:
            raise ValueError(f"cycle in reference SQL at {n}")
        for d in sorted(_deps(n)):
            visit(d, stack + (n,))
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_body(n)}\n)" for n in order[:-1]]
    if not ctes:
        return _body(name)
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{_body(name)}\n) AS {name}"
