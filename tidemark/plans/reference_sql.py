"""Reference SQL of the warehouse models, for checking the DataFrame plans with another engine.

Each model that has one keeps a ``sql/<model>.sql`` file: a DuckDB SELECT over the raw tables
(registered as views under their names) and over other models by name, at the default run
parameters. ``reference_sql`` inlines the models a statement reads as CTEs, in dependency order.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def available() -> tuple[str, ...]:
    return tuple(sorted(p.stem for p in SQL_DIR.glob("*.sql")))


@cache
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _reads(name: str) -> list[str]:
    text = _text(name)
    return [other for other in available() if other != name and re.search(rf"\b{other}\b", text)]


def reference_sql(name: str) -> str:
    """A self-contained statement for ``name`` with every model it reads inlined as a CTE."""
    order: list[str] = []

    def visit(model: str) -> None:
        for dep in _reads(model):
            if dep not in order:
                visit(dep)
        if model not in order:
            order.append(model)

    visit(name)
    deps = order[:-1]
    if not deps:
        return _text(name)
    ctes = ",\n".join(f"{dep} as (select * from (\n{_text(dep)}\n))" for dep in deps)
    return f"with {ctes}\nselect * from (\n{_text(name)}\n)"
