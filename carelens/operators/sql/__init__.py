"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each ``<job>.sql`` reads the input tables as views under their own names.  A
``{name}`` placeholder stands for the text of ``name.sql`` as a subquery.
These are independent statements of the same results, used to check the
Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def reference_sql(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    for other in names():
        token = "{" + other + "}"
        if token in text:
            text = text.replace(token, reference_sql(other))
    return text
