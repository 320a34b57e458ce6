"""Reference SQL implementations of the queries.

Most queries have an accompanying ``.sql`` file in the DuckDB dialect that computes the same result
as simply as possible, for one example period and without optimizing for scale. These files document
the business rules, and the tests compare each Spark query against its reference SQL. A
``-- uses: a, b`` directive includes other files as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {file.stem: file for file in Path(__file__).parent.rglob("*.sql")}


def statement_names() -> set[str]:
    return set(_files())


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` from anywhere in this package and resolve its dependencies."""
    return with_subqueries(_files()[name].read_text(encoding="utf-8"))


def with_subqueries(sql: str) -> str:
    """Prepend a CTE for each statement listed in the ``-- uses:`` directive of ``sql``."""
    match = _USES_PATTERN.search(sql)
    if not match:
        return sql
    ctes = ",\n".join(
        f"{name} AS (\n{load_statement(name)}\n)" for name in match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)"
