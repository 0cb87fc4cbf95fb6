"""Independent reference implementations of the queries in DuckDB SQL.

``sql/<query>.sql`` references the tables by name and may depend on other queries and on the
shared views in ``sql/views``. The tests compare each query's output against its reference SQL.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(query_name: str) -> str:
    """Build a self-contained SELECT statement, including its dependencies as common table expressions (CTEs)."""
    body = (_SQL_DIR / f"{query_name}.sql").read_text()
    ctes = ",\n".join(
        f"{cte_name} AS (\n{cte_sql})"
        for cte_name, cte_sql in _resolve_ctes(body).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body


def _resolve_ctes(sql: str) -> dict[str, str]:
    """Recursively resolve the CTEs that ``sql`` references, ordering each after its dependencies."""
    ctes = {}
    for cte_name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        for path in _SQL_DIR.rglob(f"{cte_name}.sql"):
            cte_sql = path.read_text()
            ctes |= _resolve_ctes(cte_sql) | {cte_name: cte_sql}
    return ctes
