"""Reference SQL that the tests compare query results against. Covers only what plain DuckDB SQL can express."""

from pathlib import Path


def get_sql_statement(name: str) -> str:
    """Load the named SELECT statement, which references the corpus tables by name."""
    return (Path(__file__).with_name("sql") / f"{name}.sql").read_text()
