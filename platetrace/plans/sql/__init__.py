"""DuckDB SQL reference implementations of the exact queries, written for clarity over scale.

The tests compare the Spark jobs with these statements. They run over views named after the input
tables, share the CTEs in ``terms.sql`` and assume each query's default parameters.
"""

from importlib.resources import files

_SHARED_CTES_NAME = "terms"


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL statement."""
    sql_files = (
        entry.name for entry in files(__name__).iterdir() if entry.name.endswith(".sql")
    )
    return sorted(
        {name.removesuffix(".sql") for name in sql_files} - {_SHARED_CTES_NAME}
    )


def load_statement(name: str) -> str:
    """Load the named query's SQL statement, including the shared CTEs."""
    return with_shared_ctes(_text(name))


def with_shared_ctes(query: str) -> str:
    """Wrap a query in a statement that defines the shared CTEs."""
    return f"WITH\n{_text(_SHARED_CTES_NAME)}\nSELECT * FROM (\n{query}\n)"


def _text(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
