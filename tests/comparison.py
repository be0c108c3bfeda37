"""Helpers for comparing Spark results with DuckDB results, other DataFrames or expected rows."""

from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from platetrace.plans import sql

TABLES = (
    "passages",
    "device_location_lines",
    "device_name_lines",
    "plate_state",
    "plate_reviews",
)


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a statement in an in-process DuckDB with a view for each table in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def fetch_rows(query: str, data_dir: str | Path) -> list[tuple]:
    """Run a query that may reference the shared CTEs and return its sorted rows."""
    return collect_sorted(run_sql(sql.with_shared_ctes(query), data_dir))


def to_arrow(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with naive UTC timestamps, regardless of the system time zone."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def collect_sorted(data: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples of Python values, sorted ascending with nulls first."""
    rows = zip(*(column.to_pylist() for column in to_arrow(data).columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> int:
    """Assert equal column names, types and rows, with a 1e-9 relative tolerance for doubles.

    Returns the row count.
    """
    actual = to_arrow(actual)
    expected = to_arrow(expected)
    with duckdb.connect() as connection:
        actual_rel = connection.from_arrow(actual)
        expected_rel = connection.from_arrow(expected)
        assert actual_rel.columns == expected_rel.columns
        assert actual_rel.types == expected_rel.types
        assert len(actual) == len(
            expected
        ), f"{len(actual)} rows instead of {len(expected)}"

        exact_cols = [
            f'"{c}"'
            for c, dtype in zip(actual_rel.columns, actual_rel.types)
            if dtype != "DOUBLE"
        ]
        double_cols = [
            f'"{c}"'
            for c, dtype in zip(actual_rel.columns, actual_rel.types)
            if dtype == "DOUBLE"
        ]
        # Sort by doubles last and at reduced precision so floating-point error cannot misalign rows.
        order_by = ", ".join(
            [*exact_cols, *(f"printf('%.6g', {c})" for c in double_cols)]
        )
        for name, relation in (("a", actual_rel), ("b", expected_rel)):
            relation.select(
                f"*, row_number() OVER (ORDER BY {order_by}) AS _place"
            ).create_view(name)
        match_conditions = [f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in exact_cols] + [
            f"coalesce(abs(a.{c} - b.{c}) <= 1e-9 * abs(b.{c}), a.{c} IS NULL AND b.{c} IS NULL)"
            for c in double_cols
        ]
        mismatches = connection.sql(
            f"SELECT a, b FROM a JOIN b USING (_place) WHERE NOT (({') AND ('.join(match_conditions)})) "
            "ORDER BY _place LIMIT 3"
        ).fetchall()
    assert not mismatches, mismatches
    return len(actual)


def assert_matches_sql(
    actual: DataFrame | pa.Table, statement: str, data_dir: str | Path
) -> int:
    """Assert that ``actual`` matches the DuckDB result over ``data_dir`` and return the row count."""
    return assert_same_rows(actual, run_sql(statement, data_dir))


def physical_plan(df: DataFrame) -> str:
    """Return the output of ``explain`` in formatted mode as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
