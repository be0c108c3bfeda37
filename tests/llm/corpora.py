"""Build corpus directories and DataFrames for tests. All text here is synthetic."""

from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

_TEXT, _LONG = pa.string(), pa.int64()
SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": _LONG,
            "text": _TEXT,
            "lang": _TEXT,
            "source": _TEXT,
            "n_chars": _LONG,
        }
    ),
    "pages": pa.schema({"page_id": _LONG, "url": _TEXT, "html": _TEXT}),
    "benchmark": pa.schema({"item_id": _LONG, "text": _TEXT}),
    "labels": pa.schema({"doc_id": _LONG, "quality": pa.int32(), "toxic": pa.int32()}),
}
# Names that the operators use for temporary columns.
COLLIDING_COLUMNS = (
    "digest more ids cuts row_key candidates row label draw fingerprint cores".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "\n\n\n",
    "one",
    "Two WORDS",
    "12345 67890",
    "İstanbul STRASSE ǅ ΟΔΟΣ ẞ K",
    "no break em\u0085next\x1cfile line",
    "﻿nul\x00byte 😀😀 é ́ 中文没有空格",
    "it's they'll I'D <|endoftext|> x<|startoftext|>y",
    "same line\r\nsame line\r\nsame line\n \n \n",
    "control \x01 sign\x01",
    "a b c d e a b c d e f",
    "x" * 70_000,
    "echo " * 20_000,
]


def random_text(n_words: int, seed: int) -> str:
    """Generate random words. Texts from different seeds share no passages."""
    rng = Random(seed)
    return " ".join("".join(rng.choices("aeioubdklmnst", k=6)) for _ in range(n_words))


def make_documents_df(
    spark: SparkSession, texts: list, ids: list | None = None
) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame, with sequential IDs from 0 unless ``ids`` is given."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a column for each temporary column name, with the name as its value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS {name}" for name in COLLIDING_COLUMNS), "1 AS `a.b`"
    )


def assert_colliding_columns_preserved(df: DataFrame) -> None:
    assert {tuple(row) for row in df.select(*COLLIDING_COLUMNS, "`a.b`").collect()} == {
        (*COLLIDING_COLUMNS, 1)
    }


def read(folder: str, table: str) -> list[tuple]:
    """Read a Parquet table as a list of tuples."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table}.parquet").to_pylist()
    ]


def texts_by_id(folder: str) -> dict[int, str]:
    """Map each document ID to its text, replacing nulls with empty strings."""
    return {doc_id: text or "" for doc_id, text, *_ in read(folder, "documents")}


def write(folder: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a statement in an in-process DuckDB with a view for each table in ``folder``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def make_edge_case_tables(source_dir: str) -> dict[str, list[tuple]]:
    """Load the source tables and append edge cases. Added documents and pages get negative IDs."""
    tables = {name: read(source_dir, name) for name in SCHEMAS}
    texts = [*EDGE_CASE_TEXTS, random_text(12_000, seed=1), None]
    tables["documents"] += [
        (-n, text, None, None, None) for n, text in enumerate(texts, 1)
    ]
    large_page = f"<p>{random_text(400, seed=2)}</p>"
    html = [
        None,
        None,
        "",
        "<",
        "é" * 500,
        "é" * 500,
        "e" * 999,
        "e" * 999,
        large_page,
        large_page,
        large_page,
    ]
    urls = [
        None,
        "http://example.org/a b\r\nWARC-Type: x",
        *["http://example.org/é"] * 9,
    ]
    tables["pages"] += [(-n, *page) for n, page in enumerate(zip(urls, html), 1)]
    tables["benchmark"] += [
        (100, None),
        (101, "?!"),
        (102, "two, words"),
        (102, "ONE"),
        (9, "one"),
    ]
    tables["benchmark"] += [(None, "same line"), (103, "echo " * 14)]
    tables["labels"] += [(None, 0, 0), (-1, None, None)]
    return tables
