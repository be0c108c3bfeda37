"""Shared tests for corpus queries: SQL parity, empty tables and row preservation."""

import pytest

from platetrace.llm import queries, sql
from tests.comparison import assert_same_rows
from tests.llm import corpora

DOCUMENT_QUERIES = [
    queries.benchmark_contamination,
    queries.personal_data,
    queries.document_languages,
    queries.byte_bpe_round_trip,
    queries.simhash_groups,
    queries.token_shards,
    queries.boilerplate_removal,
    queries.document_quality,
]
PAGE_QUERIES = [queries.warc_round_trip, queries.page_texts]


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION_SQL),
        (queries.warc_round_trip, sql.WARC_RECORDS_SQL),
        (queries.boilerplate_removal, sql.TEXTS_WITHOUT_BOILERPLATE_SQL),
    ],
    ids=["contamination", "warc", "boilerplate"],
)
def test_query_matches_reference_sql(spark, odd_corpus, query, statement):
    assert (
        assert_same_rows(
            query(spark, odd_corpus), corpora.run_sql(statement, odd_corpus)
        )
        > 0
    )


@pytest.mark.parametrize("query", DOCUMENT_QUERIES + PAGE_QUERIES)
def test_query_accepts_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("query", DOCUMENT_QUERIES + PAGE_QUERIES)
def test_query_preserves_null_and_duplicate_rows(spark, tmp_path, query):
    text = corpora.random_text(300, seed=1)
    corpus_dir = corpora.write(
        tmp_path,
        documents=[
            (None,) * 5,
            (None, text, "en", "a", 1),
            *[(7, text, "en", "a", 1)] * 2,
        ],
        pages=[(None,) * 3, (None, "u", text), *[(7, "u", text)] * 2],
        benchmark=[(None, None)] * 2,
        labels=[(None,) * 3, (7, 1, 0), (7, 1, 0)],
    )

    ids = [row[0] for row in query(spark, corpus_dir).collect()]

    assert sorted(ids, key=str) == [7, 7, None, None]
