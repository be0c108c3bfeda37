"""End-to-end tests for the five-stage pipeline, with test cases injected into a realistic corpus."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from platetrace.llm.corpus import Corpus
from platetrace.scale.scratch import materialize, new_scratch_path
from tests.llm import corpora


def test_pipeline_applies_every_stage_and_keeps_clean_documents(
    spark, small_dir, tmp_path, vocabulary
):
    base_rows = corpora.read(small_dir, "documents")
    words = [
        word for _, text, lang, *_ in base_rows if lang == "en" for word in text.split()
    ]
    clean_text, exact_duplicate, near_duplicate, benchmark_text, *unique_texts = (
        " ".join(words[n::11][:2500]) for n in range(9)
    )
    syndicated_text = " ".join(words[10::11][:300])
    injected_texts = {
        1000: clean_text,
        1001: "12345 67890",
        1002: "今天天气很好孩子们在花园里玩",
        1003: None,
        1004: exact_duplicate,
        1005: exact_duplicate,
        1006: near_duplicate,
        1007: f"{near_duplicate} again",
        1008: f"{benchmark_text[:400]} {' '.join(words[9::11][:200])}",
        1009: "Accept all the cookies",
        **{
            1010 + n: f"Accept all the cookies\n{text}"
            for n, text in enumerate(unique_texts)
        },
        **dict.fromkeys(range(1020, 1027), syndicated_text),
    }
    rows = base_rows + [
        (doc_id, text, None, f"site{doc_id}", 0)
        for doc_id, text in injected_texts.items()
    ]
    corpus_dir = corpora.write(
        tmp_path, documents=rows, benchmark=[(1, benchmark_text)]
    )
    tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}

    output_rows = (
        corpus_pipeline.run(spark, corpus_dir).filter("doc_id >= 1000").collect()
    )

    decoded_texts = {
        row.doc_id: b"".join(map(tokens_by_id.get, row.token_ids)).decode()
        for row in output_rows
    }
    unchanged_texts = {
        1000: clean_text,
        1004: exact_duplicate,
        1006: near_duplicate,
        1020: syndicated_text,
    }
    assert decoded_texts == unchanged_texts | dict(enumerate(unique_texts, 1010))
    assert all(row.n_chars == len(decoded_texts[row.doc_id]) for row in output_rows)
    assert all(row.n_tokens == len(row.token_ids) for row in output_rows)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, odd_corpus, name, stage
):
    docs = Corpus(spark, odd_corpus).documents
    edge_case_docs = docs.filter("doc_id < 3")
    docs = docs.union(edge_case_docs).union(
        edge_case_docs.withColumn("doc_id", F.lit(None).cast("bigint"))
    )
    extra_cols = (
        "score lang_pred n_words contaminated n_removed_lines decoded expected".split()
    )
    docs = corpora.with_colliding_columns(docs).withColumns(
        dict.fromkeys(extra_cols, F.lit("mine"))
    )

    result = materialize(stage(spark, materialize(docs, "odd"), odd_corpus), name)

    corpora.assert_colliding_columns_preserved(result)
    assert {value for row in result.select(extra_cols).collect() for value in row} == {
        "mine"
    }
    if stage is corpus_pipeline.tokenize:
        assert result.count() == docs.count()
    else:
        assert result.dtypes == docs.dtypes


def test_unlabeled_corpus_keeps_documents_with_letters(spark, tmp_path):
    corpus_dir = corpora.write(tmp_path, documents=[(1, "some words"), (2, "123")])

    assert [row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()] == [
        1
    ]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_rerun_resumes_at_failed_stage_and_cleans_up_scratch_files(
    spark, tmp_path, monkeypatch
):
    calls = []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return materialize(docs, "working").filter("doc_id > 1")

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        return docs.filter(
            F.assert_true((F.col("doc_id") < 3) | F.lit(len(calls) > 2)).isNull()
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    corpus_dir = corpora.write(tmp_path, documents=[(1, "a"), (2, "b"), (3, "c")])

    with pytest.raises(Exception, match="is not true"):
        corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/out")
    result = corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/out")

    assert sorted(row.doc_id for row in result.collect()) == [2, 3]
    assert calls == ["first", "second", "second"]
    scratch_dir = Path(new_scratch_path(spark, "any").removeprefix("file:")).parent
    assert scratch_dir.is_dir() and not list(scratch_dir.glob("working-*"))
