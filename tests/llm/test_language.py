"""Tests for language identification, using held-out documents and synthetic sentences."""

import zlib

import pytest
from pyspark.sql import functions as F

from platetrace.llm import queries
from platetrace.llm.corpus import Corpus
from platetrace.llm.language import fit_language_model, identify_language
from platetrace.llm.sampling import sample_per_label
from tests.comparison import collect_sorted
from tests.llm import corpora

SENTENCES = {
    "en": "the weather is fine today and the children are playing with their friends in the garden",
    "de": "das Wetter ist heute schön und die Kinder spielen mit ihren Freunden in dem Garten",
    "nl": "het weer is vandaag mooi en de kinderen spelen met hun vrienden in de tuin",
    "es": "el tiempo es bueno hoy y los niños están jugando con sus amigos en el jardín",
    "pt-BR": "o tempo está bom hoje e as crianças estão brincando com os seus amigos no jardim",
    "ru": "сегодня хорошая погода и дети играют со своими друзьями в саду",
    "x-made-up": "qzx xqz zzqx qqzx xzq zqxx qxz",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        spark.createDataFrame(SENTENCES.items(), "lang string, text string")
    )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    true_labels = {
        doc_id: lang for doc_id, _, lang, *_ in corpora.read(medium_dir, "documents")
    }

    rows = queries.document_languages(spark, medium_dir).collect()

    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [
        row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out
    ]
    assert len(rows) == len(true_labels) and sum(is_correct) >= 0.97 * len(is_correct)
    assert all(0 <= row.score <= 1 for row in rows)


def test_predictions_are_independent_of_held_out_labels_and_sources(
    spark, small_dir, tmp_path
):
    rows = [
        (
            doc_id,
            text,
            "xx" if zlib.crc32(b"%d" % doc_id) % 5 == 0 else lang,
            "elsewhere",
            n_chars,
        )
        for doc_id, text, lang, _, n_chars in corpora.read(small_dir, "documents")
    ]

    predictions = queries.document_languages(
        spark, corpora.write(tmp_path, documents=rows[::-1])
    )

    assert collect_sorted(predictions) == collect_sorted(
        queries.document_languages(spark, small_dir)
    )


def test_groups_related_languages_by_family_and_distinguishes_them(model):
    assert model.families.classes == ["germanic", "romance", "slavic", "other"]
    assert model.languages["germanic"].classes == ["de", "en", "nl"]
    assert len(model.languages["germanic"].weights) == 3
    for text, language in [
        ("their friends are in the garden today", "en"),
        ("die Freunde spielen heute", "de"),
        ("hun tuin is mooi vandaag", "nl"),
        ("los amigos y el niño", "es"),
        ("os seus amigos estão bons hoje", "pt-BR"),
        ("дети в саду", "ru"),
    ]:
        assert model.predict(text)[0] == language


def test_prediction_uses_full_text(model):
    assert model.predict(SENTENCES["de"] * 300 + SENTENCES["es"] * 9000)[0] == "es"


def test_handles_text_without_letters_or_in_unknown_script(spark, model):
    docs = corpora.make_documents_df(
        spark, [None, "", "12 + 3 = 15 😀", "今天天气很好孩子们在花园里玩"]
    )

    predictions = identify_language(corpora.with_colliding_columns(docs), model)

    *non_alphabetic_rows, (_, language, score) = collect_sorted(
        predictions.select("doc_id", "lang_pred", "score")
    )
    assert non_alphabetic_rows == [(n, "und", 0.0) for n in range(3)]
    assert language in SENTENCES and score < 0.1
    corpora.assert_colliding_columns_preserved(predictions)


@pytest.mark.parametrize("languages", [["en"], ["en", "fr"]])
def test_rare_or_unseen_script_scores_zero_with_large_training_set(spark, languages):
    texts = [
        (language, corpora.random_text(300, seed=n))
        for n, language in enumerate(languages * 200)
    ]
    docs = spark.createDataFrame(
        [*texts, ("en", SENTENCES["ru"])], "lang string, text string"
    )

    model = fit_language_model(docs)

    assert (
        model.predict(SENTENCES["ru"])[1]
        == model.predict("ο καιρός είναι καλός")[1]
        == 0
    )
    assert model.predict(corpora.random_text(300, seed=999))[1] > 0.45


def test_sample_per_label_is_capped_and_deduplicated(spark, small_dir):
    docs = Corpus(spark, small_dir).documents.select("lang", "text")
    duplicates = spark.range(5000).select(F.lit("xx"), F.lit("the same text"))

    sample = sample_per_label(docs.union(duplicates), "lang", "text", limit=12)

    label_counts = dict(collect_sorted(sample.groupBy("label").count()))
    assert label_counts.pop("xx") == 1
    assert len(label_counts) == 4 and all(
        5 <= count <= 12 for count in label_counts.values()
    )
