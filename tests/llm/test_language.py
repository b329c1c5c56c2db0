import pytest

from cohortwise.llm.language import (
    identify_languages,
    filter_identified,
    fit_language_model,
)
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_documents,
    make_edge_case_documents,
    generate_text,
    have_same_rows,
)


@pytest.fixture(scope="module")
def labelled(spark):
    return make_documents(
        spark,
        [
            (seed, generate_text(seed, 60, lang), lang)
            for seed in range(10)
            for lang in SYLLABLES
        ],
    )


def predict_languages(docs, model) -> dict:
    return {row.doc_id: row for row in identify_languages(docs, model).collect()}


@pytest.mark.parametrize("model_cells", [2_000_000, 900])
def test_identifies_language_of_held_out_texts_and_unseen_words(
    spark, labelled, model_cells
):
    model = fit_language_model(labelled, model_cells=model_cells)
    assert 0 < model.log_frequencies.size <= model_cells
    texts = [
        (generate_text(100 + seed, 8, lang), lang)
        for seed in range(20)
        for lang in SYLLABLES
    ]
    texts += [(text.replace(" ", "").upper(), lang) for text, lang in texts]
    predictions = predict_languages(
        make_documents(
            spark, [(doc_id, text) for doc_id, (text, _) in enumerate(texts)]
        ),
        model,
    )
    assert [predictions[doc_id].lang_pred for doc_id in range(len(texts))] == [
        lang for _, lang in texts
    ]
    assert all(row.accepted and row.score <= 1 for row in predictions.values())


def test_known_words_override_character_ngrams_and_ties_prefer_larger_language(spark):
    rows = [
        (1, "zzzzza zzzzzb zzzzzc tie " * 2, "buzz"),
        (2, "zzzz one two tie", "plain"),
    ]
    model = fit_language_model(make_documents(spark, rows))
    predictions = predict_languages(
        make_documents(spark, enumerate(["zzzz", "zzzzzzzzzzza", "tie"])), model
    )
    assert [predictions[doc_id].lang_pred for doc_id in range(3)] == [
        "plain",
        "buzz",
        "buzz",
    ]
    assert predictions[2].score == 0.5


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    model = fit_language_model(docs)
    predictions = identify_languages(docs, model).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        None,
        4,
        5,
        6,
        7,
    }
    assert [(row.lang_pred, row.score) for row in predictions if row.doc_id == 10] == [
        ("north", 0)
    ]
    accepted_df = filter_identified(docs, model)
    assert accepted_df.columns == docs.columns
    assert have_same_rows(
        accepted_df.select("doc_id").collect(),
        [[row.doc_id] for row in predictions if row.accepted],
    )


def test_ignores_invalid_utf8_bytes(spark, labelled):
    # X'FFC3' is intentionally invalid UTF-8.
    docs = spark.sql(
        "SELECT 1L AS doc_id, concat('kato ', string(X'FFC3'), ' nuta') AS text"
    )
    assert predict_languages(docs, fit_language_model(labelled))[1].lang_pred == "north"


def test_empty_model_predicts_undetermined_and_does_not_filter_by_language(spark):
    model = fit_language_model(make_documents(spark, []))
    assert identify_languages(make_documents(spark, []), model).collect() == []
    predictions_df = identify_languages(
        make_documents(spark, [(1, "kato"), (2, "1")]), model
    )
    assert have_same_rows(
        predictions_df.collect(), [(1, "und", 0.0, True), (2, "und", 0.0, False)]
    )
