import pytest

from tests.llm.corpora import documents, collect_sorted
from tillwise.llm.language import identify_language, train_language_model

LABELLED_DOCS_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark, sample_docs):
    edge_cases = [(None, None, "xx"), (1, "123 !", "xx"), (2, "unlabelled", None)]
    return documents(
        spark,
        [(doc["doc_id"], doc["text"], doc["lang"]) for doc in sample_docs]
        + edge_cases * 2,
        LABELLED_DOCS_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, centroids=3, sample_size=15)


def test_trains_multiple_centroids_per_language_regardless_of_partitioning(
    labelled, model
):
    assert model.languages == sorted(["de", "en", "es", "fr"] * 3)
    retrained = train_language_model(
        labelled.repartition(7), centroids=3, sample_size=15
    )
    assert (retrained.centroids == model.centroids).all() and (
        retrained.idf == model.idf
    ).all()


def test_texts_without_letters_and_unknown_languages_are_rejected(
    spark, model, sample_docs
):
    german = max((doc["text"] for doc in sample_docs if doc["lang"] == "de"), key=len)
    # Synthetic texts in scripts that are absent from the training data.
    unseen_scripts = [
        "съешь же ещё этих мягких французских булок да выпей чаю",
        "今天天气很好，我们一起去公园散步吧",
    ]
    texts = [
        None,
        "",
        " 12 ?! 🙂 € ",
        *unseen_scripts,
        german[:80],
        german * 100,
        german * 100,
    ]
    rows = sorted(
        identify_language(documents(spark, list(enumerate(texts))), model).collect()
    )
    assert [(row.lang_pred, row.score) for row in rows[:3]] == [("und", 0.0)] * 3
    assert [row.rejected for row in rows] == [True] * 5 + [False] * 3
    assert all(
        row.lang_pred in model.languages and 0 <= row.score <= 1 and row.key == "extra"
        for row in rows[3:]
    )
    assert {row.lang_pred for row in rows[6:]} == {"de"}


def test_breaks_language_ties_alphabetically(spark):
    docs = documents(
        spark, [(1, "same text", "zz"), (2, "same text", "aa")], LABELLED_DOCS_SCHEMA
    )
    assert (
        collect_sorted(
            identify_language(docs, train_language_model(docs)).select("lang_pred")
        )
        == [("aa",)] * 2
    )


def test_handles_empty_training_set_and_empty_input(spark):
    empty_df = documents(spark, [], LABELLED_DOCS_SCHEMA)
    empty_model = train_language_model(empty_df)
    assert identify_language(empty_df, empty_model).collect() == []
    assert (
        identify_language(documents(spark, [(1, "text")]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
