import numpy as np
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)
from wardmark.llm.language_id import (
    TrainingConfig,
    drop_unidentified,
    identify_languages,
    train_language_model,
)

LANGUAGES = list(SYLLABLES)
TRAINING_CONFIG = TrainingConfig(documents_per_language=80, steps=400)


def make_labelled_rows(doc_ids, num_words):
    return [
        (n, generate_text(n, num_words, LANGUAGES[n % 3]), LANGUAGES[n % 3])
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def examples(spark):
    unusable_rows = [(1, None, "xx"), (2, "12 34", "xx"), *make_edge_case_rows()]
    return documents(
        spark, make_labelled_rows(range(300), 60) + unusable_rows, clashing=True
    )


@pytest.fixture(scope="module")
def model(examples):
    return train_language_model(examples, TRAINING_CONFIG)


@pytest.mark.parametrize("words", [2, 200])
def test_held_out_accuracy_and_calibration(spark, model, words):
    predictions = identify_languages(
        documents(spark, make_labelled_rows(range(900, 1200), words)), model
    ).collect()
    accuracy = np.mean(
        [row.lang_pred == LANGUAGES[row.doc_id % 3] for row in predictions]
    )
    assert (
        accuracy >= 0.98
        and abs(np.mean([row.score for row in predictions]) - accuracy) < 0.1
    )
    assert np.mean([row.rejected for row in predictions]) <= 0.03


def test_rejects_unknown_scripts_and_classifies_on_full_text(spark, model):
    rows = [
        (1, "это совсем другой язык " * 20),
        (2, "漢字かな" * 50),
        (3, f"{generate_text(3, 2000)} {generate_text(3, 20_000, 'de')}"),
    ]
    predictions = {
        row.doc_id: row
        for row in identify_languages(documents(spark, rows), model).collect()
    }
    assert (
        predictions[1].rejected
        and predictions[2].rejected
        and predictions[1].lang_pred in LANGUAGES
    )
    assert predictions[3].lang_pred == "de" and not predictions[3].rejected


def test_training_is_independent_of_partitioning(examples, model):
    retrained_model = train_language_model(examples.repartition(5), TRAINING_CONFIG)
    assert model.languages == sorted(LANGUAGES) and np.array_equal(
        retrained_model.embeddings, model.embeddings
    )


def test_edge_case_rows(spark, model):
    docs = documents(
        spark, [*make_edge_case_rows(), (1, "12 + 3 = 15!")], clashing=True
    )
    predictions_df = identify_languages(docs, model)
    expected_undetermined = {
        (doc_id, "und", 0.0, True): 1 for doc_id in (1, 1000, 1001, 1002, None)
    }
    assert (
        collect_multiset(predictions_df.filter("lang_pred = 'und'"))
        == expected_undetermined
    )
    assert predictions_df.filter("score BETWEEN 0 AND 1").count() == docs.count()

    identified_df = drop_unidentified(docs, model)
    assert identified_df.dtypes == docs.dtypes
    assert collect_multiset(identified_df.select("doc_id")) == collect_multiset(
        predictions_df.filter("NOT rejected").select("doc_id")
    )


def test_empty_input_no_labels_or_single_label(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    docs = documents(spark, [(1, "a", "en")])
    assert collect_multiset(
        identify_languages(docs, train_language_model(documents(spark, [])))
    ) == {(1, "und", 0.0, True): 1}
    assert collect_multiset(
        identify_languages(docs, train_language_model(docs, TRAINING_CONFIG))
    ) == {(1, "en", 1.0, False): 1}
