"""Tests for the toxicity classifier. The toxic words used here are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from leafmill.llm import toxicity
from leafmill.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from leafmill.llm.toxicity import (
    ClassifierChain,
    TrainingSettings,
    drop_toxic,
    fit_chain,
    score_toxicity,
)
from leafmill.llm.word_features import extract_word_features
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    generate_prose,
    sorted_rows,
    table,
)

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, toxic int"


def make_labeled_example(doc_id: int) -> tuple:
    rng = random.Random(-doc_id)
    is_insult = rng.random() < 0.2
    is_threat = rng.random() < 0.15
    words = generate_words(doc_id, rng.randint(30, 150))
    for stem in ["snargl"] * 3 * is_insult + ["Krumpf"] * 3 * is_threat:
        words.insert(rng.randrange(len(words)), stem + rng.choice(words))
    return (
        doc_id,
        " ".join(words),
        int(is_insult),
        int(is_threat),
        int(is_insult or is_threat),
    )


EXAMPLES = [make_labeled_example(doc_id) for doc_id in range(800)]


@pytest.fixture(scope="module")
def chain(spark) -> ClassifierChain:
    labels = [(doc_id, *flags) for doc_id, _, *flags in EXAMPLES[:500]]
    labels += [labels[0], (500, None, None, None), (501, EXAMPLES[501][2], None, None)]
    labels += [(None, 1, 1, 1), (9999, 1, 1, 1)]
    docs_df = make_documents_df(
        spark,
        [*(row[:2] for row in EXAMPLES), (None, None)],
        "draw",
        "label_0",
        "toxic",
    )
    return fit_chain(docs_df, table(spark, labels, LABELS_SCHEMA), CATEGORIES)


def test_predicts_all_categories_on_held_out_documents(spark, chain):
    held_out = EXAMPLES[502:]
    scores = sorted(
        score_toxicity(
            make_documents_df(spark, (row[:2] for row in held_out)), chain, ["toxic"]
        ).collect()
    )
    is_correct = (np.array([row[1:4] for row in scores]) > 0.5) == np.array(
        [row[2:] for row in held_out]
    )
    assert is_correct.mean(axis=0).min() > 0.98 and min(chain.accuracy.values()) > 0.98
    assert [row.rejected for row in scores] == [row.p_toxic > 0.5 for row in scores]
    assert chain.links["toxic"].weights[-3:-1].min() > 1


def test_reloaded_chain_scores_edge_case_rows_independently(spark, chain, out):
    chain.save(out / "chain.json")
    toxic_text = next(row[1] for row in EXAMPLES if row[2])
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(0, 200_000)]),
        (4, "one"),
        (None, "no id"),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *clean_rows,
            (99, toxic_text),
            (99, toxic_text),
            (None, f"{toxic_text} " * 2000),
        ],
        "found",
        "rejected",
    )
    filtered_df = drop_toxic(
        docs_df, ClassifierChain.load(out / "chain.json"), ["insult", "threat"]
    )
    assert sorted_rows(filtered_df) == sorted_rows(
        (*row, "found", "rejected") for row in clean_rows
    )
    assert (
        drop_toxic(docs_df, chain, CATEGORIES, threshold=1.0).count()
        == len(clean_rows) + 3
    )
    assert score_toxicity(make_documents_df(spark, []), chain, ["toxic"]).isEmpty()


def test_downstream_classifiers_train_on_out_of_fold_probabilities(spark, monkeypatch):
    original_fit_link = toxicity._fit_link
    fit_calls = []
    monkeypatch.setattr(
        toxicity,
        "_fit_link",
        lambda *args: fit_calls.append(args[:3]) or original_fit_link(*args),
    )
    random_labels = [
        (doc_id, label, 0, label)
        for doc_id, label in enumerate(random.Random(0).choices([0, 0, 0, 1], k=300))
    ]
    docs_df = make_documents_df(
        spark, ((doc_id, generate_prose(doc_id, 400)) for doc_id in range(300))
    )
    chain = fit_chain(
        docs_df, table(spark, random_labels, LABELS_SCHEMA), ["insult", "toxic"]
    )

    features, upstream_probs, labels = fit_calls[-1]
    in_sample_probs = chain.links["insult"].predict(features, upstream_probs[:, :0])
    assert (
        np.corrcoef(in_sample_probs, labels)[0, 1]
        > 0.25
        > abs(np.corrcoef(upstream_probs[:, 0], labels)[0, 1])
    )


def test_training_sample_respects_size_limits(spark):
    docs_df = make_documents_df(spark, (row[:2] for row in EXAMPLES))
    labels_df = table(spark, ((row[0], *row[2:]) for row in EXAMPLES), LABELS_SCHEMA)
    assert (
        len(
            toxicity._sample_training_data(
                docs_df, labels_df, CATEGORIES, TrainingSettings(max_examples=50)
            )
        )
        == 50
    )
    settings = TrainingSettings(max_example_bytes=600, max_sample_bytes=9000)
    sample = toxicity._sample_training_data(docs_df, labels_df, CATEGORIES, settings)
    sizes = [len(text.encode()) for text in sample["text"].to_pylist()]
    assert max(sizes) <= 600 and 8400 < sum(sizes) <= 9000


@pytest.mark.parametrize("labels", [[], [(1, 0, None, 0)]])
def test_keeps_all_rows_without_positive_examples(spark, labels):
    docs_df = make_documents_df(spark, [(1, "some text"), (2, None)])
    assert (
        drop_toxic(
            docs_df,
            fit_chain(docs_df, table(spark, labels, LABELS_SCHEMA), CATEGORIES),
            CATEGORIES,
        ).count()
        == 2
    )


def test_word_features_are_batch_independent_and_case_insensitive():
    texts = ["Ärger!! ärger", "ärger", *EDGE_CASE_TEXTS, "!! end"]
    batch_features = extract_word_features(pa.array(texts))
    for row, text in enumerate(texts):
        row_features = extract_word_features(
            pa.array([text and text.replace("ä", "Ä")], pa.string())
        )
        assert np.array_equal(
            batch_features.columns[batch_features.rows == row], row_features.columns
        )
        assert np.array_equal(
            batch_features.values[batch_features.rows == row], row_features.values
        )


def test_logistic_regression_converges():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(200, 5))
    labels = rng.random(200) < sigmoid(dense @ np.arange(-2, 3))
    empty = np.empty(0, int)
    weights = fit_logistic(
        SparseMatrix(empty, empty, empty, (200, 0)).beside(dense),
        labels,
        np.ones(200),
        0.5,
    )
    assert (
        np.abs(dense.T @ (sigmoid(dense @ weights) - labels) + 0.5 * weights).max()
        < 0.1
    )
