"""Multi-label toxicity classification with a linear classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each classifier is a logistic regression on a text's word features and the probabilities from the preceding classifiers.
It is trained on out-of-fold probabilities, because in-sample predictions are more confident than those on unseen text.
The chain is fitted on a bounded sample of labelled documents, and then scores all documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leafmill.llm.arrays import configure_arrow_batch_size, slice_texts
from leafmill.llm.columns import select_id_and_text, named
from leafmill.llm.logistic import SparseMatrix, fit_logistic, sigmoid
from leafmill.llm.word_features import FEATURE_BITS, extract_word_features
from leafmill.sources.locations import Location
from leafmill.sources.staging import materialize

# Minimum chi-square statistic for feature selection. One feature in 16,000 reaches it by chance.
_MIN_CHI_SQUARE = 16
# Value of the constant feature, large enough that regularization barely affects the intercept.
_INTERCEPT_SCALING = 3.0


@dataclass(frozen=True)
class TrainingSettings:
    """Size limits for the model and for the training sample, which is collected to the driver.

    The sample is drawn by hash from all labelled documents. It contains at most ``max_examples`` texts, limited to
    ``max_example_bytes`` each and ``max_sample_bytes`` in total.
    """

    max_examples: int = 10_000
    max_example_bytes: int = 64 << 10
    max_sample_bytes: int = 16 << 20
    folds: int = 4
    features_per_link: int = 1_000
    penalty: float = 0.002


class CategoryClassifier(NamedTuple):
    """A logistic regression with weights for the selected word features, preceding probabilities, then intercept."""

    features: np.ndarray
    weights: np.ndarray

    def predict(self, words: SparseMatrix, earlier: np.ndarray) -> np.ndarray:
        return sigmoid(
            _build_feature_matrix(words, self.features, earlier).times(self.weights)
        )


@dataclass(frozen=True)
class ClassifierChain:
    """One classifier per category, in prediction order, and each classifier's cross-validated accuracy."""

    links: dict[str, CategoryClassifier]
    accuracy: dict[str, float | None]

    def probabilities(self, text: Column) -> Column:
        """Return a struct of per-category probabilities. A null text is scored as empty, with no word features."""
        categories = list(self.links)
        classifiers = list(self.links.values())

        def predict_slice(texts: pa.Array, feature_mask: np.ndarray) -> pa.Array:
            words = extract_word_features(texts, feature_mask)
            predictions = np.empty((len(texts), 0))
            for classifier in classifiers:
                predictions = np.column_stack(
                    [predictions, classifier.predict(words, predictions)]
                )
            return pa.StructArray.from_arrays(list(predictions.T), categories)

        @F.arrow_udf(
            "struct<"
            + ", ".join(f"`{category}`: double" for category in categories)
            + ">"
        )
        def predict(texts: pa.Array) -> pa.Array:
            feature_mask = np.zeros(1 << FEATURE_BITS, bool)
            feature_mask[
                np.concatenate([classifier.features for classifier in classifiers])
            ] = True
            return pa.concat_arrays(
                [
                    predict_slice(texts[start:end], feature_mask)
                    for start, end in slice_texts(texts)
                ]
            )

        return predict(text.cast("string"))

    def save(self, file: Location) -> None:
        classifiers = [
            [category, classifier.features.tolist(), classifier.weights.tolist()]
            for category, classifier in self.links.items()
        ]
        file.write_json({"links": classifiers, "accuracy": self.accuracy})

    @classmethod
    def load(cls, file: Location) -> ClassifierChain:
        payload = file.read_json()
        classifiers = {
            name: CategoryClassifier(np.array(features, int), np.array(weights))
            for name, features, weights in payload["links"]
        }
        return cls(classifiers, payload["accuracy"])


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: TrainingSettings = TrainingSettings(),
) -> ClassifierChain:
    """Fit one classifier per category, in order, from ``labels``, which has ``doc_id`` and a 0/1 column per category.

    A null label means unknown, and excludes the row from that category's classifier only. Labels with no matching
    document are ignored. Identical texts are deduplicated, and are positive if any of their labels is. A category with
    no positive examples, such as when an input is empty, is never predicted.
    """
    if not categories or settings.folds < 2:
        raise ValueError("A chain needs at least one category and two folds.")
    sample = _sample_training_data(docs, labels, categories, settings)
    words = extract_word_features(sample["text"].combine_chunks())
    fold_ids = sample["draw"].to_numpy() % settings.folds

    classifiers = {}
    accuracy = {}
    earlier = np.empty((len(sample), 0))
    for index, category in enumerate(categories):
        label = sample[f"label_{index}"]
        has_label = label.is_valid().to_numpy()
        positive = label.fill_null(False).to_numpy()
        classifiers[category] = _fit_link(words, earlier, positive, has_label, settings)
        oof_predictions = np.zeros(len(sample))
        for fold in range(settings.folds):
            classifier = _fit_link(
                words, earlier, positive, has_label & (fold_ids != fold), settings
            )
            oof_predictions[fold_ids == fold] = classifier.predict(words, earlier)[
                fold_ids == fold
            ]
        accuracy[category] = (
            float(((oof_predictions > 0.5) == positive)[has_label].mean())
            if has_label.any()
            else None
        )
        earlier = np.column_stack([earlier, oof_predictions])
    return ClassifierChain(classifiers, accuracy)


def score_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Score documents and return ``doc_id``, ``p_<category>`` for each category, and ``rejected``.

    A row is ``rejected`` if the probability of any category in ``reject`` is strictly above the threshold. Texts are
    never truncated. Rows are scored independently, so duplicate rows and null ids are preserved. Other columns are
    ignored.
    """
    configure_arrow_batch_size(docs.sparkSession)
    scored = docs.select("doc_id", chain.probabilities(F.col("text")).alias("found"))
    probabilities = (
        F.col("found")[category].alias(f"p_{category}") for category in chain.links
    )
    return scored.select(
        "doc_id",
        *probabilities,
        _is_rejected(F.col("found"), reject, threshold).alias("rejected"),
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` rejects, preserving all columns."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.filter(
        ~_is_rejected(chain.probabilities(F.col("text")), reject, threshold)
    )


def _is_rejected(
    probabilities: Column, reject: Sequence[str], threshold: float
) -> Column:
    return (
        F.array_max(
            F.array(F.lit(0.0), *(probabilities[category] for category in reject))
        )
        > threshold
    )


def _sample_training_data(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: TrainingSettings,
) -> pa.Table:
    """Collect a sample of ``text``, its hash ``draw`` and a boolean ``label_<index>`` per category, sorted by hash."""
    label_names = [f"label_{index}" for index in range(len(categories))]
    label_flags = (
        (named(category).cast("double") > 0).alias(name)
        for category, name in zip(categories, label_names)
    )
    any_positive = [F.max(name).alias(name) for name in label_names]
    texts = select_id_and_text(docs)
    sampled_labels = (
        labels.select("doc_id", *label_flags)
        .filter(F.coalesce(*label_names).isNotNull())
        .groupBy("doc_id")
        .agg(*any_positive)
        .join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(settings.max_examples)
    )
    examples = texts.join(F.broadcast(sampled_labels), "doc_id").filter(
        F.octet_length("text") <= settings.max_example_bytes
    )
    examples = materialize(
        examples.groupBy("text")
        .agg(*any_positive)
        .withColumn("draw", F.xxhash64("text"))
    )

    sizes = (
        examples.select("draw", F.octet_length("text"))
        .orderBy("draw")
        .take(settings.max_examples)
    )
    cumulative_bytes = accumulate(size for _, size in sizes)
    cutoff_hash = max(
        (
            text_hash
            for (text_hash, _), total in zip(sizes, cumulative_bytes)
            if total <= settings.max_sample_bytes
        ),
        default=None,
    )
    return (
        examples.filter(F.col("draw") <= F.lit(cutoff_hash)).toArrow().sort_by("draw")
    )


def _build_feature_matrix(
    words: SparseMatrix, features: np.ndarray, earlier: np.ndarray
) -> SparseMatrix:
    return words.with_columns(features).beside(
        np.column_stack([earlier, np.full(len(earlier), _INTERCEPT_SCALING)])
    )


def _fit_link(
    words: SparseMatrix,
    earlier: np.ndarray,
    positive: np.ndarray,
    training: np.ndarray,
    settings: TrainingSettings,
) -> CategoryClassifier:
    """Select features and fit one classifier, using only the rows in the ``training`` mask.

    Features are scaled by their log ratio between the classes (Wang and Manning, 2012), so the most discriminative
    ones are regularized least.
    """
    if not (positive & training).any():
        return CategoryClassifier(
            np.empty(0, int), np.append(np.zeros(earlier.shape[1]), -100.0)
        )
    features, log_ratios = _select_features(
        words, positive & training, ~positive & training, settings
    )
    inputs = _build_feature_matrix(words, features, earlier)
    scales = np.append(log_ratios, np.ones(earlier.shape[1] + 1))
    scaled_inputs = inputs._replace(values=inputs.values * scales[inputs.columns])
    return CategoryClassifier(
        features,
        scales
        * fit_logistic(
            scaled_inputs, positive, training.astype(float), settings.penalty
        ),
    )


def _select_features(
    words: SparseMatrix,
    positive_mask: np.ndarray,
    negative_mask: np.ndarray,
    settings: TrainingSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features by chi-square statistic, and the log ratios of their rates in the two classes."""
    counts = [
        np.bincount(words.columns[mask[words.rows]], minlength=words.shape[1])
        for mask in (positive_mask, negative_mask)
    ]
    candidates = np.flatnonzero(counts[0] + counts[1] > 2)
    positive_counts, negative_counts = (count[candidates] for count in counts)
    sizes = positive_mask.sum() + 1, negative_mask.sum() + 1
    rates = (positive_counts + sizes[0] / sum(sizes)) / sizes[0], (
        negative_counts + sizes[1] / sum(sizes)
    ) / sizes[1]
    pooled_rate = (positive_counts + negative_counts + 1) / sum(sizes)
    chi_square = (rates[0] - rates[1]) ** 2 / (
        pooled_rate * (1 - pooled_rate) * (1 / sizes[0] + 1 / sizes[1])
    )
    top_indices = np.argsort(-chi_square, kind="stable")[: settings.features_per_link]
    top_indices = top_indices[chi_square[top_indices] >= _MIN_CHI_SQUARE]
    return candidates[top_indices], np.log(rates[0] / rates[1])[top_indices]
