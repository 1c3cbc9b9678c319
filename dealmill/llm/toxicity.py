"""Toxicity scoring with a classifier chain (Read et al., "Classifier chains for multi-label classification", 2011).

Each category has a logistic model whose features are the words of a text and the probabilities from earlier models.
Training uses out-of-fold probabilities: each comes from a model that has not seen the document. Later models therefore
weight earlier ones by how they perform on unseen texts rather than on their training data.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType, StructField, StructType

from dealmill.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    run_starts,
    iter_text_slices,
)
from dealmill.llm.columns import sanitize_text
from dealmill.llm.training import labelled_sample, sigmoid
from dealmill.llm.words import Words

_SLOT_BITS = 22
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_OTHER_SEPARATORS = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"
# Additive smoothing for a word's document counts in both classes, so that rare words do not get extreme odds ratios.
_SMOOTHING = 0.5
# Feature selection thresholds: a word gets a weight only if both its absolute z-score and its absolute log odds ratio
# are large enough.
_SIGNIFICANCE = 3.0
_MIN_EFFECT_SIZE = 2.0
_PENALTY = 0.2
_LBFGS_STEPS, _LBFGS_MEMORY = 100, 10


@dataclass(frozen=True)
class WordSets:
    """The distinct words of each text, hashed to ``slots``. Text ``t`` spans ``offsets[t]:offsets[t + 1]``."""

    slots: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordSets:
        """Tokenize texts into lowercase runs of letters, marks and digits, then hash and deduplicate per text."""
        words = Words(
            pc.replace_substring_regex(pc.utf8_lower(texts), _OTHER_SEPARATORS, " "),
            _SEPARATORS,
        )
        entries = np.sort(
            words.rows << _SLOT_BITS
            | (words.hashes() >> 64 - _SLOT_BITS).astype(np.int64)
        )
        entries = entries[run_starts(entries)]
        offsets = np.searchsorted(entries, np.arange(len(texts) + 1) << _SLOT_BITS)
        return cls((entries & (1 << _SLOT_BITS) - 1).astype(np.int32), offsets)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def where(self, mask: np.ndarray) -> WordSets:
        return WordSets(
            self.slots[np.repeat(mask, self.sizes)],
            lengths_to_offsets(self.sizes[mask]),
        )

    def text_counts(self) -> np.ndarray:
        """Return the document frequency of each slot."""
        counts = np.zeros(1 << _SLOT_BITS, np.int32)
        np.add.at(counts, self.slots, np.int32(1))
        return counts

    def among(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text and vocabulary indices of words found in ``vocabulary``, which must be sorted ascending."""
        in_vocabulary = np.zeros(1 << _SLOT_BITS, bool)
        in_vocabulary[vocabulary] = True
        matches = np.flatnonzero(in_vocabulary[self.slots])
        return np.searchsorted(self.offsets, matches, "right") - 1, np.searchsorted(
            vocabulary, self.slots[matches]
        )


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model. ``dense_weights`` cover the intercept, text size and earlier models' predictions."""

    vocabulary: np.ndarray
    word_weights: np.ndarray
    dense_weights: np.ndarray

    @classmethod
    def fit(
        cls, words: WordSets, chain_probs: np.ndarray, labels: np.ndarray
    ) -> LogisticModel:
        """Fit on words scaled by log odds ratio, so predictive ones are penalised less (Wang and Manning, 2012)."""
        vocabulary, scales = _select_significant_words(words, labels)
        rows, columns = words.among(vocabulary)
        dense = _dense_inputs(words, chain_probs)
        values = scales[columns]
        vocab_size = len(vocabulary)
        penalties = np.append(
            np.full(vocab_size, _PENALTY), np.full(dense.shape[1], 0.01 * _PENALTY)
        )

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            logits = (
                np.bincount(rows, values * weights[columns], len(labels))
                + dense @ weights[vocab_size:]
            )
            errors = sigmoid(logits) - labels
            gradient = np.append(
                np.bincount(columns, values * errors[rows], vocab_size), errors @ dense
            )
            loss = (
                np.sum(np.logaddexp(0, logits) - labels * logits)
                + 0.5 * penalties @ weights**2
            )
            return loss, gradient + penalties * weights

        weights = _minimise(loss_and_gradient, len(penalties))
        return cls(vocabulary, scales * weights[:vocab_size], weights[vocab_size:])

    def predict(self, words: WordSets, chain_probs: np.ndarray) -> np.ndarray:
        rows, columns = words.among(self.vocabulary)
        word_logits = np.bincount(rows, self.word_weights[columns], len(chain_probs))
        return sigmoid(
            word_logits
            + (_dense_inputs(words, chain_probs) * self.dense_weights).sum(axis=1)
        )


@dataclass(frozen=True)
class ClassifierChain:
    """A chain of logistic models, one per category, in prediction order."""

    links: dict[str, LogisticModel]

    @classmethod
    def fit(
        cls,
        words: WordSets,
        labels: np.ndarray,
        categories: Sequence[str],
        folds: int = 5,
    ) -> ClassifierChain:
        """Fit one model per category. ``labels`` has a column of 0, 1 or NaN for each category."""
        fold_ids = np.arange(len(labels)) % folds
        chain_probs = np.empty((len(labels), 0))
        models = {}
        for category, targets in zip(categories, labels.T):
            has_label = ~np.isnan(targets)
            models[category] = LogisticModel.fit(
                words.where(has_label), chain_probs[has_label], targets[has_label]
            )
            if len(models) < len(categories):
                out_of_fold = np.empty(len(labels))
                for fold in range(folds):
                    holdout_mask = fold_ids == fold
                    train_mask = has_label & (fold_ids != fold)
                    model = LogisticModel.fit(
                        words.where(train_mask),
                        chain_probs[train_mask],
                        targets[train_mask],
                    )
                    out_of_fold[holdout_mask] = model.predict(
                        words.where(holdout_mask), chain_probs[holdout_mask]
                    )
                chain_probs = np.column_stack([chain_probs, out_of_fold])
        return cls(models)

    def predict(self, words: WordSets) -> np.ndarray:
        """Return a probability matrix with one column per category."""
        probabilities = np.empty((len(words.sizes), 0))
        for model in self.links.values():
            probabilities = np.column_stack(
                [probabilities, model.predict(words, probabilities)]
            )
        return probabilities

    def score(
        self, docs: DataFrame, text_column: str = "text", output: str = "toxicity"
    ) -> DataFrame:
        """Add or replace the struct column ``output`` with each category's probability for the whole text.

        Null texts are treated as empty, and long texts are not truncated. Other columns pass through. Rows are scored
        independently, without a shuffle, so identical texts get identical scores and empty input gives empty output.
        """

        @arrow_udf(
            StructType([StructField(category, DoubleType()) for category in self.links])
        )
        def score_toxicity(texts: pa.Array) -> pa.Array:
            probabilities = np.vstack(
                [self.predict(WordSets.of(chunk)) for chunk in iter_text_slices(texts)]
            )
            return pa.StructArray.from_arrays(list(probabilities.T), list(self.links))

        # Mark the UDF nondeterministic so that a filter on the score does not make the optimizer evaluate it twice.
        return docs.withColumn(
            output, score_toxicity.asNondeterministic()(sanitize_text(text_column))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    folds: int = 5,
    max_training_rows: int = 50_000,
    max_training_bytes: int = 128 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ClassifierChain:
    """Fit a classifier chain over ``categories``, which are 0/1 or boolean columns of ``labels``, in that order.

    Training uses at most ``max_training_rows`` labelled documents and ``max_training_bytes`` of their features (see
    ``labelled_sample``). A null label excludes its document from that category only. A single-class category gets a
    model that always favours that class, and a category with no labels predicts 0.5.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        words = WordSets.of(texts)
        return binary_array(
            words.slots.view(np.uint8), words.offsets * words.slots.itemsize
        )

    data, offsets, label_matrix = labelled_sample(
        docs,
        labels,
        categories,
        featurize,
        max_rows=max_training_rows,
        max_bytes=max_training_bytes,
        id_column=id_column,
        text_column=text_column,
    )
    return ClassifierChain.fit(
        WordSets(data.view(np.int32), offsets // 4), label_matrix, categories, folds
    )


def _dense_inputs(words: WordSets, chain_probs: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [np.ones(len(chain_probs)), np.sqrt(words.sizes) / 16, chain_probs]
    )


def _select_significant_words(
    words: WordSets, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words significantly associated with either class, and their absolute log odds ratios."""
    doc_counts = words.text_counts()
    vocabulary = np.flatnonzero(doc_counts > 1)
    pos_counts = words.where(labels > 0).text_counts()[vocabulary]
    doc_counts = doc_counts[vocabulary]
    prior = (labels.sum() + 1) / (len(labels) + 2)
    is_significant = np.abs(pos_counts - prior * doc_counts) > _SIGNIFICANCE * np.sqrt(
        doc_counts * prior * (1 - prior)
    )
    odds = (pos_counts + _SMOOTHING * prior) / (
        doc_counts - pos_counts + _SMOOTHING * (1 - prior)
    )
    effect_sizes = np.abs(np.log(odds * (1 - prior) / prior))
    is_significant &= effect_sizes >= _MIN_EFFECT_SIZE
    return vocabulary[is_significant], effect_sizes[is_significant]


def _minimise(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]], size: int
) -> np.ndarray:
    """Return the minimiser of a strictly convex function, using L-BFGS with backtracking line search."""
    point, history = np.zeros(size), []
    loss, gradient = loss_and_gradient(point)
    for _ in range(_LBFGS_STEPS):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        while (trial := loss_and_gradient(point + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        if direction @ (trial[1] - gradient) <= 0:
            break
        history = [*history[1 - _LBFGS_MEMORY :], (direction, trial[1] - gradient)]
        point, (loss, gradient) = point + direction, trial
    return point
