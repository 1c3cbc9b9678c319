"""Document quality scoring with attention over passages, trained on document-level labels.

Each text is split into passages, which are represented by language-independent features. The network in ``attention``
learns which passages determine the label, so one bad passage is not averaged out by many good ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from dealmill.llm.arrays import (
    binary_array,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    ranges,
    iter_text_slices,
)
from dealmill.llm.attention import GatedAttention
from dealmill.llm.columns import sanitize_text
from dealmill.llm.training import labelled_sample
from dealmill.llm.words import Words

PASSAGE_BYTES = 512

# Each ASCII byte has its own class; other bytes are grouped into one class per 16 values.
_BYTE_CLASSES = bytes(byte if byte < 128 else 120 + byte // 16 for byte in range(256))
_BYTE_BINS = 136
_LENGTH_BINS = 16
_WORD_BINS = 64
_DISTANCE_BINS = 12
FEATURES = _BYTE_BINS + _LENGTH_BINS + _WORD_BINS + 2 * _DISTANCE_BINS + 2


@dataclass(frozen=True)
class QualityModel:
    network: GatedAttention

    def score(
        self, docs: DataFrame, text_column: str = "text", output: str = "quality"
    ) -> DataFrame:
        """Add or replace the struct column ``output`` with a ``score`` from 0 to 1 and the highest-attention passage.

        That passage spans bytes ``focus_start`` to ``focus_stop`` and has attention weight ``focus_attention``. A null
        or empty text is one empty passage, and long texts are not truncated. Other columns pass through. Rows are
        scored independently, without a shuffle, so equal texts get equal scores and empty input gives empty output.
        """

        @arrow_udf(
            "score double, focus_start long, focus_stop long, focus_attention double"
        )
        def score_quality(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._judge(text_slice) for text_slice in iter_text_slices(texts)]
            )

        # Mark the UDF nondeterministic so that a filter on the score does not make the optimizer evaluate it twice.
        return docs.withColumn(
            output, score_quality.asNondeterministic()(sanitize_text(text_column))
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        passages = Passages(texts)
        predictions = self.network.predict(passages.features(), passages.offsets)
        # Round off floating-point error from matrix multiplication, which varies with a row's position in the batch.
        scores, attention = (np.round(values, 9) for values in predictions)
        focus = np.lexsort((-attention, passages.rows))[passages.offsets[:-1]]
        start = passages.starts[focus] - passages.starts[passages.offsets[:-1]]
        columns = [scores, start, start + passages.lengths[focus], attention[focus]]
        return pa.StructArray.from_arrays(
            columns, ["score", "focus_start", "focus_stop", "focus_attention"]
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    *,
    steps: int = 1_000,
    max_training_rows: int = 10_000,
    max_training_bytes: int = 128 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train a model on the 0/1 or boolean ``label_column`` of ``labels`` to predict the probability of label 1.

    Training uses at most ``max_training_rows`` labelled documents and ``max_training_bytes`` of features (see
    ``labelled_sample``). Null labels are ignored. With a single class, all scores tend towards that class; with no
    labels, every score is 0.5.
    """

    def featurize(texts: pa.Array) -> pa.Array:
        passages = Passages(texts)
        features = passages.features().astype(np.float16)
        return binary_array(
            features.view(np.uint8).ravel(), passages.offsets * features[0].nbytes
        )

    data, offsets, targets = labelled_sample(
        docs,
        labels,
        [label_column],
        featurize,
        max_rows=max_training_rows,
        max_bytes=max_training_bytes,
        id_column=id_column,
        text_column=text_column,
    )
    features = data.view(np.float16).reshape(-1, FEATURES)
    return QualityModel(
        GatedAttention.fit(
            features, offsets // (FEATURES * features.itemsize), targets[:, 0], steps
        )
    )


class Passages:
    """A batch of texts, each split evenly into the fewest passages of at most ``PASSAGE_BYTES``.

    Passage ``i`` belongs to text ``rows[i]`` and spans ``lengths[i]`` bytes from offset ``starts[i]`` in the batch.
    The passages of text ``t`` are ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array):
        self._texts = texts
        self._data, text_offsets = flatten_bytes(texts)
        self._text_lengths = np.diff(text_offsets)
        counts = np.maximum(1, -(-self._text_lengths // PASSAGE_BYTES))
        self.offsets = lengths_to_offsets(counts)
        self.rows = np.repeat(np.arange(len(texts)), counts)
        positions = ranges(np.zeros_like(counts), counts)
        self.starts = (
            text_offsets[self.rows]
            + positions * self._text_lengths[self.rows] // counts[self.rows]
        )
        self.lengths = np.diff(self.starts, append=len(self._data))

    def features(self) -> np.ndarray:
        """Return a feature matrix with one row per passage and ``FEATURES`` columns.

        The features are histograms of bytes, word lengths, hashed words, and the distance to the previous occurrence of
        each word and word trigram in the text, followed by the passage and text lengths.
        """
        passages = np.arange(len(self.rows))
        byte_classes = np.frombuffer(
            self._data.tobytes().translate(_BYTE_CLASSES), np.uint8
        )
        words = Words(self._texts)
        passage_ids = np.repeat(
            passages,
            np.diff(
                np.searchsorted(words.starts, self.starts), append=len(words.starts)
            ),
        )
        hashes = words.hashes()
        trigrams = hashes
        for lag in (1, 2):
            has_neighbour = np.arange(len(hashes)) - lag >= words.offsets[words.rows]
            trigrams = mix64(trigrams) + np.roll(hashes, lag) * has_neighbour
        return np.column_stack(
            [
                self._shares(
                    np.repeat(passages, self.lengths), byte_classes, _BYTE_BINS
                ),
                self._shares(
                    passage_ids,
                    np.minimum(words.lengths, _LENGTH_BINS) - 1,
                    _LENGTH_BINS,
                ),
                self._shares(
                    passage_ids, (hashes % _WORD_BINS).astype(np.int64), _WORD_BINS
                ),
                self._shares(
                    passage_ids, _distance_bins(hashes, words.rows), _DISTANCE_BINS
                ),
                self._shares(
                    passage_ids, _distance_bins(trigrams, words.rows), _DISTANCE_BINS
                ),
                self.lengths / PASSAGE_BYTES,
                np.log1p(self._text_lengths[self.rows]) / 10,
            ]
        )

    def _shares(
        self, passage_ids: np.ndarray, bins: np.ndarray, n_bins: int
    ) -> np.ndarray:
        """Return the square root of each bin's relative frequency per passage, so the histograms are unit vectors."""
        counts = np.bincount(
            passage_ids * n_bins + bins, minlength=len(self.rows) * n_bins
        ).reshape(-1, n_bins)
        return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))


def _distance_bins(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Bin each hash by the bit length of the distance to its previous occurrence in the same text, or 0 if none."""
    entries = np.sort(
        mix64(hashes) >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    )
    indices = (entries & 0xFFFFFFFF).astype(np.int64)
    repeats = np.flatnonzero(
        (np.diff(entries >> 32) == 0) & (np.diff(rows[indices]) == 0)
    )
    bins = np.zeros(len(hashes), np.int64)
    bins[indices[repeats + 1]] = np.minimum(
        np.frexp(indices[repeats + 1] - indices[repeats])[1], _DISTANCE_BINS - 1
    )
    return bins
