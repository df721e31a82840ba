"""Feature extraction for the document classifier: text statistics and target-encoded word features."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from pagesift.llm.kernels.arrays import (
    from_binary_array,
    reduce_rows,
    sizes_to_row_indices,
    find_run_starts,
)
from pagesift.llm.kernels.words import NO_PUNCTUATION, split_words

_PROSE_PUNCTUATION = ".,;:!?'\"()-"
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "\n",
    _PROSE_PUNCTUATION,
    "".join(char for char in string.punctuation if char not in _PROSE_PUNCTUATION),
)
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES, 1)
            if chr(byte) in chars
        ),
        0,
    )
    for byte in range(256)
)
_WORD_BITS = 40
# Pseudocount, in documents, used to smooth each word's positive rate toward the base rate.
_PRIOR_DOCS = 8
# Marker words occur almost exclusively in a target's minority class. The prior assumes few words are markers.
_MARKER_ODDS = 0.005
_MARKER_PURITY = 0.9


@dataclass(frozen=True)
class TextFeatures:
    """One row of statistics per text in `form`, and each text's distinct word hashes in `words`, split by `bounds`."""

    form: np.ndarray
    words: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextFeatures:
        data, byte_offsets = from_binary_array(texts)
        classes = np.frombuffer(data.translate(_CLASS_OF_BYTE), np.uint8)
        classified = np.flatnonzero(classes != 0)
        bins = (
            sizes_to_row_indices(np.diff(np.searchsorted(classified, byte_offsets)))
            * len(_BYTE_CLASSES)
            + classes[classified]
            - 1
        )
        class_counts = np.bincount(
            bins, minlength=len(texts) * len(_BYTE_CLASSES)
        ).reshape(len(texts), -1)

        words = split_words(texts, NO_PUNCTUATION)
        doc_word_keys = (sizes_to_row_indices(words.counts) << _WORD_BITS) | (
            words.hashes() >> (64 - _WORD_BITS)
        ).view(np.int64)
        run_counts = np.diff(
            np.searchsorted(find_run_starts(doc_word_keys), words.bounds)
        )
        doc_word_keys.sort()
        unique_indices = find_run_starts(doc_word_keys)
        offsets = np.searchsorted(unique_indices, words.bounds)

        lengths = words.ends - words.starts
        num_words = np.maximum(words.counts, 1)
        text_stats = np.column_stack(
            [
                np.sqrt(class_counts / np.maximum(np.diff(byte_offsets), 1)[:, None]),
                np.log1p(words.counts),
                1 / (1 + words.counts),
                np.log1p(reduce_rows(np.add, lengths, words.bounds) / num_words),
                reduce_rows(np.add, (lengths <= 3).astype(np.int32), words.bounds)
                / num_words,
                (words.counts - run_counts) / num_words,
                np.diff(offsets) / num_words,
                reduce_rows(
                    np.maximum,
                    np.diff(unique_indices, append=len(doc_word_keys)),
                    offsets,
                )
                / num_words,
            ]
        )
        return cls(
            text_stats, doc_word_keys[unique_indices] & ((1 << _WORD_BITS) - 1), offsets
        )


@dataclass(frozen=True)
class Lexicon:
    """Counts of `labelled` and `positive` training documents per target and word, with base `rates` per target."""

    words: pd.Index
    labelled: np.ndarray
    positive: np.ndarray
    rates: np.ndarray

    def features(
        self, texts: pa.Array, train_labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Return one row per text: text statistics plus per-target word rate (mean, max, min) and marker features.

        For training texts, pass `train_labels` (NaN if unlabelled) to subtract each text's own label from the counts.
        This leave-one-out encoding avoids target leakage, so training texts are encoded like unseen texts.
        """
        text_features = TextFeatures.of(texts)
        vocab_indices = self.words.get_indexer(text_features.words)
        in_vocab = np.flatnonzero(vocab_indices >= 0)
        vocab_indices = vocab_indices[in_vocab]
        offsets = np.searchsorted(in_vocab, text_features.bounds)

        columns = [text_features.form]
        smoothed_sizes = np.diff(text_features.bounds) + _PRIOR_DOCS
        for target, base_rate in enumerate(self.rates):
            labelled = self.labelled[target][vocab_indices]
            positive = self.positive[target][vocab_indices]
            if train_labels is not None:
                labels = np.repeat(train_labels[:, target], np.diff(offsets))
                labelled = labelled - np.isfinite(labels)
                positive = positive - np.nan_to_num(labels)
            rate_deltas = (positive - base_rate * labelled) / (labelled + _PRIOR_DOCS)
            columns.append(reduce_rows(np.add, rate_deltas, offsets) / smoothed_sizes)
            columns += [
                reduce_rows(ufunc, rate_deltas, offsets)
                for ufunc in (np.maximum, np.minimum)
            ]
            marker_probs = _compute_marker_posteriors(labelled, positive, base_rate)
            columns += [
                reduce_rows(np.maximum, marker_probs, offsets),
                np.log1p(reduce_rows(np.add, marker_probs**2, offsets)),
                np.sqrt(reduce_rows(np.add, marker_probs, offsets) / smoothed_sizes),
            ]
        return np.column_stack(columns)


def _compute_marker_posteriors(
    labelled: np.ndarray, positive: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return each word's posterior probability of being a marker rather than following `base_rate`.

    Unlike a mean, their sum distinguishes several predictive words in a long text from a single chance occurrence.
    """
    minority_counts, minority_rate = (
        (positive, base_rate)
        if base_rate < 0.5
        else (labelled - positive, 1 - base_rate)
    )
    log_likelihood_ratio = minority_counts * np.log(_MARKER_PURITY / minority_rate) + (
        labelled - minority_counts
    ) * np.log((1 - _MARKER_PURITY) / (1 - minority_rate))
    return (1 + np.tanh((log_likelihood_ratio + np.log(_MARKER_ODDS)) / 2)) / 2
