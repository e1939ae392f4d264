"""Hashed character n-gram features and linear SVMs for one-vs-one classification."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cinelake.llm.kernels.blocks import get_string_buffers, to_string_array

FEATURE_BITS = 14
NUM_FEATURES = 2**FEATURE_BITS

_MAX_NGRAM_LENGTH = 4
_BYTES_AT_ONCE = 2**20
# An odd multiplier near 2**32 divided by the golden ratio, as in Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Map ASCII digits, punctuation and control characters to 0, as they carry no language signal.
_BYTE_FOLDING_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else 0 for b in range(256)], np.uint32
)


def profiles(texts: pa.Array) -> np.ndarray:
    """Return a unit vector per text: the square roots of its hashed byte n-gram frequencies."""
    padding = " " * (_MAX_NGRAM_LENGTH - 1)
    padded = pc.binary_join_element_wise(
        padding, pc.utf8_lower(to_string_array(texts)), padding, ""
    )
    text_bytes, offsets = get_string_buffers(padded)
    counts = np.zeros(len(texts) * NUM_FEATURES, np.int64)
    for start in range(len(padding), len(text_bytes), _BYTES_AT_ONCE):
        folded = _BYTE_FOLDING_TABLE[
            text_bytes[start - len(padding) : start + _BYTES_AT_ONCE]
        ]
        size = len(folded) - len(padding)
        bins = np.empty((_MAX_NGRAM_LENGTH, size), np.int64)
        ngrams = np.zeros(size, np.uint32)
        text_ids = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, start + size))
        )
        for lag in range(_MAX_NGRAM_LENGTH):
            ngrams |= folded[len(padding) - lag :][:size] << 8 * lag
            # N-grams with no letters hash to feature 0, which is zeroed below.
            bins[lag] = (ngrams * _HASH_MULTIPLIER * (2 * lag + 1)) >> 32 - FEATURE_BITS
        bins += text_ids * NUM_FEATURES
        counts += np.bincount(bins.ravel(), minlength=len(counts))
    frequencies = counts.reshape(-1, NUM_FEATURES).astype(np.float32)
    frequencies[:, 0] = 0
    frequencies /= np.maximum(frequencies.sum(axis=1, keepdims=True), 1)
    return np.sqrt(frequencies, out=frequencies)


def fit_svm(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 50,
) -> np.ndarray:
    """Fit linear SVM weights on sparse ``examples`` (indices, values) with labels of 1 or -1.

    Uses dual coordinate descent with the squared hinge loss (Hsieh et al., 2008). Class weights
    are balanced, and no intercept is fitted, so neither class is favored.
    """
    class_sizes = np.where(labels > 0, np.sum(labels > 0), np.sum(labels < 0))
    diagonal = (class_sizes / (cost * len(labels))).tolist()
    weights = np.zeros(NUM_FEATURES)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    signed_examples = [
        (indices, label * values) for (indices, values), label in zip(examples, labels)
    ]
    for _ in range(max_epochs):
        max_violation = 0.0
        for i in rng.permutation(len(labels)).tolist():
            indices, values = signed_examples[i]
            gradient = weights[indices] @ values - 1 + diagonal[i] * duals[i]
            if gradient < 0 or duals[i] > 0:
                step = max(-gradient / (values @ values + diagonal[i]), -duals[i])
                weights[indices] += step * values
                duals[i] += step
                max_violation = max(max_violation, abs(gradient))
        if max_violation < tolerance:
            break
    return weights


def vote_one_vs_one(
    margins: np.ndarray, num_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's most-voted class and that class's lowest pairwise probability.

    ``margins`` has one column per class pair, in ``itertools.combinations`` order. Under the
    squared hinge loss, a margin in [-1, 1] estimates ``2 * p - 1``. Ties are broken by the highest
    total probability, then by the lowest class index.
    """
    first, second = np.triu_indices(num_classes, 1)
    probs = np.ones((len(margins), num_classes, num_classes))
    probs[:, first, second] = (1 + margins.clip(-1, 1)) / 2
    probs[:, second, first] = 1 - probs[:, first, second]
    predictions = np.argmax((probs > 0.5).sum(axis=2) + probs.mean(axis=2), axis=1)
    return predictions, probs[np.arange(len(margins)), predictions].min(axis=1)
