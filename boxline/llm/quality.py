"""Text quality by naive Bayes support vectors.

A text is the set of its n-grams: lower-cased words, and runs of one to three word
shapes, which tell prose from tables, shouting, symbol noise and repetition in any
language.  Indicators are scaled by the log ratio of their smoothed class counts, and
a linear hinge-loss model is fitted to the scaled vectors by dual coordinate descent:
one for each part of the labelled texts, whose weights are then averaged.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import LOWER_CASE
from .labelled import best_threshold, counted_margins, labelled_texts, mean_over_parts, score_column, sigmoid, split_texts

BITS = 18
#: Texts are scored together up to this many bytes; a longer text is scored alone, and whole.
BYTES_AT_ONCE = 1 << 21
#: The score at which a text counts as good.
GOOD = 0.7

#: Byte classes of a word's shape: upper case, lower case (and non-ASCII), digit; symbols and white space stay.
_SHAPE = bytes(65 if 65 <= c <= 90 else 97 if 97 <= c <= 122 or c >= 128 else 57 if 48 <= c <= 57 else c
               for c in range(256))


class _Shapes(dict):
    """Hash of a word's shape without repeats: ``Word.`` and ``Another.`` are both ``Aa.``."""

    def __missing__(self, word: bytes) -> int:
        shape = bytes(c for n, c in enumerate(word) if not n or word[n - 1] != c)
        code = crc32(shape)
        if len(self) < 1 << 16:
            self[word] = code
        return code


_shapes = _Shapes()


def text_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text: (text number, feature), ordered by text."""
    split = [t.translate(LOWER_CASE).split() for t in texts]
    text = np.repeat(np.arange(len(texts)), np.fromiter(map(len, split), np.int64, len(texts)))
    words = np.fromiter(map(crc32, chain.from_iterable(split)), np.uint64, len(text))
    shape = np.fromiter(map(_shapes.__getitem__, b" ".join(texts).translate(_SHAPE).split()), np.uint64, len(text))
    shape[1:][(words[1:] == words[:-1]) & (text[1:] == text[:-1])] = 1  # the same word again
    mix = np.uint64(0x9E3779B97F4A7C15)
    found, code = [(text, words * mix)], np.zeros(len(shape), np.uint64)
    for n in range(3):
        code = (code[:len(shape) - n] if n == 0 else code[:-1]) * mix + shape[n:] + np.uint64(n + 1)
        found.append((text[:len(code)], code * mix))
    keys = []
    for at, code in found:
        inside = at == text[len(text) - len(code):]
        keys.append((at[inside] << BITS) | (code[inside] >> np.uint64(64 - BITS)).astype(np.int64))
    keys = np.unique(np.concatenate(keys))
    return keys >> BITS, keys & ((1 << BITS) - 1)


@dataclass
class NaiveBayesSupportVectors:
    """Log-count ratios of the features, the weights of the scaled vectors, and the cut."""

    ratio: np.ndarray
    weight: np.ndarray
    bias: float
    threshold: float = 0.0

    def margins(self, texts: list[bytes]) -> np.ndarray:
        text, feature = text_features(texts)
        r = self.ratio[feature]
        norm = np.sqrt(np.bincount(text, r * r, len(texts))) + 1e-9
        return np.bincount(text, r * self.weight[feature], len(texts)) / norm + self.bias

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Scores from 0 to 1; GOOD lies at the threshold."""
        return sigmoid(4 * (self.margins(texts) - self.threshold) + np.log(GOOD / (1 - GOOD)))


def dual_coordinate_descent(rows: list[tuple[np.ndarray, np.ndarray]], signs: np.ndarray, size: int,
                            costs: np.ndarray, epochs: int = 20) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise |w|^2 / 2 plus the costs times the hinge losses.

    Rows are (distinct indexes, values).  Each step sets one dual variable to its best value
    between 0 and the row's cost; the weights are kept as the sum of the rows so scaled.
    """
    weight, bias, dual, rng = np.zeros(size), 0.0, np.zeros(len(rows)), np.random.default_rng(0)
    square = np.array([v @ v + 1 for _, v in rows])
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            at, values = rows[i]
            loss = signs[i] * (weight[at] @ values + bias) - 1
            new = min(max(dual[i] - loss / square[i], 0.0), costs[i])
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                weight[at] += step * values
                bias += step
                dual[i] = new
    return weight, bias


def _feature_rates(texts: list[bytes], labels: np.ndarray) -> np.ndarray:
    """Share of the texts that have a feature and label 0, for each feature, and then label 1."""
    text, feature = text_features(texts)
    return np.bincount(feature + (labels[text].astype(np.int64) << BITS), minlength=2 << BITS) / len(texts)


def _log_ratio(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Log ratio of the features' smoothed shares in the two classes."""
    zeros, ones = counts.reshape(2, -1) + smoothing
    return np.log((ones / ones.sum()) / (zeros / zeros.sum()))


def _fitted(texts: list[bytes], labels: np.ndarray, ratio: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Weights, and last the bias, of the linear model of some texts; ``costs`` are those of the two classes."""
    text, feature = text_features(texts)
    cuts = np.searchsorted(text, np.arange(len(texts) + 1))
    rows = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        r = ratio[feature[a:b]]
        rows.append((feature[a:b], r / (np.sqrt(r @ r) + 1e-9)))
    weight, bias = dual_coordinate_descent(rows, 2 * labels - 1, len(ratio), costs[labels.astype(int)])
    return np.append(weight, bias)


def _one_class(good: bool) -> NaiveBayesSupportVectors:
    """Without texts of both classes every text scores as the class there is."""
    return NaiveBayesSupportVectors(np.zeros(1 << BITS), np.zeros(1 << BITS), 0.0, 0.0 if good else 1.0)


def train(texts: list[bytes], labels: np.ndarray, cost: float = 1.0, smoothing: float = 1.0) -> NaiveBayesSupportVectors:
    """Fit on a few texts with 0/1 labels, which also set the threshold."""
    of_class = np.array([(labels == c).sum() for c in (0, 1)])
    if not of_class.all():
        return _one_class(not of_class[0])
    ratio = _log_ratio(_feature_rates(texts, labels) * len(texts), smoothing)
    weights = _fitted(texts, labels, ratio, cost * len(texts) / of_class / 2)
    model = NaiveBayesSupportVectors(ratio, weights[:-1], weights[-1])
    model.threshold = best_threshold(model.margins(texts), labels)
    return model


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", cost: float = 1.0, smoothing: float = 1.0,
        **options) -> NaiveBayesSupportVectors:
    """Train on all labelled documents; a share of the texts is held back to set the threshold.

    Without texts of both classes every text scores as the class there is (GOOD if there are none).
    """
    learned, held_back, of_class = split_texts(labelled_texts(docs, labels, label, **options))
    if not of_class.all():
        return _one_class(not of_class[0])
    ratio = _log_ratio(mean_over_parts(learned, _feature_rates) * of_class.sum(), smoothing)
    costs = cost * of_class.sum() / of_class / 2
    weights = mean_over_parts(learned, lambda texts, values: _fitted(texts, values, ratio, costs))
    model = NaiveBayesSupportVectors(ratio, weights[:-1], weights[-1])
    _, margins, values, n = counted_margins(held_back, lambda texts: (model.margins(texts), np.zeros(len(texts))), BYTES_AT_ONCE)
    model.threshold = best_threshold(margins, values, counts=n)
    return model


def score(docs: DataFrame, model: NaiveBayesSupportVectors, text: str = "text"):
    """Column with each whole text's quality, 0 to 1; GOOD is the threshold.  Null counts as empty."""
    return score_column(docs.sparkSession.sparkContext.broadcast(model), F.col(text), BYTES_AT_ONCE)
