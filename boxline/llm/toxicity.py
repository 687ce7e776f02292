"""Toxic documents by a convolutional text classifier over hashed word embeddings.

A word's vector is the mean of hashed vectors for the word and its beginnings, so
inflected forms of a known stem are recognised.  Filters of several widths slide
over the words; the largest response of each filter in the whole text feeds a
logistic layer.  Each part of the labelled texts trains a copy of the network, and the copies are averaged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import count
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import WORDS_ONLY
from .convolution import MaxConvolution, new_network
from .labelled import best_threshold, counted_margins, labelled_texts, mean_over_parts, score_column, sigmoid, split_texts

BUCKETS = 1 << 16
PREFIXES = (4, 5, 6)
WIDTHS = (1, 2, 3)
#: Texts are scored together up to this many bytes; a longer text is scored alone, and whole.
BYTES_AT_ONCE = 1 << 21

#: How much worse a share of clean texts flagged is than the same share of toxic texts missed.
FALSE_ALARM = 5.0

_PAD = b"\x01"  # no text has it as a word
_BETWEEN = b" " + _PAD + b" " + _PAD + b" "

#: Frequent function words, by which a text's language is guessed for the threshold.
FUNCTION_WORDS = {
    "en": "the of and to in is that was for it with",
    "de": "der die und das von nicht den mit sich ein auf",
    "fr": "le la les des et du que une dans est pour",
    "es": "el los las que una por con para del se de",
}
LANGUAGE_OF = {w.encode(): n for n, words in enumerate(FUNCTION_WORDS.values()) for w in words.split()}


def _pieces(word: bytes) -> list[int]:
    """Buckets of a word and of its beginnings (the word itself again where it is shorter)."""
    return [crc32(word) % BUCKETS, *[crc32(b"<" + word[:n]) % BUCKETS for n in PREFIXES]]


@dataclass
class ToxicityModel:
    """The network and each language's threshold (-1: any other)."""

    net: MaxConvolution
    thresholds: dict[int, float] = field(default_factory=dict)

    def margins(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each text, and its guessed language (number, -1 if unknown)."""
        known = defaultdict(count(1).__next__, {_PAD: 0})
        words = _BETWEEN.join([*[t.translate(WORDS_ONLY) for t in texts], b""]).split()
        ids = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        ends = np.flatnonzero(ids == 0)[::2]
        starts = np.concatenate(([0], ends[:-1] + 2))
        top, full = np.zeros((len(texts), len(self.net.bias)), np.float32), np.flatnonzero(ends > starts)
        if len(full):
            vectors = self.net.embedding[np.array([_pieces(w) for w in known])].mean(1)
            vectors[0] = 0
            top[full] = self.net.responses(vectors, ids, starts[full], ends[full])[0]
        language = np.array([LANGUAGE_OF.get(w, -1) for w in known])[ids]
        at = np.flatnonzero(language >= 0)
        counts = np.bincount(np.searchsorted(ends, at) * len(FUNCTION_WORDS) + language[at],
                             minlength=len(texts) * len(FUNCTION_WORDS)).reshape(len(texts), -1)
        languages = np.where(counts.max(1) > 0, counts.argmax(1), -1)
        return self.net.margins(top), languages

    def calibrate(self, texts: DataFrame, least: int = 10) -> None:
        """Set each language's threshold; languages with few texts of a class take the common one."""
        language, margins, labels, n = counted_margins(texts, self.margins, BYTES_AT_ONCE)
        thresholds = {-1: best_threshold(margins, labels, FALSE_ALARM, n)}
        for number in range(len(FUNCTION_WORDS)):
            of = language == number
            if min((n * labels)[of].sum(), (n * (1 - labels))[of].sum()) >= least:
                thresholds[number] = best_threshold(margins[of], labels[of], FALSE_ALARM, n[of])
        self.thresholds = thresholds

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability-like scores; 0.5 lies at the threshold of the text's language."""
        margins, languages = self.margins(texts)
        return sigmoid(margins - np.array([self.thresholds.get(n, self.thresholds[-1]) for n in languages.tolist()]))


def _encoded(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text as (buckets of its distinct words, number of each word in it)."""
    seen = defaultdict(count().__next__)
    split = [np.array([seen[w] for w in text.translate(WORDS_ONLY).split()], np.int64) for text in texts]
    buckets = np.array([_pieces(w) for w in seen], np.int64).reshape(-1, 1 + len(PREFIXES))
    for words in split:
        distinct, ids = np.unique(words, return_inverse=True)
        yield buckets[distinct], ids


def _bucket_rates(texts: list[bytes], labels: np.ndarray) -> np.ndarray:
    """Share of the texts that have a bucket and label 0, for each bucket, and then label 1."""
    seen = np.zeros((2, BUCKETS))
    for (buckets, _), label in zip(_encoded(texts), labels):
        seen[int(label), np.unique(buckets)] += 1
    return seen.ravel() / len(texts)


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", dimensions: int = 8, filters: int = 8, epochs: int = 4,
        **options) -> ToxicityModel:
    """Train on all labelled documents; a share of the texts is held back to set the thresholds.

    The first dimension starts as each bucket's smoothed log odds of the two classes,
    and one filter as a detector of it; everything else starts small and random.
    Without texts of both classes there is nothing to tell toxic texts by, and every text scores as clean.
    """
    net = new_network(BUCKETS, WIDTHS, dimensions, filters)
    learned, held_back, of_class = split_texts(labelled_texts(docs, labels, label, **options))
    if not of_class.all():
        net.out[:], net.out_bias = 0, -3.0
        return ToxicityModel(net, {-1: 0.0})
    seen = mean_over_parts(learned, _bucket_rates).reshape(2, BUCKETS) * of_class.sum()
    rates = seen / of_class[:, None] + 2 / of_class.sum()
    net.embedding[:, 0] = np.log(rates[1] / rates[0])
    net.filters[0][0, :, 0] = np.eye(dimensions)[0]
    net.out[0] = 1.0
    start = net.parameters()

    def trained(texts: list[bytes], values: np.ndarray) -> np.ndarray:
        part = net.with_parameters(start)
        part.fit(list(_encoded(texts)), values, epochs)
        return part.parameters()

    model = ToxicityModel(net.with_parameters(mean_over_parts(learned, trained)))
    model.calibrate(held_back)
    return model


def score(docs: DataFrame, model: ToxicityModel, text: str = "text"):
    """Column with each whole text's toxicity, 0 to 1; 0.5 is the threshold.

    Null counts as empty; equal texts score alike.
    """
    return score_column(docs.sparkSession.sparkContext.broadcast(model), F.col(text), BYTES_AT_ONCE)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The documents that score below the threshold, with their columns.

    Null and empty texts are clean, repeated rows share their fate, and a model that
    learned from one class only, or from nothing, keeps all documents.
    """
    return docs.where(score(docs, model, text) < 0.5)
