"""Secrets in documents: fixed patterns, and a character network over every other candidate.

Patterns find assignments to secret-like names, cloud access keys and long hexadecimal
strings.  Other long tokens, and shorter values that follow a colon or an equals sign, are candidates: a
convolutional network reads each with its surroundings, and those above its threshold are reported as well.

The patterns' findings are the labelled secrets it learns from.  The other candidates have no labels, as
secrets may be among them; only those that look less like a secret than nearly all known ones count as harmless.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored, unused_name
from .convolution import MaxConvolution, new_network
from .labelled import sigmoid

KINDS = ("assign", "access", "hex", "model")
_ASSIGN = re.compile(r"""(?=[apst])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
#: Both other patterns, and every other long candidate, lie within such a run.
_TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
_ACCESS, _HEX = re.compile(r"AKIA[A-Z0-9]{16,}"), re.compile(r"[0-9a-f]{24,}")
#: A value of six characters or more that something is set to, but no address.
_SET = re.compile(r"""[:=](?!//)\x20*["']?([A-Za-z0-9+/_.=-]{6,})""")

BEFORE, AFTER = 24, 8  # characters of context on either side
WIDTHS = (3, 5)
_EVERY = np.arange(1 + 3 * 129)[:, None]  # all symbols, each with an embedding of its own
_SPAN = "struct<kind:int,start:int,end:int,before:string,value:string,after:string>"


def find_candidates(text: str) -> list[tuple[int, int, int, int, int]]:
    """(kind, start, end, value start, value end) of all pattern matches and other candidates.

    Pattern matches are leftmost and don't overlap others of their kind; other candidates overlap
    nothing.  Places count code points.
    """
    found, others = [], []
    if ":" in text or "=" in text:
        found = [(0, *m.span(), *m.span(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
        others = [m.span(1) for m in _SET.finditer(text)]
    for token in _TOKEN.finditer(text):
        inside = [(kind, *m.span(), *m.span()) for kind, pattern in ((1, _ACCESS), (2, _HEX))
                  for m in pattern.finditer(text, *token.span())]
        found += inside
        if not inside:
            others.append(token.span())
    # The candidate that starts first counts, and of several the longest.
    taken, free = sorted(f[1:3] for f in found), []
    ends = list(accumulate((b for _, b in taken), max))
    for a, b in sorted(others, key=lambda o: (o[0], -o[1])):
        before = bisect_left(taken, (b,))  # findings that start before the candidate ends
        if (not before or ends[before - 1] <= a) and (not free or free[-1][2] <= a):
            free.append((3, a, b, a, b))
    return found + free


def candidates(text):
    """Column with a text's candidates, each with its value and surroundings."""
    @F.arrow_udf(f"array<{_SPAN}>")
    def spans(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts:
            t = t.as_py() or ""
            out.append([{"kind": k, "start": a, "end": b, "before": t[max(0, u - BEFORE):u], "value": t[u:v],
                         "after": t[v:v + AFTER]} for k, a, b, u, v in find_candidates(t)])
        return pa.array(out, pa.list_(pa.struct([
            ("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("before", pa.string()),
            ("value", pa.string()), ("after", pa.string())])))

    return spans(text)


def _symbols(before: str, value: str, after: str) -> np.ndarray:
    """One number for each character and its role; 0 is kept for padding."""
    codes = np.minimum(np.frombuffer((before + value + after).encode("utf-32-le"), np.uint32), 128).astype(np.int64)
    role = np.repeat([0, 1, 2], [len(before), len(value), len(after)])
    return 1 + role * 129 + codes


@dataclass
class SecretModel:
    """The character network and the threshold above which a candidate is a secret."""

    net: MaxConvolution
    threshold: float = np.inf

    def margins(self, found: list[tuple[str, str, str]]) -> np.ndarray:
        """Log odds of each (before, value, after)."""
        if not found:
            return np.empty(0)
        parts, pad = [_symbols(*f) for f in found], np.zeros(max(WIDTHS) - 1, np.int64)
        ends = np.array([len(p) + len(pad) for p in parts]).cumsum() - len(pad)
        ids = np.concatenate([x for p in parts for x in (p, pad)])
        vectors = self.net.embedding.copy()
        vectors[0] = 0
        return self.net.margins(self.net.responses(vectors, ids, ends - [len(p) for p in parts], ends)[0])


def train(found: list[tuple[str, str, str]], labels: np.ndarray, recall: float = 0.99, epochs: int = 8,
          held_back: float = 0.3) -> SecretModel:
    """Fit on labelled findings; the threshold is the highest that finds ``recall`` of the secrets held back.

    Without findings of both classes nothing is ever above it.
    """
    model = SecretModel(new_network(1 + 3 * 129, WIDTHS, dimensions=8, filters=12))
    kept = int(len(found) * (1 - held_back))
    if min(len(set(labels[:kept].tolist())), len(set(labels[kept:].tolist()))) < 2:
        return model
    model.net.fit([(_EVERY, _symbols(*f)) for f in found[:kept]], labels[:kept], epochs)
    secrets = model.margins([f for f, y in zip(found[kept:], labels[kept:]) if y])
    model.threshold = float(np.quantile(secrets, 1 - recall))
    return model


def train_unlabelled(secrets: list[tuple[str, str, str]], others: list[tuple[str, str, str]], spies: float = 0.2,
                     **options) -> SecretModel:
    """Fit on known secrets and on candidates of which some may be secrets too.

    A first network tells secrets from others by their values alone, with a share of the secrets hidden among
    the others as spies.  What it puts below nearly all of the spies is harmless; the second network
    learns from that only, and reads every value with its surroundings and without.
    """
    if not secrets or not others:
        return train([], np.empty(0))
    bare = lambda found: [("", value, "") for _, value, _ in found]
    hidden = max(1, int(len(secrets) * spies))
    first = SecretModel(new_network(1 + 3 * 129, WIDTHS, dimensions=8, filters=12))
    first.net.fit([(_EVERY, _symbols(*f)) for f in bare([*secrets, *others])],
                  np.repeat([0.0, 1.0, 0.0], [hidden, len(secrets) - hidden, len(others)]), 8)
    cut = np.quantile(first.margins(bare(secrets[:hidden])), 0.05)
    harmless = [f for f, m in zip(others, first.margins(bare(others))) if m < cut]
    rows = [*secrets, *bare(secrets), *harmless, *bare(harmless)]
    labels = np.repeat([1.0, 0.0], [2 * len(secrets), 2 * len(harmless)])
    order = np.random.default_rng(0).permutation(len(rows))
    return train([rows[i] for i in order], labels[order], **options)


def fit(found: DataFrame, column: str, most_per_class: int = 1000, **options) -> SecretModel:
    """Train on distinct candidates, at most ``most_per_class`` that patterns found and as many others."""
    spans = found.select(F.explode(column).alias("c")).select(
        "c.before", "c.value", "c.after", (F.col("c.kind") < 3).alias("known")).distinct()
    sample = lambda known: [tuple(r) for r in spans.where(F.col("known") == known).drop("known")
                            .orderBy(F.xxhash64("before", "value", "after"), "value").limit(most_per_class).collect()]
    return train_unlabelled(sample(True), sample(False), **options)


def find_secrets(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """Documents without their text, with ``secrets``: array of (kind, start, end, score).

    ``kind`` is a name of KINDS; matches of the fixed patterns are always reported, other
    candidates (kind ``model``) if the network puts them above its threshold.  Sorted
    by start, then kind; places count code points, the end is exclusive.  Null and empty texts have
    none.  Repeated rows stay.  An input column named ``secrets`` is replaced.
    """
    rest = [c for c in docs.columns if c != text and c.lower() != "secrets"]
    name = unused_name(docs, "candidates")
    found = stored(docs.withColumn(name, candidates(F.col(text))).select(*rest, name), "candidates")
    model = docs.sparkSession.sparkContext.broadcast(fit(found, name, **options))

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,score:double>>")
    def judged(spans: pa.Array) -> pa.Array:
        rows = spans.to_pylist()
        margins = iter(model.value.margins([(c["before"], c["value"], c["after"]) for row in rows for c in row]).tolist())
        out = []
        for row in rows:
            scored = [(c["start"], c["kind"], c["end"], next(margins)) for c in row]
            out.append([{"kind": KINDS[k], "start": a, "end": b, "score": float(sigmoid(m))}
                        for a, k, b, m in sorted(scored) if k < 3 or m >= model.value.threshold])
        return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                                 ("score", pa.float64())])))

    return found.withColumn("secrets", judged(F.col(name))).drop(name)
