"""Language of web pages from several kinds of evidence, weighed by Bayes' rule.

A page's text gives a likelihood of each language.  Its declared markup language, the suffix
of its address and its host give more: how often each goes with each language is counted
over all pages, with the texts' verdicts as soft labels.  A host's prior is smoothed by that of its
domain, and the domain's by that of all pages, so small hosts lean on what is known above them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import LOWER_CASE, stored

BITS = 16
#: A text weighs as much as this many independent character triples at most.
MOST_TRIPLES = 60
#: Pages' worth of belief that a level takes over from the one above it.
SMOOTHING = 5.0

_HIDDEN = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>|&#?\w+;"
_DECLARED = r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?\s*([a-z]{2,3})\b"


def _triples(text: bytes) -> np.ndarray:
    """Hashed character (byte) triples of a text, white space as one space."""
    codes = np.frombuffer(b" " + b" ".join(text.translate(LOWER_CASE).split()) + b" ", np.uint8).astype(np.uint32)
    return ((codes[:-2] * 961 + codes[1:-1] * 31 + codes[2:]) * np.uint32(2654435761)) >> np.uint32(32 - BITS)


def fit_triples(docs: DataFrame, most_per_language: int = 300, text: str = "text", language: str = "lang"):
    """(languages, log likelihood of each triple by language) from at most so many distinct texts of each language."""
    known = docs.where(F.col(language).isNotNull() & (F.length(text) > 0)).select(
        F.lower(language).alias("language"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    # Copies of a text count once, so that none becomes the whole model of its language.
    nth = F.row_number().over(Window.partitionBy("language").orderBy("text_hash"))
    chosen = known.select("language", "text_hash").distinct().withColumn("nth", nth) \
        .where(F.col("nth") <= most_per_language).drop("nth")
    sample = sorted(known.join(F.broadcast(chosen), ["language", "text_hash"]).distinct().collect())
    languages = sorted({r.language for r in sample})
    counts = np.full((len(languages), 1 << BITS), 0.1)
    for r in sample:
        counts[languages.index(r.language)] += np.bincount(_triples(r.text.encode()), minlength=1 << BITS)
    return languages, np.log(counts / counts.sum(1, keepdims=True)).T


def _text_evidence(html, model):
    """Column with each text's log likelihood by language, tempered for the triples' dependence."""
    @F.arrow_udf("array<double>")
    def likelihoods(texts: pa.Array) -> pa.Array:
        logs = model.value
        out = np.zeros((len(texts), logs.shape[1]))
        for n, t in enumerate(texts.cast(pa.large_binary())):
            triples = _triples(t.as_py() or b"")
            if len(triples) > 1:
                out[n] = logs[triples].mean(0) * min(len(triples), MOST_TRIPLES)
        return pa.array(list(out), pa.list_(pa.float64()))

    return likelihoods(F.coalesce(F.regexp_replace(html, _HIDDEN, " "), F.lit("")))


def _normal(logs):
    """Probabilities from logs, as an array column."""
    top = F.array_max(logs)
    odds = F.transform(logs, lambda x: F.exp(x - top))
    return F.transform(odds, lambda x: x / F.aggregate(odds, F.lit(0.0), lambda a, b: a + b))


def identify(pages: DataFrame, documents: DataFrame, url: str = "url", html: str = "html", **options) -> DataFrame:
    """Pages without their markup, with ``language``, ``probability``, ``text_language`` and ``declared``.

    ``documents`` (text, lang) teach what the languages look like; only those are told apart, and
    without any text of a known language ``ValueError`` is raised.  A
    page never counts as evidence about itself.  Null or empty pages and addresses have no
    evidence of that kind and take what the other kinds say; equal odds go to the first language by name.  Repeated
    rows stay.  Input columns with one of the new names are replaced.
    """
    languages, logs = fit_triples(documents, **options)
    if not languages:
        raise ValueError("no documents to learn languages from")
    model = pages.sparkSession.sparkContext.broadcast(logs)
    new = ("language", "probability", "text_language", "declared")
    rest = [c for c in pages.columns if c != html and c.lower() not in new]
    host = F.regexp_extract(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    seen = stored(pages.select(
        F.struct(*rest).alias("row"), F.lower(F.regexp_extract(F.coalesce(html, F.lit("")), _DECLARED, 1)).alias("declared"),
        host.alias("host"), F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
        F.regexp_extract(host, r"\.([^.]+)$", 1).alias("suffix"),
        _text_evidence(F.col(html), model).alias("text")).withColumn("soft", _normal(F.col("text"))), "page-evidence")

    each = range(len(languages))
    sums = lambda name: F.array(*[F.sum(F.col("soft")[n]) for n in each]).alias(name)
    counts = seen.agg(sums("n")).first().n
    every = F.array(*[F.lit(float(x or 0)) for x in counts])
    # Suffixes and domains are looked up once per host, hosts once per page.
    by_host = seen.groupBy("host", "domain", "suffix").agg(sums("of_host"))
    add_up = lambda key, name: by_host.groupBy(key).agg(
        F.array(*[F.sum(F.col("of_host")[n]) for n in each]).alias(name))
    hosts = by_host.join(add_up("domain", "of_domain"), "domain").join(add_up("suffix", "of_suffix"), "suffix") \
        .drop("domain", "suffix")
    # At most as many rows as there are words of two or three letters.
    declared = F.broadcast(seen.groupBy("declared").agg(sums("of_declared")))
    known = seen.join(hosts, "host").join(declared, "declared")

    others = lambda n, count: F.greatest(F.col(count)[n] - F.col("soft")[n], F.lit(0.0))  # without the page itself
    size = lambda count: F.greatest(F.aggregate(count, F.lit(0.0), lambda a, b: a + b) - 1, F.lit(0.0))
    pages_in_all = sum(x or 0 for x in counts)

    def log_odds(n):
        prior = (F.greatest(every[n] - F.col("soft")[n], F.lit(0.0)) + 1) / (pages_in_all + len(languages))
        of_language = F.greatest(every[n] - F.col("soft")[n], F.lit(0.0)) + SMOOTHING
        evidence = F.col("text")[n]
        for count in ("of_declared", "of_suffix"):
            evidence += F.log((others(n, count) + SMOOTHING * (size(count) + 1) / (pages_in_all + 1)) / of_language)
        for count in ("of_domain", "of_host"):
            prior = (others(n, count) + SMOOTHING * prior) / (size(count) + SMOOTHING)
        return evidence + F.log(prior)

    names = F.array(*[F.lit(x) for x in languages])
    best = lambda odds: names[(F.array_position(odds, F.array_max(odds)) - 1).cast("int")]
    fused = known.withColumn("fused", _normal(F.array(*[log_odds(n) for n in each])))
    return fused.select("row.*", best(F.col("fused")).alias("language"), F.array_max("fused").alias("probability"),
                        best(F.col("soft")).alias("text_language"),
                        F.when(F.col("declared") != "", F.col("declared")).alias("declared"))
