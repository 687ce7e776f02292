"""Benchmark passages in training documents, found through a positional inverted index.

Documents are indexed in segments of a few megabytes, the way search engines
split an index by document: a segment lists, for every term that benchmarks use,
the positions at which it occurs.  A phrase is matched from its rarest term (by
occurrences in all documents): the term's positions, shifted back by its place in
the phrase, are the possible starts, and each further term's shifted positions are
intersected with them, the next rarest first.  Texts are never shuffled.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import WORDS_ONLY, stored

SEGMENT_BYTES = 4 << 20
#: Words of benchmark text that are matched in one pass; further items take further passes.
BLOCK_WORDS = 1_000_000
_BREAK = b"\x01"  # stands between documents; no text has it as a word


class Phrases:
    """The windows of a block of benchmark items, and the terms they are made of."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.names = sorted({name for name, _ in items if name is not None})
        number, found = {name: n for n, name in enumerate(self.names)}, {}
        self.terms: dict[bytes, int] = {}
        for name, words in items:
            words = [self.terms.setdefault(w, len(self.terms)) for w in words]
            for at in range(max(1, len(words) - window + 1) if words else 0):
                found.setdefault(tuple(words[at:at + window]), set()).add(number.get(name, -1))
        self.length = np.array([len(w) for w in found], np.int64)
        self.term = np.full((len(found), window), -1, np.int32)
        for n, words in enumerate(found):
            self.term[n, :len(words)] = words
        self.offset = np.broadcast_to(np.arange(window, dtype=np.int32), self.term.shape)
        self.items = np.array([i for owners in found.values() for i in sorted(owners)], np.int64)
        self.items_from = np.array([0, *map(len, found.values())]).cumsum()

    def rarest_first(self, occurrences: np.ndarray) -> None:
        """Order the terms of each window by how often they occur in all documents."""
        often = np.where(self.term < 0, np.iinfo(np.int64).max, occurrences[self.term])
        order = np.argsort(often, axis=1, kind="stable")
        self.term, self.offset = np.take_along_axis(self.term, order, 1), np.take_along_axis(self.offset, order, 1)


_SEGMENT = pa.schema([("keys", pa.list_(pa.int64())), ("text_hashes", pa.list_(pa.int64())),
                      ("n_words", pa.list_(pa.int64())), ("terms", pa.list_(pa.int32())),
                      ("counts", pa.list_(pa.int32())), ("positions", pa.binary())])
_SEGMENT_DDL = ("keys array<long>, text_hashes array<long>, n_words array<long>, terms array<int>, "
                "counts array<int>, positions binary")


def index_segment(texts: list[bytes], terms: dict[bytes, int], gap: int) -> dict:
    """Posting lists of some tokenised texts; ``gap`` unused positions follow each text."""
    between = b" " + b" ".join([_BREAK] * gap) + b" "
    words = between.join([*texts, b""]).split()
    ids = np.fromiter(map((terms | {_BREAK: -2}).get, words, repeat(-1)), np.int32, len(words))
    ends = np.flatnonzero(ids == -2)[gap - 1::gap]
    at = np.flatnonzero(ids >= 0)
    at = at[np.argsort(ids[at], kind="stable")]
    present, counts = np.unique(ids[at], return_counts=True)
    return {"n_words": np.diff(ends, prepend=-1) - gap, "terms": present, "counts": counts.astype(np.int32),
            "positions": at.astype(np.int32).tobytes()}


def _index(terms, gap: int, segment_bytes: int):
    """Task that turns rows of (key, text hash, text) into segments of at least one text."""
    def task(batches):
        def segment():
            made = index_segment(texts, terms.value, gap) | {"keys": keys, "text_hashes": hashes}
            return pa.RecordBatch.from_arrays([pa.array([made[f.name]], f.type) for f in _SEGMENT], schema=_SEGMENT)

        keys, hashes, texts, size = [], [], [], 0
        for batch in batches:
            for key, text_hash, text in zip(*batch.columns[:2], batch.columns[2].cast(pa.large_binary())):
                text = (text.as_py() or b"").translate(WORDS_ONLY)
                if texts and size + len(text) > segment_bytes:
                    yield segment()
                    keys, hashes, texts, size = [], [], [], 0
                keys.append(key.as_py())
                hashes.append(text_hash.as_py())
                texts.append(text)
                size += len(text)
        if texts:
            yield segment()

    return task


def match_segment(segment: dict, phrases: Phrases, gap: int, slop: int):
    """Exact and near occurrences in a segment, each as (window, start, position of its rarest term).

    In a near occurrence every word lies within ``slop`` places of where the phrase has it.
    """
    none = np.empty(0, np.int64)
    terms, counts = np.asarray(segment["terms"], np.int64), np.asarray(segment["counts"], np.int64)
    if not len(terms) or not len(phrases.term):
        return (none,) * 3, (none,) * 3
    positions = np.frombuffer(segment["positions"], np.int32).astype(np.int64)
    # All posting lists as one sorted array of term * span + position.
    margin = phrases.term.shape[1] + slop
    span = int(positions.max()) + 4 * margin
    postings = np.repeat(terms, counts) * span + positions + margin

    rarest = phrases.term[:, 0].astype(np.int64)
    listed = np.minimum(np.searchsorted(terms, rarest), len(terms) - 1)
    length = np.where(terms[listed] == rarest, counts[listed], 0)
    window = np.repeat(np.arange(len(rarest)), length)
    nth = np.arange(len(window)) - np.repeat(length.cumsum() - length, length)
    anchor = positions[(counts.cumsum() - counts)[listed][window] + nth]
    start = anchor - phrases.offset[window, 0]

    def intersect(window, start, anchor, slop):
        for k in range(1, phrases.term.shape[1]):
            term = phrases.term[window, k].astype(np.int64)
            wanted = term * span + start + phrases.offset[window, k] + margin
            at = np.minimum(np.searchsorted(postings, wanted - slop), len(postings) - 1)
            kept = (term < 0) | (postings[at] >= wanted - slop) & (postings[at] <= wanted + slop)
            window, start, anchor = window[kept], start[kept], anchor[kept]
        return window, start, anchor

    near = intersect(window, start, anchor, slop)
    return intersect(*near, 0), near


_MATCH = pa.schema([("text_hash", pa.int64()), ("starts", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())),
                    ("items", pa.list_(pa.string())), ("near_items", pa.list_(pa.string()))])
_MATCH_DDL = ("text_hash long, starts array<long>, ends array<long>, items array<string>, "
              "near_items array<string>")


def _match(phrases, gap: int, slop: int):
    """Task that turns segments into one row for each text with an exact or near occurrence."""
    def items_of(window, doc, windows):
        size = np.diff(windows.items_from)[window]
        nth = np.arange(size.sum()) - np.repeat(size.cumsum() - size, size)
        item = windows.items[np.repeat(windows.items_from[window], size) + nth]
        found = {}
        for d, i in np.unique(np.stack((np.repeat(doc, size), item)), axis=1).T[:, :].tolist():
            if i >= 0:
                found.setdefault(d, []).append(windows.names[i])
        return found

    def task(batches):
        windows = phrases.value
        for batch in batches:
            for row in range(batch.num_rows):
                segment = {c: batch[c][row].as_py() if c == "positions" else batch[c][row].values.to_numpy(False)
                           for c in ("text_hashes", "n_words", "terms", "counts", "positions")}
                begins = np.concatenate(([0], (segment["n_words"] + gap).cumsum()))
                exact, near = match_segment(segment, windows, gap, slop)
                near_doc = np.searchsorted(begins, near[2], "right") - 1
                doc = np.searchsorted(begins, exact[2], "right") - 1
                near_items, items = items_of(near[0], near_doc, windows), items_of(exact[0], doc, windows)
                # Words inside any occurrence, as disjoint stretches.
                edge = np.zeros(begins[-1] + 1, np.int64)
                np.add.at(edge, exact[1], 1)
                np.add.at(edge, exact[1] + windows.length[exact[0]], -1)
                turns = np.diff((edge.cumsum() > 0).astype(np.int8), prepend=0)
                starts, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
                docs = np.unique(near_doc)
                low, high = np.searchsorted(starts, begins[docs]), np.searchsorted(starts, begins[docs + 1])
                yield pa.RecordBatch.from_pylist([
                    {"text_hash": int(segment["text_hashes"][d]), "starts": starts[a:b] - begins[d],
                     "ends": ends[a:b] - begins[d], "items": items.get(d, []), "near_items": near_items.get(d, [])}
                    for d, a, b in zip(docs.tolist(), low, high)], schema=_MATCH)

    return task


def _blocks(benchmark: DataFrame, item: str, text: str, block_words: int):
    """The benchmark's items as (name, words), in lists of about ``block_words`` words."""
    block, size = [], 0
    for name, content in benchmark.select(F.col(item).cast("string"), text).toLocalIterator():
        words = (content or "").encode().translate(WORDS_ONLY).split()
        block.append((name, words))
        size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    yield block


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 2, key: str = "doc_id",
                      text: str = "text", item: str = "item_id", item_text: str = "text",
                      block_words: int = BLOCK_WORDS, segment_bytes: int = SEGMENT_BYTES):
    """Distinct texts with benchmark passages, and the word count of every document.

    Returns two tables: (text_hash, hits, items, near_items) for each distinct text with
    an exact or near occurrence, ``hits`` being the places of the words inside exact
    ones, and (key, text_hash, n_words) for all documents.
    """
    spark, gap, matches, counted = docs.sparkSession, 2 * slop + 1, None, None
    rows = docs.select(F.col(key).cast("long").alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text))
    for block in _blocks(benchmark, item, item_text, block_words):
        phrases = Phrases(block, window)
        index = stored(rows.mapInArrow(_index(spark.sparkContext.broadcast(phrases.terms), gap, segment_bytes),
                                       _SEGMENT_DDL), "postings")
        occurrences = np.zeros(len(phrases.terms) + 1, np.int64)
        for term, n in index.select(F.explode(F.arrays_zip("terms", "counts")).alias("x")).groupBy("x.terms") \
                .agg(F.sum("x.counts")).toLocalIterator():
            occurrences[term] = n
        phrases.rarest_first(occurrences)
        phrases.terms = {}
        found = index.mapInArrow(_match(spark.sparkContext.broadcast(phrases), gap, slop), _MATCH_DDL)
        # Equal texts have equal rows: one of them is enough.
        found = found.groupBy("text_hash").agg(F.any_value(F.struct("starts", "ends", "items", "near_items")).alias("m"))
        matches = found if matches is None else matches.unionByName(found)
        counted = index if counted is None else counted
    every = matches.groupBy("text_hash").agg(F.collect_list("m").alias("m"))  # one from each block at most
    places = F.transform(F.flatten(F.transform("m", lambda m: F.arrays_zip(m.starts, m.ends))),
                         lambda r: F.sequence(r.starts, r.ends - 1))
    every = every.select(
        "text_hash", F.array_distinct(F.flatten(places)).alias("hits"),
        *[F.array_sort(F.array_distinct(F.flatten(F.col("m")[c]))).alias(c) for c in ("items", "near_items")])
    words = counted.select(F.explode(F.arrays_zip("keys", "text_hashes", "n_words")).alias("d")).select(
        F.col("d.keys").alias(key), F.col("d.text_hashes").alias("text_hash"), F.col("d.n_words").alias("n_words"))
    return every, words


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", **options) -> DataFrame:
    """How much of each document is benchmark text: one row per document.

    Columns: the (integer) key, ``n_words``, ``n_hit`` (words inside exact
    occurrences of ``window`` consecutive benchmark words), ``items`` and
    ``near_items`` (sorted names of items with exact and with near occurrences).
    Options are those of ``benchmark_matches``.

    Null and empty texts have no words.  An item shorter than a window is matched
    whole, one without words never.  Items with equal ids count as one; words of an
    item without an id are hit but name no item.  Repeated documents each get a row.
    """
    matches, words = benchmark_matches(docs, benchmark, key=key, **options)
    none = F.array().cast("array<string>")
    return words.join(matches, "text_hash", "left").select(
        key, "n_words", F.coalesce(F.size("hits"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", none).alias("items"), F.coalesce("near_items", none).alias("near_items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents without any exact benchmark window, with their columns."""
    matches, _ = benchmark_matches(docs, benchmark, text=text, **options)
    # Written first, so that its true size decides whether the join has to move the texts.
    bad = stored(matches.where(F.size("hits") > 0).select("text_hash"), "contaminated")
    return docs.join(bad, F.xxhash64(docs[text]) == bad.text_hash, "left_anti")
