"""Learning from all labelled documents, part by part, and calibration of scores."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored

#: Texts are learned from together up to this many bytes; a longer text is a part of its own.
PART_BYTES = 1 << 23
#: Arrays are averaged in pieces of this many values.
_PIECE = 1 << 16
#: Margins are counted in steps of this size when a threshold is sought.
MARGIN_STEP = 1 / 256


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Every distinct text labelled 0 or 1: (text, label, held_back).

    Texts are whole.  Copies of a text count once for each label, so that none outweighs the others.
    One text in five is held back, to set thresholds with.
    Rows without a label, and labels without a document, take no part.
    """
    known = labels.select(F.col(key).alias("labelled"), F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")) \
        .withColumn("text_hash", F.xxhash64("text"))
    # The choice is made on ids and hashes; few other texts than the chosen ones are shuffled.
    joined = texts.select("id", "text_hash").join(known, F.col("id") == F.col("labelled"))
    chosen = stored(joined.groupBy("text_hash", "label").agg(F.min("id").alias("id")), "labelled-ids")
    found = _likely_in(texts, chosen, "id").join(chosen.hint("merge"), ["id", "text_hash"]).dropDuplicates(["id", "text_hash", "label"])
    return stored(found.select("text", "label", (F.pmod("text_hash", F.lit(5)) == 0).alias("held_back")), "labelled-texts")


def _likely_in(rows: DataFrame, chosen: DataFrame, key: str) -> DataFrame:
    """The rows whose key is in ``chosen``, and about one in sixteen of the others.

    Two bytes a chosen key are broadcast: a bit for each of 16 times as many hash values as there are keys.
    """
    bits = 1 << 15  # of one bitmap
    slot = F.pmod(F.xxhash64(key), F.lit(max(bits, 16 * chosen.count())))
    place = (slot % bits).cast("int")
    bitmaps = chosen.groupBy(F.floor(slot / bits).alias("_bitmap")).agg(F.bitmap_construct_agg(slot % bits).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    tagged = rows.withColumns({"_bitmap": F.floor(slot / bits), "_mask": F.pow(F.lit(2), place % 8).cast("int")})
    return tagged.join(F.broadcast(bitmaps), "_bitmap").where(byte.bitwiseAND(F.col("_mask")) != 0).select(*rows.columns)


def split_texts(rows: DataFrame) -> tuple[DataFrame, DataFrame, np.ndarray]:
    """Texts to fit on, texts to set thresholds with, and how many of the former have label 0 and 1.

    Where either part would lack a class, both are all texts.
    """
    sizes = {(r.held_back, r.label): r["count"] for r in rows.groupBy("held_back", "label").count().collect()}
    if len(sizes) == 4:
        return rows.where(~F.col("held_back")), rows.where("held_back"), np.array([sizes[False, 0], sizes[False, 1]])
    return rows, rows, np.array([sum(n for (_, value), n in sizes.items() if value == c) for c in (0, 1)])


def _parts(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Texts and labels of a partition, in parts of at most ``most`` bytes."""
    texts, labels, size = [], [], 0
    for batch in batches:
        for text, label in zip(batch["text"].cast(pa.large_binary()), batch["label"].to_pylist()):
            text = text.as_py()
            if texts and size + len(text) > most:
                yield texts, np.array(labels, np.float64)
                texts, labels, size = [], [], 0
            texts.append(text)
            labels.append(label)
            size += len(text)
    if texts:
        yield texts, np.array(labels, np.float64)


def mean_over_parts(rows: DataFrame, work: Callable[[list[bytes], np.ndarray], np.ndarray]) -> np.ndarray:
    """Mean of the arrays that ``work(texts, labels)`` returns for the parts of ``rows``, weighted by their texts."""
    def worked(batches):
        for texts, labels in _parts(batches, PART_BYTES):
            values = work(texts, labels)
            for piece, at in enumerate(range(0, len(values), _PIECE)):
                yield pa.RecordBatch.from_pydict({
                    "piece": pa.array([piece], pa.int32()), "texts": pa.array([len(texts)], pa.float64()),
                    "values": pa.array([values[at:at + _PIECE]], pa.list_(pa.float64()))})

    found = rows.select("text", "label").mapInArrow(worked, "piece int, texts double, values array<double>")
    means = found.groupBy("piece").agg(Summarizer.mean(array_to_vector("values"), F.col("texts")).alias("mean"))
    return np.concatenate([r.mean for r in means.select("piece", vector_to_array("mean").alias("mean")).orderBy("piece").collect()])


def counted_margins(rows: DataFrame, margins: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]],
                    bytes_at_once: int) -> tuple[np.ndarray, ...]:
    """Margins of all texts of ``rows``, in steps of MARGIN_STEP: (group, margin, label, number of texts).

    ``margins`` returns the margin and the group of each text.
    """
    def found(batches):
        for texts, labels in _parts(batches, bytes_at_once):
            margin, group = margins(texts)
            steps = np.rint(np.clip(margin, -30, 30) / MARGIN_STEP)
            yield pa.RecordBatch.from_pydict({
                "group": pa.array(group, pa.int32()), "step": pa.array(steps, pa.int32()), "label": pa.array(labels, pa.int32())})

    counts = rows.select("text", "label").mapInArrow(found, "group int, step int, label int").groupBy("group", "step", "label").count()
    group, step, label, n = np.array(sorted(map(tuple, counts.collect())), np.float64).reshape(-1, 4).T
    return group, step * MARGIN_STEP, label, n


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def best_threshold(margins: np.ndarray, labels: np.ndarray, false_alarm: float = 1.0, counts: np.ndarray | float = 1.0) -> float:
    """The cut with the least error, in the middle of its gap.

    The error is the share of ones below the cut plus ``false_alarm`` times the share of zeros above.
    ``counts`` says how many texts each margin stands for.
    """
    order = np.argsort(margins)
    m, ones, zeros = margins[order], (labels * counts)[order], ((1 - labels) * counts)[order]
    missed = np.concatenate(([0], ones.cumsum())) / max(ones.sum(), 1)
    passed = np.concatenate(([0], zeros.cumsum())) / max(zeros.sum(), 1)
    error = missed + false_alarm * (1 - passed)
    best = np.flatnonzero(error <= error.min() + 1e-9)
    at = best[len(best) // 2]
    low, high = m[at - 1] if at else m[0] - 1, m[at] if at < len(m) else m[-1] + 1
    return float((low + high) / 2)


def score_column(model, text, bytes_at_once: int):
    """Column of ``model.value.scores`` (a broadcast classifier) over whole texts; null counts as empty.

    Texts are scored together up to ``bytes_at_once``; a longer one is scored alone.
    """
    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        done, part, size = [], [], 0
        for t in texts.cast(pa.large_binary()):
            t = t.as_py() or b""
            if part and size + len(t) > bytes_at_once:
                done.append(model.value.scores(part))
                part, size = [], 0
            part.append(t)
            size += len(t)
        if part:
            done.append(model.value.scores(part))
        return pa.array(np.concatenate(done) if done else [], pa.float64())

    return scores(text)
