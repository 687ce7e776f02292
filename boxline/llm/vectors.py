"""Helpers for exact vector searches: integer components, shards of vectors, and blocks of queries sent to all shards."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stored

#: Scores below this stay exact as floating-point sums, and leave a 64-bit number room for a place among a shard's rows.
LARGEST_SCORE = 2 ** 44


def usable(vector: str) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    number = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf"))
    return F.col(vector).isNotNull() & F.coalesce(F.forall(vector, number), F.lit(False))


def scaled(vector: str, scale: float) -> Column:
    """The vector with each component x as floor(scale * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def checked_width(rows: DataFrame) -> int:
    """Length of the longest vector ``v``; an error if inner products may be too large to be exact."""
    found = rows.agg(F.max(F.size("v")).alias("width"), F.max(F.array_max(F.transform("v", F.abs))).alias("largest")).first()
    width = max(1, found.width or 1)
    if width * (found.largest or 0.0) ** 2 >= LARGEST_SCORE:
        raise ValueError(f"components up to {found.largest:g} give inner products that aren't exact: use a smaller scale")
    return width


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of a list column; shorter vectors continue with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), sizes), np.arange(sizes.sum()) - np.repeat(sizes.cumsum() - sizes, sizes)] = \
        column.flatten().to_numpy(zero_copy_only=False)
    return out


def make_shards(rows: DataFrame, shard_rows: int, build: Callable[[pa.Table], object], name: str) -> DataFrame:
    """``build`` applied to about ``shard_rows`` rows at a time, neighbours in ``v[0]`` together: (shard, content).

    Rows have a unique ``id``, so equal vectors, however many, spread over shards.
    """
    def shard(batches):
        if parts := [b for b in batches if b.num_rows]:
            content = pickle.dumps(build(pa.Table.from_batches(parts).combine_chunks()), 5)
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([content], pa.binary())],
                                             ["shard", "content"])

    count = -(-rows.count() // shard_rows) or 1
    ordered = rows.repartitionByRange(count, F.get("v", F.lit(0)), "id")
    return stored(ordered.mapInArrow(shard, "shard int, content binary"), name)


def make_blocks(rows: DataFrame, block_rows: int, build: Callable[[pa.Table], object], name: str) -> DataFrame:
    """``build`` applied to blocks of about ``block_rows`` rows, neighbours in ``v[0]`` together: (content).

    ``rows`` are read more than once, so they should be stored.
    """
    def block(batches):
        parts, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                parts.append(batch.slice(start, block_rows))
                size += parts[-1].num_rows
                if size >= 2 * block_rows:
                    yield made(parts)
                    parts, size = [], 0
        if size:
            yield made(parts)

    def made(parts):
        content = pickle.dumps(build(pa.Table.from_batches(parts).combine_chunks()), 5)
        return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], ["content"])

    count = -(-rows.count() // block_rows) or 1
    return stored(rows.repartitionByRange(count, F.get("v", F.lit(0)), "id").mapInArrow(block, "content binary"), name)


def search_all(shards: DataFrame, blocks: DataFrame, search: Callable[[object, object], Iterable[np.ndarray]], schema: str) -> DataFrame:
    """``search(shard, block)``, which returns columns, for every block of queries and every shard.

    Each block travels to every shard, where it meets the shard's content as a stream: a
    task holds one shard and one block at a time.
    """
    last = shards.agg(F.max("shard")).first()[0] or 0
    sent = blocks.select(F.explode(F.sequence(F.lit(0), F.lit(last))).alias("shard"), F.lit(True).alias("is_block"), "content")
    rows = shards.select("shard", F.lit(False).alias("is_block"), "content").unionByName(sent)
    names = [field.split()[0] for field in schema.split(", ")]

    def task(batches):
        number = content = None
        for batch in batches:
            for shard, is_block, data in zip(batch["shard"].to_pylist(), batch["is_block"].to_pylist(), batch["content"]):
                if not is_block:
                    number, content = shard, pickle.loads(data.as_buffer())
                elif shard == number:
                    found = search(content, pickle.loads(data.as_buffer()))
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names)

    return rows.repartition("shard").sortWithinPartitions("shard", "is_block").mapInArrow(task, schema)
