"""Contiguous shards of near equal byte size from global prefix sums."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from .common import stored, unused_name


def text_bytes(text):
    """UTF-8 bytes of a text column; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def byte_shards(rows: DataFrame, size: str, order: list, shards: int) -> DataFrame:
    """``rows`` with ``shard`` (0 to shards - 1) and ``slot`` (its place in the shard, from 0).

    ``size`` names a long column of positive sizes.  Rows are range-partitioned and sorted by ``order``
    (columns or names); each partition adds up its sizes, the partitions' totals
    give every partition's start in the whole, and the whole is cut at equal
    targets.  A row goes to the shard that its middle byte falls in, so a cut is
    off its target by at most half a row.

    Rows equal in ``order`` may swap places.  A row larger than a shard's target
    may leave its neighbours empty; an empty table gives no rows.  Columns of the
    input named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop(*[c for c in rows.columns if c.lower() in ("shard", "slot")])
    part, place, before = (unused_name(rows, c) for c in ("part", "place", "before"))

    def running_sums(batches):
        number, n, total = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            sizes = batch[size].to_numpy()
            sums = total + sizes.cumsum()
            new = np.full(len(sizes), number), n + np.arange(len(sizes)), sums - sizes
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, new)],
                                             [*batch.schema.names, part, place, before])
            n, total = n + len(sizes), int(sums[-1]) if len(sums) else total

    sums = StructType([*rows.schema.fields, *[StructField(c, LongType()) for c in (part, place, before)]])
    rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(running_sums, sums), "sums")

    # One row per partition: its bytes and those of the partitions before it.
    parts = rows.groupBy(part).agg(F.sum(size).alias("bytes"))
    parts = parts.select(part, (F.sum("bytes").over(Window.orderBy(part)) - F.col("bytes")).alias("start"),
                         F.sum("bytes").over(Window.partitionBy()).alias("total"))
    middle = (F.col("start") + F.col(before)) * 2 + F.col(size)
    shard = F.least(F.floor(middle.cast("decimal(38,0)") * shards / (F.col("total") * 2)), F.lit(shards - 1))
    cut = rows.join(F.broadcast(parts), part).withColumn("shard", shard.cast("int"))

    # One row per partition and shard: how many rows of the shard came before.
    pieces = cut.groupBy(part, "shard").agg(F.count("*").alias("n"), F.min(place).alias("first"))
    earlier = F.sum("n").over(Window.partitionBy("shard").orderBy(part)) - F.col("n")
    pieces = pieces.select(part, "shard", (earlier - F.col("first")).alias("shift"))
    return cut.join(F.broadcast(pieces), [part, "shard"]).withColumn("slot", F.col(place) + F.col("shift")) \
        .drop(part, place, before, "start", "total", "shift")


def shard_documents(docs: DataFrame, shards: int, text: str = "text", key: str = "doc_id",
                    row_overhead: int = 16) -> DataFrame:
    """Documents with ``size`` (text bytes plus ``row_overhead``), ``shard`` and ``slot``.

    Equal texts follow each other, so compression finds them in one shard, and the
    order is otherwise a hash's, which mixes sources.  Null texts have no bytes.
    Input columns named size, shard or slot are replaced.
    """
    sized = docs.drop(*[c for c in docs.columns if c.lower() == "size"]) \
        .withColumn("size", text_bytes(F.col(text)) + row_overhead)
    text_hash = unused_name(sized, "text_hash")
    sized = sized.withColumn(text_hash, F.xxhash64(text))
    return byte_shards(sized, "size", [text_hash, key], shards).drop(text_hash)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder ``shard=N`` per shard, its rows in slot order."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot") \
        .write.partitionBy("shard").parquet(path)
