"""Near-duplicate documents by SimHash, joined on a grid over segment bit counts.

A fingerprint is cut into 32 segments of two bits and mapped to the segments'
bit counts.  Flipping one bit moves one count by one, so the Manhattan distance
of two count vectors never exceeds the number of differing bits.  A distance of
at most d changes at most d segments: with the segments dealt to m > d blocks,
two such vectors agree on at least m - d blocks and share a cell of the grid
over those blocks.  Every pair within range is therefore found in some cell,
checked against the Manhattan bound there, and then against the exact distance.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import LOWER_CASE, stored, unused_name
from .graph import connected_components

SEGMENTS = 32
HASHES_AT_ONCE = 1 << 16
#: Members of a cell that one task compares; larger cells are cut into tiles of pairs of such parts.
CELL_PART = 4096


def text_fingerprint(text: bytes | None, shingle_words: int, seed: int = 42) -> int:
    """SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    words = text.translate(LOWER_CASE).split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    last = min(shingle_words, len(words)) - 1
    starts = np.concatenate(([0], spaces + 1))[:len(words) - last].tolist()
    ends = np.concatenate((spaces, [len(joined)]))[last:].tolist()
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for at in range(0, len(starts), HASHES_AT_ONCE):
        part = b"".join([digest(joined[a:b], seed) for a, b in zip(starts[at:at + HASHES_AT_ONCE],
                                                                   ends[at:at + HASHES_AT_ONCE])])
        bits = np.unpackbits(np.frombuffer(part, np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(ones * 2 > len(starts)).tobytes(), "big", signed=True)


def fingerprint(text, shingle_words: int):
    """Column with the SimHash of a text column (null counts as empty)."""
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_buffer().to_pybytes() if t.is_valid else None, shingle_words)
                         for t in texts.cast(pa.large_binary())], pa.int64())

    return simhash(text)


def segment_counts(fp):
    """The bit counts of all two-bit segments in unary: 00, 01 or 11 in the segment's place.

    The number of differing bits of two such words is the Manhattan distance of
    the count vectors.
    """
    odd = F.lit(0x5555555555555555)
    low, high = fp.bitwiseAND(odd), F.shiftrightunsigned(fp, 1).bitwiseAND(odd)
    return low.bitwiseOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def block_count(fingerprints: int, max_bits: int) -> int:
    """Fewest blocks for which a fingerprint meets some hundred chance partners or less.

    Any number above ``max_bits`` finds all pairs; more blocks mean smaller cells
    and more copies of each fingerprint.
    """
    agree = 1.415 * SEGMENTS  # bits two random count vectors have in common by chance
    for blocks in range(max_bits + 1, SEGMENTS // 2):
        kept = blocks - max_bits
        if comb(blocks, kept) * fingerprints * 2 ** (-agree * kept / blocks) <= 200:
            return blocks
    return SEGMENTS // 2


def _cells(fps: DataFrame, blocks: int, max_bits: int) -> DataFrame:
    """One row per fingerprint and choice of agreeing blocks: (choice, cell, fp)."""
    masks = [sum(3 << (2 * s) for s in range(b, SEGMENTS, blocks)) for b in range(blocks)]
    chosen = [sum(m) for m in combinations(masks, blocks - max_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    return fps.withColumn("counts", segment_counts(F.col("fp"))).select(
        "fp", F.posexplode(F.array(*[F.col("counts").bitwiseAND(F.lit(m)) for m in signed])).alias("choice", "cell"))


def _counts(fps: np.ndarray) -> np.ndarray:
    odd = np.uint64(0x5555555555555555)
    low, high = fps & odd, (fps >> np.uint64(1)) & odd
    return low | high | ((low & high) << np.uint64(1))


def _links(run: np.ndarray, fps: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links within runs: (fingerprint, its root's fingerprint).

    ``run`` numbers the cells in order.  Members at growing offsets in their run are
    compared all at once, leaving out pairs that are connected already.
    """
    root, counts = np.arange(len(fps)), _counts(fps)
    at, step = np.arange(len(fps)), 0
    while True:
        step += 1
        at = at[at < len(fps) - step]
        at = at[run[at] == run[at + step]]
        if not len(at):
            break
        a = at[root[at] != root[at + step]]
        if not len(a):
            if len(at) == len(fps) - step and (root == root[0]).all():
                break
            continue
        a = a[np.bitwise_count(counts[a] ^ counts[a + step]) <= max_bits]
        a = a[np.bitwise_count(fps[a] ^ fps[a + step]) <= max_bits]
        b = a + step
        while len(a):
            ra, rb = root[a], root[b]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (root != (up := root[root])).any():
                root = up
            apart = root[a] != root[b]
            a, b = a[apart], b[apart]
    moved = np.flatnonzero(root != np.arange(len(fps)))
    return fps[moved], fps[root[moved]]


_LINKED = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("choice", pa.int32()), ("cell", pa.int64()),
                     ("part", pa.int32()), ("fps", pa.binary())])


def _linked(a=(), b=(), choice=(), cell=(), part=(), fps=()) -> pa.RecordBatch:
    n = max(len(a), len(part))
    columns = (a, b, choice, cell, part, fps)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, f.type) if len(c) else pa.nulls(n, f.type) for c, f in zip(columns, _LINKED)], schema=_LINKED)


def _link_sorted_cells(max_bits: int, cell_part: int):
    """Task over rows sorted by cell: links of cells up to ``cell_part``, and the parts of larger ones."""
    def task(batches):
        choice, cell, fps = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.uint64)
        parts = 0  # written so far of the cell that is still open

        def cut(done: int):
            nonlocal choice, cell, fps
            rest = choice[done:], cell[done:], fps[done:]
            out = choice[:done], cell[:done], fps[:done]
            choice, cell, fps = rest
            return out

        def closed(k, c, f):
            nonlocal parts
            if parts:  # the rest of a cell that was larger than a part
                n = int(np.argmax((k != k[0]) | (c != c[0]))) or len(k)
                yield _linked(choice=[k[0]], cell=[c[0]], part=[parts], fps=[f[:n].tobytes()])
                k, c, f, parts = k[n:], c[n:], f[n:], 0
            if len(f):
                new = np.concatenate(([0], (k[1:] != k[:-1]) | (c[1:] != c[:-1]))).cumsum()
                a, b = _links(new, f, max_bits)
                if len(a):
                    yield _linked(a=a.view(np.int64), b=b.view(np.int64))

        for batch in batches:
            choice = np.concatenate((choice, batch["choice"].to_numpy()))
            cell = np.concatenate((cell, batch["cell"].to_numpy()))
            fps = np.concatenate((fps, batch["fp"].to_numpy().view(np.uint64)))
            if not len(fps):
                continue
            open_from = int(np.argmax((choice == choice[-1]) & (cell == cell[-1])))
            if open_from:
                yield from closed(*cut(open_from))
            while len(fps) > cell_part:
                k, c, f = cut(cell_part)
                yield _linked(choice=[k[0]], cell=[c[0]], part=[parts], fps=[f.tobytes()])
                parts += 1
        if len(fps):
            yield from closed(choice, cell, fps)

    return task


def _link_tiles(max_bits: int):
    """Task over pairs of parts of one large cell."""
    def task(batches):
        for batch in batches:
            for x, y in zip(batch["x"].to_pylist(), batch["y"].to_pylist()):
                fps = np.frombuffer(x if x == y else x + y, np.uint64)
                a, b = _links(np.zeros(len(fps), np.int8), fps, max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return task


def fingerprint_components(fps: DataFrame, max_bits: int = 4, blocks: int | None = None,
                           cell_part: int = CELL_PART) -> DataFrame:
    """Groups of fingerprints connected by links of at most ``max_bits`` differing bits.

    ``fps`` has one column ``fp`` of distinct longs.  Returns (node, component) for
    each fingerprint that is linked to a smaller one.  A cell emits a spanning
    forest, never its pairs, and one that outgrows a task is compared in tiles.
    """
    blocks = blocks or block_count(fps.count(), max_bits)
    cells = _cells(fps, blocks, max_bits).repartition("choice", "cell").sortWithinPartitions("choice", "cell")
    found = stored(cells.mapInArrow(_link_sorted_cells(max_bits, cell_part),
                                    "a long, b long, choice int, cell long, part int, fps binary"), "links")
    parts = found.where("part is not null").select("choice", "cell", "part", "fps")
    x, y = parts.withColumnRenamed("fps", "x"), parts.withColumnRenamed("fps", "y").withColumnRenamed("part", "other")
    tiles = x.join(y, ["choice", "cell"]).where("part <= other").select("x", "y")
    links = found.where("a is not null").select("a", "b").unionByName(
        tiles.repartition(F.xxhash64("x", "y")).mapInArrow(_link_tiles(max_bits), "a long, b long"))
    return connected_components(links)


def _keepers(rows: DataFrame, max_bits: int, key: str, row: str) -> DataFrame:
    """Per distinct fingerprint of ``rows`` its group's ``keeper``: the first (key, row), null keys last."""
    first = F.min(F.struct(F.col(key).isNull().alias("absent"), F.col(key).alias("key"), F.col(row).alias("row")))
    by_fp = stored(rows.groupBy(F.col("fingerprint").alias("fp")).agg(first.alias("first")), "distinct-fingerprints")
    groups = fingerprint_components(by_fp.select("fp"), max_bits)
    member = by_fp.join(groups, by_fp.fp == groups.node, "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    return member.join(member.groupBy("component").agg(F.min("first").alias("keeper")), "component").select("fp", "keeper")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, text: str = "text",
                          key: str = "doc_id", keep_text: bool = True) -> DataFrame:
    """Each document with its ``fingerprint`` (long), ``component_id`` and ``is_keeper``.

    Texts are lower-cased (A-Z), split at ASCII white space and hashed by shingles
    of ``shingle_words`` words.  Fingerprints differing in at most ``max_bits`` bits
    are linked; a component's id is the smallest ``key`` in it, and one row of it,
    with that key, is the keeper.  Columns of the input with one of the three new names are replaced.

    A null or empty text has fingerprint 0.  A null key is never the smallest unless
    all are null.  Repeated rows stay, and one of them at most is a keeper.  An empty
    table gives an empty result.
    """
    row = unused_name(docs, "row")
    rest = [c for c in docs.columns if c.lower() not in ("fingerprint", "component_id", "is_keeper")
            and (keep_text or c != text)]
    rows = stored(docs.withColumn("fingerprint", fingerprint(F.col(text), shingle_words)).select(
        *rest, "fingerprint", F.monotonically_increasing_id().alias(row)), "fingerprints")
    of_fp = _keepers(rows, max_bits, key, row)
    return rows.join(of_fp, rows.fingerprint == of_fp.fp).select(
        *rest, "fingerprint", F.col("keeper.key").alias("component_id"),
        (F.col("keeper.row") == F.col(row)).alias("is_keeper"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, text: str = "text",
                         key: str = "doc_id") -> DataFrame:
    """One document of each near-duplicate group, with the input's columns.

    Whole rows meet the keepers by row number, which is unique, so a text that
    fills a third of the table gathers nowhere.
    """
    # Plain names, so that no column of the input meets one of the new ones.
    plain = {c: f"column_{n}" for n, c in enumerate(docs.columns)}
    rows = stored(docs.toDF(*plain.values()).withColumn("fingerprint", fingerprint(F.col(plain[text]), shingle_words))
                  .withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    kept = _keepers(rows, max_bits, plain[key], "row").select(F.col("keeper.row").alias("row")).distinct()
    # One row per group: the plan is a merge join at every size, never a broadcast.
    return rows.join(kept.hint("merge"), "row", "left_semi").select(*plain.values()).toDF(*docs.columns)
