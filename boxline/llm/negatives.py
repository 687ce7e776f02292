"""Hard negatives for contrastive training, found in R-trees packed by sort-tile-recursive order.

A node's minimum bounding box gives an interval for each component's product with a query,
and so for the score of everything below it.  Nodes are visited best first; a node is left out when its
interval misses the query's score window or ends below the kth score found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored
from .vectors import checked_width, make_blocks, make_shards, matrix, scaled, search_all, usable

SHARD_ROWS, BLOCK_ROWS = 16384, 1024
LEAF_ROWS, FANOUT = 128, 8
#: Components by which rows are tiled: those that vary most.
TILED = 3
_NONE = np.iinfo(np.int64).min


def tile(vectors: np.ndarray, rows: np.ndarray, parts: np.ndarray, leaf_rows: int) -> np.ndarray:
    """``rows`` in packing order: sorted by the first of ``parts``, cut into slabs, and each slab tiled by the others."""
    rows = rows[np.argsort(vectors[rows, parts[0]], kind="stable")]
    leaves = -(-len(rows) // leaf_rows)
    if len(parts) == 1 or leaves <= 1:
        return rows
    slab = leaf_rows * -(-leaves // int(np.ceil(leaves ** (1 / len(parts)))))
    return np.concatenate([tile(vectors, rows[a:a + slab], parts[1:], leaf_rows) for a in range(0, len(rows), slab)])


def pack_tree(ids: np.ndarray, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS,
              fanout: int = FANOUT) -> dict:
    """A packed tree: its rows in tiling order, and nodes with their box and children, leaves first, the root last.

    A leaf's children are rows, another node's are nodes.
    """
    widest = np.argsort(vectors.min(0) - vectors.max(0), kind="stable")[:TILED]
    order = tile(vectors, np.arange(len(ids)), widest, leaf_rows)
    vectors = vectors[order]
    starts = np.arange(0, len(ids), leaf_rows)
    low, high = [np.minimum.reduceat(vectors, starts)], [np.maximum.reduceat(vectors, starts)]
    children = [np.column_stack((starts, np.minimum(starts + leaf_rows, len(ids))))]
    first = 0
    while len(low[-1]) > 1:
        n = len(low[-1])
        starts = np.arange(0, n, fanout)
        low.append(np.minimum.reduceat(low[-1], starts))
        high.append(np.maximum.reduceat(high[-1], starts))
        children.append(first + np.column_stack((starts, np.minimum(starts + fanout, n))))
        first += n
    tied = np.empty(len(ids), np.int64)  # place by (key, id), for equal scores
    tied[np.lexsort((ids[order], keys[order]))] = np.arange(len(ids))
    return {"ids": ids[order], "keys": keys[order], "labels": labels[order], "vectors": vectors, "tied": tied, "leaves": len(children[0]),
            "low": np.concatenate(low), "high": np.concatenate(high), "children": np.concatenate(children)}


def search_tree(tree: dict, block: dict, k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best rows in every query's score window: (query, row, score).

    A query is a vector of the block (``of``) with a window from ``least`` to ``most``.  Rows have the vector's label,
    or another one, and are never the vector itself.  Of equal scores the smaller key is better.
    """
    n, of, least, most = len(tree["ids"]), block["of"], block["least"], block["most"]
    plus, minus = np.maximum(block["vectors"], 0), np.minimum(block["vectors"], 0)
    queue = np.full((len(of), len(tree["low"])), -np.inf)  # best score a query may find in a node
    queue[:, -1] = np.inf
    best = np.full((len(of), k), _NONE)  # score and tie place in one number
    kth, active = least.astype(np.float64), np.arange(len(of))
    while len(active):
        node = queue[active].argmax(1)
        promising = (queue[active, node] >= kth[active]) & (queue[active, node] > -np.inf)
        active, node = active[promising], node[promising]
        for v in np.unique(node):
            who, (a, b) = active[node == v], tree["children"][v]
            queue[who, v] = -np.inf
            vector, query = np.unique(of[who], return_inverse=True)  # queries of one vector share its products
            if v >= tree["leaves"]:
                low, high = tree["low"][a:b].T, tree["high"][a:b].T
                up = (plus[vector] @ high + minus[vector] @ low)[query]
                down = (plus[vector] @ low + minus[vector] @ high)[query]
                meets = (up >= least[who, None]) & (down <= most[who, None])
                queue[who, a:b] = np.where(meets, np.minimum(up, most[who, None]), -np.inf)
                continue
            score = np.rint(block["vectors"][vector] @ tree["vectors"][a:b].T)
            fits = ((block["labels"][vector, None] == tree["labels"][a:b]) == same_label) & (block["ids"][vector, None] != tree["ids"][a:b])
            score, fits = score[query], fits[query]
            fits &= (score >= least[who, None]) & (score <= most[who, None])
            found = np.where(fits, score.astype(np.int64) * n + (n - 1 - tree["tied"][a:b]), _NONE)
            best[who] = np.partition(np.concatenate((best[who], found), 1), b - a, axis=1)[:, -k:]
            worst = best[who].min(1)
            kth[who] = np.where(worst > _NONE, np.maximum(kth[who], worst // n), kth[who])
    query, place = np.nonzero(best > _NONE)
    row_of = np.argsort(tree["tied"])
    return query, row_of[n - 1 - best[query, place] % n], best[query, place] // n


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, from_percent: int = 50,
                   to_percent: int = 95, key: str = "vec_id", vector: str = "embedding", label: str = "label", scale: float = 256.0,
                   shard_rows: int = SHARD_ROWS, block_rows: int = BLOCK_ROWS, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score well below the positive.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).  Scores are inner products of
    the vectors with each component x as floor(scale * x).  An anchor's positives are its ``positives`` best other
    rows of the same label; a negative scores between ``from_percent`` and ``to_percent`` percent of the
    positive, so that near copies and easy cases stay out.  Equal scores go to the smaller key.

    Rows with a null key, label or vector, or a null or non-finite component take no part; shorter vectors continue
    with zeros.  Repeated keys are different rows.  Anchors without positives or negatives give no
    rows, like an empty table.  Components so large that scores would be inexact raise an error.
    """
    usable_rows = rows.where(usable(vector) & F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.monotonically_increasing_id().alias("id"), F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"), scaled(vector, scale).alias("v"))
    every = stored(usable_rows, "labelled-vectors")
    width = checked_width(every)

    def columns(part: pa.Table) -> tuple:
        return *(part[c].to_numpy() for c in ("id", "key", "label")), matrix(part["v"].chunk(0), width)

    shards = make_shards(every.select("id", "key", "label", "v"), shard_rows, lambda part: pack_tree(*columns(part), leaf_rows), "packed-trees")
    anchors = every.where("is_anchor").select("id", "key", "label", "v")

    def whole_range(part):
        ids, keys, labels, vectors = columns(part)
        none = np.full(len(ids), np.inf)
        return {"ids": ids, "keys": keys, "labels": labels, "vectors": vectors, "of": np.arange(len(ids)), "least": -none, "most": none}

    def find_positives(tree, block):
        query, row, score = search_tree(tree, block, positives, True)
        return block["ids"][query], tree["ids"][row], tree["keys"][row], score

    best = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("score"), "positive", "positive_row"))
    found = search_all(shards, make_blocks(anchors, block_rows, whole_range, "anchors"), find_positives,
                       "id long, positive_row long, positive long, score long").withColumn("place", best).where(F.col("place") <= positives)

    def below_positives(part):
        ids, keys, labels, vectors = columns(part)
        sizes = np.diff(part["found"].chunk(0).offsets.to_numpy())
        each = part["found"].chunk(0).flatten()
        positive, score = (each.field(c).to_numpy() for c in ("positive", "score"))
        return {"ids": ids, "keys": keys, "labels": labels, "vectors": vectors, "of": np.repeat(np.arange(len(ids)), sizes),
                "place": each.field("place").to_numpy(), "positive": positive, "score": score,
                "least": -(-from_percent * score // 100), "most": to_percent * score // 100}

    def find_negatives(tree, block):
        query, row, score = search_tree(tree, block, negatives, False)
        of = block["of"][query]
        return (block["ids"][of], block["place"][query], block["keys"][of], block["positive"][query], block["score"][query],
                tree["ids"][row], tree["keys"][row], score)

    windows = found.groupBy("id").agg(F.collect_list(F.struct("place", "positive", "score")).alias("found"))
    blocks = make_blocks(stored(anchors.join(windows, "id"), "positives"), block_rows, below_positives, "score-windows")
    below = search_all(shards, blocks, find_negatives, "id long, place int, anchor_id long, positive_id long, positive_score long, "
                       "negative_row long, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("id", "place").orderBy(F.desc("negative_score"), "negative_id", "negative_row"))
    return below.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
