"""Exact top-k search by inner product over KD-trees, one per shard of vectors.

A tree halves its vectors at the median of the widest dimension and keeps a tight
box around each node.  No vector in a box can score above the box's bound, so nodes are
visited best first and a search ends at the first bound below the query's kth score.
A first round visits only the best leaf of each shard; the kth score over all shards then
bounds every shard's full search.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored
from .vectors import checked_width, make_blocks, make_shards, matrix, scaled, search_all, usable

SHARD_ROWS, LEAF_ROWS = 8192, 256
#: Queries that travel together.
QUERY_BLOCK = 1024
_NO_KEY = np.iinfo(np.int64).max


def build_tree(keys: np.ndarray, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> dict:
    """A tree's rows in leaf order, and its nodes: (first row, end row, left child or 0) and box.

    The right child follows the left.
    """
    order, nodes, low, high = np.arange(len(ids)), [(0, len(ids), 0)], [], []
    at = 0
    while at < len(nodes):
        a, b, _ = nodes[at]
        part = vectors[order[a:b]]
        low.append(part.min(0))
        high.append(part.max(0))
        if b - a > leaf_rows:
            widest, middle = int((high[-1] - low[-1]).argmax()), (b - a) // 2
            order[a:b] = order[a:b][np.argpartition(part[:, widest], middle)]
            nodes[at] = (a, b, len(nodes))
            nodes += [(a, a + middle, 0), (a + middle, b, 0)]
        at += 1
    return {"ids": ids[order], "keys": keys[order], "vectors": vectors[order], "bounds": np.array(nodes, np.int64),
            "low": np.array(low), "high": np.array(high)}


def search_tree(tree: dict, queries: np.ndarray, query_ids: np.ndarray, k: int, floor: np.ndarray,
                leaves: int | None = None):
    """Best ``k`` of a tree for each query: (query number, tree row, score), none below ``floor``.

    All queries go best first, each from its own frontier of open nodes; in a step those
    at the same node are served together.  ``leaves`` ends a search after so many leaves.
    Equal scores go to the smaller key.
    """
    n, nodes = len(tree["ids"]), tree["bounds"]
    rank = np.empty(n, np.int64)  # ties: place by (key, id)
    rank[np.lexsort((tree["ids"], tree["keys"]))] = np.arange(n)
    plus, minus = np.maximum(queries, 0), np.minimum(queries, 0)
    bound = lambda who, node: plus[who] @ tree["high"][node] + minus[who] @ tree["low"][node]
    frontier = np.full((len(queries), len(nodes)), -np.inf)
    frontier[:, 0] = bound(slice(None), 0)
    # Score and tie order in one number: larger is better.
    best = np.full((len(queries), k), np.iinfo(np.int64).min)
    least, visited = floor.astype(np.float64), np.zeros(len(queries), np.int64)
    active = np.arange(len(queries))
    while len(active):
        node = frontier[active].argmax(1)
        open_ = (frontier[active, node] >= least[active]) & (frontier[active, node] > -np.inf)
        if leaves is not None:
            open_ &= visited[active] < leaves
        active, node = active[open_], node[open_]
        for v in np.unique(node):
            who, (a, b, left) = active[node == v], nodes[v]
            frontier[who, v] = -np.inf
            if left:
                frontier[who, left], frontier[who, left + 1] = bound(who, left), bound(who, left + 1)
                continue
            scores = np.rint(queries[who] @ tree["vectors"][a:b].T).astype(np.int64)
            packed = scores * n + (n - 1 - rank[a:b])
            packed[query_ids[who][:, None] == tree["ids"][a:b]] = np.iinfo(np.int64).min
            every = np.concatenate((best[who], packed), 1)
            best[who] = np.partition(every, every.shape[1] - k, axis=1)[:, -k:]
            worst = best[who].min(1)
            least[who] = np.where(worst > np.iinfo(np.int64).min, np.maximum(least[who], worst // n), least[who])
            visited[who] += 1
    row_of = np.empty(n, np.int64)
    row_of[rank] = np.arange(n)
    query, place = np.nonzero((best > np.iinfo(np.int64).min) & (best // n >= floor[:, None]))
    packed = best[query, place]
    return query, row_of[n - 1 - packed % n], packed // n


def top_k(rows: DataFrame, is_query, k: int = 20, key: str = "vec_id", vector: str = "embedding", scale: float = 64.0,
          query_block: int = QUERY_BLOCK, shard_rows: int = SHARD_ROWS, leaf_rows: int = LEAF_ROWS) -> DataFrame:
    """The ``k`` best other rows for each row where ``is_query`` holds: (query_key, rank, key, score).

    Components are turned into floor(scale * x); a score is the inner product, and components so large that
    it would be inexact raise an error.  Equal scores rank by the smaller key, null keys last.
    Vectors that are null or hold a null or non-finite component take no part; shorter ones continue with
    zeros.  Rows with equal keys are different rows: each is a query of its own and a candidate for the others.

    Blocks of queries travel to every shard's tree, twice: for their best leaf, and with the kth score found.
    """
    every = stored(rows.where(usable(vector)).select(
        F.monotonically_increasing_id().alias("id"), F.coalesce(F.col(key).cast("long"), F.lit(_NO_KEY)).alias("key"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"), scaled(vector, scale).alias("v")), "vectors")
    width = checked_width(every)

    def columns(part):
        return part["key"].to_numpy(), part["id"].to_numpy(), matrix(part["v"].chunk(0), width)

    shards = make_shards(every.select("id", "key", "v"), shard_rows, lambda part: build_tree(*columns(part), leaf_rows), "trees")
    queries = every.where("is_query").select("id", "key", "v")

    def best(queries, leaves, name):
        def task(tree, block):
            keys, ids, vectors, least = block
            query, row, score = search_tree(tree, vectors, ids, k, least, leaves)
            return ids[query], keys[query], tree["ids"][row], tree["keys"][row], score

        blocks = make_blocks(queries, query_block, lambda part: (*columns(part), part["least"].to_numpy()), name)
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key", "id"))
        return search_all(shards, blocks, task, "query long, query_key long, id long, key long, score long") \
            .withColumn("rank", place).where(F.col("rank") <= k)

    none = F.lit(float("-inf"))
    kth = best(queries.withColumn("least", none), 1, "queries").where(F.col("rank") == k).select("query", F.col("score").cast("double").alias("kth"))
    bounded = stored(queries.join(kth, F.col("id") == F.col("query"), "left").select(*queries.columns, F.coalesce("kth", none).alias("least")), "bounds")
    return best(bounded, None, "bounded-queries").select("query_key", "rank", F.when(F.col("key") != _NO_KEY, F.col("key")).alias("key"), "score")
