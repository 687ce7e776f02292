"""Prefix trie over conversations: shared openings, and the tokens that sharing them saves.

A node is a distinct sequence of first turns, known by a chained digest.  Nodes that many
conversations share are few: they make the top of the trie.  Below it hang many small subtrees,
which are dealt over tasks.  A task enumerates its digests, gives each a slot by a minimal perfect hash, scatters
counts into flat arrays over the slots and adds them up from the deepest level to the top.
"""

from __future__ import annotations

import hashlib
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

#: Rows of subtrees that share one slot table; a larger subtree has a table of its own.
TABLE_ROWS = 1 << 18
#: Size of the parts in which long lists of ids travel to their digest, in rows.
LIST_ROWS = 1 << 16
_ROOT = (0, 0)
_NODE = "a long, b long, pa long, pb long, depth long, conv long, n long, words long"
_SUMS = "up_conv long, leaves long, saved long, children long"


class SlotTable:
    """Minimal perfect hash: distinct 128-bit keys to slots 0 to n - 1, built and checked in passes.

    Each pass hashes the keys still without a slot; those alone at their place take it, the
    others go on to the next pass.
    """

    def __init__(self, keys: np.ndarray):
        self.passes, taken = [], 0
        while len(keys):
            places = self._place(keys, len(self.passes), 2 * len(keys))
            alone = np.bincount(places, minlength=2 * len(keys)) == 1
            slots = np.where(alone, taken + alone.cumsum() - 1, -1)
            taken += int(alone.sum())
            self.passes.append(slots)
            keys = keys[~alone[places]]
        self.size = taken

    @staticmethod
    def _place(keys: np.ndarray, number: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0].view(np.uint64) + np.uint64(number)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29)) ^ keys[:, 1].view(np.uint64)) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; a key that isn't in the table gets some slot or -1."""
        out, rest = np.full(len(keys), -1), np.arange(len(keys))
        for number, slots in enumerate(self.passes):
            found = slots[self._place(keys[rest], number, len(slots))]
            out[rest] = found
            rest = rest[found < 0]
        return out


def accumulate(keys: np.ndarray, parents: np.ndarray, depth: np.ndarray, conv: np.ndarray, n: np.ndarray, words: np.ndarray,
               leaves: np.ndarray, saved: np.ndarray, children: np.ndarray) -> dict[str, np.ndarray]:
    """Nodes of one or more subtrees from rows that hold a node's key, its parent's, and parts of its counts.

    ``leaves``, ``saved`` and ``children`` are what subtrees elsewhere add to a node.
    """
    table = SlotTable(np.unique(keys, axis=0))
    slot, size = table.slots(keys), table.size
    key = np.zeros((size, 2), np.int64)
    key[slot] = keys
    if (key[slot] != keys).any():
        raise RuntimeError("two digests share a slot")
    parent, level, length = np.zeros((size, 2), np.int64), np.zeros(size, np.int64), np.zeros(size, np.int64)
    parent[slot], level[slot], length[slot] = parents, depth, words
    first = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(first, slot, conv)
    members, below, total, child = (np.zeros(size, np.int64) for _ in range(4))
    for array, part in ((members, n), (below, leaves), (total, saved), (child, children)):
        np.add.at(array, slot, part)
    up = table.slots(parent)
    up[(level == 0) | (key[up] != parent).any(1)] = -1  # the parent is in another table
    inside = up >= 0
    np.add.at(child, up[inside], 1)
    below += child == 0
    total += (members - 1) * length
    order = np.argsort(-level, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(level[order])) + 1):
        at = at[inside[at]]
        np.add.at(below, up[at], below[at])
        np.add.at(total, up[at], total[at])
    return {"a": key[:, 0], "b": key[:, 1], "pa": parent[:, 0], "pb": parent[:, 1], "depth": level, "conv": first, "n": members,
            "words": length, "up_conv": np.where(inside, first[up], -1), "leaves": below, "saved": total, "children": child,
            "top": ~inside}


def _subtrees(rows: DataFrame) -> DataFrame:
    """``accumulate`` over rows that are sorted by ``root``, the subtree they belong to, within partitions."""
    schema = f"{_NODE}, {_SUMS}, top boolean"

    def add_up(batches):
        def result(parts):
            t = pa.Table.from_batches(parts)
            c = {name: t[name].to_numpy() for name in t.column_names}
            made = accumulate(np.column_stack((c["a"], c["b"])), np.column_stack((c["pa"], c["pb"])),
                              *(c[x] for x in ("depth", "conv", "n", "words", "leaves", "saved", "children")))
            # A subtree's top has its parent's first conversation from its rows.
            if made["top"].any():
                known = dict(zip(zip(c["a"].tolist(), c["b"].tolist()), c["up_conv"].tolist()))
                for at in np.flatnonzero(made["top"]):
                    made["up_conv"][at] = known[int(made["a"][at]), int(made["b"][at])]
            return pa.RecordBatch.from_pydict(made)

        held, size = [], 0
        for batch in batches:
            roots = np.column_stack((batch["ra"].to_numpy(), batch["rb"].to_numpy()))
            if held:
                last = np.array([[held[-1][c][-1].as_py() for c in ("ra", "rb")]])
                borders = np.flatnonzero((roots != np.concatenate((last, roots[:-1]))).any(1))
            else:
                borders = np.flatnonzero((roots[1:] != roots[:-1]).any(1)) + 1
            start = 0
            for border in borders.tolist():
                if size + border - start >= TABLE_ROWS:
                    yield result([*held, batch.slice(start, border - start)])
                    held, size, start = [], 0, border
            if start < batch.num_rows:
                held.append(batch.slice(start))
                size += batch.num_rows - start
        if held:
            yield result(held)

    return rows.mapInArrow(add_up, schema)


def _prefixes(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Every conversation's prefixes, the empty one included: node and parent as digests, and ``last`` for the whole."""
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    said = turns.select(
        "conv", "order", F.md5(F.concat(F.md5(empty("role").cast("binary")), empty("text")).cast("binary")).alias("said"),
        F.size(F.regexp_extract_all(empty("text"), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))).cast("long").alias("words"))
    starts = ids.select("conv", F.lit(None).cast(turns.schema["order"].dataType).alias("order"), F.lit(None).cast("string").alias("said"),
                        F.lit(0).cast("long").alias("words"))
    place = Window.partitionBy("conv").orderBy(F.col("said").isNotNull(), "order", "said")
    rows = starts.unionByName(said).select("conv", (F.row_number().over(place) - 1).cast("long").alias("depth"), "said", "words",
                                           F.lead("conv").over(place).isNull().alias("last"))

    def chain(batches):
        node = bytes(16)
        for batch in batches:
            nodes, parents = [], []
            for depth, said in zip(batch["depth"].to_pylist(), batch["said"].to_pylist()):
                parents.append(node if depth else bytes(16))
                node = hashlib.blake2b(node + said.encode(), digest_size=16).digest() if depth else bytes(16)
                nodes.append(node)
            (a, b), (pa_, pb) = (np.frombuffer(b"".join(x), "<i8").reshape(-1, 2).T for x in (nodes, parents))
            yield pa.RecordBatch.from_arrays([*(pa.array(np.ascontiguousarray(x)) for x in (a, b, pa_, pb)),
                                              batch["depth"], batch["conv"], batch["words"], batch["last"]],
                                             ["a", "b", "pa", "pb", "depth", "conv", "words", "last"])

    return rows.mapInArrow(chain, "a long, b long, pa long, pb long, depth long, conv long, words long, last boolean")


def list_digests(rows: DataFrame, group: list[str], value: str) -> DataFrame:
    """SHA-256 of each group's ``value`` column as decimals in ascending order, comma-joined: ``ends_sha256``.

    Ids are sorted by range, so a group may spread over many tasks; they send text in long parts, which
    the group's own task takes in one after the other.
    """
    ordered = rows.select(*group, F.col(value).alias("value")).repartitionByRange(*group, "value").sortWithinPartitions(*group, "value")
    placed = ordered.withColumn("part", F.floor(F.monotonically_increasing_id() / LIST_ROWS))
    parts = placed.groupBy(*group, "part").agg(F.array_join(F.sort_array(F.collect_list("value")), ",").alias("list"))
    parts = parts.repartition(*group).sortWithinPartitions(*group, "part")
    schema = ", ".join([f"{c} long" for c in group] + ["ends_sha256 string"])

    def digest(batches):
        current, state = None, None
        for batch in batches:
            for *key, text in zip(*(batch[c].to_pylist() for c in group), batch["list"].to_pylist()):
                if key != current:
                    if current is not None:
                        yield pa.RecordBatch.from_pylist([dict(zip(group, current), ends_sha256=state.hexdigest())])
                    current, state = key, hashlib.sha256(text.encode())
                else:
                    state.update(b"," + text.encode())
        if current is not None:
            yield pa.RecordBatch.from_pylist([dict(zip(group, current), ends_sha256=state.hexdigest())])

    return parts.mapInArrow(digest, schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv: str = "conv_id", order: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """Nodes of the trie of all conversations' openings.

    A node is a distinct sequence of (role, text) from the first turn on; the root is the empty one.  Returned for
    each, by the smallest id among the conversations that start with it: conv_id, depth, parent_conv_id (null at the
    root), n_convs, n_children, n_leaves (childless nodes in its subtree, itself included), saved_tokens (words of
    its subtree's turns that need no second reading when shared) and ends_sha256 (digest of the ids
    of conversations that end there, so that two tries can be compared).

    ``conversations`` may list more ids, for conversations without turns.  Turns come in the
    order of ``order``, nulls first; equal places are ordered by a digest of role and text.  Repeated rows are
    repeated turns, null roles and texts are empty, rows without an id are left out, other columns play no part.
    Without conversations there are no nodes.
    """
    turns = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("long").alias("conv"), F.col(order).alias("order"), F.col(role).alias("role"), F.col(text).alias("text"))
    ids = turns.select("conv")
    if conversations is not None:
        ids = ids.unionByName(conversations.where(F.col(conv).isNotNull()).select(F.col(conv).cast("long").alias("conv")))
    prefixes = stored(_prefixes(turns, ids.distinct()), "prefixes")
    node = ["a", "b"]

    # With limit = sqrt(rows), fewer than sqrt(rows) nodes are shared by more conversations than the limit, and no
    # subtree below them has more than that.
    limit = isqrt(prefixes.count())
    shared = prefixes.groupBy(*node).agg(
        F.first("pa").alias("pa"), F.first("pb").alias("pb"), F.first("depth").alias("depth"), F.min("conv").alias("conv"),
        F.count(F.lit(1)).alias("n"), F.first("words").alias("words"))
    shared = stored(shared.where((F.col("n") > limit) | (F.col("depth") == 0)), "shared-prefixes")

    path = Window.partitionBy("conv").orderBy("depth")
    flagged = prefixes.join(F.broadcast(shared.select(*node, F.col("conv").alias("first"))), node, "left")
    own = F.when(F.col("first").isNull(), F.struct("a", "b"))
    below = flagged.select(*prefixes.columns, "first", F.first(own, ignorenulls=True).over(path).alias("root"),
                           F.coalesce(F.lag("first").over(path), F.lit(-1)).alias("up_conv")).where(F.col("first").isNull())
    none = [F.lit(0).cast("long").alias(c) for c in ("leaves", "saved", "children")]
    below = below.select("a", "b", "pa", "pb", "depth", "conv", F.lit(1).cast("long").alias("n"), "words", "up_conv", *none,
                         F.col("root.a").alias("ra"), F.col("root.b").alias("rb"))
    below = stored(_subtrees(below.repartition("ra", "rb").sortWithinPartitions("ra", "rb")), "subtrees")

    hanging = below.where("top").groupBy(F.col("pa").alias("a"), F.col("pb").alias("b")).agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"), F.count(F.lit(1)).alias("children"))
    top = shared.join(hanging, node, "left").fillna(0, ["leaves", "saved", "children"]).select(
        "a", "b", "pa", "pb", "depth", "conv", "n", "words", F.lit(-1).cast("long").alias("up_conv"), "leaves", "saved", "children",
        F.lit(0).cast("long").alias("ra"), F.lit(0).cast("long").alias("rb"))
    nodes = below.unionByName(_subtrees(top.repartition("ra", "rb")))
    ends = list_digests(prefixes.where("last"), node, "conv")
    return nodes.join(ends, node, "left").select(
        F.col("conv").alias("conv_id"), "depth", F.when(F.col("depth") > 0, F.col("up_conv")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
