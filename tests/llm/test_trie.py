import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from boxline.llm import trie


def plain_trie(rows, ids=()):
    """Nodes as defined, from each conversation's list of turns."""
    said = defaultdict(list, {c: [] for c in ids if c is not None})
    for c, turn, role, text in rows:
        if c is not None:
            said[c].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(turns, key=lambda t: t[:2])) for c, turns in said.items()}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    out = []
    for node, convs in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = lambda m: sum(len(x) == len(m) + 1 and x[:len(m)] == m for x in below)
        saved = sum((len(members[m]) - 1) * len(m[-1][1].split()) for m in below if m)
        ends = ",".join(map(str, sorted(c for c in convs if paths[c] == node)))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children(node),
                    sum(not children(m) for m in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


SCHEMA = "conv_id long, turn int, role string, text string"


@pytest.mark.parametrize("table_rows, list_rows", [(1 << 18, 1 << 16), (3, 2)])
def test_trie_equals_a_plain_one(spark, monkeypatch, table_rows, list_rows):
    monkeypatch.setattr(trie, "TABLE_ROWS", table_rows)
    monkeypatch.setattr(trie, "LIST_ROWS", list_rows)
    draw = random.Random(5)  # made-up chat turns
    rows = [(c, t, draw.choice(["user", None]), draw.choice(["hi", "a b", "", None, "x y z"]) if c % 3 else "same words")
            for c in range(60) for t in range(draw.randrange(6))]
    rows += [(c, None, "user", "first") for c in range(50, 60)] + [(None, 1, "user", "lost"), (70, 1, "user", "long " * 9999)]
    ids = [*range(60), 90, 90, None]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 a", "2 conv", "3 depth")
    got = trie.prefix_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    assert sorted(map(tuple, got), key=str) == plain_trie(rows, ids)


def test_repeated_turns_and_empty_tables(spark):
    rows = [(1, 1, "user", "hi"), (1, 1, "user", "hi"), (2, 1, "user", "hi")]  # made up
    assert sorted((tuple(r) for r in trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()), key=str) == plain_trie(rows)
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_slots_are_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(1).integers(-9, 9, (5000, 2)), axis=0)
    table = trie.SlotTable(keys)
    assert sorted(table.slots(keys)) == list(range(len(keys)))
