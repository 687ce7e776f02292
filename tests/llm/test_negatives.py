import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxline.llm import negatives


def plain_negatives(rows, every, positives=5, negatives=3, scale=256):
    """All scores of all pairs, sorted."""
    rows = [(i, label, [math.floor(scale * x) for x in v]) for i, v, label in rows
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for n, (anchor, label, v) in enumerate(rows):
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other) for m, (i, other, w) in enumerate(rows) if m != n)
        for minus, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [s for s in scored if s[2] != label and -50 * minus <= -100 * s[0] <= -95 * minus][:negatives]
            out += [(anchor, positive, rank + 1, s[1], -minus, -s[0]) for rank, s in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_all_negatives_are_exact(spark, request, folder):
    table = spark.read.parquet(f"{request.getfixturevalue(folder)}/embeddings.parquet").select("vec_id", "embedding", "label")
    rows = [(r[0], r[1], r[2] if r[2] is None else (r[2] + (r[0] % 7 == 0)) % 4) for r in table.collect()]
    mixed = spark.createDataFrame(rows, table.schema)
    got = negatives.hard_negatives(mixed, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, 50) != []


def test_ties_small_trees_and_many_blocks(spark):
    draw = random.Random(2)
    rows = [(i % 70, [draw.choice([0.5, 1.0, -0.25, 0.0]) for _ in range(4)], draw.choice([1, 2, None])) for i in range(150)]
    rows += [(i, [1.0, 1.0, 1.0, 1.0], i % 2) for i in range(100, 150)]
    rows += [(None, [1.0] * 4, 1), (5, None, 1), (10, [float("nan")] * 4, 1), (10, [1.0], 1), (20, [], 2), (7, [None, 1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<float>, label int").selectExpr("*", "1 id", "2 v", "3 score")
    got = negatives.hard_negatives(table, F.col("vec_id") % 5 == 0, shard_rows=40, block_rows=7, leaf_rows=3)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, 5) != []
    for few in (table.limit(0), table.where("vec_id = 5"), table.where("label = 1")):
        assert negatives.hard_negatives(few, F.col("vec_id") % 5 == 0).collect() == []
    with pytest.raises(ValueError, match="exact"):
        negatives.hard_negatives(table, F.col("vec_id") % 5 == 0, scale=1e9)


def test_boxes_hold_their_rows():
    vectors = np.random.default_rng(1).integers(-50, 50, (1000, 6)).astype(float)
    tree = negatives.pack_tree(np.arange(1000), np.arange(1000), np.zeros(1000), vectors, 10, 4)
    for n, (a, b) in enumerate(tree["children"]):
        low, high = (tree["vectors"], tree["vectors"]) if n < tree["leaves"] else (tree["low"], tree["high"])
        assert (tree["low"][n] == low[a:b].min(0)).all() and (tree["high"][n] == high[a:b].max(0)).all()
    assert sorted(tree["ids"]) == list(range(1000))
