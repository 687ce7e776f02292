import math

import pytest
from pyspark.sql import functions as F

from boxline.llm import queries, topk


def plain_search(rows, k, every):
    """All scores of all other rows, sorted."""
    rows = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for n, (q, v) in enumerate(rows):
        if q is not None and q % every == 0:
            scored = [(-sum(a * b for a, b in zip(v, w)), math.inf if i is None else i) for m, (i, w) in enumerate(rows) if m != n]
            out += [(q, r + 1, None if i == math.inf else i, -s) for r, (s, i) in enumerate(sorted(scored)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_all_neighbours_are_exact(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = [tuple(r) for r in spark.read.parquet(f"{data}/embeddings.parquet").select("vec_id", "embedding").collect()]
    got = [tuple(r) for r in queries.nearest_vectors(spark, data).collect()]
    assert sorted(got, key=str) == plain_search(rows, 20, 20)


def test_ties_small_trees_and_many_blocks(spark):
    vectors = [(i % 40, [float(i % 3), 1.0, -0.5 * (i % 2)]) for i in range(90)]
    vectors += [(None, [1.0, 1.0, 0.0]), (5, None), (10, [float("nan")] * 3), (10, [1.0]), (20, []), (7, [None, 1.0, 1.0])]
    rows = spark.createDataFrame(vectors, "vec_id int, embedding array<float>")
    got = topk.top_k(rows, F.col("vec_id") % 5 == 0, 7, query_block=4, shard_rows=16, leaf_rows=3)
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_search(vectors, 7, 5)
    assert topk.top_k(rows.limit(0), F.col("vec_id") % 5 == 0).collect() == []
    assert topk.top_k(rows.limit(1), F.col("vec_id") % 5 == 0).collect() == []
    with pytest.raises(ValueError, match="exact"):
        topk.top_k(rows, F.col("vec_id") % 5 == 0, scale=1e9)
