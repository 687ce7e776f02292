import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from boxline.llm import graph, neardup, queries


def test_groups_match_all_pairs(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    prints = [brute.simhash(d.text) for d in docs]
    root = brute.components(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    ids = defaultdict(list)
    for d, r in zip(docs, root):
        if d.doc_id is not None:
            ids[r].append(d.doc_id)
    want = [(d.doc_id, f"{p:016x}", min(ids[r], default=None)) for d, p, r in zip(docs, prints, root)]
    got = [tuple(r) for r in queries.simhash_groups(spark, odd).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def _flip(value, bits):
    for b in bits:
        value ^= 1 << b
    return value


@pytest.mark.parametrize("blocks,cell_part", [(None, 4096), (5, 7), (6, 16), (9, 4096)])
def test_links_up_to_the_bit_limit_are_all_found(spark, blocks, cell_part):
    """Chains, dense clusters and near misses around random fingerprints, also with cells cut into tiles."""
    rng, prints = random.Random(1), set()
    for n in range(40):
        at = rng.getrandbits(64)
        prints.add(at)
        for _ in range(n % 20):
            at = _flip(at if n % 2 else rng.choice(sorted(prints)), rng.sample(range(64), rng.choice([1, 3, 4, 4, 5])))
            prints.add(at)
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    root = brute.components(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    fps = spark.createDataFrame([(p,) for p in signed], "fp long")
    got = {r.node: r.component for r in neardup.fingerprint_components(fps, 4, blocks, cell_part).collect()}
    groups = defaultdict(set)
    for p, r in zip(signed, root):
        groups[r].add(p)
    assert {p: min(groups[r]) for p, r in zip(signed, root)} == {p: got.get(p, p) for p in signed}


def test_manhattan_distance_never_exceeds_differing_bits(spark):
    rng = np.random.default_rng(0)
    a, b = rng.integers(-2**63, 2**63 - 1, (2, 500))
    rows = spark.createDataFrame(list(zip(a.tolist(), b.tolist())), "a long, b long")
    ca, cb = neardup.segment_counts(F.col("a")), neardup.segment_counts(F.col("b"))
    for r in rows.select("a", "b", F.bit_count(ca.bitwiseXOR(cb)).alias("bound"), ca.alias("ca")).collect():
        counts = [[(x >> s & 3).bit_count() for s in range(0, 64, 2)] for x in (r.a % 2**64, r.b % 2**64)]
        assert r.bound == sum(abs(x - y) for x, y in zip(*counts)) <= (r.a % 2**64 ^ r.b % 2**64).bit_count()
    assert neardup._counts(a.view(np.uint64)).view(np.int64).tolist() == [r.ca for r in rows.select(ca.alias("ca")).collect()]


def test_one_document_of_each_group_stays_with_its_columns(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(3, text, "x", 1), (2, text.upper(), "y", 1), (2, text.upper(), "y", 1), (None, text, None, 1),
            (5, "something else entirely is written in this one", None, None), (7, None, "z", 2), (6, "", "z", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, fingerprint int")
    kept = neardup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [rows[1], rows[4], rows[6]]
    assert neardup.drop_near_duplicates(docs.limit(0)).collect() == []


def test_components_of_a_long_chain(spark):
    rng = random.Random(2)
    names = rng.sample(range(1000), 300)
    edges = [(a, b) if rng.random() < 0.5 else (b, a) for a, b in zip(names, names[1:])] + [(5000, 5000), (None, 1)]
    got = graph.connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {(r.node, r.component) for r in got.collect()} == {(n, min(names)) for n in names if n != min(names)}
