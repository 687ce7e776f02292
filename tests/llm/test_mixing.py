import re
import struct
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from boxline.llm import mixing, queries


def level_targets(sizes, weights=(5, 2, 1), most=3):
    """Share by weight; cap and share the excess again until none is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, free = {}, sum(sizes.values()), set(names)
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > most * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= over
    return target


@pytest.mark.parametrize("folder", ["odd", "tiny"])
def test_targets_and_taken_words(spark, request, folder):
    data = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{data}/documents.parquet").collect()
    size, rows = Counter(), queries.source_mix(spark, data).collect()
    for d in docs:
        size[d.source] += len(re.findall(r"[^\x20\x09-\x0D]+", d.text or ""))
    want = level_targets(size)
    assert Counter((r.doc_id, r["size"]) for r in rows) == \
        Counter((d.doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", d.text or ""))) for d in docs)
    assert all(0 <= r.taken <= 3 * r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source_size, round(r.target, 3)] += r.taken
        target[r.source_size, round(r.target, 3)] = r.target
    assert sorted(target) == sorted({(size[s], round(want[s], 3)) for s in size})
    for key, t in target.items():
        assert abs(taken[key] - t) <= 200 + 0.01 * t
    assert sorted(map(str, rows)) == sorted(map(str, queries.source_mix(spark, data).collect()))


def spark_hash(*values):
    """Signed 64-bit hash of texts and integers, each seeded with that of the values before; nulls change nothing."""
    h = 42
    for v in values:
        if v is not None:
            content = v.encode() if isinstance(v, str) else struct.pack("<i" if isinstance(v, Small) else "<q", v)
            h = xxhash.xxh64_intdigest(content, h)
    return h - (h >> 63 << 64)


class Small(int):
    """A 32-bit integer."""


def plain_permutation(place, size, *keys):
    bits = size.bit_length() - 1
    mask = (1 << bits) - 1
    for n in range(1, mixing.PERMUTATION_ROUNDS + 1):
        key = spark_hash(*keys, Small(n))
        if place <= mask:
            place = ((place ^ key) & mask) * mixing.MULTIPLIER & mask
            place ^= place >> (bits // 2 + 1)
        place = (place + size - mask - 1) % size
    return place


def plain_mix(docs, block_words=64):
    """Words taken of each (doc_id, size), slot by slot."""
    streams, out = defaultdict(list), []
    for d in docs:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", d.text or ""))
        streams[d.source].append((spark_hash(d.text, d.source, d.doc_id), n, d.doc_id))
    targets = level_targets({s: sum(n for _, n, _ in rows) for s, rows in streams.items()})
    for number, source in enumerate(sorted(streams, key=lambda s: (s is None, (s or "").encode()))):
        rows = sorted(streams[source], key=lambda r: (r[0] % mixing.STRETCHES, r[0]))
        words = sum(n for _, n, _ in rows)
        blocks, times = -(-words // block_words), Counter()
        for k in range(min(round(targets[source] * blocks / words), 3 * blocks) if words else 0):
            times[plain_permutation(k % blocks, blocks, Small(number), k // blocks)] += 1
        start = 0
        for _, n, doc_id in rows:
            out.append((doc_id, n, sum(times[w // block_words] for w in range(start, start + n))))
            start += n
    return Counter(out)


def test_taken_words_equal_a_plain_mix(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").collect()
    assert Counter((r.doc_id, r["size"], r.taken) for r in queries.source_mix(spark, odd).collect()) == plain_mix(docs)


@pytest.mark.parametrize("size", [1, 2, 3, 64, 1000, 4097])
def test_permutations_reach_every_place(spark, size):
    moved = mixing.permuted(F.col("id"), F.lit(size), F.lit(size.bit_length() - 1), F.lit(1))
    places = spark.range(size).select(moved.alias("p")).collect()
    assert sorted(r.p for r in places) == list(range(size))
    if size > 64:  # neighbours part, and few places keep their number
        assert sum(abs(a.p - b.p) < size / 100 for a, b in zip(places, places[1:])) < size / 20


def test_capped_sources_share_the_excess(spark):
    sizes = {"a": 10, "b": 1000, "c": 5, "d": 0, None: 3000, "é": 70}
    frame = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(frame).collect()}
    want = level_targets(sizes)
    assert got.keys() == want.keys() and all(abs(got[s] - want[s]) < 1e-6 for s in want)


def test_slots_visit_every_block_before_any_comes_again(spark):
    sources = spark.createDataFrame([(0, 640, 1280.0, 10), (1, 6400, 3200.0, 100), (2, 0, 0.0, 0)],
                                    "number int, source_size long, target double, blocks long")
    slots = mixing.draw_slots(sources, 8, 3)
    times = {(r.number, r.block): r["count"] for r in slots.groupBy("number", "block").count().collect()}
    first = [times.get((0, b), 0) for b in range(10)]
    assert sum(first) in range(17, 24) and max(first) - min(first) <= 1
    assert sum(times.get((1, b), 0) for b in range(100)) in range(47, 54) and set(times.values()) <= {1, 2, 3}


def test_blocks_hold_the_words_in_order(spark):
    docs = spark.createDataFrame([("s", " ".join(f"w{i}-{j}" for j in range(30))) for i in range(6)] + [(None, None)],
                                 "source string, text string")
    blocks = mixing.mixed_blocks(docs, block_words=8, shards=2).collect()
    assert len(blocks) in range(21, 25)
    for b in blocks:
        places = [tuple(map(int, w[1:].split("-"))) for w in b.text.split()]
        assert len(places) <= 8 and b.source == "s"
        assert all(q == (p[0], p[1] + 1) or (p[1], q[1]) == (29, 0) for p, q in zip(places, places[1:]))


def test_mixed_documents_keep_columns_and_proportions(spark):
    rows = [(i, "one two three four five", s, "r") for i in range(400) for s in ("a", "b")] + [(None, None, None, "r")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row string")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    got = {r.source: r["count"] for r in mixed.groupBy("source").agg(F.count("*").alias("count")).collect()}
    assert abs(got["a"] - 800 * 5 / 7) < 40 and abs(got["b"] - 800 * 2 / 7) < 40 and None not in got
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
