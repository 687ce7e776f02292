import zlib

from boxline.llm import queries, shards


def test_shards_are_balanced_whole_and_gapless(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    got = queries.balanced_shards(spark, odd).collect()
    data = [(d.doc_id, (d.text or "").encode()) for d in docs]
    assert sorted(((r.doc_id, r.size, r.text_crc32) for r in got), key=str) == \
        sorted(((i, len(b) + 16, zlib.crc32(b)) for i, b in data), key=str)
    rows = {s: [r for r in got if r.shard == s] for s in range(40)}
    largest, total = max(r.size for r in got), sum(r.size for r in got)
    for members in rows.values():
        assert sorted(r.slot for r in members) == list(range(len(members)))
        assert abs(sum(r.size for r in members) - total / 40) <= largest


def test_written_shards_hold_the_rows_in_order(spark, scratch):
    docs = spark.createDataFrame([(i, "x" * (i % 7), i, "old") for i in range(50)] + [(None, None, 1, "old")] * 2,
                                 "doc_id long, text string, part int, Slot string")
    cut = shards.shard_documents(docs, 4)
    assert sorted(cut.columns) == ["doc_id", "part", "shard", "size", "slot", "text"]
    shards.write_shards(cut, f"{scratch}/out")
    back = spark.read.parquet(f"{scratch}/out")
    assert sorted(map(str, back.select(*cut.columns).collect())) == sorted(map(str, cut.collect()))
    assert shards.shard_documents(docs.limit(0), 4).collect() == []
    assert [(r.shard, r.slot) for r in shards.shard_documents(docs.limit(1), 1).collect()] == [(0, 0)]
