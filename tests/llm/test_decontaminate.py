import brute
from boxline.llm import decontaminate, queries


def test_every_document_matches_a_plain_search(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    items = [tuple(r) for r in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect()]
    want = [(d.doc_id, *found) for d, found in zip(docs, brute.contamination([d.text for d in docs], items))]
    got = [tuple(r)[:5] for r in queries.benchmark_contamination(spark, odd).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert any(r[2] for r in got)


DOCS = ["a b c d e f", "x a b c d", "a b", "", None, "a b x c d e", "f e d c b a", "q Q-q", "a b c a b c d", "c d e f g h i"]
ITEMS = [(1, "A b C d"), (10, "q"), (2, "b, c. d"), (None, "e f"), (3, None), (4, "..."), (1, "x a b c d e")]


def test_short_items_gaps_and_blocks(spark):
    """Items below the window length, an item without an id, and every split of items and documents."""
    docs = spark.createDataFrame(list(enumerate(DOCS)), "doc_id long, text string")
    bench = spark.createDataFrame(ITEMS, "item_id long, text string")
    want = [(i, *w[:3]) for i, w in enumerate(brute.contamination(DOCS, ITEMS, window=4))]
    for block_words, segment_bytes in ((10**6, 10**6), (3, 10**6), (5, 8)):
        got = decontaminate.contamination(docs, bench, window=4, block_words=block_words, segment_bytes=segment_bytes)
        assert sorted((r.doc_id, r.n_words, r.n_hit, len(r["items"])) for r in got.collect()) == want


def test_near_matches_allow_shifted_words(spark):
    bench = spark.createDataFrame([(1, "alpha beta gamma delta")], "item_id long, text string")
    texts = ["alpha beta gamma delta", "alpha new beta gamma delta", "beta alpha gamma delta", "alpha beta",
             "gamma delta", "alpha 1 2 3 4 beta gamma delta"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    got = decontaminate.contamination(docs, bench, window=4, slop=2).orderBy("doc_id").collect()
    assert [r.near_items for r in got] == [["1"], ["1"], ["1"], [], [], []]
    assert [r.n_hit for r in got] == [4, 0, 0, 0, 0, 0]


def test_contaminated_documents_go(spark):
    bench = spark.createDataFrame(ITEMS[:1], "item_id long, text string")
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(DOCS)], "doc_id long, text string, text_hash string")
    left = decontaminate.drop_contaminated(docs, bench, window=4)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [2, 3, 4, 5, 6, 7, 9]
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == len(DOCS)
    assert decontaminate.contamination(docs.limit(0), bench).count() == 0
