import brute
import corpus_pipeline
from boxline.llm import toxicity
from boxline.llm.common import read


def test_stages_keep_columns_and_take_effect(spark, odd):
    docs, kept = read(spark, odd, "documents"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, odd)
        docs.write.parquet(path := f"{spark.sparkContext.getCheckpointDir()}/{name.replace(' ', '-')}")
        docs = spark.read.parquet(path)
        kept[name] = docs.select("doc_id", "text").collect()
        assert set(columns) <= set(docs.columns) and (name == "sharding" or docs.columns == columns)
    sizes = [len(rows) for rows in kept.values()]
    assert sizes[0] > sizes[1] > sizes[2] > 0 and sizes[3] == sizes[4]
    prints = [brute.simhash(r.text) for r in kept["near duplicates"]]
    assert brute.components(prints, lambda a, b: (a ^ b).bit_count() <= 4) == list(range(len(prints)))
    items = [tuple(r) for r in read(spark, odd, "benchmark").select("item_id", "text").collect()]
    assert not any(x[1] for x in brute.contamination([r.text for r in kept["benchmark decontamination"]], items))
    assert {r.doc_id for r in kept["source mix"]} <= {r.doc_id for r in kept["benchmark decontamination"]}


def test_empty_tables(spark, odd):
    docs = read(spark, odd, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0


def test_toxicity_stage_keeps_all_documents_it_cannot_judge(spark, odd):
    """Without usable labels, or with those of one class, nothing tells toxic documents from others."""
    docs, labels = read(spark, odd, "documents"), read(spark, odd, "labels")
    for known in (labels.limit(0), labels.where("toxic = 1"), labels.where("toxic = 0"), labels.selectExpr("doc_id", "null toxic")):
        assert toxicity.drop_toxic(docs, toxicity.fit(docs, known)).count() == docs.count()
