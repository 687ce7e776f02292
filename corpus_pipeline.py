"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, data_dir) and works on all documents the stage before kept;
``run`` writes every stage's result to the shared folder and reads it back for the next.

In every stage a null text counts as an empty one, repeated rows are documents of their own, an empty
table gives an empty one, and further columns pass through, whatever their names.
"""

from __future__ import annotations

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

import boxline
from boxline.llm import decontaminate, mixing, neardup, shards, toxicity
from boxline.llm.common import fold_of, read, stored

# Ship the package's functions to Python workers by value, so tasks run even
# where the package is not installed next to the workers.
cloudpickle.register_pickle_by_value(boxline)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject; all of them if the labels lack a class to learn from."""
    labels = read(spark, data_dir, "labels").where(fold_of("doc_id", 5) != 0)
    return toxicity.drop_toxic(docs, toxicity.fit(read(spark, data_dir, "documents"), labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates; documents without words are duplicates of each other."""
    return neardup.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark; without benchmark items, all of them."""
    return decontaminate.drop_contaminated(docs, read(spark, data_dir, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources come near their target weights."""
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their size, and their shard and slot among 40 shards of near equal bytes."""
    return shards.shard_documents(docs, 40)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"stage-{name.replace(' ', '-')}")
    return docs
