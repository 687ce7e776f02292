"""Streaming page-store ingest: store each landed page once per storage key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators.pages import new_store_entries, with_html
from ..sources.schemas import FETCHED_PAGES
from .common import commit_batch, read_committed, read_stream, run_available

STORED = StructType([StructField("kind", StringType()), StructField("file_name", StringType()),
                     StructField("url", StringType()), StructField("n_bytes", LongType())])
STORED_PAGE = StructType([*STORED.fields, StructField("html", StringType())])


def ingest_page_stream(spark: SparkSession, source: str, page_store: DataFrame, workspace: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Append landed schedule and box score pages to the store as they arrive, once per key.

    Keys in the page store log, or stored by an earlier micro-batch, are
    skipped; empty and failed fetches are never stored.
    """
    sink = f"{workspace}/sink"
    log = page_store.select("kind", "file_name")

    def process(batch: DataFrame, batch_id: int) -> None:
        def write(folder):
            earlier = read_committed(spark, sink, STORED).select("kind", "file_name")
            new = new_store_entries(batch, log.unionByName(earlier))
            with_html(new, batch).select(*STORED_PAGE.fieldNames()).write.parquet(folder)
        commit_batch(spark, sink, batch_id, write)

    stream = read_stream(spark, source, FETCHED_PAGES, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(process), f"{workspace}/checkpoint")
    return read_committed(spark, sink, STORED)


