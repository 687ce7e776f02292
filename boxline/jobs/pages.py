"""Jobs over crawled pages and the page store log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ..functions.selectors import select_inner_html
from ..operators import pages as W
from ..session import workspace_dir
from ..sources.store import dataset_tag, read_or_empty
from ..sources.tables import read_table

# Seasons the season-restricted frontier covers when none are given.
DEFAULT_FRONTIER_SEASONS = [2019, 2020, 2021, 2022]

STORE_ENTRY = StructType([
    StructField("kind", StringType()), StructField("file_name", StringType()),
    StructField("url", StringType()), StructField("page_id", LongType()),
    StructField("n_bytes", LongType())])
STORED_PAGE = StructType([*STORE_ENTRY.fields, StructField("html", StringType())])
ARCHIVED_PAGE = StructType([
    StructField("url", StringType()), StructField("kind", StringType()), StructField("page_id", LongType()),
    StructField("fetched_at", TimestampType()), StructField("n_bytes", LongType()), StructField("html", StringType())])


def _pages(spark, data_dir):
    return read_table(spark, data_dir, "fetched_pages")


def extract_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every anchor href of every landed page, in document order, duplicates kept."""
    return W.page_links(_pages(spark, data_dir)).select(
        "page_id", F.col("position").cast("int"), "href")


def boxscore_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box score links of schedule pages with absolute URL, storage key and linking pages."""
    return W.link_counts(W.schedule_links(_pages(spark, data_dir)))


def _frontier(spark, data_dir, seasons=None):
    pages = _pages(spark, data_dir)
    done = W.stored_keys(read_table(spark, data_dir, "page_store"), pages)
    return W.frontier(W.schedule_links(pages, seasons), done)


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box score URLs still to fetch, one per storage key."""
    return _frontier(spark, data_dir)


def crawl_frontier_for_seasons(spark: SparkSession, data_dir: str,
                               seasons=tuple(DEFAULT_FRONTIER_SEASONS)) -> DataFrame:
    """Frontier from the schedule pages of the requested seasons only."""
    return _frontier(spark, data_dir, list(seasons))


def schedule_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly schedule pages still to fetch: listed on season index pages, neither stored nor landed."""
    pages = _pages(spark, data_dir)
    return W.frontier(W.index_links(pages), W.stored_keys(read_table(spark, data_dir, "page_store"), pages, "schedule"))


def pages_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the crawler fetches next, on both levels: (kind, key, url).

    Schedule pages come from season index pages, box scores from the schedule pages that landed;
    box scores of a schedule page that is listed here appear once it has landed.
    """
    of_kind = lambda kind, rows: rows.select(F.lit(kind).alias("kind"), "key", "url")
    return of_kind("schedule", schedule_frontier(spark, data_dir)).unionByName(of_kind("boxscore", crawl_frontier(spark, data_dir)))


def page_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage keys shared by different box score URLs."""
    return W.key_collisions(W.schedule_links(_pages(spark, data_dir)))


def page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title of every landed page."""
    return W.titles(_pages(spark, data_dir))


def fetch_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts, failures and never-landed URLs per page kind."""
    return W.failure_report(_pages(spark, data_dir))


def crawl_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box score pages linked from schedules but missing from the game log, per league."""
    log = read_table(spark, data_dir, "team_game_log").select("source_url")
    return W.reconcile_with_log(_pages(spark, data_dir), log)


# Selector whose content the crawler keeps from each kind of page.
CONTENT_SELECTORS = {"season_index": W.MONTHS_SELECTOR, "schedule": "#all_schedule",
                     "boxscore": "#content"}


def select_page_content(spark: SparkSession, data_dir: str, selectors=None) -> DataFrame:
    """Inner HTML of the first element matching each page kind's CSS selector, per landed page."""
    chosen = selectors or CONTENT_SELECTORS
    mapping = F.create_map(*[F.lit(x) for kv in chosen.items() for x in kv])
    pages = W.landed_pages(_pages(spark, data_dir)).withColumn("selector", mapping[F.col("kind")]) \
        .where(F.col("selector").isNotNull())
    return pages.select("page_id", "url", "kind", "selector",
                        select_inner_html(F.col("html"), F.col("selector")).alias("content"))


def ingest_pages(spark: SparkSession, pages: DataFrame, page_store: DataFrame,
                 store_path: str) -> DataFrame:
    """Append newly landed pages to the store table at ``store_path``, once per key.

    Keys already in the page store log, or already appended by an earlier
    run, are skipped, so a rerun (or a rerun after a stop) adds nothing
    twice.  Returns everything this store table holds.
    """
    added = read_or_empty(spark, store_path, STORE_ENTRY)
    seen = page_store.select("kind", "file_name").unionByName(added.select("kind", "file_name"))
    new = W.with_html(W.new_store_entries(pages, seen), pages).select(*STORED_PAGE.fieldNames())
    new.write.mode("append").partitionBy("kind").parquet(store_path)
    return spark.read.schema(STORE_ENTRY).parquet(store_path).select(*STORE_ENTRY.fieldNames())


def stored_pages(spark: SparkSession, store_path: str) -> DataFrame:
    """Entries of a store table with their pages' HTML."""
    return read_or_empty(spark, store_path, STORED_PAGE)


def ingest_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store newly landed schedule and box score pages in the shared page store table."""
    path = workspace_dir(spark, "page_store", dataset_tag(data_dir))
    return ingest_pages(spark, _pages(spark, data_dir), read_table(spark, data_dir, "page_store"), path)


def archive_pages(spark: SparkSession, pages: DataFrame, store_path: str) -> DataFrame:
    """Append pages whose URL the table at ``store_path`` lacks; returns all it holds, with HTML.

    The key is the whole URL, so pages that share a file name are all kept, and a page
    that is fetched again never replaces the stored one.
    """
    stored = read_or_empty(spark, store_path, ARCHIVED_PAGE)
    new = W.first_landed_by_url(pages).join(stored.select("url"), "url", "left_anti")
    W.with_html(new, pages, ["url"]).select(*ARCHIVED_PAGE.fieldNames()).write.mode("append").parquet(store_path)
    return spark.read.schema(ARCHIVED_PAGE).parquet(store_path)


def archive_pages_by_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full HTML of every landed schedule and box score page, stored once per URL."""
    return archive_pages(spark, _pages(spark, data_dir), workspace_dir(spark, "page_archive", dataset_tag(data_dir)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what some of the jobs above return.

LANDED_CONDITION = "status = 200 AND html IS NOT NULL AND html <> ''"

FETCH_FAILURE_REPORT_SQL = f"""
SELECT kind, count(*) AS n_attempts,
       count(*) FILTER (WHERE NOT coalesce({LANDED_CONDITION}, false)) AS n_failed,
       count(DISTINCT url) AS n_urls,
       count(DISTINCT url) - count(DISTINCT url) FILTER (WHERE coalesce({LANDED_CONDITION}, false))
         AS n_urls_never_landed
FROM fetched_pages GROUP BY kind
"""

PAGE_TITLES_SQL = f"""
SELECT page_id, url,
       CASE WHEN regexp_matches(html, '(?is)<title(?:\\s[^>]*)?>(.*?)</title>')
            THEN regexp_extract(html, '(?is)<title(?:\\s[^>]*)?>(.*?)</title>', 1) END AS title
FROM fetched_pages WHERE {LANDED_CONDITION}
"""

ARCHIVE_PAGES_BY_URL_SQL = f"""
SELECT url, CASE kind WHEN 'schedule' THEN 'standings' ELSE 'scores' END AS kind, page_id, fetched_at,
       CAST(strlen(html) AS BIGINT) AS n_bytes, html
FROM fetched_pages WHERE {LANDED_CONDITION} AND kind IN ('schedule', 'boxscore')
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, page_id) = 1
"""
