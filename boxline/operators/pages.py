"""Crawl bookkeeping over landed pages: links, frontier, page store and crawl health."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.html import anchor_hrefs, landed, last_segment, page_title
from ..functions.selectors import anchor_hrefs_within

# Host that site-relative links are resolved against.
SITE = "https://archive.hoopstats.test"

# Page kinds the crawler stores, and the store folder each goes to.
STORE_KIND = {"schedule": "standings", "boxscore": "scores"}

# Where season index pages list their monthly schedule pages.
MONTHS_SELECTOR = "#content .filter"


def landed_pages(pages: DataFrame) -> DataFrame:
    """Fetches that returned a page: status 200 and non-empty HTML."""
    return pages.where(landed())


def page_links(pages: DataFrame) -> DataFrame:
    """One row per anchor with an href of every landed page: (page_id, url, kind, position, href)."""
    return landed_pages(pages).select(
        "page_id", "url", "kind", F.posexplode(anchor_hrefs(F.col("html"))).alias("position", "href"))


def is_boxscore_link(href: str = "href"):
    """Links the crawler follows from schedule pages: they contain 'boxscore' and '.html'."""
    return F.col(href).contains("boxscore") & F.col(href).contains(".html")


def schedule_links(pages: DataFrame, seasons: Iterable[int] | None = None) -> DataFrame:
    """Box score links of landed schedule pages: (page_url, url, key).

    With ``seasons``, only schedule pages whose file name contains one of
    the season years are read.
    """
    sched = landed_pages(pages).where(F.col("kind") == "schedule")
    if seasons is not None:
        name = last_segment(F.col("url"))
        cond = F.lit(False)
        for s in seasons:
            cond = cond | name.contains(str(s))
        sched = sched.where(cond)
    links = page_links(sched).where(is_boxscore_link())
    url = F.concat(F.lit(SITE), F.col("href"))
    return links.select(F.col("url").alias("page_url"), url.alias("url"), last_segment(url).alias("key"))


def index_links(pages: DataFrame) -> DataFrame:
    """Schedule pages listed on landed season index pages: (page_url, url, key).

    Only links inside the elements that list the months count, not menus or footers.
    """
    index = landed_pages(pages).where(F.col("kind") == "season_index")
    links = index.select(F.col("url").alias("page_url"), F.explode(anchor_hrefs_within(F.col("html"), MONTHS_SELECTOR)).alias("href"))
    url = F.concat(F.lit(SITE), F.col("href"))
    return links.select("page_url", url.alias("url"), last_segment(url).alias("key"))


def stored_keys(store: DataFrame, pages: DataFrame, kind: str = "boxscore") -> DataFrame:
    """Keys of one kind of page that need no fetch: in the page store, empty files included, or landed."""
    in_store = store.where(F.col("kind") == STORE_KIND[kind]).select(F.col("file_name").alias("key"))
    fetched = landed_pages(pages).where(F.col("kind") == kind).select(last_segment(F.col("url")).alias("key"))
    return in_store.unionByName(fetched)


def frontier(links: DataFrame, done: DataFrame) -> DataFrame:
    """One URL (the smallest) per key that is not yet fetched.

    Links collapse to one row per key first (a partial aggregate), then the
    fetched keys are removed with an anti-join.
    """
    per_key = links.groupBy("key").agg(F.min("url").alias("url"))
    return per_key.join(done, "key", "left_anti").select("key", "url")


def key_collisions(links: DataFrame) -> DataFrame:
    """Keys reached by two or more distinct URLs, with the sorted URL list."""
    g = links.select("key", "url").distinct().groupBy("key").agg(
        F.sort_array(F.collect_list("url")).alias("urls"))
    return g.select("key", F.size("urls").cast("int").alias("n_urls"), "urls").where(
        F.col("n_urls") >= 2)


def link_counts(links: DataFrame) -> DataFrame:
    """Distinct box score URLs with their key and the number of schedule pages linking them."""
    return links.groupBy("url").agg(
        F.first("key").alias("key"), F.count_distinct("page_url").alias("n_pages")) \
        .select("url", "key", "n_pages")


def store_kind():
    """The store's kind of a page, null for pages that are not stored."""
    return F.create_map(*[F.lit(x) for kv in STORE_KIND.items() for x in kv])[F.col("kind")]


def first_landed_by_url(pages: DataFrame) -> DataFrame:
    """Earliest landed copy (then the smallest page id) of every schedule and box score URL, without HTML."""
    rows = landed_pages(pages).select("url", store_kind().alias("kind"), "page_id", "fetched_at",
                                      F.octet_length("html").cast("long").alias("n_bytes")).where(F.col("kind").isNotNull())
    first = rows.groupBy("url").agg(F.min_by(
        F.struct("kind", "page_id", "fetched_at", "n_bytes"), F.struct("fetched_at", "page_id")).alias("b"))
    return first.select("url", "b.*")


def store_candidates(pages: DataFrame) -> DataFrame:
    """Landed schedule and box score pages as page-store entries, one per (kind, file_name).

    Among pages sharing an entry the smallest URL wins, then the earliest
    fetch, then the smallest page id.  Only the byte length of the HTML
    travels through the shuffle.
    """
    rows = landed_pages(pages).select(
        store_kind().alias("kind"), last_segment(F.col("url")).alias("file_name"),
        "url", "page_id", "fetched_at", F.octet_length("html").cast("long").alias("n_bytes")) \
        .where(F.col("kind").isNotNull())
    best = rows.groupBy("kind", "file_name").agg(F.min_by(
        F.struct("url", "page_id", "n_bytes"),
        F.struct("url", "fetched_at", "page_id")).alias("b"))
    return best.select("kind", "file_name", "b.url", "b.page_id", "b.n_bytes")


def new_store_entries(pages: DataFrame, stored: DataFrame) -> DataFrame:
    """Store candidates whose (kind, file_name) is not in ``stored`` (empty files included)."""
    return store_candidates(pages).join(
        stored.select("kind", "file_name"), ["kind", "file_name"], "left_anti")


def with_html(entries: DataFrame, pages: DataFrame, key: Sequence[str] = ("kind", "file_name")) -> DataFrame:
    """Store entries, one per ``key``, with the HTML of the page that was chosen for each."""
    html = landed_pages(pages).select("page_id", "url", "html", F.octet_length("html").cast("long").alias("n_bytes"))
    return entries.join(html, ["page_id", "url", "n_bytes"]).dropDuplicates(list(key))


def failure_report(pages: DataFrame) -> DataFrame:
    """Per kind: attempts, failed attempts, distinct URLs and URLs that never landed."""
    per_url = pages.groupBy("kind", "url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(~landed()).alias("failed"),
        F.max(landed().cast("int")).alias("ok"))
    return per_url.groupBy("kind").agg(
        F.sum("attempts").alias("n_attempts"),
        F.sum("failed").alias("n_failed"),
        F.count(F.lit(1)).alias("n_urls"),
        F.count_if(F.col("ok") == 0).alias("n_urls_never_landed"))


def titles(pages: DataFrame) -> DataFrame:
    """Title of every landed page."""
    return landed_pages(pages).select("page_id", "url", page_title(F.col("html")).alias("title"))


def league_of(path: str = "href", prefix: str = "/boxscores/"):
    """Path segment after ``prefix``, or null when the path does not contain it."""
    c = F.col(path)
    after = F.substring_index(c, prefix, -1)
    return F.when(c.contains(prefix), F.substring_index(after, "/", 1))


def reconcile_with_log(pages: DataFrame, log_urls: DataFrame) -> DataFrame:
    """Per league: linked box score pages, how many the game log loaded, how many it lacks."""
    sched = landed_pages(pages).where(F.col("kind") == "schedule")
    href = F.col("href")
    links = page_links(sched).where(
        href.startswith("/boxscores/") & href.endswith(".html") & ~href.startswith("/boxscores/pbp/")) \
        .select(F.concat(F.lit(SITE), href).alias("url"), league_of().alias("league")).distinct()
    loaded = log_urls.select(F.col("source_url").alias("url")).distinct()
    tagged = links.join(loaded.withColumn("_loaded", F.lit(1)), "url", "left")
    g = tagged.groupBy("league").agg(F.count(F.lit(1)).alias("n_linked"),
                                     F.count("_loaded").alias("n_loaded"))
    return g.withColumn("n_missing", F.col("n_linked") - F.col("n_loaded"))
