"""Link extraction, frontier and page-store ingest (HTML below is made up for the tests)."""

import datetime
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import functions as F

from boxline.functions.html import anchor_hrefs, page_title
from boxline.functions.selectors import anchor_hrefs_within, first_inner_html
from boxline.jobs import pages as jobs
from boxline.operators import pages as W


def _hrefs(spark, html):
    return spark.createDataFrame([(html,)], "html string").select(anchor_hrefs(F.col("html"))).first()[0]


def test_anchor_rules(spark):
    html = ("<A HREF='/one.html'>1</A><a>no link</a><a href=/two.html?x=1&amp;y=2 class=x>2</a>"
            "<!-- <a href='/hidden.html'> --><script>var s = \"<a href='/js.html'>\";</script>"
            "<style>a[href='/css']{}</style><a title='a > b' href=\"/three.html\">3</a>"
            "<a data-href='/no' href=''>empty</a><abbr href='/not-anchor'>x</abbr>"
            "<a href=\"/q&quot;&lt;&gt;&#39;&amp;lt;\">e</a><p>unclosed <b>bold")
    assert _hrefs(spark, html) == ["/one.html", "/two.html?x=1&y=2", "/three.html", "",
                                   "/q\"<>'&lt;"]


def test_unterminated_comment_hides_the_rest(spark):
    assert _hrefs(spark, "<a href=/a>a</a><!-- <a href=/b>") == ["/a"]


class _Parser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.out = []

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            for k, v in attrs:
                if k == "href":
                    if v is not None:
                        self.out.append(v)
                    break


def _tokenizer_hrefs(html):
    p = _Parser()
    p.feed(html)
    p.close()
    return [v.replace("&lt;", "<").replace("&gt;", ">").replace("&quot;", '"')
            .replace("&#39;", "'").replace("&amp;", "&") for v in p.out]


def test_links_match_a_tokenizer_on_landed_pages(spark, odd):
    pages = spark.read.parquet(f"{odd}/fetched_pages.parquet")
    got = jobs.extract_page_links(spark, odd).toPandas()
    src = pages.where("status = 200 AND html IS NOT NULL AND html <> ''").select("page_id", "html").toPandas()
    expected = [(pid, i, h) for pid, html in zip(src.page_id, src.html)
                for i, h in enumerate(_tokenizer_hrefs(html))]
    assert sorted(map(tuple, got.itertuples(index=False))) == sorted(expected)


def test_boxscore_filter(spark):
    df = spark.createDataFrame([("/boxscores/1.html",), ("/boxscores/",), ("/teams/a.html",), (None,)],
                               "href string")
    assert [r[0] for r in df.where(W.is_boxscore_link()).collect()] == ["/boxscores/1.html"]


def test_title(spark):
    df = spark.createDataFrame([("<TITLE lang=en> A &amp; B </title>",), ("<title>x",), ("<titles>y</title>",)],
                               "html string")
    assert [r[0] for r in df.select(page_title(F.col("html"))).collect()] == [" A &amp; B ", None, None]


def _brute_frontier(pages: pd.DataFrame, store: pd.DataFrame, seasons=None):
    landed = pages[(pages.status == 200) & pages.html.notna() & (pages.html != "")]
    sched = landed[landed.kind == "schedule"]
    if seasons:
        sched = sched[sched.url.map(lambda u: any(str(s) in u.rsplit("/", 1)[-1] for s in seasons))]
    links = {}
    for html in sched.html:
        for h in _tokenizer_hrefs(html):
            if "boxscore" in h and ".html" in h:
                url = W.SITE + h
                key = url.rsplit("/", 1)[-1]
                links[key] = min(links.get(key, url), url)
    done = set(store[store.kind == "scores"].file_name)
    done |= {u.rsplit("/", 1)[-1] for u in landed[landed.kind == "boxscore"].url}
    return sorted((k, u) for k, u in links.items() if k not in done)


def test_frontier_matches_brute_force(spark, odd):
    pages = pd.read_parquet(f"{odd}/fetched_pages.parquet")
    store = pd.read_parquet(f"{odd}/page_store.parquet")
    got = sorted(map(tuple, jobs.crawl_frontier(spark, odd).toPandas().itertuples(index=False)))
    assert got == _brute_frontier(pages, store)
    got = sorted(map(tuple, jobs.crawl_frontier_for_seasons(spark, odd, [2021]).toPandas()
                     .itertuples(index=False)))
    assert got == _brute_frontier(pages, store, [2021])


def test_ingest_twice_adds_nothing(spark, odd, scratch):
    pages = spark.read.parquet(f"{odd}/fetched_pages.parquet")
    store = spark.read.parquet(f"{odd}/page_store.parquet")
    first = jobs.ingest_pages(spark, pages, store, f"{scratch}/store").count()
    second = jobs.ingest_pages(spark, pages, store, f"{scratch}/store")
    rows = second.collect()
    assert len(rows) == first > 0
    assert len({(r["kind"], r["file_name"]) for r in rows}) == len(rows)
    assert all(r["n_bytes"] > 0 for r in rows)
    stored = {(r["kind"], r["file_name"]) for r in store.collect()}
    assert not stored & {(r["kind"], r["file_name"]) for r in rows}


def test_selector_inner_html():
    html = ('<div id="content"><p>x<div class="filter a"><a href=1>A</a><p>open</div></div>'
            '<div id="all_schedule"><table></table></div>')
    assert first_inner_html(html, "#content .filter") == '<a href=1>A</a><p>open'
    assert first_inner_html(html, "#all_schedule") == "<table></table>"
    assert first_inner_html(html, "#missing") is None


def test_archive_keeps_pages_by_whole_url_and_never_replaces_them(spark, scratch):
    day = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    later = day + datetime.timedelta(days=1)
    rows = [(1, "/x/a.html", "boxscore", later, 200, "<p>late</p>"), (2, "/x/a.html", "boxscore", day, 200, "<p>é</p>\r\n "),
            (3, "/y/a.html", "schedule", day, 200, "other"), (4, "/y/a.html?x=1", "schedule", day, 404, "gone"),
            (5, "/z", "season_index", day, 200, "index")]  # made-up pages
    pages = spark.createDataFrame(rows, "page_id long, url string, kind string, fetched_at timestamp, status int, html string")
    expected = [("/x/a.html", "scores", 2, 12, "<p>é</p>\r\n "), ("/y/a.html", "standings", 3, 5, "other")]
    for batch in (pages, pages, pages.withColumn("html", F.lit("new"))):
        got = jobs.archive_pages(spark, batch, f"{scratch}/archive").orderBy("url").collect()
        assert [(r.url, r.kind, r.page_id, r.n_bytes, r.html) for r in got] == expected


class _MonthLinks(HTMLParser):
    """Anchors inside class ``filter`` inside id ``content``, by counting open elements."""

    def __init__(self):
        super().__init__(convert_charrefs=False)
        self.open, self.out = [], []

    def handle_starttag(self, tag, attrs):
        values = dict(reversed(attrs))
        marks = [m for _, m in self.open]
        if tag == "a" and "filter" in marks[marks.index("content"):] if "content" in marks else False:
            self.out += [values["href"]] if values.get("href") is not None else []
        if tag not in ("br", "img", "meta", "link"):
            self.open.append((tag, "content" if values.get("id") == "content" else
                              "filter" if "filter" in (values.get("class") or "").split() else None))

    def handle_endtag(self, tag):
        tags = [t for t, _ in self.open]
        if tag in tags:
            del self.open[len(tags) - 1 - tags[::-1].index(tag):]


def test_links_inside_selected_elements(spark):
    html = ("<a href=/menu>m</a><div class=filter><a href=/outside></a></div><DIV ID='content'><a href=/direct></a>"
            "<div class=\"big filter\"><A HREF='/one?a=1&amp;b=2'>1</A><a name=x>no link</a><br/><!-- <a href=/hidden> --></div>"
            "<p class='filter'/><a href=/two/>2</a></p><script>'<a href=/js>'</script><div class=filtered><a href=/other></a></div>"
            "<ul class='filter'><li><a href=\"/three\">3</a><li><a href=/four>4</div><a href=/after></a>")
    found = spark.createDataFrame([(html,), ("",), (None,)], "html string").select(anchor_hrefs_within(F.col("html"), "#content .filter"))
    assert [r[0] for r in found.collect()] == [["/one?a=1&b=2", "/two/", "/three", "/four"], [], []]


def test_schedule_frontier_matches_plain_python(spark, data_root):
    some = 0
    for folder in ("odd", "sf0.01"):
        data = f"{data_root}/{folder}"
        pages = spark.read.parquet(f"{data}/fetched_pages.parquet").toPandas()
        store = spark.read.parquet(f"{data}/page_store.parquet").toPandas()
        landed = pages[(pages.status == 200) & pages.html.notna() & (pages.html != "")]
        done = set(store[store.kind == "standings"].file_name) | {u.split("/")[-1] for u in landed[landed.kind == "schedule"].url}
        want = {}
        for html in landed[landed.kind == "season_index"].html:
            parser = _MonthLinks()
            parser.feed(html)
            parser.close()
            for href in parser.out:
                url = W.SITE + href.replace("&lt;", "<").replace("&gt;", ">").replace("&quot;", '"').replace("&#39;", "'").replace("&amp;", "&")
                key = url.split("/")[-1]
                if key not in done:
                    want[key] = min(url, want.get(key, url))
        assert dict(map(tuple, jobs.schedule_frontier(spark, data).collect())) == want
        both = jobs.pages_to_fetch(spark, data).groupBy("kind").count().collect()
        assert {r.kind: r["count"] for r in both}.get("schedule", 0) == len(want)
        some += len(want)
    assert some > 0


def test_selectors_do_not_gather_thousands_of_pages_in_a_worker(spark):
    """Arrow batches hold up to 10,000 rows, here whole pages; without Arrow a worker gets a hundred at a time."""
    from boxline.functions.selectors import anchor_hrefs_within, select_inner_html
    pages = spark.createDataFrame([("<p id=a><a href=x>y</a></p>", "#a"), (None, "#a")], "html string, selector string")
    found = pages.select(select_inner_html(F.col("html"), F.col("selector")).alias("inner"), anchor_hrefs_within(F.col("html"), "#a").alias("hrefs"))
    assert [r.inner for r in found.collect()] == ["<a href=x>y</a>", None]
    assert "ArrowEvalPython" not in found._jdf.queryExecution().executedPlan().toString()
