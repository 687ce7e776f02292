"""Inputs that once gave wrong answers or failed."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from boxline.functions.html import anchor_hrefs
from boxline.functions.seasons import seasons_between
from boxline.jobs import models, pages
from boxline.operators import games, players, standings
from boxline.sources import store, tables


def test_season_range(spark, tiny):
    labels = spark.range(1).select(seasons_between(2000, 2002).alias("s")).collect()
    assert [r.s for r in labels] == ["1999-00", "2000-01", "2001-02"]
    with pytest.raises(ValueError):
        seasons_between(2002, 2000)
    assert models.fit_award_model_for_years(spark, tiny, 2010, 2014).stages


def test_backtest_fitted_on_early_seasons_keeps_its_rows(spark, tiny):
    every = models.baseline_game_backtest(spark, tiny).count()
    early = models.baseline_game_backtest(spark, tiny, fit_before=2010).select("prediction").collect()
    assert len(early) == every and {r.prediction for r in early} == {0, 1}


def test_two_teams_that_only_met_each_other_rate_half_their_margin(spark):
    clean = spark.createDataFrame([("L", 2020, "a", "b", 110.0, 100.0), ("L", 2020, "b", "a", 100.0, 110.0)],
                                  "league string, season int, team string, team_opp string, pts double, pts_opp double")
    got = {r.team: r.rating for r in standings.adjusted_ratings(clean).collect()}
    assert got == pytest.approx({"a": 5.0, "b": -5.0})


@pytest.mark.parametrize("html,links", [
    ("<script-x>y</script-x><a href='/h'>", ["/h"]), ("<style-guide><a href=/h>", ["/h"]),
    ('<a x="1"href="/h">', ["/h"]), ("<a x='href=/no'y=2 href=/h>", ["/h"]), ("<script>'<a href=/no>'</script>", []),
    ('<a title="a href=/no">', [])])
def test_links(spark, html, links):
    row = spark.createDataFrame([(html,)], "html string").select(anchor_hrefs(F.col("html")).alias("links")).first()
    assert [x for x in row.links if x is not None] == links


def test_arrival_lag_counts_from_midnight_utc(spark):
    rows = spark.sql("SELECT 'L' league, 2020 season, date'2020-01-01' date, timestamp'2020-01-08 23:00:00Z' loaded_at")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert games.arrival_lag(rows).first().max_lag_days == 7
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_career_without_games(spark):
    basic = spark.sql("SELECT 1L PLAYER_ID, 'L' LEAGUE_ID, 'n' PLAYER_NAME, '2019-20' SEASON, 0L GP, 1.0D PTS")
    assert players.career_summary(basic).first().career_pts is None


def test_pages_are_stored_whole_and_once(spark, tiny, scratch):
    crawl, log = tables.read_table(spark, tiny, "fetched_pages"), tables.read_table(spark, tiny, "page_store")
    first = pages.ingest_pages(spark, crawl, log, f"{scratch}/store").count()
    kept = pages.stored_pages(spark, f"{scratch}/store")
    fetched = {(r.page_id, r.url): r.html for r in crawl.collect()}
    assert first and all(r.html == fetched[r.page_id, r.url] and len(r.html.encode()) == r.n_bytes for r in kept.collect())
    assert pages.ingest_pages(spark, crawl, log, f"{scratch}/store").count() == kept.count() == first


def test_fingerprint_notices_a_file_replaced_in_place(spark, scratch):
    path = f"{scratch}/t.parquet"
    prints = []
    for value in (1, 2):
        spark.range(value, value + 1).toPandas().to_parquet(path)
        os.utime(path, (value * 1000, value * 1000))
        prints += [store.input_fingerprint(spark.read.parquet(path)) for _ in range(2)]
    assert prints[0] == prints[1] != prints[2] == prints[3]


def test_csv_columns_are_found_by_name(spark, scratch):
    with open(f"{scratch}/w.csv", "w") as f:
        f.write("WINNER,LEAGUE_ID,SEASON\nAda,L1,2019-20\n")
    row = tables.read_csv_table(spark, f"{scratch}/w.csv", "award_winners").first()
    assert (row.SEASON, row.LEAGUE_ID, row.WINNER) == ("2019-20", "L1", "Ada")
    with pytest.raises(ValueError, match="GP"):
        tables.read_csv_table(spark, f"{scratch}/w.csv", "player_season_basic")
