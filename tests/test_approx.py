"""Approximate jobs against exact answers."""

import numpy as np
import pandas as pd

from boxline.jobs import approx, pages


def test_distinct_players_error_bounds(spark, sf001):
    got = approx.approx_distinct_players(spark, sf001).toPandas()
    raw = pd.read_parquet(f"{sf001}/player_season_basic.parquet")
    per_season = raw.groupby(["LEAGUE_ID", "SEASON"]).agg(exact=("PLAYER_ID", "nunique"),
                                                         n=("PLAYER_ID", "size")).reset_index()
    per_league = raw.groupby("LEAGUE_ID").agg(exact=("PLAYER_ID", "nunique"),
                                              n=("PLAYER_ID", "size")).reset_index()
    per_league["SEASON"] = None
    exact = pd.concat([per_season, per_league])
    m = got.merge(exact, on=["LEAGUE_ID", "SEASON"], how="outer")
    assert len(m) == len(got) == len(exact)
    assert (m.n_rows == m.n).all()
    small = m.exact < 100
    assert (m[small].approx_players == m[small].exact).all()
    rel = (m.approx_players - m.exact).abs() / m.exact
    assert (rel <= 0.05).mean() >= 0.95


def test_points_quantile_ranks(spark, sf001):
    from boxline.jobs.games import clean_game_log
    got = approx.approx_points_quantiles(spark, sf001).toPandas()
    pts = clean_game_log(spark, sf001).select("league", "season", "pts").toPandas()
    for row in got.itertuples():
        values = np.sort(pts[(pts.league == row.league) & (pts.season == row.season)].pts.dropna())
        n = len(values)
        assert row.n_rows == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_frequent_links_are_exact(spark, sf001):
    links = pages.extract_page_links(spark, sf001).toPandas()
    counts = links.href.value_counts()
    n = len(links)
    expected = counts[counts >= 0.01 * n]
    got = approx.approx_frequent_links(spark, sf001).toPandas().set_index("href").est_count
    assert got.sort_index().to_dict() == expected.sort_index().to_dict()


def test_frontier_size(spark, sf001):
    front = pages.crawl_frontier(spark, sf001).toPandas()
    front["league"] = front.url.map(lambda u: u.split("/boxscores/", 1)[1].split("/", 1)[0]
                                    if "/boxscores/" in u else None)
    exact = front.groupby("league", dropna=False).key.nunique()
    got = approx.approx_frontier_size(spark, sf001).toPandas().set_index("league").approx_pending
    for league, n in exact.items():
        assert abs(got[league] - n) <= 0.05 * n
