"""Physical-plan properties the jobs are designed for."""

import contextlib
import io
import re

from boxline.jobs import games, pages, players


def _plan(df) -> str:
    """The formatted physical plan, as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_clean_log_drops_copies_before_the_shuffle(spark, tiny):
    plan = _plan(games.team_season_standings(spark, tiny))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_matchups_scan_the_log_once_without_a_self_join(spark, tiny):
    plan = _plan(games.matchup_features(spark, tiny))
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.M)) == 1
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan
    read = re.findall(r"ReadSchema: struct<([^\n]*)>", plan)[0]
    assert "source_url" not in read and "fg_pct" not in read


def test_frontier_pushes_page_filters_into_the_scan(spark, tiny):
    plan = _plan(pages.crawl_frontier(spark, tiny))
    assert "EqualTo(status,200)" in plan


def test_top_k_is_limited_per_partition(spark, tiny):
    plan = _plan(players.season_efficiency_leaders(spark, tiny))
    assert "WindowGroupLimit" in plan


def test_player_scans_read_only_needed_columns(spark, tiny):
    plan = _plan(players.player_points_percentile(spark, tiny))
    for read in re.findall(r"ReadSchema: struct<([^\n]*)>", plan):
        assert "FANTASY_PTS" not in read and "NICKNAME" not in read
