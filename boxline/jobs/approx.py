"""Approximate monitoring jobs: distinct players, scoring quantiles, frontier size, hot links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import approx as A
from ..operators import pages as W
from . import games, pages
from ..sources.tables import read_table


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct players per league-season and per league (sketches merged across seasons)."""
    basic = read_table(spark, data_dir, "player_season_basic").select("LEAGUE_ID", "SEASON", "PLAYER_ID")
    return A.distinct_with_rollup(basic, ["LEAGUE_ID", "SEASON"], ["LEAGUE_ID"], "PLAYER_ID",
                                  "approx_players")


def approx_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of team points per game for each league and season."""
    clean = games.clean_game_log(spark, data_dir).select("league", "season", "pts")
    return A.quantiles(clean, ["league", "season"], "pts", [0.5, 0.9], ["p50", "p90"])


def approx_frontier_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct box score keys still to fetch, per league code in the link path."""
    pending = pages.crawl_frontier(spark, data_dir).withColumn("league", W.league_of("url"))
    return A.approx_distinct(pending, ["league"], "key", "approx_pending")


def approx_frequent_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link targets that make up at least one percent of all anchors on landed pages."""
    links = W.page_links(read_table(spark, data_dir, "fetched_pages")).select("href")
    return A.frequent_items(links, "href", 0.01).select("href", "est_count")
