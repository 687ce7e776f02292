"""Jobs over the per-season player feeds and the award winner list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import players as P
from ..sources.tables import read_table

# Pattern of the player name search when none is given.
DEFAULT_NAME_PATTERN = "ko.?v"


def basic_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic player feed, one row per player-season, NaN as null."""
    return P.clean_feed(read_table(spark, data_dir, "player_season_basic"))


def candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Award candidates of every league-season (see ``operators.players.award_candidates``)."""
    return P.award_candidates(read_table(spark, data_dir, "player_season_basic"),
                              read_table(spark, data_dir, "player_season_advanced"))


def award_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-seasons in both feeds with points + rebounds + assists of at least 30."""
    return candidates(spark, data_dir)


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates of decided league-seasons with the 0/1 winner label, all feature columns."""
    return P.label_candidates(candidates(spark, data_dir),
                              read_table(spark, data_dir, "award_winners"))


def award_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled candidates of decided league-seasons."""
    return training_rows(spark, data_dir).select(
        "LEAGUE_ID", "SEASON", "PLAYER_ID", "PLAYER_NAME", "COUNTING_STATS", "MVP")


def award_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded winners against the feed: name matches in the feed and among candidates."""
    return P.label_audit(basic_feed(spark, data_dir), candidates(spark, data_dir),
                         read_table(spark, data_dir, "award_winners"))


def award_winner_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched winners' season lines and the rank of their counting stats."""
    return P.winner_profiles(basic_feed(spark, data_dir), read_table(spark, data_dir, "award_winners"))


def score_share_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten candidates per league-season by share of total counting stats."""
    shares = P.share_of_total(candidates(spark, data_dir), ["LEAGUE_ID", "SEASON"], "COUNTING_STATS")
    ranked = P.rank_by_share(shares, ["LEAGUE_ID", "SEASON"])
    return ranked.select("LEAGUE_ID", "SEASON", "RANK", "PLAYER_ID", "PLAYER_NAME",
                         "COUNTING_STATS", "PROB")


def player_name_search(spark: SparkSession, data_dir: str,
                       pattern: str | None = DEFAULT_NAME_PATTERN) -> DataFrame:
    """Player-season rows whose name matches a regular expression anywhere, any case."""
    return P.name_search(basic_feed(spark, data_dir), pattern).select(
        "PLAYER_ID", "SEASON", "LEAGUE_ID", "PLAYER_NAME", "GP", "PTS")


def player_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career line per player."""
    return P.career_summary(basic_feed(spark, data_dir)).select(
        "PLAYER_ID", "LEAGUE_ID", "latest_name", "first_season", "last_season", "n_seasons",
        "total_gp", "career_pts")


def player_team_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players who changed team between consecutive seasons played."""
    return P.team_moves(basic_feed(spark, data_dir))


def season_efficiency_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five players per league-season by efficiency."""
    return P.efficiency_leaders(basic_feed(spark, data_dir))


def player_points_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent rank of scoring average within each league-season."""
    return P.points_percentile(basic_feed(spark, data_dir))


def season_player_leaders_by_stat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points, rebounds and assists leader of each league-season."""
    return P.stat_leaders(basic_feed(spark, data_dir))


def feed_join_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basic-feed rows per league-season that do not join the advanced feed, and why."""
    return P.join_loss(basic_feed(spark, data_dir),
                       P.clean_feed(read_table(spark, data_dir, "player_season_advanced")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what several of the jobs above return.

def _feed_cte(name: str, table: str, schema) -> str:
    from pyspark.sql.types import DoubleType
    nan = ", ".join(f"CASE WHEN NOT isfinite({f.name}) THEN NULL ELSE {f.name} END AS {f.name}"
                    for f in schema.fields if isinstance(f.dataType, DoubleType))
    return (f"{name} AS (SELECT * REPLACE ({nan}) FROM {table} "
            "QUALIFY row_number() OVER (PARTITION BY PLAYER_ID, SEASON ORDER BY PLAYER_ID) = 1)")


def _ctes() -> str:
    from ..sources.schemas import PLAYER_SEASON_ADVANCED, PLAYER_SEASON_BASIC
    keys = " AND ".join(f"b.{k} IS NOT DISTINCT FROM a.{k}" for k in P.JOIN_KEYS)
    stats = ", ".join(f"b.{c}" for c in P.CANDIDATE_COLUMNS[:-1] if c not in P.ADVANCED_RATINGS)
    ratings = ", ".join(f"a.{c}" for c in P.ADVANCED_RATINGS)
    return (f"{_feed_cte('basic', 'player_season_basic', PLAYER_SEASON_BASIC)}, "
            f"{_feed_cte('advanced', 'player_season_advanced', PLAYER_SEASON_ADVANCED)}, "
            f"cand AS (SELECT * FROM (SELECT {stats}, {ratings}, b.PTS + b.REB + b.AST AS COUNTING_STATS "
            f"FROM basic b JOIN advanced a ON {keys}) WHERE COUNTING_STATS >= 30), "
            "winners AS (SELECT * FROM award_winners WHERE WINNER IS NOT NULL AND WINNER <> '' "
            "QUALIFY row_number() OVER (PARTITION BY LEAGUE_ID, SEASON ORDER BY WINNER) = 1)")


PLAYER_FEED_CTES = _ctes()

AWARD_CANDIDATES_SQL = f"WITH {PLAYER_FEED_CTES} SELECT * FROM cand"

AWARD_TRAINING_SET_SQL = f"""
WITH {PLAYER_FEED_CTES}
SELECT c.LEAGUE_ID, c.SEASON, c.PLAYER_ID, c.PLAYER_NAME, c.COUNTING_STATS,
       CAST(upper(c.PLAYER_NAME) = upper(w.WINNER) AS INTEGER) AS MVP
FROM cand c JOIN winners w ON w.LEAGUE_ID = c.LEAGUE_ID AND w.SEASON = c.SEASON
"""

AWARD_LABEL_AUDIT_SQL = f"""
WITH {PLAYER_FEED_CTES}
SELECT w.LEAGUE_ID, w.SEASON, w.WINNER,
       (SELECT count(DISTINCT b.PLAYER_ID) FROM basic b WHERE b.LEAGUE_ID = w.LEAGUE_ID
          AND b.SEASON = w.SEASON AND upper(b.PLAYER_NAME) = upper(w.WINNER)) AS feed_matches,
       (SELECT count(DISTINCT c.PLAYER_ID) FROM cand c WHERE c.LEAGUE_ID = w.LEAGUE_ID
          AND c.SEASON = w.SEASON AND upper(c.PLAYER_NAME) = upper(w.WINNER)) AS candidate_matches
FROM winners w
"""

AWARD_WINNER_PROFILES_SQL = f"""
WITH {PLAYER_FEED_CTES}, r AS (
  SELECT *, PTS + REB + AST AS cs,
         rank() OVER (PARTITION BY LEAGUE_ID, SEASON ORDER BY PTS + REB + AST DESC NULLS LAST) AS cs_rank
  FROM basic)
SELECT r.LEAGUE_ID, r.SEASON, r.PLAYER_ID, r.PLAYER_NAME, r.PTS, r.REB, r.AST, r.W_PCT, r.cs,
       CAST(r.cs_rank AS BIGINT) AS cs_rank
FROM r JOIN winners w ON w.LEAGUE_ID = r.LEAGUE_ID AND w.SEASON = r.SEASON
WHERE upper(r.PLAYER_NAME) = upper(w.WINNER)
"""

SCORE_SHARE_RANKING_SQL = f"""
WITH {PLAYER_FEED_CTES}, s AS (
  SELECT *, round_even(100 * COUNTING_STATS / sum(COUNTING_STATS) OVER (PARTITION BY LEAGUE_ID, SEASON)
                       * 1000, 0) / 1000 AS PROB
  FROM cand), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY LEAGUE_ID, SEASON ORDER BY PROB DESC NULLS LAST,
                                    PLAYER_ID) AS INTEGER) AS RANK
  FROM s)
SELECT LEAGUE_ID, SEASON, RANK, PLAYER_ID, PLAYER_NAME, COUNTING_STATS, PROB FROM r WHERE RANK <= 10
"""

PLAYER_NAME_SEARCH_SQL = f"""
WITH {PLAYER_FEED_CTES}
SELECT PLAYER_ID, SEASON, LEAGUE_ID, PLAYER_NAME, GP, PTS FROM basic
WHERE regexp_matches(PLAYER_NAME, '(?i){DEFAULT_NAME_PATTERN}')
"""

PLAYER_CAREER_SUMMARY_SQL = f"""
WITH {PLAYER_FEED_CTES}
SELECT PLAYER_ID, arg_max(LEAGUE_ID, SEASON) AS LEAGUE_ID, arg_max(PLAYER_NAME, SEASON) AS latest_name,
       min(SEASON) AS first_season, max(SEASON) AS last_season, count(*) AS n_seasons,
       CAST(sum(GP) AS BIGINT) AS total_gp, sum(PTS * GP) / sum(GP) AS career_pts
FROM basic GROUP BY PLAYER_ID
"""

PLAYER_TEAM_MOVES_SQL = f"""
WITH {PLAYER_FEED_CTES}, l AS (
  SELECT PLAYER_ID, SEASON, TEAM_ID AS team_id, TEAM_ABBREVIATION AS team,
         lag(SEASON) OVER w AS prev_season, lag(TEAM_ID) OVER w AS prev_team_id,
         lag(TEAM_ABBREVIATION) OVER w AS prev_team
  FROM basic WINDOW w AS (PARTITION BY PLAYER_ID ORDER BY SEASON))
SELECT PLAYER_ID, SEASON, prev_season, prev_team_id, team_id, prev_team, team FROM l
WHERE prev_season IS NOT NULL AND team_id IS DISTINCT FROM prev_team_id
"""

SEASON_EFFICIENCY_LEADERS_SQL = f"""
WITH {PLAYER_FEED_CTES}, e AS (
  SELECT LEAGUE_ID, SEASON, PLAYER_ID, PLAYER_NAME,
         PTS + REB + AST + STL + BLK - (FGA - FGM) - (FTA - FTM) - TOV AS EFF
  FROM basic), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY LEAGUE_ID, SEASON ORDER BY EFF DESC, PLAYER_ID)
                 AS INTEGER) AS rank
  FROM e WHERE EFF IS NOT NULL)
SELECT LEAGUE_ID, SEASON, rank, PLAYER_ID, PLAYER_NAME, EFF FROM r WHERE rank <= 5
"""

PLAYER_POINTS_PERCENTILE_SQL = f"""
WITH {PLAYER_FEED_CTES}, r AS (
  SELECT PLAYER_ID, SEASON, LEAGUE_ID, PTS,
         CASE WHEN count(*) OVER g = 1 THEN 0.0
              ELSE (rank() OVER o - 1) / (count(*) OVER g - 1) END AS pct_rank
  FROM basic WHERE PTS IS NOT NULL
  WINDOW g AS (PARTITION BY LEAGUE_ID, SEASON), o AS (PARTITION BY LEAGUE_ID, SEASON ORDER BY PTS))
SELECT * FROM r
UNION ALL
SELECT PLAYER_ID, SEASON, LEAGUE_ID, PTS, NULL FROM basic WHERE PTS IS NULL
"""

SEASON_PLAYER_LEADERS_BY_STAT_SQL = f"""
WITH {PLAYER_FEED_CTES}, l AS (
  SELECT LEAGUE_ID, SEASON, 'PTS' AS stat, PLAYER_ID, PLAYER_NAME, PTS AS value FROM basic
  UNION ALL SELECT LEAGUE_ID, SEASON, 'REB', PLAYER_ID, PLAYER_NAME, REB FROM basic
  UNION ALL SELECT LEAGUE_ID, SEASON, 'AST', PLAYER_ID, PLAYER_NAME, AST FROM basic)
SELECT LEAGUE_ID, SEASON, stat, PLAYER_ID, PLAYER_NAME, value FROM l WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY LEAGUE_ID, SEASON, stat ORDER BY value DESC, PLAYER_ID) = 1
"""

FEED_JOIN_LOSS_SQL = f"""
WITH {PLAYER_FEED_CTES}
SELECT b.LEAGUE_ID, b.SEASON, count(*) AS n_basic,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM advanced a WHERE
         {" AND ".join(f"b.{k} IS NOT DISTINCT FROM a.{k}" for k in P.JOIN_KEYS)})) AS n_joined,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM advanced a WHERE a.PLAYER_ID = b.PLAYER_ID
         AND a.SEASON = b.SEASON)) AS n_missing,
       count(*) - count(*) FILTER (WHERE EXISTS (SELECT 1 FROM advanced a WHERE
         {" AND ".join(f"b.{k} IS NOT DISTINCT FROM a.{k}" for k in P.JOIN_KEYS)}))
         - count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM advanced a WHERE a.PLAYER_ID = b.PLAYER_ID
         AND a.SEASON = b.SEASON)) AS n_mismatch
FROM basic b GROUP BY b.LEAGUE_ID, b.SEASON
"""
