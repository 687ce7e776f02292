"""Jobs over the team game log: cleaning audits, standings and time-series features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import games as G
from ..operators import standings as S
from ..operators import timeseries as T
from ..sources.tables import read_table

# Statistics averaged over a team's last ten games.
ROLLING_FORM_COLUMNS = ["won", "pts", "pts_opp", "fg", "fga", "fg3", "fg3a", "ft", "fta",
                        "trb", "ast", "stl", "blk", "tov", "pf"]

# Statistics of the next-game model table (team and next opponent).
FEATURE_TABLE_COLUMNS = ["won", "pts", "pts_opp", "fg", "fga", "fg3", "fg3a", "ft", "fta",
                         "trb", "ast", "tov", "pf"]


def raw_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "team_game_log")


def clean_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game log with repeats and superseded corrections removed, NaN as null."""
    return G.clean_game_log(raw_game_log(spark, data_dir))


# Input files' bytes for each task that sorts the games of some teams.
BYTES_PER_TASK = 4 << 20


def log_tasks(spark: SparkSession, data_dir: str) -> int:
    """Tasks for steps that shuffle the whole game log: enough that none sorts more rows as the log grows."""
    files = raw_game_log(spark, data_dir).select("_metadata.file_path", "_metadata.file_size").distinct()
    return max((files.agg(F.sum("file_size")).first()[0] or 0) // BYTES_PER_TASK, spark.sparkContext.defaultParallelism)


def clean_log_by_team(spark: SparkSession, data_dir: str, tasks: int | None = None) -> DataFrame:
    """The clean game log laid out by team: cleaning and later windows per team share one shuffle."""
    return G.clean_game_log(raw_game_log(spark, data_dir).repartition(tasks or log_tasks(spark, data_dir), "team"))


def team_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings per league, season and team."""
    return S.standings(clean_game_log(spark, data_dir))


def home_away_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home and away records per team and season."""
    return S.home_away_splits(clean_game_log(spark, data_dir))


def head_to_head_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season head-to-head record for every pair of teams that met."""
    return S.head_to_head(clean_game_log(spark, data_dir))


def strength_of_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average season win rate of the opponents each team faced."""
    return S.strength_of_schedule(clean_game_log(spark, data_dir))


def league_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams, games, scoring, home advantage and three-point volume per league-season."""
    return S.league_season_summary(clean_game_log(spark, data_dir))


def season_to_date_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's record within the season before every game (leak-free pre-game features)."""
    return T.season_to_date(clean_log_by_team(spark, data_dir))


def longest_win_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest win and loss runs and the final run per team and season."""
    return T.streaks(clean_log_by_team(spark, data_dir))


def rest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of rest before each game, back-to-backs, and the opponent's rest."""
    return T.rest_days(clean_log_by_team(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late game rows arrive, per league and season, over the raw log."""
    return G.arrival_lag(raw_game_log(spark, data_dir))


def game_row_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team game rows that arrived in more than one version, with the changed columns."""
    return G.row_versions(raw_game_log(spark, data_dir))


def validate_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games whose two mirrored rows are missing or disagree."""
    return G.game_issues(clean_game_log(spark, data_dir))


def null_count_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values (null or NaN) in every column of the raw log."""
    return G.missing_counts(raw_game_log(spark, data_dir)).select(
        "column_name", F.col("ordinal").cast("int"), "n_missing", "n_rows")


def complete_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the clean log with no missing value, with their 1-based position."""
    clean = clean_game_log(spark, data_dir)
    return G.missing_counts(clean).where(F.col("n_missing") == 0).select(
        "column_name", F.col("ordinal").cast("int"))


def minmax_scale_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every floating statistic of the clean log scaled to [0, 1]."""
    clean = clean_game_log(spark, data_dir)
    stats = G.scalable_columns(clean)
    return G.minmax_scale(clean.select("game_id", "team", *stats), stats)


def season_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct seasons in ascending order with their position and row count."""
    return G.season_index(clean_game_log(spark, data_dir))


def home_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate by venue over the clean log."""
    return G.venue_win_rate(clean_game_log(spark, data_dir))


def home_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season accuracy of always picking the home team."""
    return G.home_pick_accuracy(clean_game_log(spark, data_dir))


def season_label_of_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season year and label of each game date, and whether the log's season agrees."""
    return G.date_seasons(raw_game_log(spark, data_dir).select("date", "season"))


def next_game_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of each team's next game: 0 loss, 1 win, 2 unknown."""
    clean = clean_log_by_team(spark, data_dir).select("game_id", "team", "date", "season", "won")
    return T.with_next_target(clean)


def rolling_form_10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-game rolling means within the season, current game included."""
    clean = clean_log_by_team(spark, data_dir).select(
        "game_id", "team", "date", "season", *ROLLING_FORM_COLUMNS)
    exprs = T.rolling_mean_exprs(ROLLING_FORM_COLUMNS)
    return clean.select("game_id", "team", "date", "season",
                        *[e.alias(name) for name, e in exprs.items()])


def next_game_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next game date, opponent and venue for every game row."""
    clean = clean_log_by_team(spark, data_dir).select("game_id", "team", "date", "team_opp", "home")
    return T.with_next_context(clean).select(
        "game_id", "team", "date", "date_next", "team_opp_next", "home_next")


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-game win rate of a team and of its next opponent going into the next game."""
    clean = clean_log_by_team(spark, data_dir).select(
        "game_id", "team", "team_opp", "date", "season", "home", "won")
    rows = T.matchup_rows(clean.withColumn("win_rate", F.col("won")), ["win_rate"], "_10")
    return rows.select("team", "date", "team_opp_next", "date_next", "home_next",
                       F.col("win_rate_10"), F.col("opp_win_rate_10"), "target")


def next_game_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model table: team and next-opponent rolling means, next venue and target."""
    tasks = log_tasks(spark, data_dir)
    clean = clean_log_by_team(spark, data_dir, tasks).select(
        "game_id", "team", "team_opp", "date", "season", "home", *FEATURE_TABLE_COLUMNS)
    rows = T.matchup_rows(clean, FEATURE_TABLE_COLUMNS, "_r10", tasks=tasks)
    own = [f"{c}_r10" for c in FEATURE_TABLE_COLUMNS]
    return rows.select("team", "date", "season", "team_opp_next", "date_next", "home_next",
                       "target", *own, *[f"opp_{c}" for c in own])


def time_series_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign clean rows to three expanding time-ordered folds by (date, team) position."""
    clean = clean_game_log(spark, data_dir).select("game_id", "team", "date")
    positioned, n = T.with_positions(clean)
    test_fold, first_fold = T.fold_columns(n)
    return positioned.select("game_id", "team", "position", test_fold.alias("test_fold"),
                             first_fold.alias("first_test_fold"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what several of the jobs above return.  NaN is tested with
# ``NOT isfinite(x)``: DuckDB's ``isnan`` is unreliable on Parquet input, and
# the feeds hold no infinities.

def _clean_log_cte() -> str:
    from ..sources.schemas import TEAM_GAME_LOG
    from pyspark.sql.types import DoubleType
    nan = ", ".join(f"CASE WHEN NOT isfinite({f.name}) THEN NULL ELSE {f.name} END AS {f.name}"
                    for f in TEAM_GAME_LOG.fields if isinstance(f.dataType, DoubleType))
    return (f"clean AS (SELECT * REPLACE ({nan}) FROM team_game_log "
            "QUALIFY row_number() OVER (PARTITION BY game_id, team ORDER BY loaded_at DESC) = 1)")


CLEAN_GAME_LOG_CTE = _clean_log_cte()

TEAM_SEASON_STANDINGS_SQL = f"""
WITH {CLEAN_GAME_LOG_CTE}
SELECT league, season, team, count(*) AS games, count(*) FILTER (WHERE won) AS wins,
       count(*) - count(*) FILTER (WHERE won) AS losses,
       count(*) FILTER (WHERE won) / count(*) AS win_pct,
       avg(pts) AS pts_for, avg(pts_opp) AS pts_against, avg(pts) - avg(pts_opp) AS point_diff
FROM clean GROUP BY league, season, team
"""

HOME_AWAY_SPLITS_SQL = f"""
WITH {CLEAN_GAME_LOG_CTE}, g AS (
  SELECT team, season,
         count(*) FILTER (WHERE home = 1) AS home_games,
         count(*) FILTER (WHERE home = 1 AND won) AS home_wins,
         count(*) FILTER (WHERE home = 0) AS away_games,
         count(*) FILTER (WHERE home = 0 AND won) AS away_wins
  FROM clean GROUP BY team, season)
SELECT team, season, home_games, home_wins,
       CASE WHEN home_games > 0 THEN home_wins / home_games END AS home_win_pct,
       away_games, away_wins,
       CASE WHEN away_games > 0 THEN away_wins / away_games END AS away_win_pct
FROM g
"""

HEAD_TO_HEAD_RECORDS_SQL = f"""
WITH {CLEAN_GAME_LOG_CTE}
SELECT season, team AS team_a, team_opp AS team_b, count(*) AS games,
       count(*) FILTER (WHERE won) AS wins_a, count(*) - count(*) FILTER (WHERE won) AS wins_b,
       avg(pts - pts_opp) AS avg_margin_a
FROM clean WHERE team < team_opp GROUP BY season, team, team_opp
"""

STRENGTH_OF_SCHEDULE_SQL = f"""
WITH {CLEAN_GAME_LOG_CTE},
rec AS (SELECT team, season, count(*) FILTER (WHERE won) / count(*) AS r FROM clean GROUP BY team, season)
SELECT c.team, c.season, count(*) AS games, avg(rec.r) AS sos
FROM clean c LEFT JOIN rec ON rec.team = c.team_opp AND rec.season = c.season
GROUP BY c.team, c.season
"""

LEAGUE_SEASON_SUMMARY_SQL = f"""
WITH {CLEAN_GAME_LOG_CTE}
SELECT league, season, count(DISTINCT team) AS n_teams, count(*) AS n_rows,
       count(DISTINCT game_id) AS n_games, avg(pts) AS avg_pts,
       avg(CASE WHEN home = 1 THEN CAST(won AS DOUBLE) END) AS home_win_rate,
       sum(CASE WHEN fg3a IS NOT NULL AND fga IS NOT NULL THEN fg3a END)
         / sum(CASE WHEN fg3a IS NOT NULL AND fga IS NOT NULL THEN fga END) AS fg3a_share
FROM clean GROUP BY league, season
"""

SEASON_TO_DATE_FORM_SQL = f"""
WITH {CLEAN_GAME_LOG_CTE}, w AS (
  SELECT game_id, team, season, date,
         count(*) OVER p AS games_before,
         count(*) FILTER (WHERE won) OVER p AS wins_before,
         avg(pts - pts_opp) OVER p AS m
  FROM clean
  WINDOW p AS (PARTITION BY team, season ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT game_id, team, season, date, games_before, wins_before,
       CASE WHEN games_before > 0 THEN wins_before / games_before END AS win_pct_before,
       CASE WHEN games_before > 0 THEN m END AS avg_margin_before
FROM w
"""

LONGEST_WIN_STREAK_SQL = f"""
WITH {CLEAN_GAME_LOG_CTE}, t AS (
  SELECT team, season, won,
         row_number() OVER (PARTITION BY team, season ORDER BY date) AS rn,
         row_number() OVER (PARTITION BY team, season, won ORDER BY date) AS rs
  FROM clean),
runs AS (SELECT team, season, won, rn - rs AS run, count(*) AS len, max(rn) AS end_rn
         FROM t GROUP BY team, season, won, rn - rs)
SELECT team, season,
       CAST(coalesce(max(len) FILTER (WHERE won), 0) AS INTEGER) AS longest_win_streak,
       CAST(coalesce(max(len) FILTER (WHERE NOT won), 0) AS INTEGER) AS longest_loss_streak,
       CAST(arg_max(CASE WHEN won THEN len ELSE -len END, end_rn) AS INTEGER) AS final_streak
FROM runs GROUP BY team, season
"""

REST_DAYS_SQL = f"""
WITH {CLEAN_GAME_LOG_CTE}, r AS (
  SELECT game_id, team, team_opp, date,
         CAST(date_diff('day', lag(date) OVER (PARTITION BY team, season ORDER BY date), date) - 1
              AS INTEGER) AS rest_days
  FROM clean)
SELECT a.game_id, a.team, a.date, a.rest_days,
       CASE WHEN a.rest_days IS NOT NULL THEN a.rest_days = 0 END AS back_to_back,
       b.rest_days AS opp_rest_days
FROM r a LEFT JOIN r b ON b.game_id = a.game_id AND b.team = a.team_opp
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH t AS (
  SELECT league, season,
         CAST(floor((epoch_us(loaded_at) - epoch_us(CAST(date AS TIMESTAMPTZ))) / 86400000000.0)
              AS INTEGER) AS lag_days
  FROM team_game_log)
SELECT league, season, count(*) AS n_rows, count(*) FILTER (WHERE lag_days > 7) AS n_late,
       count(*) FILTER (WHERE lag_days > 7) / count(*) AS late_share, max(lag_days) AS max_lag_days
FROM t GROUP BY league, season
"""

NEXT_GAME_TARGET_SQL = f"""
WITH {CLEAN_GAME_LOG_CTE}
SELECT game_id, team, date, season, won,
       CAST(coalesce(CAST(lead(won) OVER (PARTITION BY team ORDER BY date) AS INTEGER), 2) AS INTEGER)
         AS target
FROM clean
"""

NEXT_GAME_CONTEXT_SQL = f"""
WITH {CLEAN_GAME_LOG_CTE}
SELECT game_id, team, date,
       lead(date) OVER w AS date_next, lead(team_opp) OVER w AS team_opp_next,
       lead(home) OVER w AS home_next
FROM clean WINDOW w AS (PARTITION BY team ORDER BY date)
"""


def _rolling_sql() -> str:
    cols = ", ".join(
        f"CASE WHEN count(CAST({c} AS DOUBLE)) OVER w = 10 THEN avg(CAST({c} AS DOUBLE)) OVER w END "
        f"AS {c}_rolling10" for c in ROLLING_FORM_COLUMNS)
    return (f"WITH {CLEAN_GAME_LOG_CTE} SELECT game_id, team, date, season, {cols} FROM clean "
            "WINDOW w AS (PARTITION BY team, season ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)")


ROLLING_FORM_10_SQL = _rolling_sql()

MATCHUP_FEATURES_SQL = f"""
WITH {CLEAN_GAME_LOG_CTE}, r AS (
  SELECT team, team_opp, date, home,
         CAST(coalesce(CAST(lead(won) OVER (PARTITION BY team ORDER BY date) AS INTEGER), 2) AS INTEGER)
           AS target,
         CASE WHEN count(*) OVER w = 10 THEN avg(CAST(won AS DOUBLE)) OVER w END AS win_rate_10
  FROM clean
  WINDOW w AS (PARTITION BY team, season ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)),
k AS (
  SELECT *, lead(date) OVER n AS date_next, lead(team_opp) OVER n AS team_opp_next,
         lead(home) OVER n AS home_next
  FROM r WHERE win_rate_10 IS NOT NULL WINDOW n AS (PARTITION BY team ORDER BY date))
SELECT l.team, l.date, l.team_opp_next, l.date_next, l.home_next, l.win_rate_10,
       r.win_rate_10 AS opp_win_rate_10, l.target
FROM k l JOIN k r ON r.team_opp_next = l.team AND r.date_next = l.date_next
"""

SEASON_INDEX_SQL = f"""
WITH {CLEAN_GAME_LOG_CTE}
SELECT season, CAST(row_number() OVER (ORDER BY season) - 1 AS INTEGER) AS season_idx,
       count(*) AS n_rows
FROM clean GROUP BY season
"""

HOME_WIN_RATE_SQL = f"""
WITH {CLEAN_GAME_LOG_CTE}
SELECT home, count(*) AS n_rows, count(*) FILTER (WHERE won) AS n_won,
       count(*) FILTER (WHERE won) / count(*) AS win_rate
FROM clean GROUP BY home
"""

HOME_BASELINE_ACCURACY_SQL = f"""
WITH {CLEAN_GAME_LOG_CTE}, g AS (
  SELECT game_id, max(CASE WHEN home = 1 THEN season END) AS season,
         max(CASE WHEN home = 1 THEN CAST(won AS INTEGER) END) AS home_won
  FROM clean GROUP BY game_id HAVING count(*) = 2 AND sum(home) = 1)
SELECT season, count(*) AS n_games, CAST(sum(home_won) AS BIGINT) AS n_home_won,
       sum(home_won) / count(*) AS accuracy
FROM g GROUP BY season
"""

SEASON_LABEL_OF_DATES_SQL = """
WITH d AS (
  SELECT date, CAST(year(date) + CASE WHEN month(date) >= 10 THEN 1 ELSE 0 END AS INTEGER) AS y,
         season
  FROM team_game_log)
SELECT date, y AS season_year, printf('%04d-%02d', y - 1, y % 100) AS season_label,
       bool_and(coalesce(season = y, false)) AS matches_log
FROM d GROUP BY date, y
"""

TIME_SERIES_FOLDS_SQL = f"""
WITH {CLEAN_GAME_LOG_CTE}, p AS (
  SELECT game_id, team, row_number() OVER (ORDER BY date, team) - 1 AS position,
         count(*) OVER () AS n
  FROM clean), q AS (SELECT *, n // 4 AS t FROM p)
SELECT game_id, team, position,
       CAST(CASE WHEN position >= n - 3 * t AND position < n - 2 * t THEN 0
                 WHEN position >= n - 2 * t AND position < n - t THEN 1
                 WHEN position >= n - t AND position < n THEN 2 END AS INTEGER) AS test_fold,
       CAST(CASE WHEN position < n - 3 * t THEN 0 WHEN position < n - 2 * t THEN 1
                 WHEN position < n - t THEN 2 END AS INTEGER) AS first_test_fold
FROM q
"""


def _minmax_sql() -> str:
    from ..sources.schemas import TEAM_GAME_LOG
    from pyspark.sql.types import DoubleType
    cols = [f.name for f in TEAM_GAME_LOG.fields if isinstance(f.dataType, DoubleType)]
    stats = ", ".join(f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in cols)
    scaled = ", ".join(
        f"({c} - lo_{c}) / CASE WHEN hi_{c} = lo_{c} THEN 1 ELSE hi_{c} - lo_{c} END AS {c}"
        for c in cols)
    return (f"WITH {CLEAN_GAME_LOG_CTE}, s AS (SELECT {stats} FROM clean) "
            f"SELECT game_id, team, {scaled} FROM clean, s")


MINMAX_SCALE_GAME_STATS_SQL = _minmax_sql()


def _missing_sql(source: str) -> str:
    from ..sources.schemas import TEAM_GAME_LOG
    from pyspark.sql.types import DoubleType
    parts = []
    for i, f in enumerate(TEAM_GAME_LOG.fields):
        miss = (f"{f.name} IS NULL OR NOT isfinite({f.name})" if isinstance(f.dataType, DoubleType)
                else f"{f.name} IS NULL")
        parts.append(f"SELECT '{f.name}' AS column_name, {i + 1} AS ordinal, "
                     f"count(*) FILTER (WHERE {miss}) AS n_missing, count(*) AS n_rows FROM {source}")
    return " UNION ALL ".join(parts)


NULL_COUNT_PER_COLUMN_SQL = (
    "SELECT column_name, CAST(ordinal AS INTEGER) AS ordinal, n_missing, n_rows FROM ("
    + _missing_sql("team_game_log") + ")")

COMPLETE_COLUMNS_SQL = (
    f"WITH {CLEAN_GAME_LOG_CTE} SELECT column_name, CAST(ordinal AS INTEGER) AS ordinal FROM ("
    + _missing_sql("clean") + ") WHERE n_missing = 0")


def _feature_table_sql() -> str:
    cols = FEATURE_TABLE_COLUMNS
    rolling = ", ".join(
        f"CASE WHEN count(CAST({c} AS DOUBLE)) OVER w = 10 THEN avg(CAST({c} AS DOUBLE)) OVER w END "
        f"AS {c}_r10" for c in cols)
    complete = " AND ".join(f"{c}_r10 IS NOT NULL" for c in cols)
    own = ", ".join(f"l.{c}_r10" for c in cols)
    opp = ", ".join(f"r.{c}_r10 AS opp_{c}_r10" for c in cols)
    return f"""
WITH {CLEAN_GAME_LOG_CTE}, r AS (
  SELECT team, team_opp, date, season, home,
         CAST(coalesce(CAST(lead(won) OVER (PARTITION BY team ORDER BY date) AS INTEGER), 2) AS INTEGER)
           AS target, {rolling}
  FROM clean
  WINDOW w AS (PARTITION BY team, season ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)),
k AS (
  SELECT *, lead(date) OVER n AS date_next, lead(team_opp) OVER n AS team_opp_next,
         lead(home) OVER n AS home_next
  FROM r WHERE {complete} WINDOW n AS (PARTITION BY team ORDER BY date))
SELECT l.team, l.date, l.season, l.team_opp_next, l.date_next, l.home_next, l.target, {own}, {opp}
FROM k l JOIN k r ON r.team_opp_next = l.team AND r.date_next = l.date_next
"""


NEXT_GAME_FEATURE_TABLE_SQL = _feature_table_sql()

VALIDATE_GAME_LOG_SQL = f"""
WITH {CLEAN_GAME_LOG_CTE}, g AS (
  SELECT game_id, count(*) AS n, count(DISTINCT team) AS n_teams,
         arg_min(team, team) AS a_team, arg_min(team_opp, team) AS a_opp,
         arg_min(pts, team) AS a_pts, arg_min(pts_opp, team) AS a_pts_opp,
         arg_min(won, team) AS a_won, arg_min(date, team) AS a_date,
         arg_min(season, team) AS a_season, arg_min(home, team) AS a_home,
         arg_max(team, team) AS b_team, arg_max(team_opp, team) AS b_opp,
         arg_max(pts, team) AS b_pts, arg_max(pts_opp, team) AS b_pts_opp,
         arg_max(won, team) AS b_won, arg_max(date, team) AS b_date,
         arg_max(season, team) AS b_season, arg_max(home, team) AS b_home
  FROM clean GROUP BY game_id),
i AS (
  SELECT game_id, n, 'one_side' AS issue FROM g WHERE n = 1
  UNION ALL SELECT game_id, n, 'more_sides' FROM g WHERE n_teams > 2
  UNION ALL SELECT game_id, n, 'score_mismatch' FROM g WHERE n = 2 AND
    (NOT coalesce(a_pts = b_pts_opp, false) OR NOT coalesce(a_pts_opp = b_pts, false))
  UNION ALL SELECT game_id, n, 'outcome_mismatch' FROM g WHERE n = 2 AND coalesce(a_won = b_won, false)
  UNION ALL SELECT game_id, n, 'pairing_mismatch' FROM g WHERE n = 2 AND
    (NOT coalesce(a_opp = b_team, false) OR NOT coalesce(b_opp = a_team, false))
  UNION ALL SELECT game_id, n, 'date_mismatch' FROM g WHERE n = 2 AND
    (NOT coalesce(a_date = b_date, false) OR NOT coalesce(a_season = b_season, false))
  UNION ALL SELECT game_id, n, 'venue_mismatch' FROM g WHERE n = 2 AND
    NOT coalesce(a_home + b_home = 1, false))
SELECT game_id, issue, CAST(n AS INTEGER) AS n_rows FROM i
"""


def _row_versions_sql() -> str:
    from ..sources.schemas import TEAM_GAME_LOG
    cols = [f.name for f in TEAM_GAME_LOG.fields if f.name not in ("game_id", "team", "loaded_at")]
    changed = ", ".join(f"CASE WHEN f.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in cols)
    return f"""
WITH v AS (
  SELECT game_id, team, count(DISTINCT loaded_at) AS n_versions,
         min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
  FROM team_game_log GROUP BY game_id, team HAVING count(DISTINCT loaded_at) >= 2),
f AS (SELECT t.* FROM team_game_log t JOIN v USING (game_id, team) WHERE t.loaded_at = v.first_loaded_at
      QUALIFY row_number() OVER (PARTITION BY t.game_id, t.team) = 1),
l AS (SELECT t.* FROM team_game_log t JOIN v USING (game_id, team) WHERE t.loaded_at = v.last_loaded_at
      QUALIFY row_number() OVER (PARTITION BY t.game_id, t.team) = 1)
SELECT v.game_id, v.team, CAST(v.n_versions AS INTEGER) AS n_versions, v.first_loaded_at,
       v.last_loaded_at, list_filter([{changed}], lambda c: c IS NOT NULL) AS changed_columns
FROM v JOIN f USING (game_id, team) JOIN l USING (game_id, team)
"""


GAME_ROW_VERSIONS_SQL = _row_versions_sql()


def team_rating_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and season: mean margin, schedule strength and the opponent-adjusted rating."""
    return S.adjusted_ratings(clean_game_log(spark, data_dir))
