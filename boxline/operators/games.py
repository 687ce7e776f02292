"""Team game log: cleaning, audits and whole-log column profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import double_columns, is_missing, latest_per_key, nan_to_null
from ..functions.seasons import season_label, season_year_of_date

GAME_KEY = ["game_id", "team"]

# Columns that must be present and valid for a game row to be kept.
REQUIRED = ["game_id", "team", "team_opp", "date", "season", "home", "won"]


def clean_game_log(raw: DataFrame) -> DataFrame:
    """One row per (game_id, team): the latest-loaded version, NaN read as null.

    Exact repeats share (game_id, team, loaded_at) and collapse with the
    superseded versions in the same step.
    """
    return nan_to_null(latest_per_key(raw, GAME_KEY, "loaded_at"))


def rejection_reason(df: DataFrame):
    """Why a raw row cannot enter the clean table, or null when it is valid."""
    checks = [(F.col(c).isNull(), F.lit(f"null_{c}")) for c in REQUIRED]
    checks += [(~F.col("home").isin(0, 1), F.lit("bad_home")),
               (F.col("team") == F.col("team_opp"), F.lit("team_equals_opponent"))]
    expr = None
    for cond, reason in checks:
        expr = F.when(cond, reason) if expr is None else expr.when(cond, reason)
    return expr


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (valid, quarantined-with-reason)."""
    tagged = raw.withColumn("reject_reason", rejection_reason(raw))
    valid = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = tagged.where(F.col("reject_reason").isNotNull())
    return valid, rejected


def row_versions(raw: DataFrame) -> DataFrame:
    """Team game rows that arrived in two or more distinct versions.

    Rows equal in (game_id, team, loaded_at) are copies, so a version is a
    distinct loaded_at.  A first pass over those three columns finds the few
    keys with several versions; only their whole rows are then gathered.  The
    changed columns are compared null-safely (NaN equals NaN in Spark).
    """
    cols = [c for c in raw.columns if c not in ("game_id", "team", "loaded_at")]
    row = F.struct(*[F.col(c) for c in cols])
    several = raw.groupBy(F.col("game_id").alias("_game"), F.col("team").alias("_team")).agg(
        F.min("loaded_at").alias("_from"), F.max("loaded_at").alias("_to")).where("_from < _to")
    reissued = raw.join(several, F.col("game_id").eqNullSafe(F.col("_game")) & F.col("team").eqNullSafe(F.col("_team")),
                        "left_semi")
    agg = reissued.groupBy(*GAME_KEY).agg(
        F.count_distinct("loaded_at").alias("n_versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.min_by(row, F.col("loaded_at")).alias("_first"),
        F.max_by(row, F.col("loaded_at")).alias("_last"),
    ).where(F.col("n_versions") >= 2)
    changed = F.array(*[F.when(~F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}")), F.lit(c))
                        for c in cols])
    return agg.select(
        "game_id", "team", F.col("n_versions").cast("int").alias("n_versions"),
        "first_loaded_at", "last_loaded_at",
        F.filter(changed, lambda x: x.isNotNull()).alias("changed_columns"))


def game_issues(clean: DataFrame) -> DataFrame:
    """Games whose mirrored rows are missing or disagree: one row per (game_id, issue)."""
    side = F.struct("team", "team_opp", "pts", "pts_opp", "won", "date", "season", "home")
    g = clean.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("team").alias("n_teams"),
        F.min_by(side, F.col("team")).alias("a"),
        F.max_by(side, F.col("team")).alias("b"),
    )

    def differs(x, y):
        return ~F.coalesce(F.col(x) == F.col(y), F.lit(False))

    two = F.col("n_rows") == 2
    issues = F.array(
        F.when(F.col("n_rows") == 1, F.lit("one_side")),
        F.when(F.col("n_teams") > 2, F.lit("more_sides")),
        F.when(two & (differs("a.pts", "b.pts_opp") | differs("a.pts_opp", "b.pts")),
               F.lit("score_mismatch")),
        F.when(two & F.coalesce(F.col("a.won") == F.col("b.won"), F.lit(False)),
               F.lit("outcome_mismatch")),
        F.when(two & (differs("a.team_opp", "b.team") | differs("b.team_opp", "a.team")),
               F.lit("pairing_mismatch")),
        F.when(two & (differs("a.date", "b.date") | differs("a.season", "b.season")),
               F.lit("date_mismatch")),
        F.when(two & ~F.coalesce(F.col("a.home") + F.col("b.home") == 1, F.lit(False)),
               F.lit("venue_mismatch")),
    )
    return g.select("game_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("issue"),
                    F.col("n_rows").cast("int").alias("n_rows"))


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column: 1-based ordinal, count of missing values (null, or NaN) and row count.

    One aggregation pass computes every column's count; the single result
    row is unpivoted into one row per column.
    """
    aggs = [F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(df.columns)]
    totals = df.agg(F.count(F.lit(1)).alias("n_rows"), *aggs)
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                 F.col(f"m{i}").alias("n_missing"))
        for i, c in enumerate(df.columns)])
    return totals.select(F.inline(entries), "n_rows")


def column_profile(df: DataFrame, numeric: Sequence[str]) -> dict:
    """One aggregation pass: missing count of every column, min and max of ``numeric`` ones.

    Returns ``{"missing": {col: n}, "range": {col: (lo, hi)}}``; the single
    result row is all that reaches the driver.
    """
    row = df.agg(*[F.count_if(is_missing(df, c)).alias(f"m{i}") for i, c in enumerate(df.columns)],
                 *[F.min(c).alias(f"lo{i}") for i, c in enumerate(numeric)],
                 *[F.max(c).alias(f"hi{i}") for i, c in enumerate(numeric)]).first()
    return {"missing": {c: row[f"m{i}"] for i, c in enumerate(df.columns)},
            "range": {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(numeric)}}


def minmax_exprs(ranges: dict) -> dict:
    """``(x - min) / (max - min)`` per column from known ranges; constant columns give 0."""
    exprs = {}
    for c, (lo, hi) in ranges.items():
        if lo is None:
            exprs[c] = F.col(c).cast("double")
            continue
        span = (hi - lo) if hi != lo else 1.0
        exprs[c] = ((F.col(c) - F.lit(lo)) / F.lit(span)).cast("double")
    return exprs


def minmax_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale columns to [0, 1] with their min and max over the whole frame.

    A constant column scales to 0; nulls stay null.  The statistics are one
    aggregation row (two numbers per column) fetched to the driver and
    inlined as literals, so the scaling itself is a narrow projection.
    """
    if not columns:
        return df
    stats = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(columns)],
                   *[F.max(c).alias(f"hi{i}") for i, c in enumerate(columns)]).first()
    return df.withColumns(minmax_exprs(
        {c: (stats[f"lo{i}"], stats[f"hi{i}"]) for i, c in enumerate(columns)}))


def scalable_columns(df: DataFrame) -> list[str]:
    """The floating statistics of a game table, in table order."""
    return double_columns(df)


def season_index(clean: DataFrame) -> DataFrame:
    """Distinct seasons ascending with their 0-based position and row count.

    The window runs over the per-season aggregate, one row per season.
    """
    per_season = clean.groupBy("season").agg(F.count(F.lit(1)).alias("n_rows"))
    return per_season.select(
        "season",
        (F.row_number().over(Window.orderBy("season")) - 1).cast("int").alias("season_idx"),
        "n_rows")


def venue_win_rate(clean: DataFrame) -> DataFrame:
    """Win rate by venue (home 0 and 1)."""
    return clean.groupBy("home").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("won")).alias("n_won"),
    ).select("home", "n_rows", "n_won", (F.col("n_won") / F.col("n_rows")).alias("win_rate"))


def home_pick_accuracy(clean: DataFrame) -> DataFrame:
    """Per season, how often always picking the home team is right.

    Only games with exactly two clean rows, exactly one of them at home.
    """
    games = clean.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("home").alias("n_home"),
        F.max(F.when(F.col("home") == 1, F.col("season"))).alias("season"),
        F.max(F.when(F.col("home") == 1, F.col("won").cast("int"))).alias("home_won"),
    ).where((F.col("n") == 2) & (F.col("n_home") == 1))
    return games.groupBy("season").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.sum("home_won").cast("long").alias("n_home_won"),
    ).select("season", "n_games", "n_home_won",
             (F.col("n_home_won") / F.col("n_games")).alias("accuracy"))


def date_seasons(raw: DataFrame) -> DataFrame:
    """Season year and label of every distinct game date, and whether the log agrees."""
    year = season_year_of_date(F.col("date"))
    return raw.groupBy("date").agg(
        F.bool_and(F.coalesce(F.col("season") == year, F.lit(False))).alias("matches_log"),
    ).select("date", year.alias("season_year"), season_label(year).alias("season_label"),
             "matches_log")


def load_lag_days():
    """Whole days from midnight UTC of a game's date to its load."""
    day = 86_400_000_000
    return F.floor((F.unix_micros("loaded_at") - F.unix_date("date").cast("long") * day) / F.lit(day)).cast("int")


def arrival_lag(raw: DataFrame) -> DataFrame:
    """Per league and season: rows, rows loaded over seven days late, share and worst lag."""
    return raw.withColumn("lag_days", load_lag_days()).groupBy("league", "season").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("lag_days") > 7).alias("n_late"),
        F.max("lag_days").alias("max_lag_days"),
    ).select("league", "season", "n_rows", "n_late",
             (F.col("n_late") / F.col("n_rows")).alias("late_share"), "max_lag_days")
