"""Season tables from the clean game log: standings, splits, head-to-head, schedule strength."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def standings(clean: DataFrame) -> DataFrame:
    """Games, wins, losses, win rate and scoring per (league, season, team)."""
    g = clean.groupBy("league", "season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("won")).alias("wins"),
        F.avg("pts").alias("pts_for"),
        F.avg("pts_opp").alias("pts_against"))
    return g.select(
        "league", "season", "team", "games", "wins",
        (F.col("games") - F.col("wins")).alias("losses"),
        (F.col("wins") / F.col("games")).alias("win_pct"),
        "pts_for", "pts_against",
        (F.col("pts_for") - F.col("pts_against")).alias("point_diff"))


def home_away_splits(clean: DataFrame) -> DataFrame:
    """Home and away records per team and season."""
    home, won = F.col("home"), F.col("won")
    g = clean.groupBy("team", "season").agg(
        F.count_if(home == 1).alias("home_games"),
        F.count_if((home == 1) & won).alias("home_wins"),
        F.count_if(home == 0).alias("away_games"),
        F.count_if((home == 0) & won).alias("away_wins"))

    def pct(w, g):
        return F.when(F.col(g) > 0, F.col(w) / F.col(g))

    return g.select("team", "season", "home_games", "home_wins",
                    pct("home_wins", "home_games").alias("home_win_pct"),
                    "away_games", "away_wins",
                    pct("away_wins", "away_games").alias("away_win_pct"))


def head_to_head(clean: DataFrame) -> DataFrame:
    """Season record of team_a against team_b (team_a < team_b), from team_a's rows only."""
    g = clean.where(F.col("team") < F.col("team_opp")).groupBy(
        "season", F.col("team").alias("team_a"), F.col("team_opp").alias("team_b")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("won")).alias("wins_a"),
        F.avg(F.col("pts") - F.col("pts_opp")).alias("avg_margin_a"))
    return g.select("season", "team_a", "team_b", "games", "wins_a",
                    (F.col("games") - F.col("wins_a")).alias("wins_b"), "avg_margin_a")


def strength_of_schedule(clean: DataFrame) -> DataFrame:
    """Mean season win rate of the opponents faced, once per game.

    Games first collapse to one row per pair of teams and season.  Each pair goes to its
    team, whose record it is part of, and to its opponent, whose record it asks for; a
    window over the few pairs of a team and season answers, so the log is read once.
    """
    pairs = clean.groupBy("season", "team", "team_opp").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("won")).alias("wins"))
    none = F.lit(None).cast("long")
    roles = F.array(
        F.struct(F.col("team").alias("of"), F.lit(False).alias("asks"), "team", "games", "wins"),
        F.struct(F.col("team_opp").alias("of"), F.lit(True).alias("asks"), "team", "games", none.alias("wins")))
    tagged = pairs.select("season", F.inline(roles))
    own = F.when(~F.col("asks") & F.col("of").isNotNull(), F.col("games"))
    season = Window.partitionBy("of", "season")
    asked = tagged.withColumn("record", F.sum("wins").over(season) / F.sum(own).over(season)).where("asks")
    known = F.when(F.col("record").isNotNull(), F.col("games"))
    return asked.groupBy("team", "season").agg(
        F.sum("games").alias("games"), F.try_divide(F.sum(F.col("games") * F.col("record")), F.sum(known)).alias("sos"))


def league_season_summary(clean: DataFrame) -> DataFrame:
    """Teams, games, scoring level, home advantage and three-point volume per league-season."""
    both = F.col("fg3a").isNotNull() & F.col("fga").isNotNull()
    g = clean.groupBy("league", "season").agg(
        F.count_distinct("team").alias("n_teams"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("game_id").alias("n_games"),
        F.avg("pts").alias("avg_pts"),
        F.avg(F.when(F.col("home") == 1, F.col("won").cast("double"))).alias("home_win_rate"),
        F.sum(F.when(both, F.col("fg3a"))).alias("_fg3a"),
        F.sum(F.when(both, F.col("fga"))).alias("_fga"))
    return g.select("league", "season", "n_teams", "n_rows", "n_games", "avg_pts", "home_win_rate",
                    F.try_divide(F.col("_fg3a"), F.col("_fga")).alias("fg3a_share"))


RATING_SCHEMA = ("league string, season int, team string, games long, mov double, sos double, "
                 "rating double")


def _solve_ratings(pdf):
    """Ratings of one league-season from its (team, opponent) pair table."""
    import numpy as np
    import pandas as pd

    teams = sorted(pdf["team"].unique())
    idx = {t: i for i, t in enumerate(teams)}
    k = len(teams)
    games = pdf.groupby("team")["n"].sum().reindex(teams).to_numpy(dtype=float)
    mov = pdf.groupby("team")["margin"].sum().reindex(teams).to_numpy(dtype=float) / games
    # weights[i, j]: share of team i's games played against team j; games
    # against opponents outside the league-season count with rating 0.
    weights = np.zeros((k, k))
    for t, o, n in zip(pdf["team"], pdf["team_opp"], pdf["n"]):
        if o in idx:
            weights[idx[t], idx[o]] += n
    weights /= games[:, None]
    # rating = mov + weights @ rating - shift, and ratings sum to zero.
    system = np.block([[np.eye(k) - weights, np.ones((k, 1))], [np.ones((1, k)), np.zeros((1, 1))]])
    rating = np.linalg.lstsq(system, np.append(mov, 0.0), rcond=None)[0][:k]
    return pd.DataFrame({"league": pdf["league"].iloc[0], "season": pdf["season"].iloc[0],
                         "team": teams, "games": games.astype("int64"), "mov": mov,
                         "sos": weights @ rating, "rating": rating})


def adjusted_ratings(clean: DataFrame) -> DataFrame:
    """Margin rating adjusted for schedule strength, per team and season.

    rating = mean margin + mean rating of the opponents faced, solved as
    one linear system and centred on zero within each league-season;
    ``sos`` is the mean opponent rating.  Games are first collapsed, with a
    partial aggregate, to one row per (team, opponent, season) pair, so a
    league-season's group holds at most teams squared rows however many
    games it has, and each group is solved with NumPy in one task.
    """
    pairs = clean.groupBy("league", "season", "team", "team_opp").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("pts") - F.col("pts_opp")).alias("margin"))
    return pairs.groupBy("league", "season").applyInPandas(
        _solve_ratings, RATING_SCHEMA)
