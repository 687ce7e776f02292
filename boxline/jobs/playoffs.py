"""Jobs over playoff box scores and the schedule: game rows from pages, and forecasts."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..functions.seasons import season_year_of_date
from ..functions.tables import box_score, scheduled_games
from ..operators import pages as W
from ..operators import standings as S
from ..operators import timeseries as T
from ..plans.linear import Moments, fit_ridge, model_table, moments_by_group, predict_by_group
from ..session import workspace_dir
from ..sources.schemas import GAME_STATS, TEAM_GAME_LOG
from ..sources.store import dataset_tag, materialize, read_or_empty
from ..sources.tables import read_table
from .games import clean_game_log, clean_log_by_team
from .models import MATCHUP_FEATURES, RIDGE_ALPHA, matchup_table

PAGE_GAME = StructType([*TEAM_GAME_LOG.fields, StructField("page_id", LongType())])
REJECTED_PAGE = "page_id long, url string, fetched_at timestamp, reason string"

# What a champion's regular season is told by, each relative to the best of its league.
TITLE_FEATURES = ["win_pct_gap", "point_diff_gap", "n_titles"]


# ---------------------------------------------------------------- box score pages

def game_rows(parsed: DataFrame) -> DataFrame:
    """Two game-log rows, visitor first, for each usable page of ``parsed`` (with its ``box``)."""
    names = ["mp", "pts", *GAME_STATS]
    # Statistics are looked up in a loop: written out for every column, the code Spark generates is too long to be compiled.
    totals = F.transform("box.teams", lambda t: F.struct(
        t.team.alias("team"), F.transform(F.array(*map(F.lit, names)), lambda name: t.stats[name]).alias("stats")))
    sides = parsed.where(F.col("box.reason").isNull()).withColumn("teams", totals).select(
        "page_id", "url", "fetched_at", "box", "teams", F.posexplode("teams").alias("home", "own")) \
        .withColumn("other", F.col("teams")[1 - F.col("home")])
    own, other = (lambda c, side=side: F.col(f"{side}.stats")[names.index(c)] for side in ("own", "other"))
    return sides.select(
        "box.game_id", "box.date", "box.season", "box.league", F.col("own.team").alias("team"),
        F.col("other.team").alias("team_opp"), "home", (own("pts") > other("pts")).alias("won"), own("mp").alias("mp"),
        *[own(c).alias(c) for c in GAME_STATS], own("pts").alias("pts"), other("pts").alias("pts_opp"),
        (own("pts") - other("pts")).alias("plus_minus"), *[other(c).alias(f"{c}_opp") for c in GAME_STATS],
        F.col("url").alias("source_url"), F.col("fetched_at").alias("loaded_at"), "page_id")


def ingest_box_scores(spark: SparkSession, pages: DataFrame, base: str) -> DataFrame:
    """Append the games of new box score pages to ``base``/games, unusable pages to ``base``/quarantine.

    A page is parsed once: later runs skip those in either table.  Returns the rows of each
    game's latest page.
    """
    games = read_or_empty(spark, f"{base}/games", PAGE_GAME)
    rejected = read_or_empty(spark, f"{base}/quarantine", StructType.fromDDL(REJECTED_PAGE))
    seen = games.select("page_id", F.col("loaded_at").alias("fetched_at")).unionByName(
        rejected.select("page_id", "fetched_at"))
    box = F.when(F.col("status") == 200, box_score(F.col("html")))
    parsed = pages.join(seen, ["page_id", "fetched_at"], "left_anti").select("page_id", "url", "fetched_at", "status", box.alias("box"))
    parsed = materialize(spark, parsed, f"{base}/parsed").dropDuplicates(["page_id", "fetched_at"])
    landed = F.coalesce(F.col("status") == 200, F.lit(False))
    game_rows(parsed.where(landed)).write.mode("append").parquet(f"{base}/games")
    parsed.withColumn("reason", F.when(landed, F.col("box.reason")).otherwise("not_landed")).where("reason is not null") \
        .select("page_id", "url", "fetched_at", "reason").write.mode("append").parquet(f"{base}/quarantine")
    newest = F.rank().over(Window.partitionBy("game_id").orderBy(F.desc("loaded_at"), F.desc("page_id")))
    return spark.read.schema(PAGE_GAME).parquet(f"{base}/games").withColumn("_newest", newest) \
        .where("_newest = 1").select(*TEAM_GAME_LOG.fieldNames())


def ingest_box_score_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Playoff games from landed box score pages, as rows of the game log."""
    return ingest_box_scores(spark, read_table(spark, data_dir, "box_score_pages"),
                             workspace_dir(spark, "tables", "box_scores", dataset_tag(data_dir)))


# ---------------------------------------------------------------- champions

def champions(playoffs: DataFrame) -> DataFrame:
    """(league, season, team) of the most playoff wins in each league-season; ties all count."""
    wins = playoffs.groupBy("league", "season", "team").agg(F.count_if("won").alias("wins"))
    most = wins.groupBy("league", "season").agg(F.max("wins").alias("wins"))
    return wins.join(most, ["league", "season", "wins"]).select("league", "season", "team")


def title_features(records: DataFrame, titles: DataFrame) -> DataFrame:
    """Season records with their gaps to the league's best and the team's titles before that season."""
    best = records.groupBy("league", "season").agg(F.max("win_pct").alias("_pct"), F.max("point_diff").alias("_diff"))
    won = titles.select(F.col("league").alias("_league"), F.col("team").alias("_team"), F.col("season").alias("_won"))
    before = (F.col("league") == F.col("_league")) & (F.col("team") == F.col("_team")) & (F.col("_won") < F.col("season"))
    earlier = records.join(won, before).groupBy("league", "season", "team").agg(F.count("*").alias("n_titles"))
    return records.join(best, ["league", "season"]).join(earlier, ["league", "season", "team"], "left").select(
        "league", "season", "team", "win_pct", F.coalesce("n_titles", F.lit(0)).cast("long").alias("n_titles"),
        (F.col("win_pct") - F.col("_pct")).alias("win_pct_gap"),
        F.coalesce(F.col("point_diff") - F.col("_diff"), F.lit(0.0)).alias("point_diff_gap"))


def forecast_champions(records: DataFrame, playoffs: DataFrame, season: int) -> DataFrame:
    """Each team's share of its league's title chances in ``season``, learned from earlier champions.

    Without earlier playoffs every share is null.  Shares are rounded to nine places: beyond them,
    they depend on the order in which the fit happened to add up its rows.
    """
    titles = champions(playoffs.where(F.col("season") < season))
    rows = title_features(records.where(F.col("season") <= season), titles)
    decided = rows.join(titles.select("league", "season").distinct(), ["league", "season"], "left_semi")
    label = titles.withColumn("champion", F.lit(1.0))
    train = materialize(records.sparkSession, decided.join(label, ["league", "season", "team"], "left").fillna(0.0, ["champion"]),
                        workspace_dir(records.sparkSession, "tables", "title_training"))
    now = rows.where(F.col("season") == season)
    if train.where("champion = 1").limit(1).count():
        model = Pipeline(stages=[
            VectorAssembler(inputCols=TITLE_FEATURES, outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol="champion", regParam=0.001)]).fit(train)
        now = model.transform(now).withColumn("score", vector_to_array("probability")[1])
    else:
        now = now.withColumn("score", F.lit(0.0))
    total = now.groupBy("league").agg(F.sum("score").alias("_total"))
    shared = now.join(total, "league").withColumn("share", F.when(F.col("_total") != 0, F.round(F.col("score") * 100.0 / F.col("_total"), 9)))
    ranked = T.with_ranks(shared.select("league", "season", "team", "share", "win_pct", "n_titles",
                                        F.coalesce(-F.col("share"), F.lit(1.0)).alias("_down")), "league", ["_down", "team"])
    return ranked.select("league", "season", "team", "rank", "share", "win_pct", "n_titles")


def champion_forecast(spark: SparkSession, data_dir: str, season: int | None = None) -> DataFrame:
    """Which team wins each league's title this season, from regular-season records and past champions."""
    records = materialize(spark, S.standings(clean_game_log(spark, data_dir)), workspace_dir(spark, "tables", "records"))
    season = season or records.agg(F.max("season")).first()[0]
    return forecast_champions(records, ingest_box_score_pages(spark, data_dir), season)


# ---------------------------------------------------------------- scheduled games

def unplayed_games(pages: DataFrame) -> DataFrame:
    """Distinct (date, visitor, home) without a score on the latest copy of every schedule page."""
    schedules = W.landed_pages(pages).where(F.col("kind") == "schedule")
    latest = schedules.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("_latest"))
    latest = latest.select("url", "_latest.*")
    return schedules.join(latest, ["url", "fetched_at", "page_id"], "left_semi") \
        .select(F.inline(scheduled_games(F.col("html")))).distinct()


def forecast_games(games: DataFrame, clean: DataFrame) -> DataFrame:
    """Expected winner of each game, by the ridge matchup model of all log rows before the first of them."""
    spark = games.sparkSession
    games = materialize(spark, games, workspace_dir(spark, "tables", "scheduled"))
    as_of = games.agg(F.min("date")).first()[0]
    past = clean.where(F.col("date") < F.lit(as_of).cast("date")).select(
        "game_id", "team", "team_opp", "date", "season", "home", "won", F.col("won").alias("win_rate"))
    matchups = T.matchup_rows(past, ["win_rate"], "_10")
    moments = moments_by_group(model_table(matchups, MATCHUP_FEATURES, "target", F.lit(0)), len(MATCHUP_FEATURES))
    score = F.lit(None).cast("double")
    if moments:
        model = fit_ridge(moments[0], range(len(MATCHUP_FEATURES)), RIDGE_ALPHA)
        at_home, own, other = model.w.tolist()
        score = F.lit(at_home + model.b) + F.lit(own) * F.col("home_form") + F.lit(other) * F.col("visitor_form")
    form = T.with_rolling_means(past, ["win_rate"], suffix="_10").where("win_rate_10 is not null") \
        .groupBy("team").agg(F.max_by("win_rate_10", "date").alias("form"))
    form = materialize(spark, form, workspace_dir(spark, "tables", "forms"))
    of = lambda side: form.select(F.col("team").alias(side), F.col("form").alias(f"{side}_form"))
    return games.join(of("home"), "home", "left").join(of("visitor"), "visitor", "left").withColumn("score", score).select(
        "date", "visitor", "home", "visitor_form", "home_form", "score", (F.col("score") > 0).cast("int").alias("home_wins"))


def forecast_scheduled_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner of every scheduled game not yet played, from both teams' ten-game form and the venue."""
    return forecast_games(unplayed_games(read_table(spark, data_dir, "fetched_pages")), clean_log_by_team(spark, data_dir))


def project_standings(forecasts: DataFrame, clean: DataFrame) -> DataFrame:
    """Standings of the season under way once the scheduled games end as ``forecasts`` (stored) says.

    The season is that of the first scheduled game, and records count the log before that day.  Leagues
    without a scheduled game of a team with a record are left out.
    """
    as_of, season = forecasts.select(F.min("date"), season_year_of_date(F.min("date"))).first()
    record = clean.where((F.col("season") == season) & (F.col("date") < as_of)).groupBy("league", "season", "team").agg(
        F.count_if("won").alias("wins"), F.count_if(~F.col("won")).alias("losses"))
    sides = F.array(*[F.struct(F.col(side).alias("team"), (F.col("home_wins") == won).alias("ahead")) for side, won in (("home", 1), ("visitor", 0))])
    ahead = forecasts.where(season_year_of_date(F.col("date")) == season).select(F.inline(sides)).groupBy("team").agg(
        F.count("*").alias("games_left"), F.count_if("ahead").alias("wins_ahead"), F.count_if(F.col("ahead").isNull()).alias("undecided"))
    counts = ["games_left", "wins_ahead", "undecided"]
    table = materialize(clean.sparkSession, record.join(ahead, "team", "left").fillna(0, counts),
                        workspace_dir(clean.sparkSession, "tables", "projected"))
    playing = table.where("games_left > 0").select("league").distinct()
    projected = F.col("wins") + F.col("wins_ahead")
    ranked = T.with_ranks(table.join(playing, "league", "left_semi").withColumn("projected_wins", projected)
                          .withColumn("_projected", -projected).withColumn("_wins", -F.col("wins")), "league", ["_projected", "_wins", "team"])
    return ranked.select("league", "season", "team", "rank", "wins", "losses", *counts, "projected_wins")


def projected_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every team finishes the season under way: wins so far and those forecast in its scheduled games."""
    forecasts = materialize(spark, forecast_scheduled_games(spark, data_dir), workspace_dir(spark, "tables", "forecasts"))
    return project_standings(forecasts, clean_game_log(spark, data_dir))


# ---------------------------------------------------------------- playoff games

def backtest_playoffs(playoffs: DataFrame, clean: DataFrame, matchups: DataFrame) -> DataFrame:
    """Playoff games predicted from both teams' form by the matchup model of all earlier seasons.

    ``playoffs`` (stored) are game-log rows; forms come from the regular season alone.
    """
    games = playoffs.where("home = 1").select("game_id", "league", "season", "date", F.col("team").alias("home"),
                                              F.col("team_opp").alias("visitor"), F.col("won").cast("int").alias("actual"))
    moments = moments_by_group(model_table(matchups, MATCHUP_FEATURES, "target", F.col("season")), len(MATCHUP_FEATURES))
    models = {}
    for season in (r.season for r in games.select("season").distinct().collect()):
        earlier = sum((m for s, m in moments.items() if s < season), Moments.zero(len(MATCHUP_FEATURES)))
        if earlier.n:
            models[season] = fit_ridge(earlier, range(len(MATCHUP_FEATURES)), RIDGE_ALPHA)
    form = T.with_rolling_means(clean.select("team", "date", "season", F.col("won").alias("win_rate")), ["win_rate"], suffix="_10") \
        .select("team", F.col("season").alias("_season"), F.col("date").alias("_date"), "win_rate_10")
    # A team's season has at most a few dozen games, so each playoff game meets few rows.
    sides = games.select("game_id", "season", "date", F.explode(F.array("home", "visitor")).alias("team"))
    last = sides.join(form, "team").where("season = _season and _date < date").groupBy("game_id", "team").agg(
        F.max_by("win_rate_10", "_date").alias("form"))
    last = materialize(clean.sparkSession, last, workspace_dir(clean.sparkSession, "tables", "playoff_forms"))
    of = lambda side: last.select("game_id", F.col("team").alias(side), F.col("form").alias(f"{side}_form"))
    rows = games.join(of("home"), ["game_id", "home"], "left").join(of("visitor"), ["game_id", "visitor"], "left").select(
        "*", F.lit(1).alias("home_next"), F.col("home_form").alias("win_rate_10"), F.col("visitor_form").alias("opp_win_rate_10"))
    keep = ["game_id", "league", "season", "date", "home", "visitor", "home_form", "visitor_form"]
    scored = predict_by_group(rows, MATCHUP_FEATURES, "season", models, [*keep, "actual"], "predicted", "score")
    return scored.select(*keep, "score", "predicted", "actual")


def playoff_game_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the regular-season model holds in the playoffs: every playoff game predicted, beside its result."""
    games = materialize(spark, ingest_box_score_pages(spark, data_dir), workspace_dir(spark, "tables", "playoffs"))
    return backtest_playoffs(games, clean_log_by_team(spark, data_dir), matchup_table(spark, data_dir))
