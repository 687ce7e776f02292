"""Model jobs: ridge next-game backtests with forward selection, and the award forest."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ..functions.seasons import seasons_between
from ..operators import games as G
from ..operators import players as P
from ..operators import timeseries as T
from ..plans import forest
from ..plans.ridge import RidgeClassifier, RidgeClassifierModel
from ..plans.selection import forward_select_by_time, seasons_to_test, walk_forward, walk_forward_models
from ..session import workspace_dir
from ..sources.store import dataset_tag, input_fingerprint, load_or_build, materialize, write_once
from ..sources.tables import read_table
from .games import FEATURE_TABLE_COLUMNS, clean_log_by_team, log_tasks, next_game_feature_table
from .players import candidates as award_candidate_rows
from .players import training_rows

# Candidates, in order, for the ten-feature selection over single-game statistics.
SELECTION_CANDIDATES = ["home", "mp", "fg", "fga", "fg3", "fg3a", "ft", "fta", "trb", "ast", "tov",
                        "pf", "pts", "pts_opp"]
SELECTION_ROUNDS = 10

# Features of the walk-forward ridge model on matchups.
MATCHUP_FEATURES = ["home_next", "win_rate_10", "opp_win_rate_10"]

# Columns never used as game-model features: keys, labels, and the season.
GAME_MODEL_EXCLUDED = ["season", "date", "won", "target", "team", "team_opp", "game_id"]
GAME_MODEL_FEATURES = 30
RIDGE_ALPHA = 1.0

# Standardised award features reported by the feature job.
AWARD_REPORT_FEATURES = ["PTS", "REB", "AST", "COUNTING_STATS", "W_PCT", "MIN", "NET_RATING",
                         "TS_PCT", "USG_PCT", "PIE"]
# Season whose award race is still open.
CURRENT_SEASON = "2024-25"
AWARD_KEY = ["LEAGUE_ID", "SEASON", "PLAYER_ID"]


# ---------------------------------------------------------------- game models

def forward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten game statistics chosen greedily for a ridge classifier on three time-ordered folds."""
    clean = clean_log_by_team(spark, data_dir)
    rows = T.with_next_target(clean).where(F.col("target") != 2) \
        .select("team", "date", "target", *SELECTION_CANDIDATES).dropna(subset=SELECTION_CANDIDATES)
    rows = G.minmax_scale(rows, SELECTION_CANDIDATES)
    steps = forward_select_by_time(rows, SELECTION_CANDIDATES, "target", "date", "team", SELECTION_ROUNDS, RIDGE_ALPHA)
    return spark.createDataFrame([(s.feature, s.round, s.n_correct) for s in steps],
                                 "feature string, round int, n_correct bigint")


def matchup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matchup rows with season: ten-game win rates of both teams, next venue and target."""
    clean = clean_log_by_team(spark, data_dir).select(
        "game_id", "team", "team_opp", "date", "season", "home", "won")
    rows = T.matchup_rows(clean.withColumn("win_rate", F.col("won")), ["win_rate"], "_10")
    return rows.select("team", "date", "season", "home_next", "win_rate_10", "opp_win_rate_10",
                       "target")


def _stored_matchups(spark, data_dir):
    """The matchup table, written once: every fit and prediction reads it."""
    return materialize(spark, matchup_table(spark, data_dir), workspace_dir(spark, "tables", "matchups"))


def _matchup_backtest(spark, data_dir, score_col=None):
    return _ridge_predictions(_stored_matchups(spark, data_dir), score_col)


def _ridge_predictions(rows, score_col=None):
    return walk_forward(rows, MATCHUP_FEATURES, "target", "season",
                        keep=["team", "date", "season", "target", "home_next"], alpha=RIDGE_ALPHA,
                        score_col=score_col)


# Width of the score buckets of the calibration report (scores lie near [-1, 1]).
CALIBRATION_BUCKET = 0.2


def next_game_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the walk-forward ridge scores can be trusted, per tested season.

    Scores (``w.x + b``, labels coded -1/+1) are cut into buckets of width
    0.2; each row gives the bucket's rows, mean score, the win rate the
    score implies ((mean score + 1) / 2) and the observed win rate.  A
    calibrated model has the last two close in every bucket.
    """
    preds = _matchup_backtest(spark, data_dir, score_col="score")
    bucket = (F.floor(F.col("score") / CALIBRATION_BUCKET) * CALIBRATION_BUCKET)
    g = preds.groupBy("season", bucket.alias("bucket_low")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("score").alias("mean_score"),
        F.avg(F.col("target").cast("double")).alias("observed_win_rate"))
    return g.select("season", "bucket_low",
                    (F.col("bucket_low") + CALIBRATION_BUCKET).alias("bucket_high"), "n_rows",
                    "mean_score", ((F.col("mean_score") + 1) / 2).alias("implied_win_rate"),
                    "observed_win_rate")


def ridge_walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk-forward ridge on matchup win rates and next venue, refit per season."""
    return _matchup_backtest(spark, data_dir).select(
        "team", "date", "season", F.col("target").cast("int").alias("actual"), "prediction")


def backtest_accuracy_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest accuracy per tested season and pooled, beside picking the home team."""
    preds = _matchup_backtest(spark, data_dir)
    g = preds.rollup("season").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("prediction") == F.col("target")).alias("n_correct"),
        F.avg((F.col("home_next") == F.col("target")).cast("double")).alias("home_accuracy"))
    return g.select("season", "n_rows", "n_correct",
                    (F.col("n_correct") / F.col("n_rows")).alias("accuracy"), "home_accuracy")


def matchup_estimators() -> dict[str, Estimator]:
    """Tree models compared with the ridge classifier: each gives a 0/1 outcome's expected value as ``score``."""
    common = dict(featuresCol="_features", labelCol="target", predictionCol="score", seed=42)
    return {"forest": RandomForestRegressor(numTrees=100, maxDepth=5, **common),
            "boosted": GBTRegressor(maxIter=20, maxDepth=3, **common)}


# Teams fall into this many blocks when equal matchup rows are counted.
TEAM_BLOCKS = 32


def counted_matchups(rows: DataFrame, *groups: str) -> DataFrame:
    """Equal matchup rows of a ``block`` of teams, and of ``groups``, as one row with their number, ``n_rows``.

    A ten-game win rate has eleven values, so the result stops growing with the number of teams.
    A forest's trees resample these rows: many blocks keep each of them a small part of the whole.
    """
    return rows.groupBy(*groups, "block", "target", *MATCHUP_FEATURES).agg(F.sum("n_rows").alias("n_rows"))


def compare_models(rows: DataFrame, models: dict[str, Estimator]) -> DataFrame:
    """Accuracy of several models in one walk-forward backtest, per tested season and pooled (season null).

    ``rows`` are stored matchup rows.  Each season from the third on is predicted by models
    of all earlier seasons: those given, the ridge classifier (``ridge``), and always picking
    the home team (``home``).  A model fitted on one class only predicts that class.

    Models that take weights are fitted on, and applied to, counted rows; others on every single row.
    """
    ridge = _ridge_predictions(rows)
    tested = seasons_to_test(sorted(r.season for r in rows.select("season").distinct().collect()))
    single = lambda df: df.withColumn("n_rows", F.lit(1).cast("long"))
    blocks = single(rows).withColumn("block", F.pmod(F.xxhash64("team"), F.lit(TEAM_BLOCKS)))
    judged = lambda name, df, guess: df.select(F.lit(name).alias("model"), "season", "n_rows", (guess == F.col("target")).alias("right"))
    results = judged("ridge", single(ridge), F.col("prediction")).unionByName(judged("home", single(ridge), F.col("home_next")))
    counted = materialize(rows.sparkSession, counted_matchups(blocks, "season"), workspace_dir(rows.sparkSession, "tables", "counted_matchups"))
    assembler = VectorAssembler(inputCols=MATCHUP_FEATURES, outputCol="_features", handleInvalid="keep")
    for name, model in models.items():
        if model.hasParam("weightCol"):
            weighted = Pipeline(stages=[assembler, model.copy({model.getParam("weightCol"): "n_rows"})])
            scored = walk_forward_models(counted, lambda past, fit=weighted.fit: fit(counted_matchups(past)), "season", tested, concurrent=12)
        else:
            scored = walk_forward_models(single(rows), Pipeline(stages=[assembler, model]).fit, "season", tested)
        results = results.unionByName(judged(name, scored, (F.col("score") > 0.5).cast("int")))
    counts = results.groupBy("model", "season").agg(
        F.sum("n_rows").alias("n_rows"), F.coalesce(F.sum(F.when(F.col("right"), F.col("n_rows"))), F.lit(0)).alias("n_correct"))
    # The pooled rows add up the counts of a few seasons, so every model is applied once.
    total = counts.rollup("model", "season").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_correct").alias("n_correct"))
    return total.where(F.col("model").isNotNull()).withColumn("accuracy", F.col("n_correct") / F.col("n_rows"))


def compare_game_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge, random forest, boosted trees and the home pick, compared on next-game outcomes."""
    return compare_models(_stored_matchups(spark, data_dir), matchup_estimators())


def _game_model_rows(spark, data_dir, fit_before=None):
    """Labelled clean rows with the complete numeric statistics scaled to [0, 1].

    Columns must be complete in every season, which says nothing about outcomes;
    with ``fit_before`` their ranges come from the seasons before it only.
    """
    clean = clean_log_by_team(spark, data_dir)
    labelled = T.with_next_target(clean)
    numeric = [f.name for f in labelled.schema.fields
               if isinstance(f.dataType, NumericType) and f.name not in GAME_MODEL_EXCLUDED]
    profile = G.column_profile(labelled, numeric)
    features = [c for c in numeric if profile["missing"][c] == 0]
    if fit_before is not None:
        profile = G.column_profile(labelled.where(F.col("season") < fit_before), features)
    scaled = labelled.select("team", "team_opp", "date", "season", "won", "target", *features) \
        .withColumns(G.minmax_exprs({c: profile["range"][c] for c in features}))
    return scaled, features


def next_game_model_table(spark: SparkSession, data_dir: str, align_next: bool = False,
                          fit_before: int | None = None) -> tuple[DataFrame, list[str]]:
    """Scaled statistics, their ten-game means, the next opponent's means and next venue.

    See ``operators.timeseries.matchup_rows`` for ``align_next``.
    """
    scaled, features = _game_model_rows(spark, data_dir, fit_before)
    rolled_cols = features + ["won", "season"]
    rolled = scaled.withColumns(T.rolling_mean_exprs(rolled_cols))
    names = [f"{c}_rolling10" for c in rolled_cols]
    if align_next:
        ahead = T.with_next_context(rolled).dropna(subset=names)
    else:
        ahead = T.with_next_context(rolled.dropna(subset=names))
    # The wide windowed table feeds the pairing, the selection and the
    # backtest: write it once to the shared workspace.
    ahead = materialize(spark, ahead, workspace_dir(spark, "tables", "game_model"))
    pairs = T.pair_with_next_opponent(ahead, names, tasks=log_tasks(spark, data_dir))
    return pairs, features + names + [f"opp_{n}" for n in names] + ["home_next"]


def _selected_backtest(rows: DataFrame, candidates: list[str], fit_before=None) -> DataFrame:
    # The selection and both passes of the backtest read the rows, which took several shuffles to build.
    rows = materialize(rows.sparkSession, rows.select("team", "date", "season", "target", *candidates),
                       workspace_dir(rows.sparkSession, "tables", "backtest"))
    chosen_on = rows if fit_before is None else rows.where(F.col("season") < fit_before)
    steps = forward_select_by_time(chosen_on, candidates, "target", "date", "team",
                                   min(GAME_MODEL_FEATURES, len(candidates)), RIDGE_ALPHA)
    chosen = [s.feature for s in steps]
    preds = walk_forward(rows, chosen, "target", "season", keep=["team", "date", "season", "target"],
                         alpha=RIDGE_ALPHA)
    return preds.select("team", "date", "season", F.col("target").cast("int").alias("actual"),
                        "prediction")


def next_game_backtest(spark: SparkSession, data_dir: str, align_next: bool = False,
                       fit_before: int | None = None) -> DataFrame:
    """Next-game predictions from rolling, opponent and venue features, backtested by season.

    Thirty features are chosen by forward selection and a ridge classifier
    is refit on all earlier seasons for each season from the third on.  By
    default the scaler and the selection see every season, tested ones
    included; ``fit_before=s`` fits both on seasons before ``s`` only.
    """
    pairs, candidates = next_game_model_table(spark, data_dir, align_next, fit_before)
    return _selected_backtest(pairs, candidates, fit_before)


def baseline_game_backtest(spark: SparkSession, data_dir: str,
                           fit_before: int | None = None) -> DataFrame:
    """The early model: scaled single-game statistics only, forward-selected, backtested by season.

    Rows whose next game is unknown are left out, keeping the task binary.
    """
    scaled, features = _game_model_rows(spark, data_dir, fit_before)
    return _selected_backtest(scaled.where(F.col("target") != 2), features, fit_before)


# Features of the saved next-game model: both teams' ten-game means and the venue.
NEXT_GAME_FEATURES = [*[f"{side}{c}_r10" for side in ("", "opp_") for c in FEATURE_TABLE_COLUMNS], "home_next"]


def game_model(rows: DataFrame, seasons: list[int], base: str) -> RidgeClassifierModel:
    """The next-game model of ``seasons`` (ascending), saved under ``base`` and loaded from there.

    A season that has ended is added to the saved model of the seasons before it, which aren't
    read again.  Keep ``base`` as long as earlier seasons stay as they are.
    """
    if not seasons:
        raise ValueError("no season to train on")
    spark, season = rows.sparkSession, F.col("season")

    def saved(until: int, build: Callable[[], RidgeClassifierModel]) -> RidgeClassifierModel:
        folder = write_once(spark, base, f"until-{until}", lambda folder: build().save(f"{folder}/model"))
        return RidgeClassifierModel.load(f"{folder}/model")

    fit = RidgeClassifier(inputCols=NEXT_GAME_FEATURES, labelCol="target", alpha=RIDGE_ALPHA).fit
    *earlier, newest = seasons
    if not earlier:
        return saved(newest, lambda: fit(rows.where(season == newest)))
    return saved(newest, lambda: saved(earlier[-1], lambda: fit(rows.where(season.isin(earlier)))).extended(rows.where(season == newest)))


def train_game_model(spark: SparkSession, data_dir: str, season: int | None = None) -> DataFrame:
    """Games of one season (the latest by default) scored by the saved model of all earlier seasons."""
    log = read_table(spark, data_dir, "team_game_log")
    rows = materialize(spark, next_game_feature_table(spark, data_dir), workspace_dir(spark, "tables", "next_game"))
    seasons = sorted(r.season for r in rows.select("season").distinct().collect())
    season = season or max(seasons, default=None)
    base = workspace_dir(spark, "models", "next_game", dataset_tag(data_dir), input_fingerprint(log))
    model = game_model(rows, [s for s in seasons if s < season] if seasons else [], base)
    return model.transform(rows.where(F.col("season") == season)).select("team", "date", "season", "target", "score", "prediction")


# ---------------------------------------------------------------- award model

def award_features(df: DataFrame) -> list[str]:
    """Numeric candidate columns used by the award model (ids and label excluded)."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in ("PLAYER_ID", "TEAM_ID", "MVP")]


def standardize_award_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training-candidate features standardised by training mean and population deviation."""
    train = training_rows(spark, data_dir)
    stats = forest.standard_scores(train, AWARD_REPORT_FEATURES)
    exprs = forest.standardize_exprs(stats)
    return train.select("PLAYER_ID", "SEASON", *[e.alias(n) for n, e in exprs.items()])


def fit_award_model(train: DataFrame) -> PipelineModel:
    if train.where(F.col("MVP") == 1).limit(1).count() == 0:
        raise ValueError("award training set has no winner (no row with MVP = 1)")
    return forest.fit_forest(train, award_features(train), "MVP", AWARD_KEY)


def _stored_training(spark, data_dir):
    """The award training set, written once: a fit reads it many times, and each time would join both feeds."""
    return materialize(spark, training_rows(spark, data_dir), workspace_dir(spark, "tables", "award_training"))


def award_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The award model for a dataset: loaded when already saved, else fitted and saved.

    It lives in the shared workspace under a fingerprint of its input files
    and settings, so every job scoring the same data uses the same model.
    """
    inputs = [read_table(spark, data_dir, t) for t in
              ("player_season_basic", "player_season_advanced", "award_winners")]
    params = f"{forest.NUM_TREES}:{forest.MAX_DEPTH}:{forest.SEED}:{forest.FIT_PARTITIONS}"
    base = workspace_dir(spark, "models", "award", dataset_tag(data_dir))
    return load_or_build(spark, base, input_fingerprint(*inputs, params=params),
                         lambda: fit_award_model(_stored_training(spark, data_dir)),
                         lambda m, path: m.write().save(path), PipelineModel.load)


def train_award_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit (or load) the award model and report each training row's in-sample score."""
    model = award_model(spark, data_dir)
    scored = forest.score(model, training_rows(spark, data_dir))
    return scored.select("LEAGUE_ID", "SEASON", "PLAYER_ID", "MVP", "score")


def fit_award_model_for_years(spark: SparkSession, data_dir: str, start_year: int,
                              end_year: int) -> PipelineModel:
    """Fit the award model on the decided seasons ending in ``start_year`` .. ``end_year``.

    Raises ``ValueError`` for a reversed range or when the range holds no winner.
    """
    wanted = spark.range(1).select(seasons_between(start_year, end_year).alias("SEASON"))
    train = _stored_training(spark, data_dir).join(F.broadcast(wanted), "SEASON", "left_semi")
    return fit_award_model(train)


def award_forecast_for_years(spark: SparkSession, data_dir: str, start_year: int = 2022, end_year: int = 2022,
                             forecast_year: int = 2023) -> DataFrame:
    """Another season's award forecast by a model of chosen seasons, with the true winner marked.

    Years are those in which seasons end.  Every candidate of every league is ranked by
    share of the league's total score.
    """
    model = fit_award_model_for_years(spark, data_dir, start_year, end_year)
    season = spark.range(1).select(seasons_between(forecast_year, forecast_year)).first()[0]
    scored = forest.score(model, award_candidate_rows(spark, data_dir).where(F.col("SEASON") == season))
    shares = P.share_of_total(scored, ["LEAGUE_ID"], "score").withColumn("_down", F.coalesce(-F.col("PROB"), F.lit(1.0)))
    ranked = T.with_ranks(shares, "LEAGUE_ID", ["_down", "PLAYER_ID"], "RANK")
    winners = P.decided_winners(read_table(spark, data_dir, "award_winners"))
    return ranked.join(winners, ["LEAGUE_ID", "SEASON"], "left").select(
        "LEAGUE_ID", "SEASON", "RANK", "PLAYER_ID", "PLAYER_NAME", "TEAM_ABBREVIATION", "PROB",
        F.coalesce(P.name_matches("PLAYER_NAME", "WINNER").cast("int"), F.lit(0)).alias("MVP"))


def _scored_season(spark, data_dir, season):
    model = award_model(spark, data_dir)
    cands = award_candidate_rows(spark, data_dir).where(F.col("SEASON") == season)
    return forest.score(model, cands)


def score_award_candidates(spark: SparkSession, data_dir: str,
                           season: str = CURRENT_SEASON) -> DataFrame:
    """Every candidate of one season scored by the saved model, with its share of the league total."""
    scored = _scored_season(spark, data_dir, season)
    totals = scored.groupBy("LEAGUE_ID").agg(F.sum("score").alias("_total"))
    share = F.when(F.col("_total") != 0, F.col("score") * 100.0 / F.col("_total"))
    return scored.join(totals, "LEAGUE_ID").select(
        "LEAGUE_ID", "SEASON", "PLAYER_ID", "PLAYER_NAME", "score", share.alias("share"))


def award_leaderboard(spark: SparkSession, data_dir: str, season: str = CURRENT_SEASON) -> DataFrame:
    """Top ten of each league's current award race by share of the model's total score."""
    scored = _scored_season(spark, data_dir, season)
    ranked = P.rank_by_share(P.share_of_total(scored, ["LEAGUE_ID"], "score"), ["LEAGUE_ID"])
    return ranked.select("LEAGUE_ID", "RANK", F.col("PLAYER_NAME").alias("PLAYER"),
                         F.col("TEAM_ABBREVIATION").alias("TEAM"), "PTS", "REB", "AST", "PROB")


def award_leaderboard_report(spark: SparkSession, data_dir: str,
                             season: str = CURRENT_SEASON) -> DataFrame:
    """The full leaderboard table of the award page: rank, player line and share, with the
    page's column names (``W(%)``, ``+/-``, ``PROB(%)`` ...) and internal columns hidden."""
    scored = _scored_season(spark, data_dir, season)
    ranked = P.rank_by_share(P.share_of_total(scored, ["LEAGUE_ID"], "score", "PROB(%)"),
                             ["LEAGUE_ID"], "PROB(%)")
    cols = ["LEAGUE_ID", "RANK"] + [c for c in P.CANDIDATE_COLUMNS if c != "LEAGUE_ID"] + ["PROB(%)"]
    return P.report_shape(ranked.select(*cols))


def award_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Walk forward over decided seasons: fit on earlier seasons, rank the next season's candidates.

    One row per tested league-season: candidates, the true winner's rank
    (null when the winner is not among the candidates), the model's top
    pick and whether it was right.  Seasons are tested once the earlier
    ones hold at least one labelled winner.
    """
    train = _stored_training(spark, data_dir)
    return rank_winners(backtest_scores(train))


def backtest_scores(train: DataFrame) -> DataFrame:
    """Candidates of every season with an earlier winner, scored by a model of the earlier seasons."""
    winners = {r["SEASON"]: r["n"] for r in train.groupBy("SEASON").agg(F.count_if(F.col("MVP") == 1).alias("n")).collect()}
    first = min((s for s, n in winners.items() if n), default=None)
    tested = sorted(s for s in winners if first is not None and s > first)
    if not tested:
        raise ValueError("no season has an earlier labelled winner to train on")
    scored = walk_forward_models(train, fit_award_model, "SEASON", tested)
    return materialize(train.sparkSession, scored.select(*AWARD_KEY, "PLAYER_NAME", "MVP", "score"),
                       workspace_dir(train.sparkSession, "tables", "award_backtest"))


def award_share_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How decided each award race was: shares of the winner and the runner-up, by models of earlier seasons."""
    train = _stored_training(spark, data_dir)
    return race_shares(share_history_scores(train, fit_award_model))


def share_history_scores(train: DataFrame, fit: Callable[[DataFrame], PipelineModel]) -> DataFrame:
    """Labelled candidates from the third season on, scored by a model of the earlier ones.

    Where those have no winner to learn from, every score is 0.
    """
    won = {r.SEASON: r.n for r in train.groupBy("SEASON").agg(F.count_if(F.col("MVP") == 1).alias("n")).collect()}
    tested = seasons_to_test(sorted(won))
    first = min((s for s, n in won.items() if n), default=None)
    learned = [s for s in tested if first is not None and s > first]
    columns = [*AWARD_KEY, "PLAYER_NAME", "MVP", "score"]
    scored = train.where(F.col("SEASON").isin([s for s in tested if s not in learned])).withColumn("score", F.lit(0.0)).select(*columns)
    if learned:
        scored = scored.unionByName(walk_forward_models(train, fit, "SEASON", learned).select(*columns))
    return materialize(train.sparkSession, scored, workspace_dir(train.sparkSession, "tables", "award_shares"))


def race_shares(scored: DataFrame) -> DataFrame:
    """Per league-season: the winner (of several, the smallest id), the best other candidate, and their shares."""
    who = F.struct("PLAYER_ID", "PLAYER_NAME", "score")
    won, lost = F.col("MVP") == 1, F.col("MVP") == 0
    races = scored.groupBy("LEAGUE_ID", "SEASON").agg(
        F.count(F.lit(1)).alias("n_candidates"), F.sum("score").alias("total"),
        F.min_by(who, F.when(won, F.col("PLAYER_ID"))).alias("w"),
        F.min_by(who, F.when(lost, F.struct(-F.col("score"), "PLAYER_ID"))).alias("r"))
    share = lambda c: F.when(F.col("total") != 0, F.col(f"{c}.score") * 100.0 / F.col("total"))
    return races.select(
        "LEAGUE_ID", "SEASON", "n_candidates", F.col("w.PLAYER_ID").alias("winner_id"), F.col("w.PLAYER_NAME").alias("winner"),
        share("w").alias("winner_share"), F.col("r.PLAYER_ID").alias("runner_up_id"),
        F.col("r.PLAYER_NAME").alias("runner_up"), share("r").alias("runner_up_share")) \
        .withColumn("margin", F.col("winner_share") - F.col("runner_up_share"))


def rank_winners(scored: DataFrame) -> DataFrame:
    """Per league-season, the winner's rank by score (ties by PLAYER_ID) and the top pick.

    The rank is one more than the number of candidates placed before the winner,
    so no league-season is gathered and sorted.
    """
    season, place = ["LEAGUE_ID", "SEASON"], F.struct((-F.col("score")).alias("s"), "PLAYER_ID")
    placed = scored.withColumn("place", place)
    winner = placed.where(F.col("MVP") == 1).groupBy(*season).agg(F.min("place").alias("winner"))
    out = placed.join(winner, season, "left").groupBy(*season).agg(
        F.count(F.lit(1)).alias("n_candidates"),
        F.when(F.count("winner") > 0, F.count_if(F.col("place") < F.col("winner")) + 1).cast("int").alias("winner_rank"),
        F.min_by("PLAYER_NAME", "place").alias("predicted_winner"))
    return out.withColumn("hit", F.coalesce(F.col("winner_rank") == 1, F.lit(False)))


def award_leaderboard_with_headshots(spark: SparkSession, data_dir: str,
                                     season: str = CURRENT_SEASON) -> DataFrame:
    """The award leaderboard with each player's headshot from the newest roster document.

    Roster ids are the player ids as text and roster seasons are ending
    years; players missing from the roster, or listed as inactive, keep a
    null image.
    """
    from ..functions.seasons import season_end_year
    from . import roster

    scored = _scored_season(spark, data_dir, season)
    ranked = P.rank_by_share(P.share_of_total(scored, ["LEAGUE_ID"], "score"), ["LEAGUE_ID"])
    faces = roster.active_roster(spark, data_dir).select(
        F.col("league_id").alias("LEAGUE_ID"), F.col("season").alias("_end_year"),
        F.col("id").alias("_id"), "img_url")
    board = ranked.withColumn("_end_year", season_end_year(F.col("SEASON"))) \
        .withColumn("_id", F.col("PLAYER_ID").cast("string"))
    return board.join(faces, ["LEAGUE_ID", "_end_year", "_id"], "left").select(
        "LEAGUE_ID", "RANK", F.col("PLAYER_NAME").alias("PLAYER"),
        F.col("TEAM_ABBREVIATION").alias("TEAM"), "PTS", "REB", "AST", "PROB", "img_url")
