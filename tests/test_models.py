"""Ridge, forward selection, walk-forward backtests and the award forest."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from boxline.jobs import models
from boxline.plans import forest
from boxline.plans.linear import fit_ridge, model_table, moments_by_group
from boxline.plans.selection import forward_select, segment_by_time, segment_of, seasons_to_test, walk_forward, walk_forward_models


def ridge_numpy(x, y, alpha=1.0):
    """Closed-form ridge with an unpenalised intercept."""
    xc, yc = x - x.mean(axis=0), y - y.mean()
    w = np.linalg.solve(xc.T @ xc + alpha * np.eye(x.shape[1]), xc.T @ yc)
    return w, y.mean() - x.mean(axis=0) @ w


def _frame(spark, n=300, p=4, seed=0, groups=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, p))
    y = (x @ rng.normal(size=p) + rng.normal(size=n) > 0).astype(int)
    pdf = pd.DataFrame(x, columns=[f"f{i}" for i in range(p)])
    pdf["target"] = y
    pdf["g"] = np.arange(n) % groups
    pdf["pos"] = np.arange(n)
    return spark.createDataFrame(pdf), pdf


def test_ridge_from_moments_matches_closed_form(spark):
    df, pdf = _frame(spark)
    feats = [f"f{i}" for i in range(4)]
    m = moments_by_group(model_table(df, feats, "target", F.lit(0)), 4)[0]
    model = fit_ridge(m, [0, 2, 3])
    w, b = ridge_numpy(pdf[["f0", "f2", "f3"]].to_numpy(), np.where(pdf.target == 1, 1.0, -1.0))
    assert np.allclose(model.w, w, atol=1e-9) and abs(model.b - b) < 1e-9


def test_one_class_predicts_that_class(spark):
    df = spark.createDataFrame([(float(i), 1) for i in range(5)], "f0 double, target int")
    m = moments_by_group(model_table(df, ["f0"], "target", F.lit(0)), 1)[0]
    model = fit_ridge(m, [0])
    assert abs(model.w[0]) < 1e-12 and model.b == 1.0


def _brute_selection(pdf, feats, rounds, alpha=1.0):
    n = len(pdf)
    t = n // 4
    y = np.where(pdf.target == 1, 1.0, -1.0)
    chosen, steps = [], []
    for r in range(rounds):
        best = None
        for c in [f for f in feats if f not in chosen]:
            cols = [f for f in feats if f in chosen + [c]]
            correct = 0
            for k in range(3):
                start = n - (3 - k) * t
                w, b = ridge_numpy(pdf[cols].to_numpy()[:start], y[:start], alpha)
                pred = pdf[cols].to_numpy()[start:start + t] @ w + b > 0
                correct += int((pred == (y[start:start + t] > 0)).sum())
            if best is None or correct > best[1]:
                best = (c, correct)
        chosen.append(best[0])
        steps.append(best)
    return steps


def test_forward_selection_matches_brute_force(spark):
    df, pdf = _frame(spark, n=203, p=5, seed=3)
    df = df.withColumn("f5", F.col("f1"))  # an identical copy: the earlier column must win
    pdf["f5"] = pdf["f1"]
    feats = [f"f{i}" for i in range(6)]
    got = forward_select(df.withColumnRenamed("pos", "position"), feats, "target",
                         segment_of(F.col("position"), 203), 3)
    expected = _brute_selection(pdf, feats, 3)
    assert [(s.feature, s.n_correct) for s in got] == expected
    assert "f5" not in [s.feature for s in got[:1]]


def test_walk_forward_tests_every_step_th_season(spark):
    rows = []
    for season in range(5):
        for i in range(20):
            rows.append((2000 + season, float(i % 7), int(i % 3 == 0), i))
    df = spark.createDataFrame(rows, "season int, f0 double, target int, i int")
    out = walk_forward(df, ["f0"], "target", "season", keep=["season", "i"], start=2, step=2)
    assert sorted({r["season"] for r in out.collect()}) == [2002, 2004]
    two = df.where(F.col("season") < 2002)
    with pytest.raises(ValueError):
        walk_forward(two, ["f0"], "target", "season", keep=["season"], start=2)


def test_walk_forward_matches_numpy(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"season": np.repeat([1, 2, 3, 4], 50), "f0": rng.normal(size=200),
                        "f1": rng.normal(size=200)})
    pdf["target"] = (pdf.f0 + 0.5 * rng.normal(size=200) > 0).astype(int)
    pdf["i"] = np.arange(200)
    out = walk_forward(spark.createDataFrame(pdf), ["f0", "f1"], "target", "season",
                       keep=["i"], start=2).toPandas().set_index("i")
    for s in (3, 4):
        tr, te = pdf[pdf.season < s], pdf[pdf.season == s]
        w, b = ridge_numpy(tr[["f0", "f1"]].to_numpy(), np.where(tr.target == 1, 1.0, -1.0))
        pred = (te[["f0", "f1"]].to_numpy() @ w + b > 0).astype(int)
        assert (out.loc[te.i, "prediction"].to_numpy() == pred).all()


def test_segments(spark):
    df = spark.createDataFrame([(i,) for i in range(10)], "position long")
    got = [r[0] for r in df.select(segment_of(F.col("position"), 10)).collect()]
    assert got == [0, 0, 0, 0, 1, 1, 2, 2, 3, 3]


@pytest.mark.parametrize("n", [0, 3, 10, 203])
def test_segments_by_counting_equal_those_by_position(spark, n):
    rows = [(i * i % 7, f"t{i * 37 % 211:03d}", i) for i in range(n)]
    df = spark.createDataFrame(rows, "day int, team string, i int")
    places = {i: p for p, (_, _, i) in enumerate(sorted(rows))}
    want = df.select("i", segment_by_time(df, "day", "team").alias("s")).collect()
    by_place = {r.position: r.s for r in spark.range(n).toDF("position").select("position", segment_of(F.col("position"), n).alias("s")).collect()}
    assert {r.i: r.s for r in want} == {i: by_place[p] for i, p in places.items()}


def test_forest_invariants(spark, sf001, scratch):
    from boxline.jobs.models import award_features
    from boxline.jobs.players import training_rows

    train = training_rows(spark, sf001)
    feats = award_features(train)
    model = forest.fit_forest(train, feats, "MVP", ["LEAGUE_ID", "SEASON", "PLAYER_ID"])
    scored = forest.score(model, train).select("PLAYER_ID", "SEASON", "MVP", "score").toPandas()
    assert scored.score.between(0, 1).all() and len(scored) == train.count()
    assert scored[scored.MVP == 1].score.mean() > scored[scored.MVP == 0].score.mean()
    again = forest.fit_forest(train, feats, "MVP", ["LEAGUE_ID", "SEASON", "PLAYER_ID"])
    again_scores = forest.score(again, train).select("PLAYER_ID", "SEASON", "score").toPandas()
    merged = scored.merge(again_scores, on=["PLAYER_ID", "SEASON"])
    assert np.allclose(merged.score_x, merged.score_y)
    model.write().save(f"{scratch}/model")
    from pyspark.ml import PipelineModel
    loaded = forest.score(PipelineModel.load(f"{scratch}/model"), train).select(
        "PLAYER_ID", "SEASON", "score").toPandas()
    merged = scored.merge(loaded, on=["PLAYER_ID", "SEASON"])
    assert np.allclose(merged.score_x, merged.score_y)
    assert forest.feature_list(model) == feats


def test_moments_of_many_features_run_in_generated_code(spark, capsys):
    """Plans mark such steps with a star; an aggregation with too many running values has none."""
    names = [f"f{i}" for i in range(30)]
    df = spark.range(10).select(*[F.when(F.col("id") > i % 3, F.col("id") * i).cast("double").alias(c) for i, c in enumerate(names)])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        capsys.readouterr()
        forest.feature_moments(df, names).explain()
        steps = re.findall(r"(\*\(\d+\) )?HashAggregate", capsys.readouterr().out)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert steps and all(steps)
    assert forest.standard_scores(df.limit(0), names) == dict.fromkeys(names, (0.0, 1.0))


def test_no_positive_label_is_an_error(spark, sf001):
    from boxline.jobs.models import fit_award_model
    from boxline.jobs.players import training_rows

    with pytest.raises(ValueError):
        fit_award_model(training_rows(spark, sf001).withColumn("MVP", F.lit(0)))


def test_standardisation_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (None, 5.0)], "a double, b double")
    stats = forest.standard_scores(df, ["a", "b"])
    assert stats == {"a": (2.0, 1.0), "b": (5.0, 1.0)}
    z = df.select(*[e.alias(n) for n, e in forest.standardize_exprs(stats).items()]).collect()
    assert [tuple(r) for r in z] == [(-1.0, 0.0), (1.0, 0.0), (None, 0.0)]


def test_award_jobs_laws(spark, sf001):
    from boxline.jobs import models

    shares = models.score_award_candidates(spark, sf001).toPandas()
    assert shares.score.between(0, 1).all()
    for _, g in shares.groupby("LEAGUE_ID"):
        if g.share.notna().all():
            assert abs(g.share.sum() - 100) < 1e-9
    board = models.award_leaderboard(spark, sf001).toPandas()
    for league, g in board.groupby("LEAGUE_ID"):
        n = (shares.LEAGUE_ID == league).sum()
        assert sorted(g.RANK) == list(range(1, min(10, n) + 1))
        probs = g.sort_values("RANK").PROB.dropna().to_list()
        assert probs == sorted(probs, reverse=True)
    again = models.score_award_candidates(spark, sf001).toPandas()
    merged = shares.merge(again, on=["PLAYER_ID", "SEASON"])
    assert np.allclose(merged.score_x, merged.score_y)


def test_feature_selection_job_matches_brute_force(spark, tiny):
    from boxline.jobs import models
    from boxline.jobs.games import clean_game_log
    from boxline.operators.timeseries import with_next_target

    cands = models.SELECTION_CANDIDATES
    rows = with_next_target(clean_game_log(spark, tiny)).where("target != 2") \
        .select("team", "date", "target", *cands).toPandas().dropna(subset=cands)
    rows = rows.sort_values(["date", "team"]).reset_index(drop=True)
    for c in cands:
        lo, hi = rows[c].min(), rows[c].max()
        rows[c] = (rows[c] - lo) / ((hi - lo) if hi != lo else 1.0)
    expected = _brute_selection(rows, cands, models.SELECTION_ROUNDS)
    got = models.forward_feature_selection(spark, tiny).orderBy("round").collect()
    assert [(r["feature"], r["n_correct"]) for r in got] == expected
    assert [r["round"] for r in got] == list(range(1, 11))


def test_fit_before_keeps_later_seasons_out_of_selection(spark, tiny, scratch):
    """Changing a later season's statistics must not change what is fitted before it."""
    from boxline.jobs import models

    log = spark.read.parquet(f"{tiny}/team_game_log.parquet")
    last = log.agg(F.max("season")).first()[0]
    changed = log.withColumn("pts", F.when(F.col("season") == last, F.col("pts") * 3 + 7)
                             .otherwise(F.col("pts")))
    os_dir = f"{scratch}/changed"
    changed.write.parquet(f"{os_dir}/team_game_log.parquet")
    a_rows, a_cands = models.next_game_model_table(spark, tiny, fit_before=last)
    b_rows, b_cands = models.next_game_model_table(spark, os_dir, fit_before=last)
    assert a_cands == b_cands
    cols = ["team", "date", *a_cands]
    early_a = a_rows.where(F.col("season") < last).select(*cols).toPandas().sort_values(["team", "date"])
    early_b = b_rows.where(F.col("season") < last).select(*cols).toPandas().sort_values(["team", "date"])
    assert np.allclose(early_a[a_cands].to_numpy(float), early_b[a_cands].to_numpy(float))


def test_align_next_option(spark, tiny):
    from boxline.jobs import models

    default = models.next_game_backtest(spark, tiny).count()
    aligned = models.next_game_backtest(spark, tiny, align_next=True).count()
    assert default > 0 and aligned > 0


def test_walk_forward_with_an_estimator_matches_ridge(spark):
    """MLlib's linear regression, with the penalty rescaled to its loss, predicts like the ridge fits."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    df, _ = _frame(spark, n=400, p=3, seed=8, groups=4)
    df = df.withColumn("y", F.when(F.col("target") == 1, 1.0).otherwise(-1.0)).persist()

    def fit(train):
        return Pipeline(stages=[VectorAssembler(inputCols=["f0", "f1", "f2"], outputCol="x"), LinearRegression(
            featuresCol="x", labelCol="y", regParam=1.0 / train.count(), standardization=False, solver="normal")]).fit(train)

    seasons = seasons_to_test([0, 1, 2, 3])
    got = walk_forward_models(df, fit, "g", seasons).select("pos", F.col("prediction").alias("score")).toPandas()
    want = walk_forward(df, ["f0", "f1", "f2"], "target", "g", keep=["pos"], score_col="score").toPandas()
    both = got.merge(want, on="pos")
    assert seasons == [2, 3] and len(both) == len(got) == len(want) == 200
    # MLlib scales the penalty by the label's deviation, which is near 1 here.
    assert np.allclose(both.score_x, both.score_y, atol=1e-3)


def test_winner_ranks(spark):
    from boxline.jobs.models import rank_winners

    rows = [("L", "2001-02", 3, "C", 0, 0.9), ("L", "2001-02", 1, "A", 1, 0.5), ("L", "2001-02", 2, "B", 0, 0.5),
            ("L", "2002-03", 2, "B", 1, 0.7), ("L", "2002-03", 1, "A", 0, 0.7), ("M", "2002-03", 5, "E", 0, 0.1)]
    scored = spark.createDataFrame(rows, "LEAGUE_ID string, SEASON string, PLAYER_ID long, PLAYER_NAME string, MVP int, score double")
    assert sorted(map(tuple, rank_winners(scored).collect())) == [
        ("L", "2001-02", 3, 2, "C", False), ("L", "2002-03", 2, 2, "A", False), ("M", "2002-03", 1, None, "E", False)]


def test_calibration_buckets_cover_the_backtest(spark, tiny):
    from boxline.jobs import models

    cal = models.next_game_calibration(spark, tiny).toPandas()
    preds = models.ridge_walk_forward_backtest(spark, tiny).toPandas()
    assert cal.n_rows.sum() == len(preds)
    for season, g in cal.groupby("season"):
        p = preds[preds.season == season]
        assert abs((g.observed_win_rate * g.n_rows).sum() / g.n_rows.sum() - p.actual.mean()) < 1e-9
    assert ((cal.mean_score >= cal.bucket_low - 1e-9) & (cal.mean_score < cal.bucket_high + 1e-9)).all()


def test_race_shares_of_winner_and_runner_up(spark):
    rows = [("L", "2020-21", 3, "C", 0, 0.2), ("L", "2020-21", 2, "B", 0, 0.2), ("L", "2020-21", 5, "W", 1, 0.5),
            ("L", "2020-21", 4, "W", 1, 0.1), ("M", "2020-21", 9, "X", 0, 0.0)]
    scored = spark.createDataFrame(rows, "LEAGUE_ID string, SEASON string, PLAYER_ID long, PLAYER_NAME string, MVP int, score double")
    first, second = models.race_shares(scored).orderBy("LEAGUE_ID").collect()
    assert (first.n_candidates, first.winner_id, first.runner_up_id) == (4, 4, 2)
    assert (round(first.winner_share, 6), round(first.runner_up_share, 6), round(first.margin, 6)) == (10.0, 20.0, -10.0)
    assert tuple(second)[2:] == (1, None, None, None, 9, "X", None, None)


def test_compared_models_share_rows_and_agree_with_the_ridge_backtest(spark, tiny):
    got = models.compare_game_models(spark, tiny).toPandas()
    expected = models.backtest_accuracy_by_season(spark, tiny).toPandas().set_index("season")
    by_model = {m: g.set_index("season") for m, g in got.groupby("model")}
    assert set(by_model) == {"ridge", "home", "forest", "boosted"}
    for name, rows in by_model.items():
        assert rows.n_rows.sort_index().tolist() == expected.n_rows.sort_index().tolist(), name
    for name, column in (("ridge", "accuracy"), ("home", "home_accuracy")):
        assert np.allclose(by_model[name].accuracy.sort_index(), expected[column].sort_index())


def test_equal_matchups_are_counted_and_not_fitted_one_by_one(spark):
    """A thousand times the teams, a hundred times the rows: the models read no more than 32 rows for each distinct one."""
    distinct = [(s, h, w / 10, 0.5, t) for s in (2020, 2021, 2022) for h in (0, 1) for w in (2, 8) for t in (w // 8, w // 8, 1 - h)]
    rows = spark.range(1000).select(F.concat(F.lit("T"), "id").alias("team"), F.current_date().alias("date")).join(
        spark.createDataFrame(distinct, "season int, home_next int, win_rate_10 double, opp_win_rate_10 double, target int"))
    blocks = rows.select("*", F.lit(1).alias("n_rows"), F.pmod(F.xxhash64("team"), F.lit(models.TEAM_BLOCKS)).alias("block"))
    counted = models.counted_matchups(blocks, "season")
    assert counted.count() <= 32 * len(set(distinct)) and counted.agg(F.sum("n_rows")).first()[0] == rows.count()
    by_tree = models.compare_models(rows, {"tree": DecisionTreeRegressor(labelCol="target", featuresCol="_features", predictionCol="score")})
    got = {r.season: (r.n_rows, r.n_correct) for r in by_tree.where("model = 'tree'").collect()}
    assert got == {2022: (12000, 10000), None: (12000, 10000)}


def test_award_forecast_ranks_every_candidate(spark, tiny):
    got = models.award_forecast_for_years(spark, tiny, 2008, 2016, 2015).toPandas()
    for _, league in got.groupby("LEAGUE_ID"):
        league = league.sort_values("RANK")
        assert league.RANK.tolist() == list(range(1, len(league) + 1))
        assert (league.PROB.diff().dropna() <= 0).all()
    with pytest.raises(ValueError):
        models.award_forecast_for_years(spark, tiny, 2016, 2015, 2015)


def test_award_fits_read_stored_rows(spark, tiny, monkeypatch):
    """A fit reads its rows many times, so the feeds are joined once and the result is written."""
    from boxline.jobs import models

    monkeypatch.setattr(models, "fit_award_model", lambda train: train.inputFiles())
    monkeypatch.setattr(models, "load_or_build", lambda spark, base, fingerprint, build, save, load: build())
    for files in (models.award_model(spark, tiny), models.fit_award_model_for_years(spark, tiny, 2000, 2025)):
        assert files and not any("player_season" in f for f in files)


def test_backtests_select_from_stored_rows(spark, tiny, monkeypatch):
    """The selection and the backtest read their rows several times, so these are built once and written."""
    from boxline.jobs import models
    from boxline.plans.selection import SelectionStep

    seen = []

    def first_candidate(rows, candidates, *_):
        seen.extend(rows.inputFiles())
        return [SelectionStep(candidates[0], 1, 0)]

    monkeypatch.setattr(models, "forward_select_by_time", first_candidate)
    models.baseline_game_backtest(spark, tiny)
    assert seen and not any("team_game_log" in f for f in seen)
