"""The ridge estimator: against a closed form, saved and reloaded, and extended by new rows."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from boxline.jobs import games, models
from boxline.plans.ridge import RidgeClassifier, RidgeClassifierModel
from boxline.plans.selection import seasons_to_test, walk_forward_models

FEATURES = ["a", "b", "same"]


@pytest.fixture()
def rows(spark):
    draw = np.random.default_rng(4)
    a, b = draw.normal(100, 20, 300), draw.integers(0, 2, 300)
    frame = pd.DataFrame({"n": range(300), "season": np.arange(300) // 100, "a": a, "b": b, "same": 3,
                          "label": (a / 20 + b + draw.normal(size=300) > 5.5).astype(int)})
    return spark.createDataFrame(frame), frame


def plain_scores(train, test, features, label, alpha=1.0):
    """Scaled by the training range, then solved in closed form with the intercept as a column of its own."""
    low, width = train[features].min().to_numpy(float), np.ptp(train[features].to_numpy(float), axis=0)
    scale = lambda df: np.column_stack([np.where(width > 0, (df[features] - low) / np.where(width > 0, width, 1), 0), np.ones(len(df))])
    x, y = scale(train), np.where(train[label] == 1, 1.0, -1.0)
    return scale(test) @ np.linalg.solve(x.T @ x + alpha * np.diag([*[1.0] * len(features), 0.0]), x.T @ y)


def test_extended_and_reloaded_models_equal_a_fit_of_all_rows(spark, rows, scratch):
    df, frame = rows
    estimator = RidgeClassifier(inputCols=FEATURES)
    model = estimator.fit(df.where("season = 0")).extended(df.where("season = 1"))
    model.save(f"{scratch}/model")
    loaded = RidgeClassifierModel.load(f"{scratch}/model")
    assert loaded.getInputCols() == FEATURES and loaded.coefficients()[1] == model.coefficients()[1]
    got = loaded.transform(df.where("season = 2")).toPandas().sort_values("n")
    want = plain_scores(frame[frame.season < 2], frame[frame.season == 2], FEATURES, "label")
    assert np.allclose(got.score, want, atol=1e-9) and (got.prediction == (want > 0)).all()
    together = estimator.fit(df.where("season < 2")).transform(df).toPandas().sort_values("n")
    assert np.allclose(together.score[200:], want, atol=1e-9)


def test_missing_values_and_no_rows(spark, rows):
    df, _ = rows
    gaps = df.withColumn("a", F.when(F.col("n") % 2 == 0, F.col("a")))
    model = RidgeClassifier(inputCols=FEATURES).fit(gaps)
    assert np.allclose(model.coefficients()[0], RidgeClassifier(inputCols=FEATURES).fit(df.where("n % 2 = 0")).coefficients()[0])
    assert model.transform(gaps).where("n = 1").select("score", "prediction").first() == (None, None)
    with pytest.raises(ValueError, match="no training rows"):
        RidgeClassifier(inputCols=FEATURES).fit(df.limit(0))


def test_walk_forward_equals_the_ridge_backtest(spark, tiny):
    matchups = models.matchup_table(spark, tiny).persist()
    seasons = seasons_to_test(sorted(r[0] for r in matchups.select("season").distinct().collect()))[-2:]
    ridge = RidgeClassifier(inputCols=models.MATCHUP_FEATURES, labelCol="target", scaled=False)
    got = walk_forward_models(matchups, ridge.fit, "season", seasons).select("team", "date", "prediction")
    want = models.ridge_walk_forward_backtest(spark, tiny).where(F.col("season").isin(seasons)).select("team", "date", "prediction")
    assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0


def test_saved_game_model_adds_a_season_without_the_earlier_ones(spark, tiny, scratch):
    table = games.next_game_feature_table(spark, tiny).persist()
    frame = table.toPandas()
    seasons = sorted(frame.season.unique().tolist())
    last, features = seasons[-1], models.NEXT_GAME_FEATURES
    got = models.train_game_model(spark, tiny).toPandas().sort_values(["team", "date"])
    test = frame[frame.season == last].sort_values(["team", "date"])
    want = plain_scores(frame[frame.season < last], test, features, "target")
    assert len(got) == len(test) and np.allclose(got.score, want, atol=1e-6)
    models.game_model(table, seasons[:-2], scratch)
    # Earlier seasons are gone: only the saved model knows them.
    model = models.game_model(table.where(F.col("season") == seasons[-2]), seasons[:-1], scratch)
    assert np.allclose(model.transform(table.where(F.col("season") == last)).toPandas().sort_values(["team", "date"]).score, want, atol=1e-6)
    with pytest.raises(ValueError):
        models.train_game_model(spark, tiny, seasons[0])
