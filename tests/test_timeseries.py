"""Per-team time series on small hand-built game logs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boxline.operators import games as G
from boxline.operators import timeseries as T

SCHEMA = "team string, team_opp string, date date, season int, home int, won boolean, pts double"


def day(i):
    return dt.date(2020, 1, 1) + dt.timedelta(days=i)


def rows_of(df, *cols):
    return [tuple(r) for r in df.orderBy("team", "date").select(*cols).collect()]


def test_next_target_win_loss_unknown(spark):
    df = spark.createDataFrame([("A", "B", day(i), 2020, 1, w, 100.0)
                                for i, w in enumerate([True, False, True])], SCHEMA)
    assert [r[0] for r in rows_of(T.with_next_target(df), "target")] == [0, 1, 2]


def test_next_target_crosses_seasons(spark):
    df = spark.createDataFrame([("A", "B", day(0), 2020, 1, True, 1.0),
                                ("A", "B", day(300), 2021, 1, False, 1.0)], SCHEMA)
    assert [r[0] for r in rows_of(T.with_next_target(df), "target")] == [0, 2]


def test_rolling_mean_needs_ten_values(spark):
    df = spark.createDataFrame([("A", "B", day(i), 2020, 1, True, float(i + 1)) for i in range(11)],
                               SCHEMA)
    got = [r[0] for r in rows_of(T.with_rolling_means(df, ["pts"]), "pts_rolling10")]
    assert got[:9] == [None] * 9 and got[9:] == [5.5, 6.5]


def test_rolling_mean_null_in_frame(spark):
    data = [("A", "B", day(i), 2020, 1, True, None if i == 9 else float(i)) for i in range(20)]
    got = [r[0] for r in rows_of(T.with_rolling_means(spark.createDataFrame(data, SCHEMA), ["pts"]),
                                 "pts_rolling10")]
    assert got[:19] == [None] * 19 and got[19] is not None


def test_rolling_mean_restarts_each_season(spark):
    data = [("A", "B", day(i), 2020, 1, True, 1.0) for i in range(10)]
    data += [("A", "B", day(100 + i), 2021, 1, True, 1.0) for i in range(5)]
    got = [r[0] for r in rows_of(T.with_rolling_means(spark.createDataFrame(data, SCHEMA), ["pts"]),
                                 "pts_rolling10")]
    assert got[9] == 1.0 and got[10:] == [None] * 5


def _two_team_season(spark, n_games, season_offsets=(0,)):
    data = []
    for s, off in enumerate(season_offsets):
        for i in range(n_games):
            won = (i + s) % 3 != 0
            data.append(("A", "B", day(off + 2 * i), 2020 + s, i % 2, won, 100.0))
            data.append(("B", "A", day(off + 2 * i), 2020 + s, 1 - i % 2, not won, 90.0))
    return spark.createDataFrame(data, SCHEMA)


def test_short_season_leaves_no_matchup(spark):
    df = _two_team_season(spark, 9)
    assert T.matchup_rows(df.withColumn("win_rate", F.col("won")), ["win_rate"], "_10").count() == 0


def test_matchups_pair_both_teams_and_drop_last_game(spark):
    df = _two_team_season(spark, 12)
    rows = T.matchup_rows(df.withColumn("win_rate", F.col("won")), ["win_rate"], "_10")
    got = rows.orderBy("team", "date").collect()
    # Games 10 and 11 have a next game with full form; game 12 is the last one.
    assert len(got) == 4
    assert all(r["target"] in (0, 1) for r in got)
    a = [r for r in got if r["team"] == "A"]
    b = {r["date"]: r for r in got if r["team"] == "B"}
    for r in a:
        assert r["opp_win_rate_10"] == b[r["date"]]["win_rate_10"]


def test_next_context_after_dropping_warmup_rows(spark):
    df = _two_team_season(spark, 12, season_offsets=(0, 400))
    rolled = T.with_rolling_means(df.withColumn("win_rate", F.col("won")), ["win_rate"], 10, "_10")
    complete = rolled.where(F.col("win_rate_10").isNotNull())
    ahead = T.with_next_context(complete).where(F.col("team") == "A").orderBy("date").collect()
    last_of_first = [r for r in ahead if r["season"] == 2020][-1]
    assert last_of_first["date_next"] == day(400 + 2 * 9)  # game 10 of the next season


def test_season_to_date_and_rest(spark):
    data = [("A", "B", day(0), 2020, 1, True, 10.0), ("A", "B", day(1), 2020, 0, False, 5.0),
            ("A", "B", day(4), 2020, 1, True, 7.0)]
    df = spark.createDataFrame(data, SCHEMA).withColumn("pts_opp", F.lit(6.0)) \
        .withColumn("game_id", F.monotonically_increasing_id())
    std = rows_of(T.season_to_date(df), "games_before", "wins_before", "win_pct_before",
                  "avg_margin_before")
    assert std == [(0, 0, None, None), (1, 1, 1.0, 4.0), (2, 1, 0.5, 1.5)]
    rest = rows_of(T.rest_days(df), "rest_days", "back_to_back")
    assert rest == [(None, None), (0, True), (2, False)]


def test_streaks(spark):
    results = [True, True, False, True, True, True, False, False]
    df = spark.createDataFrame([("A", "B", day(i), 2020, 1, w, 1.0) for i, w in enumerate(results)],
                               SCHEMA)
    r = T.streaks(df).first()
    assert (r["longest_win_streak"], r["longest_loss_streak"], r["final_streak"]) == (3, 2, -2)


def test_positions_and_folds(spark):
    df = spark.createDataFrame([(f"T{i % 2}", day(i // 2)) for i in range(10)], "team string, date date")
    positioned, n = T.with_positions(df)
    test_fold, first = T.fold_columns(n)
    got = positioned.select("position", test_fold.alias("f"), first.alias("t")).orderBy("position").collect()
    assert n == 10 and [r["position"] for r in got] == list(range(10))
    assert [r["f"] for r in got] == [None] * 4 + [0, 0, 1, 1, 2, 2]
    assert [r["t"] for r in got] == [0] * 4 + [1, 1, 2, 2, None, None]


def test_clean_log_keeps_latest_version_and_reads_nan_as_null(spark):
    schema = "game_id long, team string, loaded_at timestamp, ast double, fg3_pct double"
    t0 = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([
        (1, "A", t0, 10.0, float("nan")),
        (1, "A", t0, 10.0, float("nan")),            # exact repeat
        (1, "A", t0 + dt.timedelta(days=30), 12.0, 0.5),  # later correction
        (1, "B", t0, 8.0, 0.25),
    ], schema)
    got = {(r["team"]): (r["ast"], r["fg3_pct"]) for r in G.clean_game_log(df).collect()}
    assert got == {"A": (12.0, 0.5), "B": (8.0, 0.25)}
    only_first = G.clean_game_log(df.where(F.col("ast") == 10.0)).collect()
    assert len(only_first) == 1 and only_first[0]["fg3_pct"] is None


def test_minmax_scaling(spark):
    df = spark.createDataFrame([(2.0, 5.0, None), (4.0, 5.0, 1.0), (6.0, 5.0, 3.0)],
                               "a double, b double, c double")
    got = [tuple(r) for r in G.minmax_scale(df, ["a", "b", "c"]).orderBy("a").collect()]
    assert got == [(0.0, 0.0, None), (0.5, 0.0, 0.0), (1.0, 0.0, 1.0)]


def test_row_versions_lists_changed_columns(spark):
    schema = "game_id long, team string, ast double, tov double, fg3_pct double, loaded_at timestamp"
    t0 = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([
        (1, "A", 10.0, 5.0, float("nan"), t0), (1, "A", 10.0, 5.0, float("nan"), t0),
        (1, "A", 11.0, 5.0, float("nan"), t0 + dt.timedelta(days=3)),
        (2, "A", 1.0, 1.0, 1.0, t0)], schema)
    got = G.row_versions(df).collect()
    assert len(got) == 1 and got[0]["n_versions"] == 2 and got[0]["changed_columns"] == ["ast"]


def test_game_issues(spark):
    schema = ("game_id long, team string, team_opp string, pts double, pts_opp double, won boolean, "
              "date date, season int, home int")
    df = spark.createDataFrame([
        (1, "A", "B", 100.0, 90.0, True, day(0), 2020, 1), (1, "B", "A", 90.0, 100.0, False, day(0), 2020, 0),
        (2, "A", "C", 100.0, 90.0, True, day(1), 2020, 1),
        (3, "A", "B", 100.0, 91.0, True, day(2), 2020, 1), (3, "B", "A", 90.0, 100.0, True, day(2), 2020, 1),
    ], schema)
    got = {(r["game_id"], r["issue"]) for r in G.game_issues(df).collect()}
    assert got == {(2, "one_side"), (3, "score_mismatch"), (3, "outcome_mismatch"), (3, "venue_mismatch")}


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_matchup_row_count_is_order_independent(spark, data_root, dataset):
    from boxline.jobs import games
    a = games.matchup_features(spark, f"{data_root}/{dataset}")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = games.matchup_features(spark, f"{data_root}/{dataset}")
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_adjusted_ratings_match_numpy(spark, tiny):
    import numpy as np

    from boxline.jobs.games import clean_game_log, team_rating_adjusted

    got = team_rating_adjusted(spark, tiny).toPandas()
    clean = clean_game_log(spark, tiny).select("league", "season", "team", "team_opp", "pts",
                                               "pts_opp").toPandas()
    clean["margin"] = clean.pts - clean.pts_opp
    for (league, season), g in clean.groupby(["league", "season"]):
        teams = sorted(g.team.unique())
        mov = g.groupby("team").margin.mean().reindex(teams).to_numpy()
        faced = np.array([[np.mean(g[g.team == t].team_opp == o) for o in teams] for t in teams])
        r = mov - mov.mean()
        for _ in range(2000):  # half steps settle whatever the schedule looks like
            opp = faced @ r
            raw = mov + opp
            r = (r + raw - raw.mean()) / 2
        mine = got[(got.league == league) & (got.season == season)].set_index("team").reindex(teams)
        assert np.allclose(mine.rating.to_numpy(), r, atol=1e-6)
        assert np.allclose(mine.mov.to_numpy(), mov, atol=1e-9)


def test_longer_logs_get_more_tasks(spark, tiny, monkeypatch, capsys):
    """Every shuffle of the game log has as many tasks as its bytes call for, whatever the session's number."""
    from boxline.jobs import games

    monkeypatch.setattr(games, "BYTES_PER_TASK", 1 << 9)
    tasks = games.log_tasks(spark, tiny)
    assert tasks > spark.sparkContext.defaultParallelism
    capsys.readouterr()
    games.next_game_feature_table(spark, tiny).explain()
    plan = capsys.readouterr().out
    assert plan.count(f", {tasks}), REPARTITION_BY_NUM") == plan.count("Exchange hashpartitioning") == 2
