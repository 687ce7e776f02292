"""Player feed rules on small hand-built rows (names below are made up for the tests)."""

import math

from pyspark.sql import functions as F

from boxline.operators import players as P

KEYS = ("PLAYER_ID long, PLAYER_NAME string, TEAM_ID long, TEAM_ABBREVIATION string, AGE double, "
        "GP long, W long, L long, W_PCT double, MIN double, SEASON string, LEAGUE_ID string")


def _basic(spark, rows):
    stats = ", ".join(f"{c} double" for c in P.CANDIDATE_STATS if c not in ("PTS", "REB", "AST"))
    schema = KEYS + ", PTS double, REB double, AST double, " + stats
    pad = [1.0] * (len(P.CANDIDATE_STATS) - 3)
    return spark.createDataFrame([tuple(r) + tuple(pad) for r in rows], schema)


def _advanced(spark, rows):
    schema = KEYS + ", " + ", ".join(f"{c} double" for c in P.ADVANCED_RATINGS)
    return spark.createDataFrame([tuple(r) + (1.0,) * len(P.ADVANCED_RATINGS) for r in rows], schema)


def key(pid, name="Ana Marić", age=25.0, minutes=30.1):
    return (pid, name, 7, "AAA", age, 60, 40, 20, 0.667, minutes, "2019-20", "L1")


def test_candidate_threshold_and_null_safe_join(spark):
    basic = _basic(spark, [
        key(1) + (20.0, 5.0, 4.9), key(2) + (20.0, 5.0, 5.0), key(3) + (None, 5.0, 5.0),
        key(4) + (float("nan"), 30.0, 5.0), key(5, age=None) + (30.0, 1.0, 1.0),
        key(6, minutes=30.1) + (30.0, 1.0, 1.0)])
    adv = _advanced(spark, [key(1), key(2), key(3), key(4), key(5, age=None), key(6, minutes=30.2)])
    got = sorted(r["PLAYER_ID"] for r in P.award_candidates(basic, adv).collect())
    # 29.9 fails, 30.0 passes, null and NaN fail, null AGE joins null AGE, 30.1 != 30.2 drops.
    assert got == [2, 5]


def test_repeated_rows_count_once(spark):
    rows = [key(1) + (30.0, 5.0, 5.0)] * 3
    assert P.award_candidates(_basic(spark, rows), _advanced(spark, [key(1)])).count() == 1


def test_winner_label_ignores_case_not_accents(spark):
    cands = spark.createDataFrame(
        [(1, "ANA MARIĆ", "2019-20", "L1"), (2, "Ana Maric", "2019-20", "L1"),
         (3, "Ana Marić", "2020-21", "L1")],
        "PLAYER_ID long, PLAYER_NAME string, SEASON string, LEAGUE_ID string")
    winners = spark.createDataFrame([("2019-20", "L1", "Ana Marić"), ("2020-21", "L1", "")],
                                    "SEASON string, LEAGUE_ID string, WINNER string")
    got = {r["PLAYER_ID"]: r["MVP"] for r in P.label_candidates(cands, winners).collect()}
    assert got == {1: 1, 2: 0}  # the undecided season is left out


def test_share_and_rank(spark):
    df = spark.createDataFrame(
        [("L", i, 1.0) for i in range(1, 4)] + [("Z", 1, 0.0), ("Z", 2, 0.0)]
        + [("T", i, 5.0) for i in range(12, 0, -1)],
        "LEAGUE_ID string, PLAYER_ID long, score double")
    shares = {(r["LEAGUE_ID"], r["PLAYER_ID"]): r["PROB"]
              for r in P.share_of_total(df, ["LEAGUE_ID"], "score").collect()}
    assert shares[("L", 1)] == 33.333 and shares[("Z", 1)] is None
    ranked = P.rank_by_share(P.share_of_total(df, ["LEAGUE_ID"], "score"), ["LEAGUE_ID"]).collect()
    tied = sorted((r["RANK"], r["PLAYER_ID"]) for r in ranked if r["LEAGUE_ID"] == "T")
    assert tied == [(i, i) for i in range(1, 11)]
    assert sorted(r["RANK"] for r in ranked if r["LEAGUE_ID"] == "L") == [1, 2, 3]


def test_rounding_is_half_to_even(spark):
    df = spark.createDataFrame([(0.5015,), (0.5025,), (0.0005,)], "x double")
    got = [r[0] for r in df.select(F.rint(F.col("x") * 1000) / 1000).collect()]
    assert got == [round(0.5015 * 1000) / 1000, round(0.5025 * 1000) / 1000, 0.0]


def test_name_search(spark):
    df = spark.createDataFrame([("LeBron",), ("Leon",), ("ÉMILE",), (None,)], "PLAYER_NAME string")
    assert [r[0] for r in P.name_search(df, "le.ron").collect()] == ["LeBron"]
    assert [r[0] for r in P.name_search(df, "émile").collect()] == ["ÉMILE"]
    assert P.name_search(df, "").count() == 4 and P.name_search(df, None).count() == 4


def test_points_percentile_matches_percent_rank(spark):
    df = spark.createDataFrame(
        [("L", "S", i, float(v)) for i, v in enumerate([5, 5, 7, 9, 1])] + [("L", "S", 9, None),
                                                                            ("M", "S", 1, 3.0)],
        "LEAGUE_ID string, SEASON string, PLAYER_ID long, PTS double")
    got = {r["PLAYER_ID"] if r["LEAGUE_ID"] == "L" else -1: r["pct_rank"]
           for r in P.points_percentile(df).collect()}
    assert got == {0: 0.25, 1: 0.25, 2: 0.75, 3: 1.0, 4: 0.0, 9: None, -1: 0.0}


def test_stat_leaders_break_ties_by_id(spark):
    df = spark.createDataFrame([("L", "S", 5, "a", 10.0, 1.0, None), ("L", "S", 3, "b", 10.0, 2.0, None)],
                               "LEAGUE_ID string, SEASON string, PLAYER_ID long, PLAYER_NAME string, "
                               "PTS double, REB double, AST double")
    got = {r["stat"]: r["PLAYER_ID"] for r in P.stat_leaders(df).collect()}
    assert got == {"PTS": 3, "REB": 3}


def test_efficiency_is_null_when_a_term_is(spark):
    cols = ["PTS", "REB", "AST", "STL", "BLK", "FGA", "FGM", "FTA", "FTM", "TOV"]
    df = spark.createDataFrame([(1.0,) * 10, (None,) + (1.0,) * 9], ", ".join(f"{c} double" for c in cols))
    got = [r[0] for r in df.select(P.efficiency()).collect()]
    assert got[0] == 4.0 and got[1] is None and not any(isinstance(g, float) and math.isnan(g) for g in got)
