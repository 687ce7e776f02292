"""Box score pages, champions and scheduled games, on made-up pages and rows."""

import datetime

import pytest
from pyspark.sql import functions as F

from boxline.functions.tables import parse_box_score, parse_schedule
from boxline.jobs import playoffs

DAY = datetime.datetime(2024, 5, 1, tzinfo=datetime.timezone.utc)
PAGES = "page_id long, url string, fetched_at timestamp, status int, html string"


def table(team, pts, rest=""):
    return (f"<table class='stats game-basic' data-team=\"{team}\"><tr class=player><td data-stat=pts>99</td></tr>"
            f"<tr class=\"totals\"><th>Totals<td data-stat='pts'>{pts}</td><td data-stat=fg>{rest}</td></tr></table>")


def page(*tables, game="7"):
    """A made-up box score page with an old copy of a table in a comment and an unclosed tag."""
    return (f"<div id=content><!-- {table('OLD-1', 1)} --><div class=scorebox data-game='{game}' data-league=L1 "
            f"data-season=2024 data-date=2024-04-30><b>A at B</div><p>{''.join(tables)}")


@pytest.mark.parametrize("html,reason", [
    ("", "no_scorebox"), (page(), "0_team_tables"), (page(table("A", 1)), "1_team_tables"),
    (page(table("A", 1), table("A", 2)), "teams_not_told_apart"), (page(table("A", 1), table("B", "")), "no_score"),
    (page(table("A", 1), table("B", 2), game="x"), "unreadable_scorebox"),
    (page(table("A", 1), table("B", 2)) * 2, "several_scoreboxes")])
def test_unusable_pages_have_a_reason(html, reason):
    assert parse_box_score(html) == {"reason": reason}


def test_games_come_from_the_latest_page_and_reruns_add_nothing(spark, scratch):
    later, bad = DAY + datetime.timedelta(days=1), page(table("A", 1))
    rows = [(1, "/a", DAY, 200, page(table("A", 80, 30), table("B", 90, "?"))),
            (2, "/a", later, 200, page(table("A", 81, 31), table("B", 90, ""))),
            (2, "/a", later, 200, page(table("A", 81, 31), table("B", 90, ""))),
            (3, "/b", DAY, 200, bad), (4, "/c", DAY, 500, None), (5, "/d", DAY, 200, None)]
    pages = spark.createDataFrame(rows, PAGES)
    for _ in range(2):
        got = playoffs.ingest_box_scores(spark, pages, f"{scratch}/box").orderBy("home").collect()
        assert [(r.game_id, r.team, r.team_opp, r.home, r.won, r.pts, r.pts_opp, r.plus_minus, r.fg, r.fg_opp, r.ast)
                for r in got] == [(7, "A", "B", 0, False, 81, 90, -9, 31, None, None), (7, "B", "A", 1, True, 90, 81, 9, None, 31, None)]
        assert spark.read.parquet(f"{scratch}/box/games").count() == 4
        rejected = spark.read.parquet(f"{scratch}/box/quarantine").collect()
        assert sorted((r.page_id, r.reason) for r in rejected) == [(3, "1_team_tables"), (4, "not_landed"), (5, "no_scorebox")]


def test_champions_have_most_wins_and_later_playoffs_do_not_count(spark):
    played = "league string, season int, team string, won boolean"
    games = [("L", 2020, "A", True), ("L", 2020, "A", True), ("L", 2020, "B", True), ("L", 2021, "A", True), ("L", 2021, "B", True)]
    past = spark.createDataFrame(games, played)
    assert sorted(map(tuple, playoffs.champions(past).collect())) == [("L", 2020, "A"), ("L", 2021, "A"), ("L", 2021, "B")]
    records = spark.createDataFrame([("L", y, t, p, 0.0) for y in (2020, 2021, 2022) for t, p in (("A", 0.7), ("B", 0.5), ("C", 0.3))],
                                    "league string, season int, team string, win_pct double, point_diff double")
    result = lambda df: [tuple(r) for r in playoffs.forecast_champions(records, df, 2022).orderBy("rank").collect()]
    now = result(past)
    assert [(r[2], r[3], r[6]) for r in now] == [("A", 1, 2), ("B", 2, 1), ("C", 3, 0)] and abs(sum(r[4] for r in now) - 100) < 1e-9
    assert result(past.union(spark.createDataFrame([("L", 2022, "C", True)], played))) == now
    assert [r[4] for r in result(past.where("season > 2022"))] == [None] * 3


def test_schedule_rows_without_a_score():
    head = "<tr><th>Date<th>Visitor<th>PTS<th>Home<th>PTS</tr>"
    row = "<tr><th><a href=x>{}</a></th><td><a>A-1</a></td><td>{}</td><td>B-2</td><td></td></tr>"
    html = (f"<table>{head}{row.format('Fri, Jan 10, 2025', '')}</table><div id='all_schedule'><table>{head}"
            f"{row.format('Sat, Jan 11, 2025', '')}{row.format('Sun, Jan 12, 2025', '90')}{row.format('soon', '')}</table></div>")
    assert parse_schedule(html) == [{"date": datetime.date(2025, 1, 11), "visitor": "A-1", "home": "B-2"}]


def test_game_forecast_ignores_the_log_from_the_first_game_on(spark, tiny):
    from boxline.jobs.games import clean_game_log

    log = clean_game_log(spark, tiny)
    day = log.agg(F.max("date")).first()[0] - datetime.timedelta(days=60)
    with_form = log.where(F.col("date") < day).groupBy("team", "season").count().where("count >= 10").select("team").distinct()
    teams = [r.team for r in with_form.orderBy("team").limit(2).collect()]
    games = spark.createDataFrame([(day, teams[0], teams[1]), (day, teams[0], "NEW-1")], "date date, visitor string, home string")
    result = lambda df: sorted(map(tuple, playoffs.forecast_games(games, df).collect()), key=str)
    now = result(log)
    assert now == result(log.withColumn("won", F.when(F.col("date") >= day, ~F.col("won")).otherwise(F.col("won"))))
    assert {r[2]: r[6] for r in now}["NEW-1"] is None and {r[2]: r[6] for r in now}[teams[1]] in (0, 1)
    assert playoffs.forecast_games(games.where("false"), log).count() == 0


@pytest.fixture(scope="module")
def season_log(spark):
    """A made-up league: each pair of six teams meets nine times a season; the stronger one mostly wins."""
    rows, game = [], 0
    for season in (2021, 2022, 2023):
        for n in range(9):
            for i in range(6):
                for j in range(i + 1, 6):
                    game += 1
                    day = datetime.date(season - 1, 11, 1) + datetime.timedelta(days=(n * 15 + i * 6 + j))
                    won = (game * 7 + season) % 10 < 3 + j - i
                    for team, other, home, w in ((f"T{j}", f"T{i}", 1, won), (f"T{i}", f"T{j}", 0, not won)):
                        rows.append((game, "L", season, day, team, other, home, w))
    rows = list({(r[3], r[4]): r for r in rows}.values())  # a team plays once a day
    return spark.createDataFrame(rows, "game_id long, league string, season int, date date, team string, team_opp string, home int, won boolean").persist()


def test_projected_standings_add_forecast_wins(spark, season_log):
    day = datetime.date(2023, 1, 20)
    games = [(day, "T0", "T1", 1), (day, "T2", "T3", 0), (day + datetime.timedelta(days=1), "T1", "T0", None),
             (datetime.date(2023, 11, 1), "T0", "T1", 1), (day, "NEW", "T5", 1)]
    forecasts = spark.createDataFrame(games, "date date, visitor string, home string, home_wins int")
    log = season_log.toPandas()
    past = log[(log.season == 2023) & (log.date < day)]
    left, ahead, open_ = (dict(T0=a, T1=b, T2=c, T3=d, T5=e) for a, b, c, d, e in ((2, 2, 1, 1, 1), (0, 1, 1, 0, 1), (1, 1, 0, 0, 0)))
    want = []
    for team, rows in past.groupby("team"):
        wins = int(rows.won.sum())
        want.append((team, wins, len(rows) - wins, left.get(team, 0), ahead.get(team, 0), open_.get(team, 0), wins + ahead.get(team, 0)))
    want = [("L", 2023, t[0], n + 1, *t[1:]) for n, t in enumerate(sorted(want, key=lambda t: (-t[6], -t[1], t[0])))]
    other = season_log.limit(2).withColumn("league", F.lit("X")).withColumn("team", F.lit("X1")).withColumn("season", F.lit(2023))
    got = playoffs.project_standings(forecasts, season_log.unionByName(other)).orderBy("rank").collect()
    assert [tuple(r) for r in got] == want


def test_playoff_games_are_scored_by_earlier_seasons(spark, season_log):
    import numpy as np

    from boxline.operators.timeseries import matchup_rows

    matchups = matchup_rows(season_log.withColumn("win_rate", F.col("won")), ["win_rate"], "_10").persist()
    games = [(900 + n, "L", season, datetime.date(season, month, 1), a, b, 1, True) for n, (season, month, a, b) in enumerate(
        [(2021, 6, "T5", "T0"), (2022, 6, "T5", "T0"), (2023, 6, "T2", "T4"), (2023, 6, "T2", "NEW"), (2022, 1, "T1", "T3")])]
    table = spark.createDataFrame(games, season_log.schema)
    both = table.unionByName(table.select("game_id", "league", "season", "date", F.col("team_opp").alias("team"),
                                          F.col("team").alias("team_opp"), F.lit(0).alias("home"), (~F.col("won")).alias("won")))
    got = {r.game_id: r for r in playoffs.backtest_playoffs(both, season_log, matchups).collect()}
    log, known = season_log.toPandas().sort_values("date"), matchups.toPandas()
    assert got.keys() == {901, 902, 903, 904}  # nothing is known before the first season

    def form(team, season, day):
        rows = log[(log.team == team) & (log.season == season) & (log.date < day)].won.tail(10)
        return rows.mean() if len(rows) == 10 else None

    for game, _, season, day, home, visitor, *_ in games[1:]:
        train = known[known.season < season]
        x = np.column_stack([train[["home_next", "win_rate_10", "opp_win_rate_10"]].astype(float), np.ones(len(train))])
        w = np.linalg.solve(x.T @ x + np.diag([1.0, 1, 1, 0]), x.T @ np.where(train.target == 1, 1.0, -1.0))
        forms, r = (form(home, season, day), form(visitor, season, day)), got[game]
        assert (r.home_form, r.visitor_form) == forms and r.actual == 1
        if None in forms:
            assert r.score is None and r.predicted is None
        else:
            assert abs(r.score - np.array([1, *forms, 1]) @ w) < 1e-9 and r.predicted == int(r.score > 0)


def test_statistics_of_a_page_are_looked_up_in_a_loop(spark, capsys):
    """A look-up by name for each of the many columns makes the generated code too long for the JVM to compile."""
    from boxline.functions.tables import box_score

    # A made-up empty page: only the plan matters here.
    pages = spark.sql("SELECT 1L AS page_id, 'u' AS url, timestamp'2024-01-01' AS fetched_at, '' AS html")
    capsys.readouterr()
    playoffs.game_rows(pages.withColumn("box", box_score(F.col("html")))).explain()
    assert "stats[fg" not in capsys.readouterr().out
