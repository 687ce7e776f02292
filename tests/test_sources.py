"""Readers for feeds that arrive as CSV exports, stored page files or roster JSON files."""

import json
import os

import pytest
from pyspark.sql import functions as F

from boxline.operators.games import clean_game_log
from boxline.sources import tables
from boxline.sources.schemas import TEAM_GAME_LOG


def test_csv_round_trip_with_missing_tokens(spark, odd, scratch):
    log = spark.read.schema(TEAM_GAME_LOG).parquet(f"{odd}/team_game_log.parquet").limit(200)
    log.write.option("header", True).csv(f"{scratch}/csv")
    # A made-up export line with 'NA' tokens and a stray word in a numeric field.
    header = ",".join(TEAM_GAME_LOG.fieldNames())
    values = ["1", "2020-01-05", "2020", "L1", "A", "B", "1", "true", "240", "NA", "x"]
    values += ["NA"] * (len(TEAM_GAME_LOG.fields) - len(values) - 2) + ["/boxscores/a.html",
                                                                       "2020-01-06T00:00:00Z"]
    with open(f"{scratch}/csv/extra.csv", "w") as f:
        f.write(header + "\n" + ",".join(values) + "\n")
    back = tables.read_csv_table(spark, f"{scratch}/csv", "team_game_log")
    assert back.schema == TEAM_GAME_LOG
    assert back.count() == 201
    odd_row = back.where(F.col("game_id") == 1).first()
    assert odd_row["fg"] is None and odd_row["fga"] is None and odd_row["mp"] == 240.0
    assert odd_row["won"] is True and odd_row["loaded_at"] is not None
    same = clean_game_log(back.where(F.col("game_id") != 1))
    assert same.count() == clean_game_log(log).count()


def test_csv_files_have_their_own_headers_and_keep_text(spark, scratch):
    os.makedirs(f"{scratch}/csv")
    # Made-up exports with columns in different orders, an unknown column and difficult texts.
    with open(f"{scratch}/csv/a.csv", "w", newline="") as f:
        f.write('SEASON,LEAGUE_ID,WINNER\n2019-20,NA,"two\r\nlines, ""quoted"""\n2020-21,"", b\\ \n')
    with open(f"{scratch}/csv/b.csv", "w") as f:
        f.write("WINNER,other,SEASON,LEAGUE_ID\nnull,x,2021-22,\n")
    rows = {tuple(r) for r in tables.read_csv_table(spark, f"{scratch}/csv", "award_winners").collect()}
    assert rows == {("2019-20", "NA", 'two\r\nlines, "quoted"'), ("2020-21", "", " b\\ "), ("2021-22", None, "null")}
    with open(f"{scratch}/csv/c.csv", "w") as f:
        f.write("WINNER,SEASON\nx,2022-23\n")
    with pytest.raises(ValueError, match="c.csv lacks columns of award_winners: LEAGUE_ID"):
        tables.read_csv_table(spark, f"{scratch}/csv", "award_winners")


def test_csv_fields_are_only_cast(spark, tiny, scratch, capsys):
    """Longer expressions for each of the many fields make the generated code too long for the JVM to compile."""
    spark.read.parquet(f"{tiny}/team_game_log.parquet").write.option("header", True).csv(f"{scratch}/csv")
    tables.read_csv_table(spark, f"{scratch}/csv", "team_game_log").explain()
    plan = capsys.readouterr().out
    assert "CASE WHEN" not in plan and "array_contains" not in plan


def test_page_files_read_whole(spark, scratch):
    os.makedirs(f"{scratch}/pages")
    html = "<p>line one\n<a href='/b/1.html'>x</a>\n</p>"  # made-up page
    with open(f"{scratch}/pages/201901010ABC.html", "w") as f:
        f.write(html)
    rows = tables.read_page_files(spark, f"{scratch}/pages", "scores").collect()
    assert [(r["kind"], r["file_name"], r["html"]) for r in rows] == [
        ("scores", "201901010ABC.html", html)]


def test_roster_files(spark, scratch):
    os.makedirs(f"{scratch}/roster")
    doc = {"league": {"standard": [{"personId": 5, "firstName": "A", "lastName": "B", "isActive": True}]}}
    with open(f"{scratch}/roster/a.json", "w") as f:
        json.dump(doc, f, indent=2)  # a made-up multi-line document
    with open(f"{scratch}/roster/b.json", "w") as f:
        f.write("<html>error</html>")
    rows = tables.read_roster_files(spark, f"{scratch}/roster").select(
        F.inline_outer("league.standard")).where(F.col("personId").isNotNull()).collect()
    assert [(r["personId"], r["isActive"]) for r in rows] == [("5", True)]
