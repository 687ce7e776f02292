"""Ingest jobs: quarantine, latest version wins, and reruns leave the same tables."""

import pytest
from pyspark.sql import functions as F

from boxline.jobs import ingest
from boxline.sources.schemas import PLAYER_SEASON_ADVANCED, PLAYER_SEASON_BASIC, TEAM_GAME_LOG


def _log_rows(spark, tiny):
    raw = spark.read.schema(TEAM_GAME_LOG).parquet(f"{tiny}/team_game_log.parquet")
    # Made-up invalid rows: a team playing itself, a bad venue and a missing outcome.
    first = raw.limit(1)
    bad = (first.withColumn("team_opp", F.col("team"))
           .unionByName(first.withColumn("home", F.lit(2)).withColumn("game_id", F.lit(-1).cast("long")))
           .unionByName(first.withColumn("won", F.lit(None).cast("boolean"))
                        .withColumn("game_id", F.lit(-2).cast("long"))))
    return raw, raw.unionByName(bad)


def _written(spark, rows, folder):
    """``rows`` added to a folder as one more file, and the folder read as the raw log."""
    rows.coalesce(1).write.mode("append").parquet(folder)
    return spark.read.schema(TEAM_GAME_LOG).parquet(folder)


def test_game_log_ingest_quarantines_and_is_idempotent(spark, tiny, scratch):
    raw, with_bad = _log_rows(spark, tiny)
    source = _written(spark, with_bad, f"{scratch}/raw")
    table = ingest.ingest_game_log(source, f"{scratch}/log")
    files = table.rows().inputFiles()
    assert sorted(ingest.ingest_game_log(source, f"{scratch}/log").rows().inputFiles()) == sorted(files)
    clean = table.rows()
    assert clean.schema == TEAM_GAME_LOG
    quarantine = table.beside("quarantine", ingest.QUARANTINED_GAME)
    reasons = sorted(r["reject_reason"] for r in quarantine.collect())
    assert reasons == ["bad_home", "null_won", "team_equals_opponent"]
    keys = clean.groupBy("game_id", "team").count()
    assert keys.where("count > 1").count() == 0
    assert clean.count() == raw.select("game_id", "team").distinct().count()
    latest = raw.groupBy("game_id", "team").agg(F.max("loaded_at").alias("loaded_at"))
    assert clean.join(latest, ["game_id", "team", "loaded_at"], "left_anti").count() == 0
    nan = clean.where(F.isnan("fg3_pct") | F.isnan("ft_pct")).count()
    assert nan == 0


def _season_files(table):
    files = {}
    for name in table.rows().inputFiles():
        files.setdefault(int(name.split("/season=")[1].split("/")[0]), set()).add(name)
    return files


def test_new_files_rewrite_only_the_seasons_they_touch(spark, tiny, scratch):
    raw = spark.read.schema(TEAM_GAME_LOG).parquet(f"{tiny}/team_game_log.parquet")
    *_, old, new, last = sorted(r.season for r in raw.select("season").distinct().collect())
    first = _season_files(ingest.ingest_game_log(_written(spark, raw.where(F.col("season") < last), f"{scratch}/raw"), f"{scratch}/log"))
    table = ingest.ingest_game_log(_written(spark, raw.where(F.col("season") == last), f"{scratch}/raw"), f"{scratch}/log")
    second = _season_files(table)
    assert last not in first and second.keys() == {*first, last} and all(second[s] == first[s] for s in first)

    # A made-up correction moves one game to another season; it comes with a made-up invalid row.
    later = F.col("loaded_at") + F.expr("interval 10 years")
    moved = raw.where(F.col("season") == old).orderBy("game_id", "team", "loaded_at").limit(1) \
        .withColumn("season", F.lit(new)).withColumn("loaded_at", later)
    source = _written(spark, moved.unionByName(moved.withColumn("home", F.lit(7))), f"{scratch}/raw")

    class Stopped(Exception):
        pass

    def stop(*args, **kwargs):
        raise Stopped

    commit, table.spark.createDataFrame = table.spark.createDataFrame, stop  # the load stops right before its commit
    try:
        with pytest.raises(Stopped):
            ingest.ingest_game_log(source, f"{scratch}/log")
        assert _season_files(table) == second
    finally:
        table.spark.createDataFrame = commit
    third = _season_files(ingest.ingest_game_log(source, f"{scratch}/log"))
    assert {s for s in third if third[s] != second[s]} == {old, new}
    whole = ingest.ingest_game_log(source, f"{scratch}/at-once")
    assert table.rows().count() == whole.rows().count() and table.rows().exceptAll(whole.rows()).count() == 0
    assert table.beside("quarantine", ingest.QUARANTINED_GAME).count() == 1


def test_a_large_season_is_written_in_parts(spark, tiny, scratch, monkeypatch):
    raw = _written(spark, spark.read.schema(TEAM_GAME_LOG).parquet(f"{tiny}/team_game_log.parquet"), f"{scratch}/raw")
    whole = ingest.ingest_game_log(raw, f"{scratch}/whole")
    monkeypatch.setattr(ingest, "BYTES_PER_TASK", 1 << 11)
    parts = ingest.ingest_game_log(raw, f"{scratch}/parts")
    assert all(len(files) > 1 for files in _season_files(parts).values())
    assert parts.rows().count() == whole.rows().count() and parts.rows().exceptAll(whole.rows()).count() == 0


def test_a_changed_file_loads_the_table_anew(spark, tiny, scratch):
    raw = spark.read.schema(TEAM_GAME_LOG).parquet(f"{tiny}/team_game_log.parquet")
    ingest.ingest_game_log(_written(spark, raw, f"{scratch}/raw"), f"{scratch}/log")
    raw.where("season % 2 = 0").coalesce(1).write.mode("overwrite").parquet(f"{scratch}/raw")
    table = ingest.ingest_game_log(spark.read.schema(TEAM_GAME_LOG).parquet(f"{scratch}/raw"), f"{scratch}/log")
    assert table.rows().where("season % 2 = 1").count() == 0 < table.rows().count()
    empty = ingest.ingest_game_log(_written(spark, raw.limit(0), f"{scratch}/none"), f"{scratch}/empty")
    assert empty.rows().count() == 0


def test_player_feed_ingest(spark, tiny, scratch):
    basic = spark.read.schema(PLAYER_SEASON_BASIC).parquet(f"{tiny}/player_season_basic.parquet")
    advanced = spark.read.schema(PLAYER_SEASON_ADVANCED).parquet(f"{tiny}/player_season_advanced.parquet")
    # A made-up row without a league goes to quarantine.
    no_league = basic.limit(1).withColumn("LEAGUE_ID", F.lit(None).cast("string"))
    folder = ingest.ingest_feeds(spark, basic.unionByName(no_league), advanced, f"{scratch}/feeds")
    clean = spark.read.schema(PLAYER_SEASON_BASIC).parquet(f"{folder}/basic")
    assert clean.count() == basic.select("PLAYER_ID", "SEASON").distinct().count()
    assert spark.read.parquet(f"{folder}/basic_quarantine").count() == 1
    assert clean.where(F.isnan("FG3_PCT")).count() == 0
    assert ingest.ingest_feeds(spark, basic.unionByName(no_league), advanced,
                               f"{scratch}/feeds") == folder
