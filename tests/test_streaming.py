"""Streaming jobs: files arrive in any order and batch split, with a restart midway;
the final result must equal the batch computation."""

import datetime
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from boxline.jobs import games as batch_games
from boxline.jobs import pages as batch_pages
from boxline.operators import games as G
from boxline.sources.schemas import FETCHED_PAGES, TEAM_GAME_LOG
from boxline.streaming import game_log, pages


def _split(src_file, out_dir, n_files, seed=1):
    """Shuffle a table's rows and write them as numbered files, returned in arrival order."""
    table = pq.read_table(src_file)
    order = np.random.default_rng(seed).permutation(table.num_rows)
    os.makedirs(out_dir)
    paths = []
    for i, chunk in enumerate(np.array_split(order, n_files)):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.take(pa.array(chunk)), path)
        paths.append(path)
    return paths


def _stage(paths, landing, upto):
    """Move the first ``upto`` files into the landing folder (a file is complete once it lands)."""
    os.makedirs(landing, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(landing, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)


def _run_in_two_parts(tmp, src, n_files, run):
    paths = _split(src, f"{tmp}/incoming", n_files)
    landing = f"{tmp}/landing"
    _stage(paths, landing, n_files // 2)
    run(landing, f"{tmp}/job", 2)
    _stage(paths, landing, n_files)
    return run(landing, f"{tmp}/job", 2)


def _rows(df, cols):
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


@pytest.fixture()
def log_file(tiny):
    return f"{tiny}/team_game_log.parquet"


def test_upsert_equals_batch_clean_log(spark, scratch, tiny, log_file):
    out = _run_in_two_parts(scratch, log_file, 6,
                            lambda src, ws, k: game_log.upsert_game_log(spark, src, ws, k))
    expected = G.clean_game_log(spark.read.schema(TEAM_GAME_LOG).parquet(log_file))
    assert _rows(out, game_log.UPSERT_COLUMNS) == _rows(expected, game_log.UPSERT_COLUMNS)


def test_live_standings_equal_batch(spark, scratch, tiny, log_file):
    out = _run_in_two_parts(scratch, log_file, 5,
                            lambda src, ws, k: game_log.live_standings(spark, src, ws, k))
    exp = batch_games.team_season_standings(spark, tiny).select(
        "league", "season", "team", "games", "wins", "win_pct", "point_diff")
    got = [tuple(round(v, 9) if isinstance(v, float) else v for v in r)
           for r in _rows(out, exp.columns)]
    want = [tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in _rows(exp, exp.columns)]
    assert got == want


def test_rolling_form_equals_batch(spark, scratch, tiny, log_file):
    out = _run_in_two_parts(scratch, log_file, 5,
                            lambda src, ws, k: game_log.rolling_form(spark, src, ws, k))
    exp = batch_games.rolling_form_10(spark, tiny).select(
        "game_id", "team", "date", "season", F.col("won_rolling10").alias("win_rate_10"))
    got = {(r[0], r[1]): r for r in _rows(out, exp.columns)}
    want = {(r[0], r[1]): r for r in _rows(exp, exp.columns)}
    assert got.keys() == want.keys()
    for k, r in want.items():
        g = got[k]
        assert g[:4] == r[:4]
        assert (g[4] is None and r[4] is None) or abs(g[4] - r[4]) < 1e-12


def test_load_volume_equals_batch(spark, scratch, tiny, log_file):
    out = _run_in_two_parts(scratch, log_file, 4,
                            lambda src, ws, k: game_log.load_volume_hourly(spark, src, ws, k))
    raw = spark.read.schema(TEAM_GAME_LOG).parquet(log_file)
    lag = F.floor((F.unix_micros("loaded_at") - F.unix_micros(F.to_timestamp("date"))) / 86400e6)
    exp = raw.groupBy("league", F.date_trunc("hour", "loaded_at").alias("window_start")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("game_id").alias("n_games"),
        F.max(lag).cast("int").alias("max_lag_days"))
    assert _rows(out, exp.columns) == _rows(exp, exp.columns)


def test_page_ingest_stores_each_key_once(spark, scratch, tiny):
    store = spark.read.parquet(f"{tiny}/page_store.parquet")
    out = _run_in_two_parts(scratch, f"{tiny}/fetched_pages.parquet", 4,
                            lambda src, ws, k: pages.ingest_page_stream(spark, src, store, ws, k))
    exp = batch_pages.ingest_pages(spark, spark.read.schema(FETCHED_PAGES).parquet(
        f"{tiny}/fetched_pages.parquet"), store, f"{scratch}/batch_store")
    assert _rows(out, ["kind", "file_name"]) == _rows(exp, ["kind", "file_name"])
    landed = spark.read.parquet(f"{tiny}/fetched_pages.parquet").where(
        "status = 200 AND html <> ''").select("url", F.octet_length("html").alias("n_bytes"))
    assert out.join(landed, ["url", "n_bytes"], "left_anti").count() == 0


def test_rerun_without_new_files_changes_nothing(spark, scratch, log_file):
    paths = _split(log_file, f"{scratch}/incoming", 2)
    _stage(paths, f"{scratch}/landing", 2)
    first = _rows(game_log.live_standings(spark, f"{scratch}/landing", f"{scratch}/job"),
                  ["league", "season", "team", "games"])
    second = _rows(game_log.live_standings(spark, f"{scratch}/landing", f"{scratch}/job"),
                   ["league", "season", "team", "games"])
    assert first == second


def test_a_corrected_season_moves_the_game(spark, scratch):
    """A row loaded later with another season leaves its old team-season; incomplete rows count as in the batch job."""
    def land(n, *rows):
        day = datetime.date(2020, 1, 1)
        made_up = [dict(zip(("game_id", "team", "season", "won", "loaded_at"), r), league="L", date=day, pts=9.0, pts_opp=7.0)
                   for r in rows]
        spark.createDataFrame([tuple(r.get(f) for f in TEAM_GAME_LOG.names) for r in made_up], TEAM_GAME_LOG) \
            .coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        return _rows(game_log.live_standings(spark, f"{scratch}/landing", f"{scratch}/job"),
                     ["season", "team", "games", "wins", "point_diff"])

    early, late = datetime.datetime(2020, 1, 2), datetime.datetime(2020, 1, 3)
    assert land(1, (1, "A", 2019, True, early), (2, None, 2019, False, early)) == \
        [(2019, "A", 1, 1, 2.0), (2019, None, 1, 0, 2.0)]
    assert land(2, (1, "A", 2020, True, late)) == [(2019, None, 1, 0, 2.0), (2020, "A", 1, 1, 2.0)]
    assert land(3, (1, "A", 2019, False, early)) == [(2019, None, 1, 0, 2.0), (2020, "A", 1, 1, 2.0)]
