"""Streaming jobs over the game log: upsert, live standings, rolling form, load volume.

Every micro-batch is merged into a keyed log under the job's workspace, in which
a (game_id, team) counts once, with its latest-loaded row: a version that arrives
after a newer one is ignored, and an exact repeat changes nothing.  Standings and
rolling form are then derived again, by the same functions as in the batch jobs,
for just those groups whose games changed.  All work runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from ..functions.cleaning import latest_per_key, nan_to_null
from ..operators.games import GAME_KEY, load_lag_days, split_valid
from ..operators.standings import standings
from ..operators.timeseries import rolling_mean_exprs
from ..sources.schemas import TEAM_GAME_LOG
from .common import commit_batch, compact, read_committed, read_stream, run_available

UPSERT_COLUMNS = ["game_id", "team", "date", "season", "won", "pts", "ast", "tov", "loaded_at"]
QUARANTINE = StructType([*TEAM_GAME_LOG.fields, StructField("reject_reason", StringType())])


def _latest(rows: DataFrame) -> DataFrame:
    return latest_per_key(rows, GAME_KEY, "loaded_at")


# ------------------------------------------------------------------ upsert

def upsert_game_log(spark: SparkSession, source: str, workspace: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge arriving game-log files into the clean table keyed by (game_id, team).

    Each micro-batch commits its valid rows (reduced to the latest version
    per key within the batch) and its quarantined rows; the table is the
    latest-loaded version of every key over all committed batches.
    """
    sink = f"{workspace}/sink"

    def process(batch: DataFrame, batch_id: int) -> None:
        def write(folder):
            valid, rejected = split_valid(batch)
            nan_to_null(_latest(valid)).write.parquet(f"{folder}/rows")
            rejected.write.parquet(f"{folder}/quarantine")
        commit_batch(spark, sink, batch_id, write)
        compact(spark, sink, batch_id, {"rows": (TEAM_GAME_LOG, _latest),
                                        "quarantine": (QUARANTINE, lambda rows: rows)})

    stream = read_stream(spark, source, TEAM_GAME_LOG, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(process), f"{workspace}/checkpoint")
    return upserted_game_log(spark, workspace)


def upserted_game_log(spark: SparkSession, workspace: str) -> DataFrame:
    """Current state of the upserted table."""
    return _latest(read_committed(spark, f"{workspace}/sink", TEAM_GAME_LOG, "rows"))


# ------------------------------------------------------------------ derived tables

def _matching(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``rows`` whose keys occur in ``others``; null keys match each other."""
    others = others.select(*[F.col(k).alias(f"_{k}") for k in keys])
    same = reduce(lambda a, b: a & b, [rows[k].eqNullSafe(others[f"_{k}"]) for k in keys])
    return rows.join(others, same, "left_semi")


def _keep_derived(spark: SparkSession, source: str, workspace: str, max_files_per_trigger: int | None,
                  columns: Sequence[str], group: Sequence[str], derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Keep ``derive(clean log)`` current, where each ``group`` of games gives its own result rows.

    A micro-batch commits its rows, the groups it touched (including those that a
    corrected row belonged to before) and these groups' new results.  A group's
    current result is the one of the last batch that touched it.
    """
    sink, columns = f"{workspace}/sink", list(dict.fromkeys([*GAME_KEY, "loaded_at", *group, *columns]))
    log_schema = StructType([TEAM_GAME_LOG[c] for c in columns])
    batch_field = StructField("batch_id", LongType())
    touched_schema = StructType([*[TEAM_GAME_LOG[c] for c in group], batch_field])
    derived = derive(spark.createDataFrame([], log_schema)).schema
    result_schema = StructType([*derived.fields, batch_field])

    def newest(touched: DataFrame) -> DataFrame:
        return touched.groupBy(*group).agg(F.max("batch_id").alias("batch_id"))

    def current(results: DataFrame) -> DataFrame:
        return _matching(results, newest(read_committed(spark, sink, touched_schema, "touched")), [*group, "batch_id"])

    def process(batch: DataFrame, batch_id: int) -> None:
        def write(folder):
            number = F.lit(batch_id).cast("long").alias("batch_id")
            nan_to_null(_latest(batch.select(*columns))).write.parquet(f"{folder}/log")
            new = spark.read.schema(log_schema).parquet(f"{folder}/log")
            log = read_committed(spark, sink, log_schema, "log").unionByName(new)
            _matching(log, new, GAME_KEY).select(*group, number).distinct().write.parquet(f"{folder}/touched")
            touched = spark.read.schema(touched_schema).parquet(f"{folder}/touched")
            derive(_matching(_latest(log), touched, group)).select("*", number).write.parquet(f"{folder}/result")
        commit_batch(spark, sink, batch_id, write)
        compact(spark, sink, batch_id, {"log": (log_schema, _latest), "touched": (touched_schema, newest),
                                        "result": (result_schema, current)})

    stream = read_stream(spark, source, TEAM_GAME_LOG, max_files_per_trigger)
    run_available(stream.writeStream.foreachBatch(process), f"{workspace}/checkpoint")
    return current(read_committed(spark, sink, result_schema, "result")).drop("batch_id")


def live_standings(spark: SparkSession, source: str, workspace: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep standings per (league, season, team) current as game rows stream in."""
    return _keep_derived(
        spark, source, workspace, max_files_per_trigger, ["won", "pts", "pts_opp"], ["league", "season", "team"],
        lambda log: standings(log).select("league", "season", "team", "games", "wins", "win_pct", "point_diff"))


def rolling_form(spark: SparkSession, source: str, workspace: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep each team's ten-game win rate current, including late and out-of-order rows.

    When any row of a team-season arrives, all its games are rated again, so a late
    game updates all later ones.
    """
    return _keep_derived(
        spark, source, workspace, max_files_per_trigger, ["date", "won"], ["team", "season"],
        lambda log: log.select("game_id", "team", "date", "season",
                               rolling_mean_exprs(["won"])["won_rolling10"].alias("win_rate_10")))


# ------------------------------------------------------------------ load volume

LOADS = StructType([
    StructField("league", StringType()), StructField("window_start", TimestampType()),
    StructField("game_id", LongType()), StructField("n_rows", LongType()), StructField("max_lag_days", IntegerType())])


def _loads_per_game(loads: DataFrame) -> DataFrame:
    return loads.groupBy("league", "window_start", "game_id").agg(
        F.sum("n_rows").alias("n_rows"), F.max("max_lag_days").alias("max_lag_days"))


def load_volume_hourly(spark: SparkSession, source: str, workspace: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows and distinct games loaded per league in tumbling one-hour load-time windows.

    No watermark: a row loaded into an old hour still updates that hour.  A
    micro-batch commits one count per league, hour and game, so an hour that takes in
    a whole history stays spread over many rows.
    """
    sink = f"{workspace}/sink"

    def process(batch: DataFrame, batch_id: int) -> None:
        commit_batch(spark, sink, batch_id, lambda folder: _loads_per_game(batch).write.parquet(f"{folder}/loads"))
        compact(spark, sink, batch_id, {"loads": (LOADS, _loads_per_game)})

    stream = read_stream(spark, source, TEAM_GAME_LOG, max_files_per_trigger).select(
        "league", F.window("loaded_at", "1 hour").start.alias("window_start"), "game_id",
        F.lit(1).cast("long").alias("n_rows"), load_lag_days().alias("max_lag_days"))
    run_available(stream.writeStream.foreachBatch(process), f"{workspace}/checkpoint")
    per_game = _loads_per_game(read_committed(spark, sink, LOADS, "loads"))
    return per_game.groupBy("league", "window_start").agg(
        F.sum("n_rows").alias("n_rows"), F.count("game_id").alias("n_games"), F.max("max_lag_days").alias("max_lag_days"))
