"""Ingest jobs: raw feeds into clean, partitioned tables with quarantined rejects.

Tables live in the shared workspace and are returned as read back from storage.  The game log takes in
new files season by season (see ``sources.loads``); the player feeds are written once per
distinct input (see ``sources.store.write_once``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.cleaning import latest_per_key, nan_to_null
from ..operators import games as G
from ..operators.players import PLAYER_KEY
from ..session import workspace_dir
from ..sources.loads import SeasonLoads
from ..sources.schemas import PLAYER_SEASON_BASIC, TEAM_GAME_LOG
from ..sources.store import dataset_tag, input_fingerprint, materialize, write_once
from ..sources.tables import read_table


QUARANTINED_GAME = StructType([*TEAM_GAME_LOG.fields, StructField("reject_reason", StringType())])


# Input files' bytes for each task that compares versions of games, or writes seasons.
BYTES_PER_TASK = 4 << 20


def _latest_games(rows: DataFrame, tasks: int) -> DataFrame:
    """The latest version of each (game_id, team).

    Rows are laid out by game first: few are superseded, so sorting the wide rows before that too wouldn't pay.
    """
    return latest_per_key(rows.repartition(tasks, *G.GAME_KEY), G.GAME_KEY, "loaded_at")


def ingest_game_log(raw: DataFrame, base: str) -> SeasonLoads:
    """Add the files of ``raw`` that are new to the clean game log at ``base``; returns that table.

    Invalid rows (a missing key, team, opponent, date, season, venue or outcome; a venue other
    than 0/1; a team playing itself) are set aside in ``quarantine`` with a reason.  Of the valid
    rows, the latest-loaded version of each (game_id, team) is kept whole, NaN as null.

    Only seasons with new rows are written again, and those from which a correction takes a game away.
    If a file that was loaded before has changed or is gone, the whole table is.
    ``raw`` must be read straight from files.
    """
    spark = raw.sparkSession
    table = SeasonLoads(spark, base, TEAM_GAME_LOG)
    paths, files = table.new_files(raw)
    if paths == []:
        return table
    tasks = 1 + (files.agg(F.sum("file_size")).first()[0] or 0) // BYTES_PER_TASK
    valid, rejected = G.split_valid(raw if paths is None else raw.where(F.col("_metadata.file_path").isin(paths)))
    rows, seasons = nan_to_null(_latest_games(valid, tasks)), None
    if paths is not None:
        rows, stored = materialize(spark, rows, f"{base}/new"), table.rows()
        moved = stored.select("season", *G.GAME_KEY).join(rows.select(*G.GAME_KEY), G.GAME_KEY, "left_semi")
        seasons = sorted(r.season for r in rows.select("season").unionByName(moved.select("season")).distinct().collect())
        rows = _latest_games(stored.where(F.col("season").isin(seasons)).unionByName(rows), tasks)
        files = files.where(F.col("file_path").isin(paths))
    table.load(rows, seasons, tasks, quarantine=rejected, files=files)
    return table


def _ingested_log(spark: SparkSession, data_dir: str) -> SeasonLoads:
    return ingest_game_log(read_table(spark, data_dir, "team_game_log"), workspace_dir(spark, "tables", "team_game_log", dataset_tag(data_dir)))


def ingest_team_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, season-partitioned game log: one row per team per game, latest correction winning."""
    return _ingested_log(spark, data_dir).rows()


def game_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the game-log ingest rejected, with the reason."""
    return _ingested_log(spark, data_dir).beside("quarantine", QUARANTINED_GAME)


def clean_player_feed(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined) rows of a player feed: one row per player-season, NaN as null;
    rows missing PLAYER_ID, SEASON or LEAGUE_ID are quarantined."""
    missing = F.col("PLAYER_ID").isNull() | F.col("SEASON").isNull() | F.col("LEAGUE_ID").isNull()
    reason = (F.when(F.col("PLAYER_ID").isNull(), F.lit("null_PLAYER_ID"))
              .when(F.col("SEASON").isNull(), F.lit("null_SEASON"))
              .otherwise(F.lit("null_LEAGUE_ID")))
    clean = nan_to_null(raw.where(~missing).dropDuplicates(PLAYER_KEY))
    return clean, raw.where(missing).withColumn("reject_reason", reason)


def ingest_feeds(spark: SparkSession, basic: DataFrame, advanced: DataFrame, base: str) -> str:
    """Write both player feeds partitioned by league and season, with quarantines."""
    def write(folder):
        for name, raw in (("basic", basic), ("advanced", advanced)):
            clean, rejected = clean_player_feed(raw)
            clean.hint("rebalance", "LEAGUE_ID", "SEASON").write \
                .partitionBy("LEAGUE_ID", "SEASON").parquet(f"{folder}/{name}")
            rejected.write.parquet(f"{folder}/{name}_quarantine")

    return write_once(spark, base, input_fingerprint(basic, advanced, params="feeds-v1"), write)


def ingest_player_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean basic and advanced player tables; returns the basic table's main columns."""
    basic = read_table(spark, data_dir, "player_season_basic")
    advanced = read_table(spark, data_dir, "player_season_advanced")
    folder = ingest_feeds(spark, basic, advanced,
                          workspace_dir(spark, "tables", "player_feeds", dataset_tag(data_dir)))
    return spark.read.schema(PLAYER_SEASON_BASIC).parquet(f"{folder}/basic").select(
        "PLAYER_ID", "SEASON", "LEAGUE_ID", "PLAYER_NAME", "TEAM_ID", "GP", "PTS", "REB", "AST",
        "FETCHED_AT")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what the ingest jobs return.

def _ingest_game_log_sql() -> str:
    from pyspark.sql.types import DoubleType
    nan = ", ".join(f"CASE WHEN NOT isfinite({f.name}) THEN NULL ELSE {f.name} END AS {f.name}"
                    for f in TEAM_GAME_LOG.fields if isinstance(f.dataType, DoubleType))
    valid = " AND ".join(f"{c} IS NOT NULL" for c in G.REQUIRED)
    return (f"SELECT * REPLACE ({nan}) FROM (SELECT * FROM team_game_log "
            f"WHERE {valid} AND home IN (0, 1) AND team <> team_opp "
            "QUALIFY row_number() OVER (PARTITION BY game_id, team ORDER BY loaded_at DESC) = 1)")


INGEST_TEAM_GAME_LOG_SQL = _ingest_game_log_sql()

INGEST_PLAYER_FEEDS_SQL = """
SELECT PLAYER_ID, SEASON, LEAGUE_ID, PLAYER_NAME, TEAM_ID, GP,
       CASE WHEN NOT isfinite(PTS) THEN NULL ELSE PTS END AS PTS,
       CASE WHEN NOT isfinite(REB) THEN NULL ELSE REB END AS REB,
       CASE WHEN NOT isfinite(AST) THEN NULL ELSE AST END AS AST, FETCHED_AT
FROM player_season_basic
WHERE PLAYER_ID IS NOT NULL AND SEASON IS NOT NULL AND LEAGUE_ID IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY PLAYER_ID, SEASON ORDER BY FETCHED_AT) = 1
"""
