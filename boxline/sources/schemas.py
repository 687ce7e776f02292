"""Declared schemas of the raw feeds.

Reading with a declared schema avoids a schema-inference pass over the
files and fails fast when a feed changes shape.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType, DateType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Team box score statistics, in table order; each also exists as <stat>_opp
# except pts_opp and plus_minus.
GAME_STATS = ["fg", "fga", "fg_pct", "fg3", "fg3a", "fg3_pct", "ft", "fta", "ft_pct",
              "orb", "drb", "trb", "ast", "stl", "blk", "tov", "pf"]

TEAM_GAME_LOG = _struct(
    ("game_id", LongType()), ("date", DateType()), ("season", IntegerType()),
    ("league", StringType()), ("team", StringType()), ("team_opp", StringType()),
    ("home", IntegerType()), ("won", BooleanType()), ("mp", DoubleType()),
    *[(c, DoubleType()) for c in GAME_STATS],
    ("pts", DoubleType()), ("pts_opp", DoubleType()), ("plus_minus", DoubleType()),
    *[(c + "_opp", DoubleType()) for c in GAME_STATS],
    ("source_url", StringType()), ("loaded_at", TimestampType()),
)

PLAYER_SEASON_BASIC = _struct(
    ("PLAYER_ID", LongType()), ("PLAYER_NAME", StringType()), ("NICKNAME", StringType()),
    ("TEAM_ID", LongType()), ("TEAM_ABBREVIATION", StringType()), ("AGE", DoubleType()),
    ("GP", LongType()), ("W", LongType()), ("L", LongType()),
    *[(c, DoubleType()) for c in [
        "W_PCT", "MIN", "FGM", "FGA", "FG_PCT", "FG3M", "FG3A", "FG3_PCT", "FTM", "FTA",
        "FT_PCT", "OREB", "DREB", "REB", "AST", "TOV", "STL", "BLK", "BLKA", "PF", "PFD",
        "PTS", "PLUS_MINUS", "FANTASY_PTS", "FANTASY_PTS_ALT"]],
    ("DD2", LongType()), ("GP_RANK", IntegerType()), ("SEASON", StringType()),
    ("LEAGUE_ID", StringType()), ("FETCHED_AT", TimestampType()),
)

PLAYER_SEASON_ADVANCED = _struct(
    ("PLAYER_ID", LongType()), ("PLAYER_NAME", StringType()), ("TEAM_ID", LongType()),
    ("TEAM_ABBREVIATION", StringType()), ("AGE", DoubleType()), ("GP", LongType()),
    ("W", LongType()), ("L", LongType()), ("W_PCT", DoubleType()), ("MIN", DoubleType()),
    *[(c, DoubleType()) for c in [
        "E_OFF_RATING", "OFF_RATING", "E_DEF_RATING", "DEF_RATING", "NET_RATING",
        "AST_PCT", "AST_TO", "REB_PCT", "TS_PCT", "USG_PCT", "PACE", "PIE"]],
    ("SEASON", StringType()), ("LEAGUE_ID", StringType()),
)

AWARD_WINNERS = _struct(("SEASON", StringType()), ("LEAGUE_ID", StringType()),
                        ("WINNER", StringType()))

ROSTER_FEED = _struct(
    ("doc_id", LongType()), ("league_id", StringType()), ("season", IntegerType()),
    ("fetched_at", TimestampType()), ("status", IntegerType()), ("body", StringType()),
)

FETCHED_PAGES = _struct(
    ("page_id", LongType()), ("url", StringType()), ("kind", StringType()),
    ("fetched_at", TimestampType()), ("status", IntegerType()), ("html", StringType()),
)

BOX_SCORE_PAGES = _struct(
    ("page_id", LongType()), ("url", StringType()), ("fetched_at", TimestampType()),
    ("status", IntegerType()), ("html", StringType()),
)

PAGE_STORE = _struct(("kind", StringType()), ("file_name", StringType()),
                     ("n_bytes", LongType()), ("stored_at", TimestampType()))

# Roster document body: only the fields the jobs use.  personId is read as
# text, so a JSON number arrives as its decimal digits.
ROSTER_PLAYER = StructType([
    StructField("personId", StringType()), StructField("firstName", StringType()),
    StructField("lastName", StringType()), StructField("isActive", BooleanType())])

ROSTER_BODY = StructType([
    StructField("league", StructType([StructField("standard", ArrayType(ROSTER_PLAYER))]))])

SCHEMAS = {
    "team_game_log": TEAM_GAME_LOG,
    "player_season_basic": PLAYER_SEASON_BASIC,
    "player_season_advanced": PLAYER_SEASON_ADVANCED,
    "award_winners": AWARD_WINNERS,
    "roster_feed": ROSTER_FEED,
    "fetched_pages": FETCHED_PAGES,
    "page_store": PAGE_STORE,
    "box_score_pages": BOX_SCORE_PAGES,
}
