"""Per-season player feeds: cleaning, the basic/advanced join, award labels and season tables.

Per league-season work is written so that one very large league-season
cannot pin a single task: rankings that only need a count of larger
values use a per-value histogram (partially aggregated before the
shuffle), top-k lists use ``row_number() <= k`` (a partial group limit
runs before the shuffle) and per-group maxima use ``max_by`` aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cleaning import nan_to_null

PLAYER_KEY = ["PLAYER_ID", "SEASON"]

# Columns both feeds carry and must agree on for a player-season to join.
JOIN_KEYS = ["PLAYER_ID", "PLAYER_NAME", "TEAM_ID", "TEAM_ABBREVIATION", "AGE", "GP", "W", "L",
             "W_PCT", "MIN", "SEASON", "LEAGUE_ID"]

# Per-game statistics of the basic feed kept for candidates.
CANDIDATE_STATS = ["PTS", "REB", "AST", "STL", "BLK", "FGM", "FGA", "FG_PCT", "FG3M", "FG3A",
                   "FG3_PCT", "FTM", "FTA", "FT_PCT", "TOV", "PLUS_MINUS"]

# Ratings taken from the advanced feed.
ADVANCED_RATINGS = ["OFF_RATING", "DEF_RATING", "NET_RATING", "TS_PCT", "USG_PCT", "PIE"]

# Minimum points + rebounds + assists per game for an award candidate.
CANDIDATE_THRESHOLD = 30.0

CANDIDATE_COLUMNS = (["LEAGUE_ID", "SEASON", "PLAYER_ID", "PLAYER_NAME", "TEAM_ID",
                      "TEAM_ABBREVIATION", "AGE", "GP", "W", "L", "W_PCT", "MIN"]
                     + CANDIDATE_STATS + ADVANCED_RATINGS + ["COUNTING_STATS"])


def clean_feed(raw: DataFrame) -> DataFrame:
    """One row per (PLAYER_ID, SEASON), NaN read as null.

    Rows equal on that key are re-fetched copies, so keeping one per key
    drops exact repeats with a two-column shuffle key instead of a
    whole-row comparison.
    """
    return nan_to_null(raw.dropDuplicates(PLAYER_KEY))


# Feed columns that never enter the award model; columns whose name contains
# RANK (the feed's own rankings) are dropped as well.
FEED_EXTRA_COLUMNS = ["WNBA_FANTASY_PTS", "NICKNAME"]


def prune_feed_columns(df: DataFrame, extra: Sequence[str] = tuple(FEED_EXTRA_COLUMNS)) -> DataFrame:
    """Drop the named extra columns (when present) and every column whose name contains 'RANK'."""
    gone = [c for c in df.columns if c in extra or "RANK" in c]
    return df.drop(*gone)


# Report names of the leaderboard page, and the columns it hides.
REPORT_RENAMES = {
    "TEAM_ABBREVIATION": "TEAM", "W_PCT": "W(%)", "FG_PCT": "FG(%)", "FG3_PCT": "FG3(%)",
    "FT_PCT": "FT(%)", "TS_PCT": "TS(%)", "USG_PCT": "USG(%)", "PLUS_MINUS": "+/-",
    "PLAYER_NAME": "PLAYER", "OFF_RATING": "OFF_RTG", "DEF_RATING": "DEF_RTG", "NET_RATING": "NET_RTG",
}
REPORT_HIDDEN = ["PLAYER_ID", "TEAM_ID", "NBA_FANTASY_PTS", "COUNTING_STATS", "BLKA", "PF", "PFD"]


def report_shape(df: DataFrame) -> DataFrame:
    """Rename columns to the leaderboard page's names and hide the internal ones."""
    return df.drop(*[c for c in REPORT_HIDDEN if c in df.columns]).withColumnsRenamed(
        {k: v for k, v in REPORT_RENAMES.items() if k in df.columns})


def counting_stats():
    """Points + rebounds + assists per game, added in that order."""
    return F.col("PTS") + F.col("REB") + F.col("AST")


def join_feeds(basic: DataFrame, advanced: DataFrame, how: str = "inner") -> DataFrame:
    """Basic statistics joined to advanced ratings on every shared key column.

    Keys compare exactly and null equals null, so any disagreement (a
    minutes value off by 0.1, say) drops the player.
    """
    b = basic.alias("b")
    a = advanced.select(*JOIN_KEYS, *ADVANCED_RATINGS).alias("a")
    cond = reduce(lambda x, y: x & y,
                  [F.col(f"b.{k}").eqNullSafe(F.col(f"a.{k}")) for k in JOIN_KEYS])
    return b.join(a, cond, how).select("b.*", *[F.col(f"a.{r}") for r in ADVANCED_RATINGS])


def award_candidates(basic: DataFrame, advanced: DataFrame,
                     threshold: float = CANDIDATE_THRESHOLD) -> DataFrame:
    """Joined player-seasons with ``COUNTING_STATS >= threshold`` (null fails)."""
    joined = join_feeds(prune_feed_columns(clean_feed(basic)), clean_feed(advanced))
    return joined.withColumn("COUNTING_STATS", counting_stats()).where(
        F.col("COUNTING_STATS") >= F.lit(threshold)).select(*CANDIDATE_COLUMNS)


def decided_winners(winners: DataFrame) -> DataFrame:
    """One row per league-season whose winner is recorded (not null, not empty)."""
    return winners.dropDuplicates(["LEAGUE_ID", "SEASON"]).where(
        F.col("WINNER").isNotNull() & (F.col("WINNER") != ""))


def name_matches(name: str, winner: str):
    """Names equal ignoring case; accents, spaces and punctuation still count."""
    return F.upper(F.col(name)) == F.upper(F.col(winner))


def label_candidates(candidates: DataFrame, winners: DataFrame) -> DataFrame:
    """Candidates of decided league-seasons with ``MVP`` 1 for the winner's name, else 0.

    Namesakes of the winner are both labelled 1.
    """
    w = decided_winners(winners).select("LEAGUE_ID", "SEASON", "WINNER")
    return candidates.join(w, ["LEAGUE_ID", "SEASON"], "inner").withColumn(
        "MVP", name_matches("PLAYER_NAME", "WINNER").cast("int")).drop("WINNER")


def label_audit(basic: DataFrame, candidates: DataFrame, winners: DataFrame) -> DataFrame:
    """For each recorded winner: player-feed ids with that name, and how many are candidates."""
    w = decided_winners(winners).select("LEAGUE_ID", "SEASON", "WINNER",
                                        F.upper("WINNER").alias("_uw"))

    def matches(df: DataFrame, name: str) -> DataFrame:
        ids = df.select("LEAGUE_ID", "SEASON", "PLAYER_ID", F.upper("PLAYER_NAME").alias("_un"))
        j = w.join(ids, (w["LEAGUE_ID"] == ids["LEAGUE_ID"]) & (w["SEASON"] == ids["SEASON"])
                   & (w["_uw"] == ids["_un"]), "left")
        return j.groupBy(w["LEAGUE_ID"], w["SEASON"]).agg(
            F.count_distinct(ids["PLAYER_ID"]).alias(name))

    feed = matches(basic, "feed_matches")
    cand = matches(candidates, "candidate_matches")
    return w.drop("_uw").join(feed, ["LEAGUE_ID", "SEASON"]).join(cand, ["LEAGUE_ID", "SEASON"])


def larger_value_counts(rows: DataFrame, values: DataFrame, group: Sequence[str],
                        value: str, key: Sequence[str]) -> DataFrame:
    """For each row of ``rows`` (unique on ``key``), how many ``values`` rows of its group
    have a larger ``value``.

    ``values`` is first reduced to a per-(group, value) histogram, which is
    bounded by the number of distinct values however many rows a group has.
    """
    hist = values.where(F.col(value).isNotNull()).groupBy(*group, F.col(value).alias("_v")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    j = rows.select(*key, *[g for g in group if g not in key], value).join(hist, list(group), "left")
    larger = j.groupBy(*key).agg(
        F.coalesce(F.sum(F.when(F.col("_v") > F.col(value), F.col("_n"))), F.lit(0))
        .alias("n_larger"))
    return rows.join(larger, list(key))


def winner_profiles(basic: DataFrame, winners: DataFrame) -> DataFrame:
    """Season line of every feed row matching its league-season's winner, with the rank of
    points + rebounds + assists in that league-season (1 + number of larger values)."""
    b = basic.withColumn("cs", counting_stats())
    w = decided_winners(winners).select("LEAGUE_ID", "SEASON", "WINNER")
    matched = b.join(w, ["LEAGUE_ID", "SEASON"]).where(name_matches("PLAYER_NAME", "WINNER")) \
        .select("LEAGUE_ID", "SEASON", "PLAYER_ID", "PLAYER_NAME", "PTS", "REB", "AST", "W_PCT", "cs")
    ranked = larger_value_counts(matched, b.select("LEAGUE_ID", "SEASON", "cs"),
                                 ["LEAGUE_ID", "SEASON"], "cs", PLAYER_KEY)
    return ranked.select("LEAGUE_ID", "SEASON", "PLAYER_ID", "PLAYER_NAME", "PTS", "REB", "AST",
                         "W_PCT", "cs", (F.col("n_larger") + 1).cast("long").alias("cs_rank"))


def career_summary(basic: DataFrame) -> DataFrame:
    """One row per player: league, first/last season, seasons, games and games-weighted scoring."""
    return basic.groupBy("PLAYER_ID").agg(
        F.max_by("LEAGUE_ID", "SEASON").alias("LEAGUE_ID"),
        F.max_by("PLAYER_NAME", "SEASON").alias("latest_name"),
        F.min("SEASON").alias("first_season"),
        F.max("SEASON").alias("last_season"),
        F.count(F.lit(1)).alias("n_seasons"),
        F.sum("GP").alias("total_gp"),
        F.try_divide(F.sum(F.col("PTS") * F.col("GP")), F.sum("GP")).alias("career_pts"))


def team_moves(basic: DataFrame) -> DataFrame:
    """Player-seasons whose team differs from the player's previous season played."""
    w = Window.partitionBy("PLAYER_ID").orderBy("SEASON")
    prev = basic.select(
        "PLAYER_ID", "SEASON", F.col("TEAM_ID").alias("team_id"),
        F.col("TEAM_ABBREVIATION").alias("team"),
        F.lag("SEASON").over(w).alias("prev_season"),
        F.lag("TEAM_ID").over(w).alias("prev_team_id"),
        F.lag("TEAM_ABBREVIATION").over(w).alias("prev_team"))
    return prev.where(F.col("prev_season").isNotNull()
                      & ~F.col("team_id").eqNullSafe(F.col("prev_team_id"))).select(
        "PLAYER_ID", "SEASON", "prev_season", "prev_team_id", "team_id", "prev_team", "team")


def top_k(df: DataFrame, group: Sequence[str], order: Sequence, k: int, name: str) -> DataFrame:
    """Rows ranked 1..k per group by ``order`` (ties broken by the order list)."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int")).where(F.col(name) <= k)


def efficiency():
    """PTS + REB + AST + STL + BLK - missed field goals - missed free throws - TOV."""
    c = F.col
    return (c("PTS") + c("REB") + c("AST") + c("STL") + c("BLK") - (c("FGA") - c("FGM"))
            - (c("FTA") - c("FTM")) - c("TOV"))


def efficiency_leaders(basic: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` players per league-season by efficiency, ties to the smaller PLAYER_ID."""
    rows = basic.select("LEAGUE_ID", "SEASON", "PLAYER_ID", "PLAYER_NAME",
                        efficiency().alias("EFF")).where(F.col("EFF").isNotNull())
    ranked = top_k(rows, ["LEAGUE_ID", "SEASON"], [F.col("EFF").desc(), "PLAYER_ID"], k, "rank")
    return ranked.select("LEAGUE_ID", "SEASON", "rank", "PLAYER_ID", "PLAYER_NAME", "EFF")


def points_percentile(basic: DataFrame) -> DataFrame:
    """Percent rank of PTS within the league-season: (r - 1) / (n - 1), 0 when n is 1.

    r is one plus the number of smaller values.  Both come from a per-value
    histogram with running counts, so a huge league-season is never sorted
    in one task; nulls get null.
    """
    group = ["LEAGUE_ID", "SEASON"]
    hist = basic.where(F.col("PTS").isNotNull()).groupBy(*group, "PTS").agg(
        F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*group).orderBy("PTS")
    ranks = hist.select(
        *group, "PTS",
        (F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
         + 1).alias("_r"),
        F.sum("_n").over(Window.partitionBy(*group)).alias("_total"))
    pct = F.when(F.col("_total") == 1, F.lit(0.0)).otherwise(
        (F.col("_r") - 1) / (F.col("_total") - 1))
    ranks = ranks.select(*group, "PTS", pct.alias("pct_rank"))
    return basic.select("PLAYER_ID", "SEASON", "LEAGUE_ID", "PTS").join(
        ranks, group + ["PTS"], "left").select("PLAYER_ID", "SEASON", "LEAGUE_ID", "PTS", "pct_rank")


def stat_leaders(basic: DataFrame, stats: Sequence[str] = ("PTS", "REB", "AST")) -> DataFrame:
    """Per league-season and statistic, the player with the highest value (ties: smaller id).

    The statistics are unpivoted and each group's leader is an aggregate
    (``max_by`` over (value, -PLAYER_ID)), which combines partially on
    every partition before the shuffle.
    """
    long = basic.select(
        "LEAGUE_ID", "SEASON", "PLAYER_ID", "PLAYER_NAME",
        F.inline(F.array(*[F.struct(F.lit(s).alias("stat"), F.col(s).cast("double").alias("value"))
                           for s in stats]))).where(F.col("value").isNotNull())
    best = long.groupBy("LEAGUE_ID", "SEASON", "stat").agg(F.max_by(
        F.struct("PLAYER_ID", "PLAYER_NAME", "value"),
        F.struct(F.col("value"), -F.col("PLAYER_ID"))).alias("b"))
    return best.select("LEAGUE_ID", "SEASON", "stat", "b.PLAYER_ID", "b.PLAYER_NAME", "b.value")


def name_search(basic: DataFrame, pattern: str | None) -> DataFrame:
    """Rows whose name contains a match of ``pattern`` (a regular expression), any case.

    Matching is Unicode-aware case-insensitive; an empty or absent pattern
    keeps every row, and null names never match.
    """
    if not pattern:
        return basic
    return basic.where(F.col("PLAYER_NAME").rlike("(?iu)" + pattern))


def join_loss(basic: DataFrame, advanced: DataFrame) -> DataFrame:
    """Per league-season: basic rows, rows that join the advanced feed, rows with no
    advanced row for the player-season, and rows lost to a key mismatch."""
    b = basic.alias("b")
    a = advanced.select(*JOIN_KEYS).alias("a")
    j = b.join(a, (F.col("b.PLAYER_ID") == F.col("a.PLAYER_ID"))
               & (F.col("b.SEASON") == F.col("a.SEASON")), "left")
    all_equal = reduce(lambda x, y: x & y,
                       [F.col(f"b.{k}").eqNullSafe(F.col(f"a.{k}")) for k in JOIN_KEYS])
    g = j.groupBy(F.col("b.LEAGUE_ID").alias("LEAGUE_ID"), F.col("b.SEASON").alias("SEASON")).agg(
        F.count(F.lit(1)).alias("n_basic"),
        F.count_if(F.col("a.PLAYER_ID").isNotNull() & all_equal).alias("n_joined"),
        F.count_if(F.col("a.PLAYER_ID").isNull()).alias("n_missing"))
    return g.withColumn("n_mismatch", F.col("n_basic") - F.col("n_joined") - F.col("n_missing"))


def share_of_total(df: DataFrame, group: Sequence[str], value: str, name: str = "PROB",
                   places: int = 3) -> DataFrame:
    """``100 * value / sum(value)`` per group, rounded half to even; null for a zero total.

    The totals are a per-group aggregate joined back on the group key, so
    no task has to hold a whole group.
    """
    totals = df.groupBy(*group).agg(F.sum(value).alias("_total"))
    scale = float(10 ** places)
    share = F.try_divide(F.col(value) * 100.0, F.col("_total"))
    return df.join(totals, list(group)).withColumn(
        name, F.when(F.col("_total") != 0, F.rint(share * scale) / scale)).drop("_total")


def rank_by_share(df: DataFrame, group: Sequence[str], share: str = "PROB", k: int = 10,
                  name: str = "RANK") -> DataFrame:
    """Top ``k`` per group by share (descending, nulls last), ties to the smaller PLAYER_ID."""
    return top_k(df, group, [F.col(share).desc_nulls_last(), F.col("PLAYER_ID")], k, name)
