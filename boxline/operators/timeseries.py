"""Per-team time series over the game log: labels, rolling form, look-ahead and matchups.

Every window here is partitioned by team (or team and season).  A team
plays at most once per date, so one partition holds at most a few thousand
rows however large the log grows, and Spark satisfies the (team, season)
windows with the same hash-by-team exchange as the team windows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir


def team_order():
    """Each team's rows by date, across seasons."""
    return Window.partitionBy("team").orderBy("date")


def team_season_order():
    """Each team's rows of one season by date."""
    return Window.partitionBy("team", "season").orderBy("date")


def with_next_target(df: DataFrame, won: str = "won", name: str = "target") -> DataFrame:
    """Outcome of the team's next game, across seasons: 0 loss, 1 win, 2 unknown (last game)."""
    nxt = F.lead(F.col(won).cast("int")).over(team_order())
    return df.withColumn(name, F.coalesce(nxt, F.lit(2)).cast("int"))


def rolling_mean_exprs(columns: Sequence[str], window: int = 10, suffix: str = "_rolling10",
                       partition: Sequence[str] = ("team", "season"), order: str = "date"):
    """Mean over the row and the ``window - 1`` previous rows of the same partition.

    Null until the frame holds ``window`` non-null values, so a short
    history or any missing value in the frame gives null.  Booleans count
    as 1.0/0.0.  All columns share one window specification, which Spark
    evaluates in a single sort and pass.
    """
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(-(window - 1), 0)
    out = {}
    for c in columns:
        v = F.col(c).cast("double")
        out[f"{c}{suffix}"] = F.when(F.count(v).over(w) == window, F.avg(v).over(w))
    return out


def with_rolling_means(df: DataFrame, columns: Sequence[str], window: int = 10,
                       suffix: str = "_rolling10") -> DataFrame:
    """Add ``<col><suffix>`` rolling means per team and season (see ``rolling_mean_exprs``)."""
    return df.withColumns(rolling_mean_exprs(columns, window, suffix))


def with_next_context(df: DataFrame, columns: Sequence[tuple[str, str]] = (
        ("date", "date_next"), ("team_opp", "team_opp_next"), ("home", "home_next"))) -> DataFrame:
    """Attach values of the team's next row (by date, across seasons); null on the last row."""
    return df.withColumns({out: F.lead(src).over(team_order()) for src, out in columns})


def pair_with_next_opponent(rows: DataFrame, value_cols: Sequence[str],
                            prefix: str = "opp_", tasks: int | None = None) -> DataFrame:
    """Attach to each row the values of the rows that look ahead to the same next game.

    Row L pairs with row R when R's next opponent is L's team and both next
    dates agree; R's ``value_cols`` arrive as ``<prefix><col>``, one output
    row per pair, and rows without a next game never match.

    This is a self-join written as a single pass: every row is emitted
    twice, once whole and keyed by its own (date_next, team), and once with
    only its ``value_cols``, keyed by (date_next, team_opp_next).  One shuffle on
    that key brings each row together with its partners, and a window over
    the key (a team plays once per date, so a key holds a handful of rows)
    gathers them.  The windowed input is computed once instead of once per
    join side.  ``tasks`` is the number of tasks after the shuffle, which is
    otherwise left to Spark.
    """
    ahead = rows.where(F.col("date_next").isNotNull())
    whole = F.struct(*rows.columns)
    values = F.struct(*[F.col(c).alias(prefix + c) for c in value_cols])
    never = F.lit(False)
    roles = F.array(
        F.struct(F.when(~never, whole).alias("row"), F.col("team").alias("key"), F.when(never, values).alias("values")),
        F.struct(F.when(never, whole).alias("row"), F.col("team_opp_next").alias("key"),
                 F.when(~never, values).alias("values")))
    tagged = ahead.select(F.col("date_next").alias("_date"), F.inline(roles).alias("_row", "_key", "_values"))
    if tasks:
        tagged = tagged.repartition(tasks, "_date", "_key")
    partners = F.collect_list("_values").over(Window.partitionBy("_date", "_key"))
    paired = tagged.withColumn("_partners", partners).where(F.col("_row").isNotNull())
    return paired.select("_row", F.explode("_partners").alias("_p")).select(
        *[F.col(f"_row.{c}") for c in rows.columns], *[F.col(f"_p.{prefix}{c}") for c in value_cols])


def matchup_rows(clean: DataFrame, rolling_cols: Sequence[str], suffix: str,
                 align_next: bool = False, tasks: int | None = None) -> DataFrame:
    """Labelled rows with complete rolling form, next-game context and the opponent's form.

    The label is computed on every clean row; rows with any null rolling
    mean are then dropped and the next game is looked up among the rows
    that remain, as the model table requires.  On a season's last game that
    pairs the label (game 1 of the next season) with the opponent of game 10
    of the next season; ``align_next=True`` looks ahead before dropping, so
    label and context describe the same game.  For ``tasks`` see
    ``pair_with_next_opponent``.
    """
    labelled = with_next_target(clean)
    rolled = labelled.withColumns(rolling_mean_exprs(rolling_cols, 10, suffix))
    names = [f"{c}{suffix}" for c in rolling_cols]
    complete = reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])
    if align_next:
        ahead = with_next_context(rolled).where(complete)
    else:
        ahead = with_next_context(rolled.where(complete))
    return pair_with_next_opponent(ahead, names, tasks=tasks)


def season_to_date(clean: DataFrame) -> DataFrame:
    """Record within the season before each game: games, wins, win rate, mean margin."""
    w = team_season_order().rowsBetween(Window.unboundedPreceding, -1)
    margin = F.col("pts") - F.col("pts_opp")
    games = F.count(F.lit(1)).over(w)
    wins = F.count(F.when(F.col("won"), 1)).over(w)
    return clean.select(
        "game_id", "team", "season", "date",
        games.alias("games_before"), wins.alias("wins_before"),
        F.when(games > 0, wins / games).alias("win_pct_before"),
        F.when(games > 0, F.avg(margin).over(w)).alias("avg_margin_before"))


def rest_days(clean: DataFrame) -> DataFrame:
    """Days of rest before each game, back-to-back flag and the opponent's rest.

    The opponent's value comes from its own row of the same game, found among
    the game's few rows, so the log is read once.
    """
    rest = (F.datediff("date", F.lag("date").over(team_season_order())) - 1).cast("int")
    own = clean.select("game_id", "team", "team_opp", "date", rest.alias("rest_days"))
    sides = F.collect_list(F.struct("team", "rest_days")).over(Window.partitionBy("game_id"))
    opponent = F.get(F.filter("_sides", lambda s: s.team == F.col("team_opp")), F.lit(0))
    return own.withColumn("_sides", sides).select(
        "game_id", "team", "date", "rest_days",
        F.when(F.col("rest_days").isNotNull(), F.col("rest_days") == 0).alias("back_to_back"),
        F.when(F.col("game_id").isNotNull(), opponent.rest_days).alias("opp_rest_days"))


def streaks(clean: DataFrame) -> DataFrame:
    """Longest win and loss runs per team and season, and the run in progress at the end.

    Runs are found with the difference of two row numbers (gaps and
    islands); each run collapses to one row before the per-team-season
    aggregate, so no list of games is ever gathered.
    """
    rn_all = F.row_number().over(team_season_order())
    rn_same = F.row_number().over(Window.partitionBy("team", "season", "won").orderBy("date"))
    tagged = clean.select("team", "season", "won", rn_all.alias("rn"), rn_same.alias("rn_same"))
    runs = tagged.groupBy("team", "season", "won", (F.col("rn") - F.col("rn_same")).alias("run")) \
        .agg(F.count(F.lit(1)).alias("length"), F.max("rn").alias("end_rn"))
    signed = F.when(F.col("won"), F.col("length")).otherwise(-F.col("length"))
    return runs.groupBy("team", "season").agg(
        F.coalesce(F.max(F.when(F.col("won"), F.col("length"))), F.lit(0)).cast("int")
        .alias("longest_win_streak"),
        F.coalesce(F.max(F.when(~F.col("won"), F.col("length"))), F.lit(0)).cast("int")
        .alias("longest_loss_streak"),
        F.max_by(signed, F.col("end_rn")).cast("int").alias("final_streak"))


def with_positions(df: DataFrame, order: Sequence[str] = ("date", "team")) -> tuple[DataFrame, int]:
    """Add a 0-based global ``position`` in ``order`` order (which must be unique per row).

    The rows are range-partitioned and sorted on ``order`` (Spark samples the
    partition bounds, so no single value of the leading column lands in one
    task however many rows it has), then checkpointed so both passes below
    see the same layout.  Rows per partition are counted, and each row's position is its
    partition's running offset (joined from a table with one row per partition) plus its
    index within the partition.  Returns the frame and the total row count.
    """
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid")).checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")
    offsets = counts.select("_pid", (before - F.col("_first")).alias("_offset"))
    positioned = tagged.join(F.broadcast(offsets), "_pid").withColumn("position", F.col("_offset") + F.col("_mid"))
    return positioned.drop("_pid", "_mid", "_offset"), tagged.count()


def with_ranks(df: DataFrame, group: str, order: Sequence[str], name: str = "rank") -> DataFrame:
    """Add each row's 1-based place within its ``group`` by ``order`` (unique there, nulls first).

    Places are differences of global positions, so no task sorts a whole group.
    """
    positioned, _ = with_positions(df, [group, *order])
    first = positioned.groupBy(F.col(group).alias("_group")).agg(F.min("position").alias("_first"))
    return positioned.join(first, F.col(group).eqNullSafe(F.col("_group"))).withColumn(
        name, (F.col("position") - F.col("_first") + 1).cast("int")).drop("_group", "_first", "position")


def fold_columns(n: int, n_splits: int = 3):
    """Expressions for expanding time-series folds over ``position``.

    With ``t = n // (n_splits + 1)``, fold k tests positions from
    ``n - (n_splits - k) * t`` for ``t`` rows and trains on all earlier rows.
    """
    t = n // (n_splits + 1)
    pos = F.col("position")
    test = None
    first = None
    for k in range(n_splits):
        start = n - (n_splits - k) * t
        cond = (pos >= start) & (pos < start + t)
        test = F.when(cond, F.lit(k)) if test is None else test.when(cond, F.lit(k))
        trains = pos < start
        first = F.when(trains, F.lit(k)) if first is None else first.when(trains, F.lit(k))
    return test.cast("int"), first.cast("int")
