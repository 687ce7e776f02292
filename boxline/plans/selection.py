"""Greedy forward feature selection and walk-forward backtests for ridge classifiers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir, workspace_dir
from ..sources.store import materialize
from .linear import FEATURES, GROUP, LABEL, Moments, correct_counts, fit_ridge, model_table, moments_by_group, predict_by_group


def segment_of(position: Column, n: int, n_splits: int = 3) -> Column:
    """Which of the ``n_splits + 1`` consecutive segments a 0-based position falls in.

    Segment 0 holds everything before the first test fold; segment k + 1 is
    the test fold k of expanding time-series validation.
    """
    t = n // (n_splits + 1)
    expr = F.when(position < n - n_splits * t, F.lit(0))
    for k in range(n_splits):
        start = n - (n_splits - k) * t
        expr = expr.when(position < start + t, F.lit(k + 1))
    return expr.otherwise(F.lit(n_splits))


def first_tested(rows: DataFrame, date: str, key: str, n_splits: int = 3) -> list[tuple]:
    """(date, key) of the first row of each test fold of ``segment_of``, with rows ordered by date and key.

    Found by counting, not by sorting the rows: their number on every date tells the fold's
    first date, and only that date's rows are then ordered by key.
    """
    counts = sorted(map(tuple, rows.groupBy(date).count().collect()))  # one per date
    n = sum(count for _, count in counts)
    size, found, before = n // (n_splits + 1), [], 0
    starts = [n - (n_splits - k) * size for k in range(n_splits)] if size else []
    for day, count in counts:
        for start in (s for s in starts if before <= s < before + count):
            found.append((day, rows.where(F.col(date) == day).select(key).orderBy(key).offset(start - before).first()[0]))
        before += count
    return found


def segment_by_time(rows: DataFrame, date: str, key: str, n_splits: int = 3) -> Column:
    """The segment of ``segment_of`` for rows ordered by date and key."""
    segment = F.lit(0)
    for day, first in first_tested(rows, date, key, n_splits):
        segment = segment + ((F.col(date) > day) | ((F.col(date) == day) & (F.col(key) >= first))).cast("int")
    return segment


@dataclass
class SelectionStep:
    feature: str
    round: int
    n_correct: int


def forward_select(rows: DataFrame, candidates: Sequence[str], label: str, segment: Column,
                   n_select: int, alpha: float = 1.0, n_splits: int = 3) -> list[SelectionStep]:
    """``select_features`` from rows whose time segment (see ``segment_of``) is given."""
    ensure_checkpoint_dir(rows.sparkSession)
    return select_features(model_table(rows, candidates, label, segment).checkpoint(eager=True), candidates, n_select, alpha, n_splits)


def forward_select_by_time(rows: DataFrame, candidates: Sequence[str], label: str, date: str, key: str,
                           n_select: int, alpha: float = 1.0, n_splits: int = 3) -> list[SelectionStep]:
    """``select_features`` from rows in the order of ``date`` and ``key``, which are written once."""
    spark = rows.sparkSession
    table = materialize(spark, model_table(rows, candidates, label, F.lit(0), [date, key]), workspace_dir(spark, "tables", "selection"))
    return select_features(table.select(segment_by_time(table, date, key, n_splits).cast("long").alias(GROUP), FEATURES, LABEL),
                           candidates, n_select, alpha, n_splits)


def select_features(table: DataFrame, candidates: Sequence[str], n_select: int, alpha: float = 1.0,
                    n_splits: int = 3) -> list[SelectionStep]:
    """Greedy forward selection scored by correct predictions over expanding folds.

    ``table`` is a stored ``model_table`` of the candidates, grouped by time segment.  Each
    round refits, for every remaining candidate and fold, a ridge model on
    the chosen features plus that candidate, and adds the candidate with the
    most correct test predictions summed over folds; ties go to the earlier
    candidate.  One pass computes the per-segment moments, then each round
    is one scoring pass over the table.
    """
    p = len(candidates)
    if n_select > p:
        raise ValueError(f"cannot select {n_select} of {p} candidates")
    moments = moments_by_group(table, p)
    zero = Moments.zero(p)
    train = []
    cum = zero
    for k in range(n_splits):
        cum = cum + moments.get(k, zero)
        train.append(cum)
    chosen: list[int] = []
    steps: list[SelectionStep] = []
    for r in range(n_select):
        remaining = [c for c in range(p) if c not in chosen]
        models = {k + 1: [fit_ridge(train[k], sorted(chosen + [c]), alpha) for c in remaining]
                  for k in range(n_splits) if train[k].n > 0}
        counts = correct_counts(table, models, p)
        total = np.sum([counts[g] for g in counts], axis=0)
        best = int(np.argmax(total))
        chosen.append(remaining[best])
        steps.append(SelectionStep(candidates[remaining[best]], r + 1, int(total[best])))
    return steps


def seasons_to_test(seasons: Sequence, start: int = 2, step: int = 1) -> list:
    """Every ``step``-th of the ascending seasons from index ``start`` on; an error if there is none."""
    tested = list(seasons[start::step])
    if not tested:
        raise ValueError(f"no season to test: {len(seasons)} seasons, start={start}")
    return tested


def walk_forward_models(rows: DataFrame, fit: Callable[[DataFrame], Model], season: str, tested: Sequence,
                        concurrent: int = 4) -> DataFrame:
    """Rows of each tested season, transformed by a model fitted on all earlier seasons.

    ``fit`` is the ``fit`` method of any ``pyspark.ml`` estimator, or a function like it.
    ``rows`` is read once per fold, so it should be a written table.  A fit is many
    small jobs; a few folds are fitted side by side to keep the cluster busy.
    """
    def fold(at):
        return fit(rows.where(F.col(season) < at)).transform(rows.where(F.col(season) == at))

    with ThreadPoolExecutor(max_workers=concurrent) as pool:
        return reduce(DataFrame.unionByName, pool.map(fold, tested))


def walk_forward(rows: DataFrame, features: Sequence[str], label: str, season: str,
                 keep: Sequence[str], start: int = 2, step: int = 1,
                 alpha: float = 1.0, score_col: str | None = None) -> DataFrame:
    """Refit on all earlier seasons and predict each tested season.

    Seasons are the distinct values of ``season`` in ascending order; the
    tested ones are indexes ``start``, ``start + step``, ...  One pass
    gathers per-season moments; running sums give every fold's training
    statistics, and one more pass scores all tested seasons.
    """
    p = len(features)
    table = model_table(rows, features, label, F.col(season))
    moments = moments_by_group(table, p)
    seasons = sorted(moments)
    tested = seasons_to_test(seasons, start, step)
    models = {}
    cum = Moments.zero(p)
    for s in seasons:
        if s in tested:
            models[s] = fit_ridge(cum, list(range(p)), alpha)
        cum = cum + moments[s]
    return predict_by_group(rows, features, season, models, keep, score_col=score_col)
