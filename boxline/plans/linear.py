"""Ridge classification from distributed sufficient statistics.

A ridge fit needs only n, the feature and label sums, X'X and X'y of its
training rows.  These are accumulated per group (a season, or a fold
segment) in one pass: each task folds its Arrow batches into small NumPy
matrices and emits them as (group, i, j, value) entries, and Spark sums the
entries with a partial aggregate.  The driver receives matrices whose size
depends on the number of features, never on the number of rows, and
solves each fit as a small linear system.  Scoring is a second pass in
which every task applies a few coefficient vectors to its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Column names of the model table built by ``model_table``.
GROUP, FEATURES, LABEL = "_group", "_x", "_y"


@dataclass
class Moments:
    """Sufficient statistics of a set of rows: n, sums, X'X and X'y (y in {-1, +1})."""

    n: float
    sx: np.ndarray
    sy: float
    xx: np.ndarray
    xy: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.n + other.n, self.sx + other.sx, self.sy + other.sy,
                       self.xx + other.xx, self.xy + other.xy)

    @staticmethod
    def zero(p: int) -> "Moments":
        return Moments(0.0, np.zeros(p), 0.0, np.zeros((p, p)), np.zeros(p))


@dataclass
class RidgeModel:
    """Linear score ``x[idx] . w + b``; predicts class 1 when the score is positive."""

    idx: list[int]
    w: np.ndarray
    b: float


def model_table(df: DataFrame, features: Sequence[str], label: str, group, keep: Sequence[str] = ()) -> DataFrame:
    """Rows as (group, feature array, +/-1 label) for the passes below, after the columns ``keep``."""
    return df.select(
        *keep,
        group.cast("long").alias(GROUP),
        F.array(*[F.col(c).cast("double") for c in features]).alias(FEATURES),
        F.when(F.col(label) == 1, F.lit(1.0)).otherwise(F.lit(-1.0)).alias(LABEL))


def _matrix(batch: pa.RecordBatch, p: int) -> np.ndarray:
    """Features of a batch of ``model_table`` rows, one row each."""
    return batch.column(FEATURES).flatten().to_numpy(zero_copy_only=False).reshape(-1, p)


def moments_by_group(table: DataFrame, p: int) -> dict[int, Moments]:
    """Sufficient statistics of each group of a ``model_table`` frame."""
    size = p + 2  # augmented row [1, x, y]
    iu, ju = np.triu_indices(size)

    def partial(batches):
        acc: dict[int, np.ndarray] = {}
        for batch in batches:
            groups, y = batch.column(GROUP).to_numpy(), batch.column(LABEL).to_numpy()
            z = np.column_stack([np.ones(len(y)), _matrix(batch, p), y])
            for g in np.unique(groups).tolist():
                zg = z[groups == g]
                acc[g] = acc.get(g, 0) + zg.T @ zg
        for g, m in acc.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(iu), g, np.int64)), pa.array(iu.astype(np.int32)), pa.array(ju.astype(np.int32)),
                 pa.array(m[iu, ju])], ["g", "i", "j", "v"])

    sums = table.mapInArrow(partial, "g long, i int, j int, v double").groupBy("g", "i", "j").agg(F.sum("v").alias("v"))
    out: dict[int, np.ndarray] = {}
    for row in sums.collect():
        m = out.setdefault(row["g"], np.zeros((size, size)))
        m[row["i"], row["j"]] = m[row["j"], row["i"]] = row["v"]
    return {g: Moments(m[0, 0], m[0, 1:p + 1].copy(), m[0, p + 1], m[1:p + 1, 1:p + 1].copy(),
                       m[1:p + 1, p + 1].copy()) for g, m in out.items()}


def fit_ridge(m: Moments, idx: Sequence[int], alpha: float = 1.0) -> RidgeModel:
    """Minimise sum((y - x.w - b)^2) + alpha * |w|^2 with an unpenalised intercept.

    Solved on centred moments: (Xc'Xc + alpha I) w = Xc'yc, b = mean(y) - mean(x).w.
    With a single class in the rows w is 0 and b is that class's label.
    """
    idx = list(idx)
    if m.n == 0:
        raise ValueError("cannot fit a ridge model on no rows")
    mx = m.sx[idx] / m.n
    my = m.sy / m.n
    a = m.xx[np.ix_(idx, idx)] - m.n * np.outer(mx, mx) + alpha * np.eye(len(idx))
    c = m.xy[idx] - m.n * mx * my
    w = np.linalg.solve(a, c) if idx else np.zeros(0)
    return RidgeModel(idx, w, float(my - mx @ w))


def dense_weights(models: Sequence[RidgeModel], p: int) -> tuple[np.ndarray, np.ndarray]:
    """Stack models as a (p, k) weight matrix and a (k,) intercept vector."""
    w = np.zeros((p, len(models)))
    b = np.zeros(len(models))
    for k, mod in enumerate(models):
        w[mod.idx, k] = mod.w
        b[k] = mod.b
    return w, b


def correct_counts(table: DataFrame, models: dict[int, Sequence[RidgeModel]], p: int) -> dict[int, np.ndarray]:
    """For each group with models, how many of its rows each model classifies correctly."""
    # Scored in Arrow batches: the coefficients change every selection round,
    # and as column literals they would make Spark generate and compile new
    # code for every pass.
    stacked = {g: dense_weights(ms, p) for g, ms in models.items()}

    def score(batches):
        acc: dict[int, np.ndarray] = {}
        for batch in batches:
            x, groups = _matrix(batch, p), batch.column(GROUP).to_numpy()
            won = batch.column(LABEL).to_numpy() > 0
            for g in np.unique(groups).tolist():
                sel = groups == g
                w, b = stacked[g]
                acc[g] = acc.get(g, 0) + ((x[sel] @ w + b > 0) == won[sel][:, None]).sum(axis=0)
        for g, counts in acc.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(counts), g, np.int64)), pa.array(np.arange(len(counts), dtype=np.int32)),
                 pa.array(counts.astype(np.int64))], ["g", "k", "correct"])

    scored_rows = table.where(F.col(GROUP).isin(list(stacked)))
    sums = scored_rows.mapInArrow(score, "g long, k int, correct long").groupBy("g", "k").agg(F.sum("correct").alias("c"))
    out = {g: np.zeros(len(ms), dtype=np.int64) for g, ms in models.items()}
    for row in sums.collect():
        out[row["g"]][row["k"]] = row["c"]
    return out


def predict_by_group(df: DataFrame, features: Sequence[str], group_col: str,
                     models: dict[int, RidgeModel], keep: Sequence[str],
                     out: str = "prediction", score_col: str | None = None) -> DataFrame:
    """Apply each group's model to its rows; rows of groups without a model are dropped.

    The coefficients, one row per group, are joined to the rows.  With
    ``score_col``, the linear score ``w.x + b`` is returned as well.
    """
    coefficients = []
    for g, model in models.items():
        w, b = dense_weights([model], len(features))
        coefficients.append((g, w[:, 0].tolist(), float(b[0])))
    table = df.sparkSession.createDataFrame(coefficients, "_of long, _w array<double>, _b double")
    score = F.col("_b")
    for i, c in enumerate(features):
        score = score + F.col("_w")[i] * F.col(c).cast("double")
    extra = [F.col("_score").alias(score_col)] if score_col else []
    return df.join(F.broadcast(table), df[group_col] == table["_of"]).withColumn("_score", score) \
        .select(*keep, (F.col("_score") > 0).cast("int").alias(out), *extra)
