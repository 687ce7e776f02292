"""The ridge classifier as a ``pyspark.ml`` estimator whose model can be saved, and extended by new rows.

A model keeps the sums its coefficients follow from, so new rows are added without reading the earlier ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .linear import Moments, fit_ridge, model_table, moments_by_group


class _RidgeParams(HasInputCols, HasLabelCol, HasPredictionCol):
    scoreCol = Param(Params._dummy(), "scoreCol", "column of the linear score", TypeConverters.toString)
    alpha = Param(Params._dummy(), "alpha", "penalty on the squared weights", TypeConverters.toFloat)
    scaled = Param(Params._dummy(), "scaled", "whether features are scaled to 0..1 by their training range", TypeConverters.toBoolean)

    def __init__(self):
        super().__init__()
        self._setDefault(labelCol="label", predictionCol="prediction", scoreCol="score", alpha=1.0, scaled=True)


def _sums(rows: DataFrame, features: Sequence[str], label: str) -> tuple[list[float], list[float], list[float]]:
    """Sums of products of (1, features, label), and each feature's least and greatest value."""
    known = rows.select(label, *features).dropna()
    found = moments_by_group(model_table(known, features, label, F.lit(0)), len(features))
    if not found:
        raise ValueError("no training rows")
    m = found[0]
    ends = known.agg(*[f(F.col(c).cast("double")).alias(f"{f.__name__}{n}") for f in (F.min, F.max) for n, c in enumerate(features)]).first()
    table = np.block([[np.array([[m.n]]), m.sx[None], np.array([[m.sy]])],
                      [m.sx[:, None], m.xx, m.xy[:, None]],
                      [np.array([[m.sy]]), m.xy[None], np.array([[m.n]])]])
    return table.ravel().tolist(), list(ends[:len(features)]), list(ends[len(features):])


class RidgeClassifier(Estimator, _RidgeParams, DefaultParamsReadable, DefaultParamsWritable):
    """Least squares on the labels 1 (+1) and others (-1), with a penalty on the weights but not on the intercept.

    Rows with a missing feature or label take no part; without any other row, fitting raises ``ValueError``.
    """

    def __init__(self, **params):
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "RidgeClassifierModel":
        sums, lowest, highest = _sums(dataset, self.getInputCols(), self.getLabelCol())
        return self._copyValues(RidgeClassifierModel())._set(sums=sums, lowest=lowest, highest=highest)


class RidgeClassifierModel(Model, _RidgeParams, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the linear score, and the prediction: 1 where the score is positive, else 0; null if a feature is."""

    sums = Param(Params._dummy(), "sums", "sums of products of (1, features, label)", TypeConverters.toListFloat)
    lowest = Param(Params._dummy(), "lowest", "least value of each feature", TypeConverters.toListFloat)
    highest = Param(Params._dummy(), "highest", "greatest value of each feature", TypeConverters.toListFloat)

    def extended(self, rows: DataFrame) -> "RidgeClassifierModel":
        """The model of the rows it was fitted on and ``rows`` together; only ``rows`` are read."""
        sums, lowest, highest = _sums(rows, self.getInputCols(), self.getLabelCol())
        own = self.getOrDefault
        return self.copy()._set(sums=np.add(own("sums"), sums).tolist(), lowest=np.minimum(own("lowest"), lowest).tolist(),
                                highest=np.maximum(own("highest"), highest).tolist())

    def coefficients(self) -> tuple[np.ndarray, float]:
        """Weights of the features as they are given, and the intercept."""
        own, p = self.getOrDefault, len(self.getInputCols())
        m = np.array(own("sums")).reshape(p + 2, p + 2)
        n, sx, sy, xx, xy = m[0, 0], m[0, 1:-1], m[0, -1], m[1:-1, 1:-1], m[1:-1, -1]
        low, size = np.zeros(p), np.ones(p)
        if own("scaled"):
            low, width = np.array(own("lowest")), np.subtract(own("highest"), own("lowest"))
            size = np.divide(1.0, width, out=np.zeros(p), where=width > 0)
        moved = xx - np.outer(low, sx) - np.outer(sx, low) + n * np.outer(low, low)
        fitted = fit_ridge(Moments(n, (sx - n * low) * size, sy, moved * np.outer(size, size), (xy - low * sy) * size),
                           range(p), own("alpha"))
        weights = fitted.w * size
        return weights, float(fitted.b - weights @ low)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        weights, intercept = self.coefficients()
        score = F.lit(intercept)
        for name, weight in zip(self.getInputCols(), weights.tolist()):
            score = score + F.lit(weight) * F.col(name).cast("double")
        name = self.getOrDefault("scoreCol")
        return dataset.withColumn(name, score).withColumn(self.getPredictionCol(), (F.col(name) > 0).cast("int"))
