"""The award model: standardised candidate features and a random forest regressor.

Standardisation is a ``SQLTransformer`` stage holding the training means and
population deviations, so the saved ``PipelineModel`` carries scaler,
feature list and forest together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Forest settings: 100 bootstrapped trees of depth at most 5 that consider
# every feature at each split, seeded for repeatable fits.
NUM_TREES = 100
MAX_DEPTH = 5
SEED = 42

# Rows are hash-partitioned into this many partitions and sorted before
# fitting, because the forest's sampling follows the partition layout.
FIT_PARTITIONS = 8


def feature_moments(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per feature that has rows: its position, mean and population deviation.

    Every value becomes a row of its own: two aggregates for each of some thirty columns keep more than
    a hundred running values, and Spark then generates no code for the whole aggregation.
    """
    values = F.array(*[F.col(c).cast("double") for c in features])
    return df.select(F.posexplode(values).alias("feature", "value")).groupBy("feature").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("deviation"))


def standard_scores(df: DataFrame, features: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation (1 when zero or undefined) of each feature."""
    found = {r.feature: (r.mean, r.deviation) for r in feature_moments(df, features).collect()}
    out = {}
    for i, c in enumerate(features):
        mean, sd = found.get(i, (None, None))
        out[c] = (mean if mean is not None else 0.0, sd if sd else 1.0)
    return out


def standardize_exprs(stats: dict[str, tuple[float, float]], prefix: str = "z_"):
    """``(x - mean) / sd`` per feature; null stays null."""
    return {prefix + c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in stats.items()}


def _scaler_statement(stats: dict[str, tuple[float, float]], prefix: str) -> str:
    parts = [f"coalesce((`{c}` - CAST('{m!r}' AS DOUBLE)) / CAST('{s!r}' AS DOUBLE), 0D) AS `{prefix}{c}`"
             for c, (m, s) in stats.items()]
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def fit_forest(train: DataFrame, features: Sequence[str], label: str, key: Sequence[str],
               prefix: str = "z_") -> PipelineModel:
    """Fit scaler and forest on ``train``; missing values score as the feature mean.

    The label is a 0/1 column, so every tree leaf, and every prediction,
    lies in [0, 1].
    """
    stats = standard_scores(train, features)
    zcols = [prefix + c for c in features]
    pipeline = Pipeline(stages=[
        SQLTransformer(statement=_scaler_statement(stats, prefix)),
        VectorAssembler(inputCols=zcols, outputCol="_features"),
        RandomForestRegressor(featuresCol="_features", labelCol="_label", predictionCol="score",
                              numTrees=NUM_TREES, maxDepth=MAX_DEPTH, featureSubsetStrategy="all",
                              subsamplingRate=1.0, bootstrap=True, seed=SEED),
    ])
    rows = train.withColumn("_label", F.col(label).cast("double")) \
        .repartition(FIT_PARTITIONS, *key).sortWithinPartitions(*key)
    return pipeline.fit(rows)


def feature_list(model: PipelineModel, prefix: str = "z_") -> list[str]:
    """Input feature names a fitted award model expects."""
    assembler = model.stages[1]
    return [c[len(prefix):] for c in assembler.getInputCols()]


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add the model's ``score`` to ``rows`` (helper columns dropped)."""
    out = model.transform(rows)
    return out.drop("_features", *[c for c in out.columns if c.startswith("z_")])
