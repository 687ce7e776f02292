"""Cleaning rules for raw feeds: NaN handling, repeats and corrections."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def double_columns(df: DataFrame) -> list[str]:
    """Names of the floating-point columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))]


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Read NaN as missing: every NaN in the given (default: all floating) columns becomes null.

    Spark orders NaN above every number and ``NaN >= 30`` is true, so feeds
    that mark "no attempt" with NaN are normalised before any filter.
    """
    cols = list(columns) if columns is not None else double_columns(df)
    if not cols:
        return df
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in cols})


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the value is null, or NaN for floating columns."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep, per key, the whole row with the largest ``order_col``.

    Written as ``row_number() = 1`` so the optimizer plans a partial
    per-partition group limit before the shuffle: repeats and superseded
    versions are dropped map-side and only the survivors are exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_version_rank", F.row_number().over(w)).where(
        F.col("_version_rank") == 1).drop("_version_rank")
