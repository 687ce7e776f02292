"""Approximate aggregates that stay mergeable across partitions and groups.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``): a sketch per
group is small and fixed in size, combines partially on every partition, and
sketches of finer groups merge into coarser ones with ``hll_union_agg``
without re-reading the rows.  In its exact small-set mode the sketch counts
small groups exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the sketch's bucket count: about 1.6% standard error.
HLL_LG_K = 12


def distinct_with_rollup(df: DataFrame, fine: Sequence[str], coarse: Sequence[str], item: str,
                         name: str) -> DataFrame:
    """Approximate distinct ``item`` per ``fine`` group plus one row per ``coarse`` group.

    Coarse rows carry null in the columns that only ``fine`` has, and come
    from merging the fine groups' sketches.  ``n_rows`` is exact.
    """
    per_fine = df.groupBy(*fine).agg(
        F.hll_sketch_agg(F.col(item), HLL_LG_K).alias("_sk"), F.count(F.lit(1)).alias("n_rows"))
    extra = [c for c in fine if c not in coarse]
    fine_rows = per_fine.select(*fine, F.hll_sketch_estimate("_sk").alias(name), "n_rows")
    coarse_rows = per_fine.groupBy(*coarse).agg(
        F.hll_sketch_estimate(F.hll_union_agg("_sk")).alias(name),
        F.sum("n_rows").alias("n_rows")).select(
        *[F.col(c) if c in coarse else F.lit(None).cast("string").alias(c) for c in fine],
        name, "n_rows")
    return fine_rows.unionByName(coarse_rows).select(*fine, name, F.col("n_rows").cast("long")) \
        if extra else fine_rows


def approx_distinct(df: DataFrame, group: Sequence[str], item: str, name: str) -> DataFrame:
    """Approximate number of distinct ``item`` values per group."""
    return df.groupBy(*group).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(item), HLL_LG_K)).alias(name))


def quantiles(df: DataFrame, group: Sequence[str], value: str, probs: Sequence[float],
              names: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of ``value`` per group (rank error about n / accuracy)."""
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    g = df.where(F.col(value).isNotNull()).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_rows"), q.alias("_q"))
    return g.select(*group, "n_rows", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def frequent_items(df: DataFrame, item: str, min_share: float) -> DataFrame:
    """Values making up at least ``min_share`` of all rows, with their counts.

    Counts are exact: a partial aggregate per value, then a filter against
    the total row count.
    """
    counts = df.groupBy(item).agg(F.count(F.lit(1)).alias("est_count"))
    total = df.count()
    return counts.where(F.col("est_count") >= F.lit(min_share * total))
