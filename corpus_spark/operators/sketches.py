"""Bounded-memory summaries: distinct counts, heavy hitters and quantiles.

Each summary is built per task and merged, so no task holds more than the summary size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard error of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
# Below this estimate a group's distinct count is recomputed exactly (the sketch's error at
# this size is far below one element, so every group with fewer than 100 distinct values is
# caught).
EXACT_BELOW = 200
# Rank accuracy of the quantile summaries: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def distinct_counts(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Approximate distinct ``value`` count per group, exact for small groups.

    HyperLogLog++ sketches are aggregated partially in every task; groups whose estimate is
    below :data:`EXACT_BELOW` are counted exactly from their own (few) rows.
    """
    keys = list(keys)
    approx = df.groupBy(*keys).agg(F.approx_count_distinct(value, DISTINCT_RSD).alias("_approx"))
    small = approx.where(F.col("_approx") < EXACT_BELOW).select(*keys)
    exact = (
        df.join(small, on=keys, how="left_semi")
        .groupBy(*keys)
        .agg(F.count_distinct(value).alias("_exact"))
    )
    return approx.join(exact, on=keys, how="left").select(
        *keys, F.coalesce(F.col("_exact"), F.col("_approx")).cast("bigint").alias(name)
    )


def heavy_hitters(values: DataFrame, column: str, report_share: float, error_share: float) -> DataFrame:
    """Items whose estimated count exceeds ``report_share`` of all rows, with estimates that are
    off by at most ``error_share`` of all rows: ``(item, n_estimate)``.

    One mergeable frequent-items sketch is built per task.
    """
    tracked = int(10 / error_share)  # more than the bound needs
    top = F.expr(f"approx_top_k({column}, {int(1 / report_share) + 1}, {tracked})")
    found = values.where(F.col(column).isNotNull()).agg(top.alias("top"), F.count("*").alias("total"))
    items = found.select("total", F.explode("top").alias("hit")).where(F.col("hit.count") > report_share * F.col("total"))
    return items.select("hit.item", F.col("hit.count").cast("bigint").alias("n_estimate"))


def quantiles(df: DataFrame, keys: Sequence[str], value: str | Column, probs: Sequence[float]) -> DataFrame:
    """Approximate quantiles per group as an array column ``_q`` (rank error at most
    n / :data:`QUANTILE_ACCURACY`; exact for small groups)."""
    return df.groupBy(*keys).agg(F.percentile_approx(value, list(probs), QUANTILE_ACCURACY).alias("_q"))
