"""Statistical column expressions built from Spark aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Two-sided 95% normal quantile used for the Fisher-z confidence interval.
Z_975 = 1.959964


def pearson_aggregates(x: str, y: str) -> list[Column]:
    """Aggregates over complete (x, y) pairs: pair count and centred sums of squares and products."""
    return [
        F.expr(f"regr_count(`{y}`, `{x}`)").alias("_n"),
        F.expr(f"regr_sxx(`{y}`, `{x}`)").alias("_sxx"),
        F.expr(f"regr_syy(`{y}`, `{x}`)").alias("_syy"),
        F.expr(f"regr_sxy(`{y}`, `{x}`)").alias("_sxy"),
    ]


def pearson_test(sums: DataFrame, keys: list[str]) -> DataFrame:
    """Pearson r with its t statistic, degrees of freedom, two-sided p value and 95% interval.

    ``sums`` holds the columns made by :func:`pearson_aggregates`, one row per group. Statistics
    are NULL for fewer than three pairs or a constant variable, the interval is NULL for fewer
    than four pairs, and the p value is 0 for a perfect correlation. The p value is the
    regularized incomplete beta I(1 - r^2; df / 2, 1 / 2), which equals the two-sided Student t
    tail probability.
    """
    n = F.col("_n")
    denom = F.sqrt(F.col("_sxx") * F.col("_syy"))
    r_raw = F.try_divide(F.col("_sxy"), F.when(denom > 0, denom))
    with_r = sums.withColumn(
        "_r", F.when((n >= 3) & r_raw.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r_raw)))
    )
    r = F.col("_r")
    df = (n - 2).cast("bigint")
    one_minus = F.lit(1.0) - r * r
    t = (
        F.when(one_minus > 0, r * F.sqrt(df / one_minus))
        .when(r > 0, F.lit(float("inf")))
        .when(r < 0, F.lit(float("-inf")))
    )
    beta = F.expr(
        "reflect('org.apache.commons.math3.special.Beta', 'regularizedBeta', "
        "CAST(1.0 - _r * _r AS DOUBLE), CAST((_n - 2) / 2.0 AS DOUBLE), CAST(0.5 AS DOUBLE))"
    ).cast("double")
    p = F.when(r.isNull(), F.lit(None).cast("double")).when(one_minus <= 0, F.lit(0.0)).otherwise(beta)
    half = F.lit(Z_975) / F.sqrt((n - 3).cast("double"))
    ok_ci = (n >= 4) & r.isNotNull()
    ci_low = F.when(ok_ci & (F.abs(r) < 1), F.tanh(F.atanh(r) - half)).when(ok_ci, r)
    ci_high = F.when(ok_ci & (F.abs(r) < 1), F.tanh(F.atanh(r) + half)).when(ok_ci, r)
    return with_r.select(
        *keys,
        n.cast("bigint").alias("n"),
        r.alias("r"),
        F.when(r.isNotNull(), t).alias("t"),
        F.when(r.isNotNull(), df).alias("df"),
        p.alias("p_value"),
        ci_low.alias("ci_low"),
        ci_high.alias("ci_high"),
    )
