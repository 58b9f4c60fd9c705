"""Ranking, shares and ordering helpers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corpus_spark.session import shared_dir


def number_in_order(df: DataFrame, order: Sequence[Column | str], name: str, start: int = 1, kind: str = "int") -> DataFrame:
    """Add the place of each row in the given order, counted from ``start``.

    The rows are range-partitioned by the order, numbered within their partition and shifted by
    the sizes of the partitions before, so no task sees all rows. The numbered rows are
    checkpointed, which keeps the numbers fixed if a task runs again.
    """
    shared_dir(df.sparkSession)
    staged = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    part = F.shiftright("_mid", 33)
    sizes = staged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per partition.
    offsets = F.broadcast(sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_offset")))
    place = F.col("_offset") + F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)) + start
    return (
        staged.withColumn("_part", part)
        .join(offsets, on="_part")
        .withColumn(name, place.cast(kind))
        .drop("_part", "_mid", "_offset")
    )


def group_quantiles(df: DataFrame, keys: Sequence[str], value: str, shares: Mapping[str, float]) -> DataFrame:
    """Exact quantiles of ``value`` per group, interpolated between neighbouring values.

    ``shares`` maps output names to shares, such as 0.5 for the median. All rows are sorted across
    tasks and numbered, and the rows on either side of each quantile are picked by their number,
    so no task ever holds the values of a whole group. NULL values are left out.
    """
    keys = list(keys)
    values = df.where(F.col(value).isNotNull()).select(*keys, value)
    placed = number_in_order(values, [*keys, value], "_place", start=0, kind="long")
    groups = placed.groupBy(*keys).agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    same = F.lit(True)
    for key in keys:
        same = same & F.col(f"v.{key}").eqNullSafe(F.col(f"g.{key}"))
    joined = placed.alias("v").join(groups.alias("g"), same).select(*[F.col(f"v.{key}") for key in keys], value, (F.col("_place") - F.col("_first")).alias("_at"), "_rows")
    at = {name: F.lit(share) * (F.col("_rows") - 1) for name, share in shares.items()}
    near = F.lit(False)
    for place in at.values():
        near = near | F.col("_at").isin(F.floor(place), F.ceil(place))
    weights = {name: F.greatest(F.lit(0.0), 1 - F.abs(F.col("_at") - place)) for name, place in at.items()}
    return joined.where(near).groupBy(*keys).agg(*[F.sum(F.col(value) * weight).alias(name) for name, weight in weights.items()])


def share_of_group(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name = value / sum(value)`` over each ``keys`` group.

    Group totals are aggregated separately (one row per group) and joined back, so a group with
    a very large number of rows is never gathered into one window task. The totals are joined
    without a hint: adaptive execution measures the materialized totals and broadcasts them
    when they are small, and keeps a shuffle join otherwise.
    """
    keys = list(keys)
    totals = df.groupBy(*keys).agg(F.sum(value).alias("_group_total"))
    joined = df.join(totals, on=keys, how="inner")
    return joined.withColumn(name, F.try_divide(F.col(value), F.col("_group_total")).cast("double")).drop(
        "_group_total"
    )


def top_n_with_ties(
    df: DataFrame,
    keys: Sequence[str],
    weight: str,
    n: int,
    rank_name: str | None = None,
) -> DataFrame:
    """Rows whose ``weight`` ranks within the top ``n`` of their group, keeping every tie.

    The rank is 1 plus the number of rows of the group with a strictly larger weight. Spark
    applies the limit partially before the shuffle, so only the top rows of each map task reach
    the final window.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(weight)))
    ranked = df.withColumn("_rank", rank).where(F.col("_rank") <= n)
    if rank_name:
        return ranked.withColumnRenamed("_rank", rank_name).withColumn(rank_name, F.col(rank_name).cast("int"))
    return ranked.drop("_rank")


def reorder_levels(df: DataFrame, level: str, by: str, name: str = "position") -> DataFrame:
    """Add the 1-based position of each ``level`` value ordered by the mean of ``by`` (ties by
    the level itself)."""
    means = df.groupBy(level).agg(F.avg(by).alias("_mean"))
    pos = number_in_order(means, ["_mean", level], name).drop("_mean")
    return df.join(pos, on=level, how="left")


def reorder_within(df: DataFrame, item: str, by: str, within: Sequence[str], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row ordered by ``by`` then ``item`` inside each group."""
    w = Window.partitionBy(*within).orderBy(F.col(by), F.col(item))
    return df.withColumn(name, F.row_number().over(w).cast("int"))
