"""Works whose sentiment rises and falls alike from beginning to end.

Each work is cut into ten parts. The net sentiment of the parts, brought to mean 0 and deviation 1,
is the work's arc, so that long and short, cheerful and gloomy works can be compared. Arcs are then
grouped around their means.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corpus_spark.operators import lexicons as lx
from corpus_spark.operators.lines import number_lines
from corpus_spark.plans.common import CORPUS_SQL, lines_of, word_tokens
from corpus_spark.session import bounded_broadcast, new_output_dir
from corpus_spark.sources import tables
from corpus_spark.sources.output import write_table

PARTS = 10
SHAPES = 6
# Arcs closer than this are the same but for rounding.
SAME_ARC = 1e-6
# How much nearer another group's mean may be before an arc changes its group.
SLACK = 1.005


def sentiment_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The arc of every work with a polarity match: ``work_id, arc``.

    A word with both labels adds nothing. A work whose parts are all alike has an arc of zeros.
    """
    lines = lines_of(spark, data_dir)
    totals = lines.groupBy("work_id").agg(F.count(F.lit(1)).alias("lines"))
    pairs = lx.label_pairs(lx.normalize_entries(tables.lexicon_entries(spark, data_dir)), lx.POLAR, lx.POLARITY_LABELS)
    matched = word_tokens(number_lines(lines), keep=["work_id", "linenumber"]).join(pairs, on="word")
    part = F.expr(f"({PARTS} * (linenumber - 1)) div lines")
    sign = F.when(F.col("sentiment") == "positive", 1).otherwise(-1)
    nets = [F.sum(F.when(part == k, sign).otherwise(0)) for k in range(PARTS)]
    works = matched.join(bounded_broadcast(totals), on="work_id").groupBy("work_id").agg(F.array(*nets).alias("nets"))
    # In whole numbers up to the last step: equal parts give exact zeros.
    total = F.aggregate("nets", F.lit(0).cast("long"), lambda done, x: done + x)
    works = works.withColumn("total", total).withColumn("gaps", F.transform("nets", lambda x: PARTS * x - F.col("total")))
    works = works.withColumn("spread", F.sqrt(F.aggregate("gaps", F.lit(0.0), lambda done, x: done + x * x) / PARTS))
    arc = F.transform("gaps", lambda x: F.when(F.col("spread") > 0, x / F.col("spread")).otherwise(0.0))
    return works.select("work_id", arc.alias("arc"))


def _distances(means: Sequence[Sequence[float]]) -> Column:
    """Distances from ``arc`` to each of the means."""

    def to(mean: Column) -> Column:
        squares = F.zip_with("arc", mean, lambda x, y: (x - y) * (x - y))
        return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda done, x: done + x))

    return F.transform(F.array(*(F.array(*map(F.lit, mean)) for mean in means)), to)


def _nearest(means: Sequence[Sequence[float]]) -> Column:
    """Number, from 1, of the nearest mean; the first of equally near ones."""
    distances = _distances(means)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _distinct_starts(arcs: DataFrame, groups: int) -> list[list[float]]:
    """Up to ``groups`` different arcs, each the farthest from those before it."""
    first = arcs.agg(F.min("arc")).first()[0]
    starts = [first] if first is not None else []
    while 0 < len(starts) < groups:
        gap, arc = arcs.agg(F.max(F.struct(F.array_min(_distances(starts)).alias("gap"), "arc"))).first()[0]
        if gap < SAME_ARC:
            break
        starts.append(arc)
    return starts


def group_arcs(arcs: DataFrame, groups: int = SHAPES) -> tuple[DataFrame, list[list[float]]]:
    """Give each row the group of its ``arc``: adds ``shape`` and ``distance``; also returns the mean arcs.

    There are ``groups`` groups, or one per different arc if there are fewer, and none is empty. Arcs
    move to the nearest mean until no other mean is clearly nearer. ``arcs`` is read once or twice a
    step, so it should be a stored table; only the means reach the driver.
    """
    centres = _distinct_starts(arcs, groups)
    if not centres:
        return arcs.withColumns({"shape": F.lit(0), "distance": F.lit(0.0)}), []
    while True:
        grouped = arcs.withColumn("shape", _nearest(centres))
        sums = [F.avg(F.col("arc")[k]).alias(f"m{k}") for k in range(len(centres[0]))]
        farthest = F.max(F.struct(F.array_min(_distances(centres)).alias("gap"), "arc")).alias("farthest")
        held = {r["shape"]: r for r in grouped.groupBy("shape").agg(*sums, farthest).collect()}  # a row per group
        empty = [k for k in range(len(centres)) if k + 1 not in held]
        if empty:
            centres[empty[0]] = max(r["farthest"] for r in held.values())["arc"]
            continue
        means = [[held[k + 1][f"m{i}"] for i in range(len(centres[0]))] for k in range(len(centres))]
        distances = _distances(means)
        grouped = grouped.withColumn("distance", F.element_at(distances, F.col("shape")))
        if grouped.where(F.col("distance") > SLACK * F.array_min(distances) + SAME_ARC).isEmpty():
            return grouped, means
        centres = means


def story_shapes(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The sentiment arc of every work and the group of works that share its shape:
    ``work_id, arc, shape, distance``, the last to the mean arc of the group.

    The folder ``path`` (a fresh shared one if not given) receives the arcs and, as ``shapes``, the
    mean arc of each group with its number of works: ``shape, works, arc``.
    """
    out = path or new_output_dir(spark, "story_shapes")
    arcs = write_table(sentiment_arcs(spark, data_dir), "arcs", f"{out}/arcs")
    grouped, means = group_arcs(arcs)
    sizes = grouped.groupBy("shape").agg(F.count(F.lit(1)).alias("works"))
    shapes = spark.createDataFrame([(k + 1, mean) for k, mean in enumerate(means)], "shape int, arc array<double>")
    write_table(sizes.join(F.broadcast(shapes), on="shape").select("shape", "works", "arc"), "shapes", f"{out}/shapes")
    return grouped.select("work_id", "arc", "shape", "distance")


# The arcs alone: the grouping has more than one right answer.
SENTIMENT_ARCS_SQL = "WITH " + CORPUS_SQL + """,
polar AS (SELECT DISTINCT word, sentiment FROM lexicon WHERE lexicon = 'polar' AND sentiment IN ('positive', 'negative')),
totals AS (SELECT work_id, count(*) AS lines FROM clean GROUP BY ALL),
matched AS (
  SELECT work_id, 10 * (linenumber - 1) // lines AS part, CASE sentiment WHEN 'positive' THEN 1 ELSE -1 END AS sign
  FROM tokens JOIN polar USING (word) JOIN totals USING (work_id)
),
nets AS (
  SELECT work_id, part, coalesce(sum(sign), 0) AS net
  FROM (SELECT DISTINCT work_id FROM matched) CROSS JOIN range(10) AS parts(part) LEFT JOIN matched USING (work_id, part)
  GROUP BY ALL
),
scaled AS (SELECT work_id, part, net - avg(net) OVER w AS gap, stddev_pop(net) OVER w AS spread FROM nets WINDOW w AS (PARTITION BY work_id))
SELECT work_id, list(CASE WHEN spread > 0 THEN gap / spread ELSE 0.0 END ORDER BY part) AS arc FROM scaled GROUP BY work_id"""
