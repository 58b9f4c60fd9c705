"""Mix the sources of a corpus to target weights by repeating documents.

A source whose target share is larger than its actual one is repeated, a smaller one thinned out.
The number of copies of a document follows a Poisson distribution whose mean is the repetition
rate of its source. It is read off that distribution at a point between 0 and 1 hashed from the
document, so every run, retry and partitioning gives the same copies without any shared state.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpus_spark.session import bounded_broadcast
from corpus_spark.sources.output import write_table

# Without given weights, a source's target is its size to this power: large sources shrink.
TEMPERATURE_POWER = 0.7
SEED = 20240
# Larger means are split into equal parts, as a sum of Poisson numbers is one too.
LARGEST_MEAN = 100


def hashed_point(seed: Column, *columns: str) -> Column:
    """A number from 0 (inclusive) to 1 (exclusive) hashed from the columns; nulls count too."""
    shown = [F.coalesce(F.col(c).cast("string"), F.lit("<null>")) for c in columns]
    return F.shiftrightunsigned(F.xxhash64(seed, *shown), 11) * F.lit(2.0**-53)


def poisson_steps(mean: Column) -> Column:
    """The cumulative Poisson probabilities of 0, 1, 2, ... copies, up to a negligible rest.

    They are summed from logarithms, so that large means do not underflow.
    """
    most = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log"), F.array(F.exp(-mean)).alias("steps"))

    def step(done: Column, k: Column) -> Column:
        log = done["log"] + F.log(mean) - F.log(k.cast("double"))
        return F.struct(log.alias("log"), F.concat(done["steps"], F.array(F.element_at(done["steps"], -1) + F.exp(log))).alias("steps"))

    steps = F.aggregate(F.sequence(F.lit(1), most), start, step, lambda done: done["steps"])
    return F.when(mean > 0, steps).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, weights: Mapping[str | None, float] | None = None, epochs: float = 1.0) -> DataFrame:
    """Documents, actual characters, target share and mean copies (``rate``) of every source.

    The mixed corpus has about ``epochs`` times the characters of the input. Given ``weights`` are
    scaled to sum to one over the sources present; a source without one gets none.
    """
    sizes = docs.groupBy("source").agg(F.count("*").alias("documents"), F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("chars"))
    if weights is None:
        target = F.pow(F.col("chars").cast("double"), F.lit(TEMPERATURE_POWER))
    else:
        listed = [F.when(F.col("source").eqNullSafe(F.lit(k)), F.lit(float(w))) for k, w in weights.items()]
        target = F.coalesce(*listed, F.lit(0.0))
    sizes = write_table(sizes.withColumn("target", target), "source_sizes")
    all_chars, all_targets = sizes.agg(F.sum("chars"), F.sum("target")).first()
    share = F.col("target") / all_targets if all_targets else F.lit(0.0)
    return sizes.withColumn("target", share).withColumn("rate", F.col("target") * float(all_chars or 0) * float(epochs) / F.col("chars"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    seed: int = SEED,
) -> DataFrame:
    """Every copy of every document, in one random order over the whole result.

    All columns are kept, and ``copy`` (from 1) and ``position`` (the random sorting key, which
    rises through the partitions) added or replaced. Null sources form a source of their own;
    null texts count as empty; repeated rows get equal numbers of copies. An empty table gives
    an empty one.
    """
    docs = docs.drop("copy", "position")
    rates = repetition_rates(docs.select("source", "text"), weights, epochs).withColumn("parts", F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int"))
    rates = rates.select(F.col("source").alias("rated"), "parts", poisson_steps(F.col("rate") / F.col("parts")).alias("steps"))

    def drawn(total: Column, part: Column) -> Column:
        point = hashed_point(F.lit(seed) + part, "row.doc_id", "row.text")
        return total + F.size(F.filter("steps", lambda step: step <= point))

    # The caller's columns stay packed, so their names can't clash with these.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    copies = F.aggregate(F.sequence(F.lit(0), F.col("parts") - 1), F.lit(0), drawn)
    copied = (
        rows.join(bounded_broadcast(rates), F.col("row.source").eqNullSafe(F.col("rated")))
        .select("row", copies.alias("copies"))
        .where("copies > 0")
        .select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    )
    key = F.xxhash64(F.lit(seed + 1), F.col("copy"), F.coalesce(F.col("row.doc_id"), F.lit(-1)), F.col("row.text"))
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        copied.select("row.*", "copy", (F.shiftrightunsigned(key, 11) * F.lit(2.0**-53)).alias("position"))
        .repartitionById(n, F.floor(F.col("position") * n).cast("int"))
        .sortWithinPartitions("position")
    )
